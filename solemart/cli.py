"""Command-line interface. Exits with 1 if a load fails validation or a model fails its checks."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from solemart.market import RESULTS_PER_SEARCH, SUBREDDITS, WATCHLIST_SIZE
from solemart.plans import ingest, jobs
from solemart.plans.build import BuildResult, build_marts, register_stored_models
from solemart.registry import discover_queries
from solemart.reports.dashboard import Dashboard
from solemart.schemas import INTEREST_EXPORTS
from solemart.session import build_session
from solemart.sources.dataset import read_table, read_tables
from solemart.sources.scratch import temporary_folder
from solemart.streaming.feeds import LandingLoadJob
from solemart.streaming.job import SOURCE_OPTIONS
from solemart.warehouse.loading import LoadValidationError
from solemart.warehouse.store import Warehouse

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

# Dashboard panels and the options each one accepts.
_PANELS = {
    "headlines": (),
    "date_bounds": (),
    "ranking": ("start", "end", "nulls_last"),
    "top_shoes": ("start", "end", "nulls_last"),
    "calendar": (),
    "shoes": (),
    "trajectory": ("term",),
    "recent_vs_baseline": ("term",),
    "size_curve": ("term",),
    "interest": ("term",),
}

_OPTIONS = {
    "--root": {
        "required": True,
        "help": "the folder of landing/, warehouse/ and analytics/",
    },
    "--data": {
        "required": True,
        "help": "a folder of NAME.parquet inputs, or a warehouse",
    },
    "--archive": {
        "help": "a Parquet table of landed files to read besides the landing folder"
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "an ISO time to use instead of now",
    },
    "--sales-csv": {"help": "CSV files to read instead of sales_export.parquet"},
    "--sales-limit": {
        "type": int,
        "help": "read only this many raw sales rows, for a trial",
    },
    "--exports": {
        "required": True,
        "help": "a Parquet table of pull_id, geo and CSV body",
    },
    "--watchlist-size": {"type": int, "default": WATCHLIST_SIZE},
    "--fallback-terms": {
        "nargs": "*",
        "default": [],
        "help": "watched if no sale is usable",
    },
    "--subreddits": {"nargs": "+", "default": SUBREDDITS},
    "--limit": {
        "type": int,
        "default": RESULTS_PER_SEARCH,
        "help": "results kept per search",
    },
    "--quarantine": {
        "help": "set rule-breaking records aside here instead of refusing the load"
    },
    "--every": {
        "help": 'keep running, with a batch at this interval, such as "1 minute"'
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--rows": {"type": int, "default": 20, "help": "how many rows to show"},
    "--term": {"help": "the shoe's search term"},
    "--start": {"type": date.fromisoformat, "help": "the first sale date"},
    "--end": {"type": date.fromisoformat, "help": "the last sale date"},
    "--nulls-last": {
        "action": "store_true",
        "help": "rank shoes without a retail price last",
    },
    "name": {"help": "one of the names that the list command prints"},
    "panel": {"choices": _PANELS},
    "statement": {"help": "Spark SQL over the tables, views and marts"},
}
_WATCHLIST_OPTIONS = ("--watchlist-size", "--fallback-terms")
_SALES_OPTIONS = (
    "--data",
    "--sales-csv",
    "--sales-limit",
    *_WATCHLIST_OPTIONS,
    "--run-time",
)
_PANEL_OPTIONS = ("--term", "--start", "--end", "--nulls-last")
_OUTPUT_OPTIONS = ("--output", "--rows")


def _init(spark: SparkSession, args: Arguments) -> None:
    """Create or reset the warehouse and seed its dimensions from the curated tables."""
    warehouse_dir = _get_locations(args).warehouse
    jobs.initialize_warehouse(
        spark,
        warehouse_dir,
        **_read_curated_tables(spark, args),
        run_time=args.run_time,
    )


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Cleanse and land the sales export and its watchlist's search interest."""
    landing = _get_locations(args).landing_zone(spark)
    with temporary_folder(spark) as scratch:
        ingest.ingest_sales_and_interest(
            landing, **_build_sales_kwargs(spark, args), scratch=scratch
        )


def _ingest_exports(spark: SparkSession, args: Arguments) -> None:
    """Land wide-format search interest exports, whose value column is named after the term."""
    exports = spark.read.schema(INTEREST_EXPORTS).parquet(args.exports)
    landing = _get_locations(args).landing_zone(spark)
    ingest.ingest_wide_exports(landing, exports, run_time=args.run_time)


def _ingest_listings(spark: SparkSession, args: Arguments) -> None:
    """Flatten and land the stored listing responses."""
    landing = _get_locations(args).landing_zone(spark)
    responses = read_table(spark, args.data, "listing_responses")
    ingest.ingest_listing_responses(landing, responses, run_time=args.run_time)


def _ingest_posts(spark: SparkSession, args: Arguments) -> None:
    """Parse and land the stored forum search results."""
    landing = _get_locations(args).landing_zone(spark)
    results = read_table(spark, args.data, "post_results")
    ingest.ingest_post_results(
        landing,
        results,
        subreddits=args.subreddits,
        limit=args.limit,
        run_time=args.run_time,
    )


def _load(spark: SparkSession, args: Arguments) -> None:
    """Load landed records that are not yet in the warehouse."""
    load = jobs.load_warehouse(
        spark,
        _get_locations(args),
        run_time=args.run_time,
        quarantine_dir=args.quarantine,
    )
    _show(load.report().orderBy("target"))


def _load_all(spark: SparkSession, args: Arguments) -> None:
    """Ingest and load all four sources, quarantine rejects, and reconcile record counts."""
    feeds = _build_sales_kwargs(spark, args) | read_tables(
        spark, args.data, "listing_responses", "post_results"
    )
    quarantine_dir = args.quarantine or f"{args.root}/quarantine"
    _show(
        jobs.ingest_and_load_all(
            spark, _get_locations(args), **feeds, quarantine_dir=quarantine_dir
        )
    )


def _partition_by_month(spark: SparkSession, args: Arguments) -> None:
    """Migrate the fact tables of an older warehouse to monthly partitions."""
    Warehouse(spark, _get_locations(args).warehouse).keep_by_month()


def _load_incremental(spark: SparkSession, args: Arguments) -> None:
    """Load only the files that have landed since this command last ran."""
    locations = _get_locations(args)
    documents = locations.landing_zone(spark).stream(SOURCE_OPTIONS)
    job = LandingLoadJob(
        documents, Warehouse(spark, locations.warehouse), f"{args.root}/follow"
    )
    job.start(args.every).awaitTermination()


def _build(spark: SparkSession, args: Arguments) -> int:
    """Rebuild the marts and run the declared data quality checks."""
    locations = _get_locations(args)
    return _report_run_status(
        spark, None, build_marts(spark, locations.warehouse, locations.analytics)
    )


def _refresh(spark: SparkSession, args: Arguments) -> int:
    """Ingest, load and build."""
    return _report_run_status(
        spark,
        *jobs.refresh(spark, _get_locations(args), **_build_sales_kwargs(spark, args)),
    )


def _rebuild(spark: SparkSession, args: Arguments) -> int:
    """Reset the warehouse, then ingest, load and build."""
    inputs = _read_curated_tables(spark, args) | _build_sales_kwargs(spark, args)
    return _report_run_status(
        spark, *jobs.rebuild(spark, _get_locations(args), **inputs)
    )


def _report(spark: SparkSession, args: Arguments) -> None:
    """Run a dashboard panel's query against the built marts."""
    locations = _get_locations(args)
    panel = getattr(
        Dashboard(spark, locations.warehouse, locations.analytics), args.panel
    )
    _write_or_show(
        panel(*(getattr(args, option) for option in _PANELS[args.panel])), args
    )


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run a SQL statement over the warehouse and its models."""
    locations = _get_locations(args)
    register_stored_models(spark, locations.warehouse, locations.analytics)
    _write_or_show(spark.sql(args.statement), args)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query over a dataset."""
    _write_or_show(discover_queries()[args.name](spark, args.data), args)


_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Arguments], int | None], Sequence[str]]
] = {
    "init": (_init, ("--root", "--data", "--run-time")),
    "ingest": (_ingest, ("--root", *_SALES_OPTIONS)),
    "ingest-listings": (_ingest_listings, ("--root", "--data", "--run-time")),
    "ingest-posts": (
        _ingest_posts,
        ("--root", "--data", "--subreddits", "--limit", "--run-time"),
    ),
    "ingest-exports": (_ingest_exports, ("--root", "--exports", "--run-time")),
    "load": (_load, ("--root", "--archive", "--quarantine", "--run-time")),
    "load-all": (_load_all, ("--root", "--archive", "--quarantine", *_SALES_OPTIONS)),
    "keep-by-month": (_partition_by_month, ("--root",)),
    "follow": (_load_incremental, ("--root", "--archive", "--every")),
    "build": (_build, ("--root",)),
    "refresh": (_refresh, ("--root", "--archive", *_SALES_OPTIONS)),
    "rebuild": (_rebuild, ("--root", "--archive", *_SALES_OPTIONS)),
    "report": (_report, ("panel", "--root", *_PANEL_OPTIONS, *_OUTPUT_OPTIONS)),
    "sql": (_sql, ("statement", "--root", *_OUTPUT_OPTIONS)),
    "query": (_query, ("name", "--data", *_OUTPUT_OPTIONS)),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("solemart").setLevel(logging.INFO)
    try:
        return args.run(SparkSession.getActiveSession() or build_session(), args) or 0
    except (LoadValidationError, FileNotFoundError) as exc:
        log.error("%s", exc)
        return 1


def _parse_args(argv: Sequence[str] | None) -> Arguments:
    parser = argparse.ArgumentParser(prog="solemart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, archive=None)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])

    args = parser.parse_args(argv)
    if args.command == "query" and args.name not in discover_queries():
        parser.error(f"there is no query {args.name}; see the list command")
    if args.command == "report" and "term" in _PANELS[args.panel] and args.term is None:
        parser.error(f"the {args.panel} panel needs --term")
    return args


def _get_locations(args: Arguments) -> jobs.Locations:
    return jobs.Locations.under(args.root, args.archive)


def _read_curated_tables(spark: SparkSession, args: Arguments) -> dict:
    return read_tables(spark, args.data, "curated_shoes", "curated_drops")


def _build_sales_kwargs(spark: SparkSession, args: Arguments) -> dict:
    return {
        "sales": args.sales_csv or read_table(spark, args.data, "sales_export"),
        "interest_pulls": read_table(spark, args.data, "interest_pulls"),
        "watchlist_size": args.watchlist_size,
        "fallback_terms": args.fallback_terms,
        "sales_limit": args.sales_limit,
        "run_time": args.run_time,
    }


def _report_run_status(
    spark: SparkSession, load: jobs.Load | None, build: BuildResult
) -> int:
    if load:
        _show(load.report().orderBy("target"))
    _show(build.report(spark))
    return 0 if build.passed else 1


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        _show(df, args.rows)


def _show(df: DataFrame, num_rows: int = 20) -> None:
    df.show(num_rows, truncate=False)

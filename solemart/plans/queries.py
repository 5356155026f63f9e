"""Predefined trial runs of the jobs: each reads a dataset folder and writes to scratch space."""

import logging
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solemart.market import TRIAL_RUN_TIME
from solemart.marts.models import Models, mart_table
from solemart.operators.frames import empty_frame, run_concurrently, union_all
from solemart.plans import jobs
from solemart.plans.build import build_marts
from solemart.plans.ingest import (
    ingest_listing_responses,
    ingest_post_results,
    ingest_sales_and_interest,
)
from solemart.reports.dashboard import Dashboard
from solemart.schemas import WAREHOUSE_TABLES
from solemart.sources.dataset import read_table, read_tables, table_path
from solemart.sources.envelopes import summarize_batches
from solemart.sources.scratch import new_scratch_path
from solemart.warehouse.dimensions import with_row_counts
from solemart.warehouse.loading import REGISTER_STEP, STEPS, LoadValidationError
from solemart.warehouse.store import SHOE_CHILD_TABLES, Warehouse

log = logging.getLogger(__name__)

_PERFORMANCE = "mart_shoe_performance"
_TRAJECTORY = "mart_price_trajectory"
_DATE_RANGES = {
    "all": (),
    "month": (date(2024, 9, 1), date(2024, 9, 30)),
    "span": (date(2024, 9, 15), date(2024, 11, 15)),
}


def warehouse_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse from the curated lists, and return its shoes with their releases."""
    warehouse_dir = _create_scratch_locations(spark).warehouse
    curated = _read_curated_tables(spark, data_dir)
    warehouse = jobs.initialize_warehouse(
        spark, warehouse_dir, **curated, run_time=TRIAL_RUN_TIME
    )
    shoes = warehouse.read("dim_shoes")
    drops = warehouse.read("dim_drops")
    return shoes.join(drops, "shoe_key", "left").drop("created_at", "drop_key")


def ingest_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the sales export and watchlist search interest, then summarize the stored batches."""
    landing = _create_scratch_locations(spark).landing_zone(spark)
    ingest_sales_and_interest(
        landing, **_read_feeds(spark, data_dir), run_time=TRIAL_RUN_TIME
    )
    return summarize_batches(landing.documents())


def ingest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the valid listings from the stored responses by search term, and return them."""
    landing = _create_scratch_locations(spark).landing_zone(spark)
    responses = read_table(spark, data_dir, "listing_responses")
    return ingest_listing_responses(landing, responses, run_time=TRIAL_RUN_TIME).records


def ingest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the valid posts from the stored forum results by search term, and return them."""
    landing = _create_scratch_locations(spark).landing_zone(spark)
    results = read_table(spark, data_dir, "post_results")
    return ingest_post_results(landing, results, run_time=TRIAL_RUN_TIME).records


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed files into a copy of the warehouse, and count inserted and total rows."""
    return _try_load_warehouse(
        spark, _copy_dataset_to_scratch(spark, data_dir)
    ).report()


def warehouse_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise recovery and idempotency: stop a load after two tables, resume it, then rerun it.

    The three runs share state only through storage. Returns every shoe with its row count in
    each table and the number of rows added by the rerun, which must be 0.
    """
    locations = _copy_dataset_to_scratch(spark, data_dir)
    _try_load_warehouse(spark, locations, steps=(REGISTER_STEP, "fact_social_posts"))
    _try_load_warehouse(spark, locations)
    rerun = _try_load_warehouse(spark, locations)

    read = rerun.warehouse.read
    inserted = (
        rerun.written.get(name, read(name).limit(0))
        for name in SHOE_CHILD_TABLES.values()
    )
    return with_row_counts(
        read("dim_shoes").select("shoe_key", "search_term", "brand"),
        **{count_col: read(name) for count_col, name in SHOE_CHILD_TABLES.items()},
        added_by_repeat=union_all(df.select("shoe_key") for df in inserted),
    )


def marts_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and check all nine models from the stored warehouse, and report on each."""
    return build_marts(
        spark, data_dir, _create_scratch_locations(spark).analytics
    ).report(spark)


def full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new warehouse from the raw inputs, and return its performance mart.

    ``interest_points`` is the shoe's row count in the search interest mart. The result is
    empty if load validation fails.
    """
    inputs = _read_curated_tables(spark, data_dir) | _read_feeds(spark, data_dir)
    try:
        _, build = jobs.rebuild(
            spark, _create_scratch_locations(spark), **inputs, run_time=TRIAL_RUN_TIME
        )
    except LoadValidationError as error:
        return _skip_performance_mart(spark, "interest_points", error)
    marts = build.published
    return with_row_counts(
        marts[_PERFORMANCE], interest_points=marts["mart_search_interest"]
    )


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a copy of the stored warehouse, and return its rebuilt performance mart.

    ``new_sales`` is the number of sales this refresh inserted for the shoe. The result is empty
    if load validation fails or the mart is skipped.
    """
    locations = _copy_dataset_to_scratch(spark, data_dir)
    feeds = _read_feeds(spark, data_dir)
    try:
        load, build = jobs.refresh(spark, locations, **feeds, run_time=TRIAL_RUN_TIME)
    except LoadValidationError as error:
        return _skip_performance_mart(spark, "new_sales", error)
    if _PERFORMANCE not in build.published:
        return _skip_performance_mart(
            spark, "new_sales", "A model that it reads failed its checks"
        )
    new_sales = load.written["fact_sales"].filter("sold_price > 0")
    return with_row_counts(build.published[_PERFORMANCE], new_sales=new_sales)


def all_sources_load(
    spark: SparkSession, data_dir: str, sales_limit: int | None = None
) -> DataFrame:
    """Ingest and load all four sources, quarantine invalid records, and reconcile record counts."""
    return jobs.ingest_and_load_all(
        spark,
        _copy_dataset_to_scratch(spark, data_dir),
        **_read_feeds(spark, data_dir),
        **read_tables(spark, data_dir, "listing_responses", "post_results"),
        quarantine_dir=new_scratch_path(spark, "quarantine"),
        run_time=TRIAL_RUN_TIME,
        sales_limit=sales_limit,
    )


def dated_warehouse(
    spark: SparkSession,
    data_dir: str,
    windows: Mapping[str, Sequence[date]] = _DATE_RANGES,
) -> DataFrame:
    """Load and build a warehouse partitioned by month, and rank its shoes in each date range.

    Each ranking reads only the partitions in its range. If load validation fails, the existing
    rows are ranked. The result is empty if the trajectory mart is skipped.
    """
    locations = _copy_dataset_to_scratch(spark, data_dir)
    Warehouse(spark, locations.warehouse).keep_by_month()
    _try_load_warehouse(spark, locations)
    if (
        _TRAJECTORY
        not in build_marts(spark, locations.warehouse, locations.analytics).published
    ):
        empty_trajectory = _empty_models(spark).mart_price_trajectory
        mart_table(spark, locations.analytics, _TRAJECTORY).replace(empty_trajectory)
    dashboard = Dashboard(spark, locations.warehouse, locations.analytics)
    rankings = {
        name: partial(dashboard.ranking, *dates) for name, dates in windows.items()
    }
    return union_all(
        ranking.select(F.lit(name).alias("window_name"), "*")
        for name, ranking in run_concurrently(spark, rankings).items()
    )


def _read_curated_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_tables(spark, data_dir, "curated_shoes", "curated_drops")


def _read_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "sales": read_table(spark, data_dir, "sales_export"),
        "interest_pulls": read_table(spark, data_dir, "interest_pulls"),
    }


def _create_scratch_locations(
    spark: SparkSession, archive: str | None = None
) -> jobs.Locations:
    return jobs.Locations.under(new_scratch_path(spark, "trial"), archive)


def _copy_dataset_to_scratch(spark: SparkSession, data_dir: str) -> jobs.Locations:
    """Copy the dataset's warehouse to scratch, using its landed files as the landing archive."""
    locations = _create_scratch_locations(spark, table_path(data_dir, "landing_files"))
    Warehouse.copy_of(spark, data_dir, locations.warehouse)
    return locations


def _try_load_warehouse(
    spark: SparkSession, locations: jobs.Locations, steps: Collection[str] = STEPS
) -> jobs.Load:
    try:
        return jobs.load_warehouse(
            spark, locations, run_time=TRIAL_RUN_TIME, steps=steps
        )
    except LoadValidationError as error:
        log.error("%s", error)
        return jobs.Load(Warehouse(spark, locations.warehouse), {})


def _skip_performance_mart(
    spark: SparkSession, count: str, reason: object
) -> DataFrame:
    """Log why the performance mart was not built, and return an empty DataFrame with its schema."""
    log.error("No %s. %s", _PERFORMANCE, reason)
    models = _empty_models(spark)
    return with_row_counts(models.mart_shoe_performance, **{count: models.stg_sales})


def _empty_models(spark: SparkSession) -> Models:
    return Models(lambda name: empty_frame(spark, WAREHOUSE_TABLES[name]))

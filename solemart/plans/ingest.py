"""Ingestion: parse raw feeds, count invalid rows, and write valid records to the landing zone."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solemart.cleansing.export import (
    REJECT_REASONS,
    SALE_COLUMNS,
    parse_and_validate_rows,
    with_sale_ids,
)
from solemart.cleansing.watchlist import choose_watchlist
from solemart.functions.dates import utc_or_now
from solemart.market import (
    EXPORT_SOURCE,
    INTEREST_SOURCE,
    LISTING_SOURCE,
    POST_SOURCE,
    RESULTS_PER_SEARCH,
    SUBREDDITS,
    WATCHLIST_SIZE,
)
from solemart.operators.frames import observe_counts, literal_frame, run_concurrently
from solemart.sources import interest, listings, posts
from solemart.sources.envelopes import wrap_records
from solemart.sources.landing import LandingZone
from solemart.sources.sales_csv import read_sales_csv
from solemart.sources.scratch import materialize

log = logging.getLogger(__name__)

# The export covers all shoes, so its single batch uses this placeholder as its search term.
EXPORT_BATCH = "dataset"


@dataclass(frozen=True)
class IngestResult:
    """The records that a run landed, and the number of input rows it skipped, by reason."""

    records: DataFrame
    skipped: dict[str, int]


def ingest_sales_and_interest(
    landing: LandingZone,
    sales: str | DataFrame,
    interest_pulls: DataFrame,
    *,
    watchlist_size: int = WATCHLIST_SIZE,
    fallback_terms: Sequence[str] = (),
    sales_limit: int | None = None,
    run_time: datetime | None = None,
    scratch: str | None = None,
) -> IngestResult:
    """Land the cleansed export as one batch, plus one search interest batch per watchlist term.

    ``sales`` is a CSV path, or a DataFrame with the export's string columns and a ``row_id``.
    ``fallback_terms`` become the watchlist if there are no valid sales. Empty batches are landed
    too, to distinguish "nothing found" from "never fetched". ``sales_limit`` caps the raw rows for
    trial runs. The returned records are backed by intermediate files, under ``scratch`` if given.
    """
    spark = landing.spark
    run_time = utc_or_now(run_time)
    if isinstance(sales, str):
        sales = read_sales_csv(spark, sales, scratch=scratch).selectExpr(
            "*", "row_index AS row_id"
        )
    sales = with_sale_ids(sales)
    if sales_limit is not None:
        sales = sales.filter(F.col("row_index") < sales_limit)
    parsed = parse_and_validate_rows(sales).select(*SALE_COLUMNS, "reject_reason")
    ingested = _filter_valid_records(
        parsed, EXPORT_SOURCE, "reject_reason", REJECT_REASONS, scratch
    )

    watchlist = choose_watchlist(ingested.records, watchlist_size, fallback_terms)
    terms = [row["search_term"] for row in watchlist.collect()]
    points = interest.get_complete_points(
        interest_pulls.filter(F.col("search_term").isin(terms))
    )

    def create_terms_df(names: Sequence[str]) -> DataFrame:
        return literal_frame(
            spark, ({"search_term": name} for name in names), "search_term string"
        )

    batches = {
        EXPORT_SOURCE: wrap_records(
            ingested.records,
            EXPORT_SOURCE,
            create_terms_df([EXPORT_BATCH]),
            term=F.lit(EXPORT_BATCH),
        ),
        INTEREST_SOURCE: wrap_records(points, INTEREST_SOURCE, create_terms_df(terms)),
    }
    land = partial(landing.land, run_time=run_time, folder_per_slug=True)
    run_concurrently(
        spark,
        {source: partial(land, source, batch) for source, batch in batches.items()},
    )
    return ingested


def ingest_listing_responses(
    landing: LandingZone, responses: DataFrame, *, run_time: datetime | None = None
) -> IngestResult:
    """Land one batch of sold listings per search term, including empty batches."""
    items = listings.flatten_responses(responses).drop("fetched_at")
    ingested = _filter_valid_records(
        items, LISTING_SOURCE, "skip_reason", listings.SKIP_REASONS
    )
    envelopes = wrap_records(ingested.records, LISTING_SOURCE, expected_terms=responses)
    landing.land(LISTING_SOURCE, envelopes, utc_or_now(run_time))
    return ingested


def ingest_post_results(
    landing: LandingZone,
    results: DataFrame,
    *,
    subreddits: Sequence[str] = SUBREDDITS,
    limit: int = RESULTS_PER_SEARCH,
    run_time: datetime | None = None,
) -> IngestResult:
    """Land one batch of posts per search term, from the given subreddits."""
    parsed = posts.parse_posts(results, subreddits, limit)
    ingested = _filter_valid_records(
        parsed, POST_SOURCE, "skip_reason", posts.SKIP_REASONS
    )
    envelopes = wrap_records(ingested.records, POST_SOURCE, expected_terms=results)
    landing.land(POST_SOURCE, envelopes, utc_or_now(run_time))
    return ingested


def ingest_wide_exports(
    landing: LandingZone, exports: DataFrame, *, run_time: datetime | None = None
) -> IngestResult:
    """Land one search interest batch per term in the export headers, including empty batches.

    ``exports`` has a ``pull_id``, a ``geo`` and a CSV ``body``; see ``parse_wide_exports``.
    """
    parsed = interest.parse_wide_exports(exports)
    ingested = _filter_valid_records(
        parsed, INTEREST_SOURCE, "skip_reason", interest.SKIP_REASONS
    )
    points = ingested.records.filter("position IS NOT NULL")
    envelopes = wrap_records(points, INTEREST_SOURCE, expected_terms=ingested.records)
    landing.land(INTEREST_SOURCE, envelopes, utc_or_now(run_time))
    return IngestResult(points, ingested.skipped)


def _filter_valid_records(
    df: DataFrame,
    source: str,
    reason_col: str,
    reasons: Sequence[str],
    scratch: str | None = None,
) -> IngestResult:
    """Materialize rows with a null ``reason_col`` and count the rest by reason, in one pass."""
    df, skip_counts = observe_counts(
        df, {reason: f"{reason_col} = '{reason}'" for reason in reasons}
    )
    valid_df = materialize(
        df.filter(F.isnull(reason_col)).drop(reason_col), f"{source}-records", scratch
    )
    if any(skip_counts.get.values()):
        log.warning("Skipped %s rows: %s", source, skip_counts.get)
    return IngestResult(valid_df, skip_counts.get)

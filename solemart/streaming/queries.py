"""Entry points for the streaming jobs: each streams a dataset's files and returns the result."""

from pyspark.sql import DataFrame, SparkSession

from solemart.marts.enriched import enrich_sales
from solemart.marts.models import Models
from solemart.marts.staging import filter_home_geo, stage_sales
from solemart.sources.scratch import new_scratch_path
from solemart.streaming.bursts import PostBurstsJob
from solemart.streaming.feeds import ListingDedupJob, WatchlistJob
from solemart.streaming.job import stream_table
from solemart.streaming.sales import (
    RollingPremiumJob,
    SalesInterestJoinJob,
    ShoePerformanceJob,
)


def _stream_staged_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_sales(stream_table(spark, data_dir, "fact_sales"))


def _stream_enriched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    batch_models = Models.of_dataset(spark, data_dir)
    return enrich_sales(
        _stream_staged_sales(spark, data_dir),
        batch_models.catalog,
        profile=batch_models.stg_sales,
    )


def _resolve_job_folder(spark: SparkSession, folder: str | None) -> str:
    """Return the given folder to resume from, or else a new scratch folder."""
    return folder or new_scratch_path(spark, "stream")


def stream_watchlist(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Cleanse export rows as they arrive, updating the sale counts and the watchlist."""
    export_df = stream_table(spark, data_dir, "sales_export")
    return (
        WatchlistJob(export_df, _resolve_job_folder(spark, folder)).catch_up().result()
    )


def stream_listing_dedup(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Flatten listing responses as they arrive and deduplicate to one record per listing."""
    responses_df = stream_table(spark, data_dir, "listing_responses")
    return (
        ListingDedupJob(responses_df, _resolve_job_folder(spark, folder))
        .catch_up()
        .result()
    )


def stream_rolling_premium(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update each shoe's daily and rolling seven-day premium, accounting for late sales."""
    sales_df = _stream_enriched_sales(spark, data_dir)
    return (
        RollingPremiumJob(sales_df, _resolve_job_folder(spark, folder))
        .catch_up()
        .result()
    )


def stream_shoe_performance(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update each shoe's running premium metrics and last price as sales arrive."""
    sales_df = _stream_enriched_sales(spark, data_dir)
    return (
        ShoePerformanceJob(sales_df, _resolve_job_folder(spark, folder))
        .catch_up()
        .result()
    )


def stream_post_bursts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Detect bursts of forum posts about a shoe as the posts arrive."""
    posts_df = stream_table(spark, data_dir, "fact_social_posts")
    return (
        PostBurstsJob(posts_df, _resolve_job_folder(spark, folder)).catch_up().result()
    )


def stream_sales_with_interest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Join incoming sales to the same day's search interest, regardless of arrival order."""
    interest_df = filter_home_geo(stream_table(spark, data_dir, "fact_search_interest"))
    job = SalesInterestJoinJob(
        _stream_staged_sales(spark, data_dir),
        interest_df,
        _resolve_job_folder(spark, folder),
    )
    return job.catch_up().result()

"""Predefined model queries over the warehouse stored in a dataset directory."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solemart.marts.enriched import enrich_sales, get_first_releases
from solemart.marts.models import Models
from solemart.marts.performance import refresh_performance, build_shoe_performance
from solemart.marts.trajectory import (
    SaleHistories,
    aggregate_daily_totals,
    refresh_trajectory,
    compute_rolling_metrics,
)
from solemart.sources.dataset import read_table
from solemart.sources.scratch import new_scratch_path
from solemart.sources.tables import KeyedTable
from solemart.warehouse.dimensions import seed_releases
from solemart.warehouse.store import create_scratch_warehouse

LAST_FULL_BUILD = datetime(2024, 9, 1, tzinfo=timezone.utc)


def stg_shoes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged shoes, with null genders set to "unknown"."""
    return Models.of_dataset(spark, data_dir).stg_shoes


def stg_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged releases."""
    return Models.of_dataset(spark, data_dir).stg_drops


def stg_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged sales: positive prices only, with null conditions set to "Unknown"."""
    return Models.of_dataset(spark, data_dir).stg_sales


def stg_social_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged posts, with a lowercase subreddit and a UTC date."""
    return Models.of_dataset(spark, data_dir).stg_social_posts


def stg_search_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged search interest rows."""
    return Models.of_dataset(spark, data_dir).stg_search_interest


def primary_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shoe's earliest release, the baseline for all of its premiums."""
    return get_first_releases(Models.of_dataset(spark, data_dir).stg_drops)


def sales_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales enriched with shoe attributes, first release and premium over retail."""
    return Models.of_dataset(spark, data_dir).int_sales_enriched


def sales_with_shoes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales of known shoes, with the shoe's attributes."""
    return sales_enriched(spark, data_dir).select(
        "sale_key",
        "shoe_key",
        "sold_date",
        "sold_price",
        "search_term",
        "brand",
        "silhouette",
        "model_name",
    )


def sales_with_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales of known shoes, with the shoe's first release if it has one."""
    return sales_enriched(spark, data_dir).select(
        "sale_key",
        "shoe_key",
        "sold_date",
        "sold_price",
        "release_date",
        "retail_price",
        "release_type",
    )


def mart_shoe_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shoe's sale count, mean price, and premium mean, median, peak and volatility."""
    return Models.of_dataset(spark, data_dir).mart_shoe_performance


def median_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shoe's exact median premium."""
    return mart_shoe_performance(spark, data_dir).select(
        "shoe_key", "sales_count", "median_pct_premium"
    )


def premium_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the population standard deviation of each shoe's premium."""
    return mart_shoe_performance(spark, data_dir).select(
        "shoe_key", "sales_count", "premium_volatility"
    )


def mart_price_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's rolling premium, rank within its shoe and delta from the previous sale."""
    return Models.of_dataset(spark, data_dir).mart_price_trajectory


def rolling_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shoe's daily and trailing 7-day sale count and mean premium."""
    return compute_rolling_metrics(
        aggregate_daily_totals(sales_enriched(spark, data_dir))
    )


def premium_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each shoe's sales by premium, with 1 as the highest."""
    ranked = Models.of_dataset(spark, data_dir).histories.ranks()
    return ranked.select("sale_key", "shoe_key", "pct_premium", "premium_rank_in_shoe")


def premium_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's change in premium from the previous sale of the same shoe."""
    histories = Models.of_dataset(spark, data_dir).histories
    return histories.deltas().select(
        "sale_key", "shoe_key", "sold_date", "pct_premium", "premium_delta_vs_prev_sale"
    )


def mart_search_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return search interest per shoe, date and region, with the shoe's search term."""
    return Models.of_dataset(spark, data_dir).mart_search_interest


def trajectory_incremental_refresh(
    spark: SparkSession, data_dir: str, cutoff: datetime = LAST_FULL_BUILD
) -> DataFrame:
    """Build the trajectory mart as of ``cutoff``, upsert later loads and return changed rows."""
    models = Models.of_dataset(spark, data_dir)
    enriched_sales = enrich_sales(models.stg_sales, models.catalog)
    is_before_cutoff = F.col("ingested_at") < cutoff
    snapshot = SaleHistories(
        models.stg_sales.filter(is_before_cutoff), models.catalog
    ).trajectory()
    mart = KeyedTable(
        spark, new_scratch_path(spark, "trajectory"), ["sale_key"], snapshot.schema
    )
    mart.replace(snapshot)
    return refresh_trajectory(mart, enriched_sales.filter(~is_before_cutoff)).select(
        "sale_key",
        "shoe_key",
        "change",
        "sold_date",
        "pct_premium",
        "rolling_7d_avg_pct_premium",
        "premium_rank_in_shoe",
        "premium_delta_vs_prev_sale",
    )


def performance_incremental_refresh(
    spark: SparkSession, data_dir: str, cutoff: datetime = LAST_FULL_BUILD
) -> DataFrame:
    """Build the performance mart as of ``cutoff``, then merge in later sales and curated releases.

    Returns the full mart, with each shoe's ``new_sales``, ``new_release`` and ``change`` status.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    initial_models = Models(warehouse.read)
    is_before_cutoff = F.col("ingested_at") < cutoff
    snapshot = build_shoe_performance(
        initial_models.stg_sales.filter(is_before_cutoff), initial_models.catalog
    )
    mart = KeyedTable(
        spark, new_scratch_path(spark, "performance"), ["shoe_key"], snapshot.schema
    )
    mart.replace(snapshot)

    new_releases = seed_releases(
        warehouse, read_table(spark, data_dir, "curated_drops")
    )
    current_models = Models(warehouse.read)
    new_sales = current_models.stg_sales.filter(~is_before_cutoff)
    changes = refresh_performance(
        mart, current_models.stg_sales, current_models.catalog, new_sales, new_releases
    )
    unchanged_defaults = {"new_sales": 0, "new_release": False, "change": "kept"}
    return mart.read().join(changes, "shoe_key", "left").fillna(unchanged_defaults)

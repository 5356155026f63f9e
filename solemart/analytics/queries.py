"""Predefined market analytics queries over a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solemart.analytics import (
    ageing,
    comparisons,
    currency,
    demand,
    prices,
    restocks,
    sketches,
)
from solemart.analytics.price_index import compute_monthly_price_index
from solemart.analytics.rescale import rescale_pulls
from solemart.cleansing.export import get_accepted_sales
from solemart.market import EXPORT_SOURCE
from solemart.marts.enriched import enrich_sales
from solemart.marts.models import Models
from solemart.marts.queries import (
    primary_drop,
    sales_enriched,
    stg_drops,
    stg_sales,
    stg_search_interest,
    stg_shoes,
    stg_social_posts,
)
from solemart.marts.staging import filter_home_geo, filter_home_currency
from solemart.sources.dataset import read_table
from solemart.sources.interest import get_complete_points


def _read_usd_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_home_currency(stg_sales(spark, data_dir))


def _read_usd_export_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_usd_sales(spark, data_dir).filter(F.col("source") == EXPORT_SOURCE)


def _read_home_geo_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_home_geo(stg_search_interest(spark, data_dir))


def _read_activity_sources(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    posts = stg_social_posts(spark, data_dir)
    return stg_sales(spark, data_dir), posts, _read_home_geo_interest(spark, data_dir)


def premium_decay_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return premium decay by release type and week since release."""
    return ageing.compute_decay_curve(sales_enriched(spark, data_dir))


def premium_decay_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shoe's fitted decay factor and multiple of retail at launch and at one year."""
    return ageing.fit_decay_models(
        _read_usd_export_sales(spark, data_dir), primary_drop(spark, data_dir)
    )


def silhouette_value_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank silhouettes by value retention, comparing premiums at launch and after a year."""
    return ageing.rank_value_retention(sales_enriched(spark, data_dir))


def release_realized_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each release's realized premium over its own retail price, including restocks."""
    return restocks.compute_realized_premiums(
        stg_sales(spark, data_dir), stg_drops(spark, data_dir)
    )


def restock_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare resale price and volume in the 30 days before and after each restock."""
    return restocks.compute_restock_effects(
        stg_sales(spark, data_dir), stg_drops(spark, data_dir)
    )


def colorway_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each colorway's monthly premium with other colorways of the same silhouette."""
    return comparisons.compute_colorway_gaps(sales_enriched(spark, data_dir))


def source_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare listing prices, by condition, with the export price for the same shoe and month."""
    return comparisons.compute_listing_price_gaps(_read_usd_sales(spark, data_dir))


def implied_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each foreign currency's implied monthly rate, which also measures its premium bias."""
    return comparisons.exchange_rates(stg_sales(spark, data_dir))


def premium_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume and premium by buyer region, which is only available in the export."""
    sales = get_accepted_sales(read_table(spark, data_dir, "sales_export"))
    return comparisons.aggregate_regional_premiums(sales)


def brand_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume and premium by brand and month, with subtotals and a grand total."""
    return comparisons.aggregate_brand_month_totals(sales_enriched(spark, data_dir))


def monthly_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the watchlist for each month, showing new entries and rank changes."""
    return comparisons.build_watchlist_history(
        stg_sales(spark, data_dir), stg_shoes(spark, data_dir)
    )


def weekly_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly OHLC prices per shoe, forward-filling the close for weeks without sales."""
    return prices.compute_weekly_ohlc(_read_usd_sales(spark, data_dir))


def smoothed_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shoe's exponentially weighted moving average price with a 14-day half-life."""
    return prices.compute_price_ewma(_read_usd_sales(spark, data_dir))


def market_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a monthly resale price index that controls for the mix of shoes sold."""
    return compute_monthly_price_index(_read_usd_export_sales(spark, data_dir))


def demand_vs_sales_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, forum activity and search interest by shoe and week."""
    activity = demand.union_activity(*_read_activity_sources(spark, data_dir))
    return demand.aggregate_weekly_activity(activity, stg_shoes(spark, data_dir))


def sales_with_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with search interest and forum activity from the preceding days."""
    return demand.with_prior_demand(*_read_activity_sources(spark, data_dir))


def interest_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lead-lag correlations between each shoe's search interest and sales volume."""
    return demand.compute_lagged_correlations(
        stg_sales(spark, data_dir), _read_home_geo_interest(spark, data_dir)
    )


def social_buzz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly engagement by shoe and forum, including the top-scoring post."""
    return demand.aggregate_monthly_engagement(
        stg_social_posts(spark, data_dir), stg_shoes(spark, data_dir)
    )


def interest_rescale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale overlapping interest pulls into one comparable series per search term and geo."""
    return rescale_pulls(
        get_complete_points(read_table(spark, data_dir, "interest_pulls"))
    )


def approx_premium_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate premium percentiles per shoe, using bounded memory regardless of sales volume."""
    return sketches.estimate_premium_percentiles(sales_enriched(spark, data_dir))


def approx_active_shoes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct shoes sold each day and in the trailing 30 and 90 days."""
    return sketches.estimate_market_breadth(stg_sales(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shoes that account for at least 0.5% of all sales, with approximate counts."""
    return sketches.find_heavy_hitters(
        stg_sales(spark, data_dir), stg_shoes(spark, data_dir)
    )


def trajectory_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unbiased, deterministic sample of up to 200 sales per shoe for charting."""
    return sketches.sample_per_shoe(stg_sales(spark, data_dir))


def sales_in_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's price and premium in USD, using the latest rate as of the sale date."""
    models = Models.of_dataset(spark, data_dir)
    rates = currency.get_daily_rates(read_table(spark, data_dir, "exchange_rates"))
    enriched = enrich_sales(models.stg_sales, models.catalog)
    return currency.convert_to_usd(
        enriched, currency.get_effective_rates(models.stg_sales, rates)
    ).select(
        "sale_key",
        "shoe_key",
        "sold_date",
        "currency",
        "sold_price",
        "rate_date",
        "units_per_usd",
        "usd_price",
        "usd_pct_premium",
    )

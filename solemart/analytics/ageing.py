"""How premiums change with the time since a shoe's first release."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solemart.functions.columns import alias_columns
from solemart.functions.figures import mean, weighted_mean
from solemart.marts.enriched import filter_sales_with_premium
from solemart.operators.ordering import rank_rows
from solemart.operators.quantiles import median, cumulative_value_counts
from solemart.schemas import FRACTION

LAUNCH_DAYS = 90
MATURE_AFTER_DAYS = 365


def compute_decay_curve(enriched: DataFrame) -> DataFrame:
    """Aggregate sale and shoe counts and mean and median premium by release type and week.

    Weeks are counted from the release date; the day before a release falls in week -1.
    """
    group_keys = ["release_type", "week_since_release"]
    week = F.expr("int(floor(days_since_release / 7))")
    sales = filter_sales_with_premium(enriched).withColumn("week_since_release", week)
    metrics = alias_columns(
        sales_count="sum(count)",
        avg_pct_premium=weighted_mean("pct_premium", "count").cast(FRACTION),
        median_pct_premium=median("pct_premium").cast(FRACTION),
    )
    premiums = (
        cumulative_value_counts(sales, group_keys, "pct_premium")
        .groupBy(*group_keys)
        .agg(*metrics)
    )
    shoe_counts = sales.groupBy(*group_keys).agg(
        F.count_distinct("shoe_key").alias("shoe_count")
    )
    return premiums.join(shoe_counts, group_keys).select(
        *group_keys,
        "sales_count",
        "shoe_count",
        "avg_pct_premium",
        "median_pct_premium",
    )


def rank_value_retention(enriched: DataFrame) -> DataFrame:
    """Rank silhouettes by the change in mean premium from launch to a year or more later."""
    launch_premium = (
        f"IF(days_since_release BETWEEN 0 AND {LAUNCH_DAYS - 1}, pct_premium, NULL)"
    )
    mature_premium = f"IF(days_since_release >= {MATURE_AFTER_DAYS}, pct_premium, NULL)"
    metrics = alias_columns(
        launch_sales=f"count({launch_premium})",
        mature_sales=f"count({mature_premium})",
        launch_premium=mean(launch_premium).cast(FRACTION),
        mature_premium=mean(mature_premium).cast(FRACTION),
    )
    silhouettes = (
        enriched.filter("brand IS NOT NULL AND silhouette IS NOT NULL")
        .groupBy("brand", "silhouette")
        .agg(*metrics)
        .filter("launch_sales > 0 AND mature_sales > 0")
        .withColumn(
            "premium_change", F.expr("mature_premium - launch_premium").cast(FRACTION)
        )
    )
    return rank_rows(
        silhouettes, "premium_change", "retention_rank", ["brand", "silhouette"]
    )


def fit_decay_models(
    sales: DataFrame, releases: DataFrame, min_sales: int = 10, min_days: int = 3
) -> DataFrame:
    """Fit ``ln(price / retail) = a + b ln(1 + days since release)`` to each shoe's sales.

    ``releases`` holds each shoe's first release. Least squares needs only the daily count and
    sum of log prices, so fitting on daily aggregates is equivalent to fitting on individual sales.
    """
    daily_totals = (
        sales.groupBy("shoe_key", "sold_date")
        .agg(*alias_columns(n="count(*)", log_prices="sum(ln(sold_price))"))
        .join(releases.filter("retail_price > 0"), "shoe_key")
        .filter("sold_date >= release_date")
        .selectExpr(
            "shoe_key",
            "n",
            "log1p(datediff(sold_date, release_date)) AS x",
            "log_prices - n * ln(retail_price) AS y_sum",
        )
    )
    shoe_window = Window.partitionBy("shoe_key")
    regression_metrics = alias_columns(
        sales_count="sum(n)",
        day_count="count(*)",
        x_mean="max(x_mean)",
        y_mean="sum(y_sum) / sum(n)",
        slope="try_divide(sum((x - x_mean) * y_sum), sum(n * pow(x - x_mean, 2)))",
    )
    return (
        daily_totals.withColumn(
            "x_mean",
            F.expr("sum(n * x)").over(shoe_window) / F.sum("n").over(shoe_window),
        )
        .groupBy("shoe_key")
        .agg(*regression_metrics)
        .filter(f"sales_count >= {min_sales} AND day_count >= {min_days}")
        .selectExpr(
            "shoe_key",
            "sales_count",
            "exp(y_mean - slope * x_mean) AS launch_multiple",
            "pow(2, slope) AS doubling_factor",
            "exp(y_mean + slope * (log1p(365) - x_mean)) AS year_multiple",
        )
    )

"""Fact table audits that explain missing or inaccurate data in the marts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from solemart.functions.columns import alias_columns
from solemart.functions.dates import month_start, utc_date
from solemart.market import HOME_CURRENCY
from solemart.operators.frames import union_all
from solemart.operators.joins import join_lookup
from solemart.operators.quantiles import (
    discrete_quantile,
    quantile,
    cumulative_value_counts,
)
from solemart.operators.sizes import broadcast_if_small, measured

_QUARTILE = DecimalType(12, 4)


def compute_premium_coverage(fact_sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each source, count the sales that have a premium and, by reason, those that do not."""
    sale_flags = alias_columns(
        has_price="sold_price > 0", is_foreign=f"currency <> '{HOME_CURRENCY}'"
    )
    outcome = F.expr("""CASE WHEN NOT has_price THEN 'price_not_positive'
                WHEN search_term IS NULL THEN 'unknown_shoe'
                WHEN release_date IS NULL THEN 'no_release'
                WHEN retail_price IS NULL THEN 'no_retail'
                WHEN retail_price = 0 THEN 'zero_retail'
                WHEN is_foreign THEN 'foreign_currency'
                ELSE 'priced'
           END AS outcome""")
    return (
        fact_sales.groupBy("shoe_key", "source", *sale_flags)
        .count()
        .join(broadcast_if_small(catalog), "shoe_key", "left")
        .groupBy("source", outcome)
        .agg(
            *alias_columns(
                sales_count="sum(count)", shoe_count="count(DISTINCT shoe_key)"
            )
        )
    )


def compute_arrival_delays(
    facts: Mapping[str, DataFrame], late_after_days: int = 7
) -> DataFrame:
    """Summarize the delay in days from event to ingestion, per fact table and load month."""
    load_date = utc_date("ingested_at")
    event_dates = {
        "fact_sales": F.col("sold_date"),
        "fact_social_posts": utc_date("created_utc"),
        "fact_search_interest": F.col("point_date"),
    }
    delays = union_all(
        df.select(
            F.lit(name).alias("table_name"),
            month_start(load_date).alias("load_month"),
            F.datediff(load_date, event_dates[name]).alias("delay"),
        )
        for name, df in facts.items()
    )
    group_keys = ["table_name", "load_month"]
    metrics = alias_columns(
        row_count="sum(count)",
        late_count=f"sum(IF(delay > {late_after_days}, count, 0))",
        median_delay_days=discrete_quantile("delay", 50),
        p99_delay_days=discrete_quantile("delay", 99),
        max_delay_days="max(delay)",
    )
    return (
        cumulative_value_counts(delays, group_keys, "delay")
        .groupBy(*group_keys)
        .agg(*metrics)
    )


def find_price_outliers(
    sales: DataFrame, min_sales: int = 20, iqr_multiplier: int = 3
) -> DataFrame:
    """Return sales priced more than ``iqr_multiplier`` IQRs below Q1 or above Q3 for their shoe.

    Shoes with fewer than ``min_sales`` sales have no reliable quartiles and are excluded.
    """
    metrics = alias_columns(
        sales_count="sum(count)",
        q1_price=quantile("sold_price", 25).cast(_QUARTILE),
        q3_price=quantile("sold_price", 75).cast(_QUARTILE),
    )
    quartiles = (
        cumulative_value_counts(sales, ["shoe_key"], "sold_price")
        .groupBy("shoe_key")
        .agg(*metrics)
    )
    eligible_quartiles = measured(quartiles.filter(F.col("sales_count") >= min_sales))
    margin = f"{iqr_multiplier} * (q3_price - q1_price)"
    return (
        join_lookup(sales, eligible_quartiles, ["shoe_key"], spread_by=["sale_key"])
        .filter(f"sold_price NOT BETWEEN q1_price - {margin} AND q3_price + {margin}")
        .select("sale_key", "shoe_key", "sold_price", "q1_price", "q3_price")
        .withColumn("direction", F.expr("IF(sold_price < q1_price, 'low', 'high')"))
    )


def find_interest_gaps(interest: DataFrame) -> DataFrame:
    """Return the gaps in each shoe's search interest series, as candidates for backfill.

    Each series' frequency is inferred from its shortest interval, to avoid false gaps in weekly data.
    """
    series_window = Window.partitionBy("shoe_key", "geo")
    return (
        interest.selectExpr("shoe_key", "geo", "point_date AS resumed_on")
        .distinct()
        .withColumn(
            "last_seen_on",
            F.lag("resumed_on").over(series_window.orderBy("resumed_on")),
        )
        .withColumn("days", F.datediff("resumed_on", "last_seen_on"))
        .withColumn("step_days", F.min("days").over(series_window))
        .withColumn("missing_points", F.expr("days div step_days - 1"))
        .filter("missing_points > 0")
        .select(
            "shoe_key",
            "geo",
            "last_seen_on",
            "resumed_on",
            "step_days",
            "missing_points",
        )
    )

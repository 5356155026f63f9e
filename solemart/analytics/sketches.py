"""Sketch-based approximations and sampling, for when exact aggregation is too expensive."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solemart.functions.columns import alias_columns
from solemart.marts.enriched import filter_sales_with_premium
from solemart.operators.dedup import top_n_per_key
from solemart.operators.joins import join_lookup

PERCENTILES = (10, 50, 90, 99)
BREADTH_WINDOW_DAYS = (1, 30, 90)


def estimate_premium_percentiles(
    enriched: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate premium percentiles per shoe, with a rank error of at most ``1 / accuracy``."""
    quantiles = [percent / 100 for percent in PERCENTILES]
    estimates = F.percentile_approx("pct_premium", quantiles, accuracy)
    columns = {
        f"p{percent}": estimates[index] for index, percent in enumerate(PERCENTILES)
    }
    return (
        filter_sales_with_premium(enriched)
        .groupBy("shoe_key")
        .agg(*alias_columns(sales_count="count(*)", **columns))
    )


def estimate_market_breadth(sales: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate the distinct shoes sold in the trailing 1, 30 and 90 days for each sale date.

    Builds one HyperLogLog sketch per day with ``2 ** precision`` registers (0.8% standard error
    by default) and merges them over rolling windows. Dates are bucketed so the windows run in
    parallel; each day is also replicated to the next bucket to cover that bucket's lookback.
    """
    date_bucket = F.floor(F.unix_date("sold_date") / max(BREADTH_WINDOW_DAYS))
    window = Window.partitionBy("block").orderBy(F.unix_date("sold_date"))

    def estimate_rolling_distinct(days: int) -> Column:
        merged = F.hll_union_agg("sketch").over(window.rangeBetween(1 - days, 0))
        return F.hll_sketch_estimate(merged)

    breadth = {
        f"shoes_{days}d": estimate_rolling_distinct(days)
        for days in BREADTH_WINDOW_DAYS
    }
    return (
        sales.groupBy("sold_date")
        .agg(
            *alias_columns(
                sales_count="count(*)", sketch=F.hll_sketch_agg("shoe_key", precision)
            )
        )
        .withColumn("block", F.explode(F.array(date_bucket, date_bucket + 1)))
        .withColumns(breadth)
        .filter(F.col("block") == date_bucket)
        .select("sold_date", "sales_count", *breadth)
    )


def find_heavy_hitters(
    sales: DataFrame, shoes: DataFrame, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find shoes with at least ``share`` of all known-shoe sales, using a frequent-items sketch.

    There are no false negatives, no shoe below ``share - error`` is returned, and counts are off
    by at most ``error`` times the total. The sketch's error is below ``3.5 / max_tracked``.
    """
    max_tracked = math.ceil(7 / error)
    num_candidates = math.ceil(1 / (share - error))
    top_k_expr = f"approx_top_k(shoe_key, {num_candidates}, {max_tracked})"
    heavy_hitters = (
        join_lookup(sales, shoes, ["shoe_key"], "left_semi", spread_by=["sale_key"])
        .agg(*alias_columns(total_sales="count(*)", top=top_k_expr))
        .selectExpr("inline(top) AS (shoe_key, estimated_sales)", "total_sales")
        .filter(F.col("estimated_sales") >= F.col("total_sales") * (share - error / 2))
    )
    return shoes.select("shoe_key", "search_term").join(
        F.broadcast(heavy_hitters), "shoe_key"
    )


def sample_per_shoe(sales: DataFrame, size: int = 200, seed: int = 0) -> DataFrame:
    """Uniformly sample up to ``size`` sales per shoe and add the shoe's total sales count.

    Selects the sales with the lowest key hashes, so the sample is deterministic regardless of
    row order, file layout or task retries.
    """
    hash_order = [F.xxhash64("sale_key", F.lit(seed)), "sale_key"]
    totals = sales.groupBy("shoe_key").agg(F.count("*").alias("shoe_sales"))
    return (
        top_n_per_key(sales, ["shoe_key"], hash_order, size)
        .join(totals, "shoe_key")
        .select("sale_key", "shoe_key", "sold_date", "sold_price", "shoe_sales")
    )

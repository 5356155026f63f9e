"""A monthly price index that controls for the mix of shoes sold.

Log prices are regressed on shoe and month fixed effects by least squares. Demeaning within each
shoe (the Frisch-Waugh-Lovell theorem) leaves one equation per month, whose terms are sums over
shoes. Spark computes those sums; only the months-by-months system, whose size is bounded by the
date range, is collected to the driver and solved exactly.
"""

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solemart.functions.columns import alias_columns
from solemart.functions.dates import month_start
from solemart.operators.frames import literal_frame
from solemart.sources.scratch import materialize


def compute_monthly_price_index(sales: DataFrame) -> DataFrame:
    """Compute the monthly price index, with the highest-volume month as the base (100).

    The index is null for months not connected to the base through a chain of shared shoes.
    """
    month = F.unix_date(month_start("sold_date")).alias("month")
    metrics = alias_columns(n="count(*)", log_prices="sum(ln(sold_price))")
    shoe_months = materialize(
        sales.groupBy("shoe_key", month).agg(*metrics), "shoe-months"
    )

    sales_by_month = dict(
        sorted(shoe_months.groupBy("month").agg(F.sum("n")).collect())
    )
    months, effects = list(sales_by_month), {}
    if months:
        base_idx = months.index(max(months, key=sales_by_month.get))
        effects = _solve_month_effects(
            *_build_normal_equations(shoe_months, months), base_idx
        )

    rows = (
        {"month": epoch_day, "n": sales_by_month[epoch_day], "effect": effects.get(idx)}
        for idx, epoch_day in enumerate(months)
    )
    return literal_frame(
        sales.sparkSession, rows, "month int, n bigint, effect double"
    ).selectExpr(
        "date_from_unix_date(month) AS sale_month",
        "n AS sales_count",
        "100 * exp(effect) AS price_index",
    )


def _build_normal_equations(
    shoe_months: DataFrame, months: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return month-to-month weights from shared shoes and monthly sums of demeaned log prices."""
    shoe_stats = shoe_months.groupBy("shoe_key").agg(
        *alias_columns(
            by_month="map_from_entries(collect_list(struct(month, struct(n, log_prices))))",
            shoe_sales="sum(n)",
            shoe_mean="sum(log_prices) / sum(n)",
        )
    )

    def get_sales_share(month: Column) -> Column:
        return F.zeroifnull(F.col("by_month")[month]["n"]) / F.col("shoe_sales")

    weights = vector_to_array(Summarizer.sum(F.col("shares"), F.expr("double(cell.n)")))
    equations = (
        shoe_stats.withColumn(
            "shares", array_to_vector(F.transform(F.lit(months), get_sales_share))
        )
        .select("shoe_mean", "shares", F.explode("by_month").alias("month", "cell"))
        .groupBy("month")
        .agg(
            *alias_columns(
                links=weights, excess="sum(cell.log_prices - cell.n * shoe_mean)"
            )
        )
    )
    rows = sorted(equations.collect())
    return np.array([row.links for row in rows]), np.array([row.excess for row in rows])


def _solve_month_effects(
    weights: np.ndarray, demeaned_sums: np.ndarray, base_idx: int
) -> dict[int, float]:
    """Solve for the effects of months connected to the base month, whose effect is fixed at 0."""
    connected = np.arange(len(demeaned_sums)) == base_idx
    while not np.array_equal(
        expanded := (weights[connected] > 0).any(axis=0), connected
    ):
        connected = expanded
    free_indices = [int(idx) for idx in np.flatnonzero(connected) if idx != base_idx]
    laplacian = np.diag(weights.sum(axis=1)) - weights
    effects = np.linalg.solve(
        laplacian[np.ix_(free_indices, free_indices)], demeaned_sums[free_indices]
    )
    return {base_idx: 0.0, **dict(zip(free_indices, effects.tolist(), strict=True))}

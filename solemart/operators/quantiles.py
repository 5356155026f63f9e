"""Exact medians and quantiles from counts per distinct value.

Pre-aggregating reduces the input to its distinct values before the shuffle. Prices, premiums
and delays are discrete with a fixed precision, so the amount of data each task sorts does not
grow with the size of a group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solemart.operators.ordering import with_running_sums
from solemart.operators.sizes import measured


def with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], value_col: str, **totals: str
) -> DataFrame:
    """Add the ``running_count`` used by the quantile aggregates; null values are not counted.

    Also adds ``group_count`` and any extra per-group aggregates in ``totals`` to every row.
    """
    window = Window.partitionBy(*keys).orderBy(value_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    non_null_count = f"sum(nvl2({value_col}, count, NULL))"
    group_totals = {
        name: F.expr(total).over(group_window)
        for name, total in {"group_count": non_null_count, **totals}.items()
    }
    return counts.withColumns(
        {"running_count": F.expr(non_null_count).over(running_window), **group_totals}
    )


def cumulative_value_counts(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Count the rows per key and value, then add ``running_count`` and ``group_count``."""
    counts = df.groupBy(*keys, value_col).count()
    if keys:
        return with_cumulative_counts(counts, keys, value_col)
    # Avoid an unpartitioned window, which would run in a single task.
    counts = measured(counts.dropna())
    total = counts.agg(F.sum("count")).scalar()
    running_counts = with_running_sums(counts, [], [value_col], running_count="count")
    return running_counts.withColumn("group_count", total)


def quantile(value_col: str, percent: int) -> Column:
    """Aggregate to the linearly interpolated quantile, in decimal arithmetic without rounding."""
    scaled_index = f"(group_count - 1) * {percent}"
    lower = _value_at(value_col, f"{scaled_index} div 100")
    upper = _value_at(value_col, f"({scaled_index} + 99) div 100")
    fraction = f"tinyint(max({scaled_index} % 100)) * 0.01"
    return F.expr(f"{lower} + ({upper} - {lower}) * {fraction}")


def median(value_col: str) -> Column:
    """Aggregate to the unrounded median, averaging the two middle values for even counts."""
    return quantile(value_col, 50)


def discrete_quantile(value_col: str, percent: int) -> Column:
    """Aggregate to the smallest value with at least ``percent`` of the rows at or below it."""
    return F.expr(_value_at(value_col, f"(group_count * {percent} + 99) div 100 - 1"))


def _value_at(value_col: str, index: str) -> str:
    """Return the SQL aggregate for the value at a 0-based ``index`` in a group's sorted rows."""
    return f"min(IF(running_count > {index}, {value_col}, NULL))"

"""Row numbers, lags and running sums that avoid a single oversized window partition.

Rows are sorted into range partitions of roughly equal size, regardless of key skew. Each
partition is then processed independently, using one summary row for the preceding
partitions. Per-key functions use a plain window for inputs small enough to broadcast.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from solemart.functions.columns import ColumnOrName
from solemart.operators.joins import join_lookup
from solemart.operators.sizes import broadcast_if_small, fits_broadcast, measured
from solemart.sources.scratch import checkpoint

# monotonically_increasing_id stores the row number in this many low bits, below the partition id.
_ROW_BITS = 33

# Bucket ids into ranges of 4,096 consecutive values.
_RANGE_BITS = 12


def top_rows(df: DataFrame, order_by: Sequence[ColumnOrName], limit: int) -> DataFrame:
    """Return the top ``limit`` rows with a 1-based ``position``. Only these move to one task."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(position.alias("position"), "*")


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str = "position"
) -> DataFrame:
    """Sort the rows and prepend a column of consecutive row numbers starting at 1."""
    partitioned = _range_partition_and_sort(df, order_by)
    row_counts = dict(partitioned.groupBy("_slice").count().collect())
    partition_ids = range(max(row_counts, default=0))
    offsets = accumulate(
        (row_counts.get(index, 0) for index in partition_ids), initial=1
    )
    row_number = f"array({', '.join(map(str, offsets))})[_slice] + _row"
    return partitioned.selectExpr(
        f"{row_number} AS {output_col}", "* EXCEPT (_slice, _row)"
    )


def with_id_rank(df: DataFrame, id_col: str, output_col: str) -> DataFrame:
    """Add ``output_col`` with the 0-based rank of ``id_col``, a unique integer column.

    Cheaper than ``number_rows``, because a range of unique ids is already a small window
    partition: the rows are shuffled once and never materialized.
    """
    df = df.withColumn("_range", F.shiftright(id_col, _RANGE_BITS))
    range_counts = measured(df.groupBy("_range").count())
    end_offsets = with_running_sums(range_counts, [], ["_range"], _end="count")
    start_offsets = end_offsets.selectExpr("_range", "_end - count AS _start")
    rank_in_range = F.row_number().over(Window.partitionBy("_range").orderBy(id_col))
    return (
        df.join(broadcast_if_small(start_offsets), "_range")
        .withColumn(output_col, F.col("_start") + rank_in_range - 1)
        .drop("_range", "_start")
    )


def rank_rows(
    df: DataFrame, value_col: str, output_col: str, keys: Sequence[str]
) -> DataFrame:
    """Add a rank as ``output_col``: 1 plus the number of rows with a greater non-null value.

    ``keys`` break ties in the sort, so a large group of tied rows can span several partitions.
    """
    df = measured(df)
    numbered = number_rows(df, [F.desc(value_col), *keys], "_number")
    ranks = numbered.groupBy(value_col).agg(F.min("_number").alias(output_col))
    ranked = join_lookup(
        numbered, ranks, [value_col], "left", spread_by=keys, profile=df
    )
    return ranked.select(*df.columns, output_col)


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the lag of ``value_col`` per key, null for each key's first row."""
    if fits_broadcast(df):
        return df.withColumn(
            output_col,
            F.lag(value_col).over(Window.partitionBy(*keys).orderBy(*order_by)),
        )

    partitioned = _range_partition_and_sort(df, [*keys, *order_by])
    last_rows = partitioned.groupBy("_slice").agg(
        F.max_by(F.struct(*keys, value_col), "_row").alias("_end")
    )
    boundary_rows = last_rows.select(
        "_slice", F.lag("_end").over(Window.orderBy("_slice")).alias("_before")
    )
    key_spans_boundary = (F.col("_row") == 0) & (
        F.col("_before").dropFields(value_col) == F.struct(*keys)
    )
    previous = F.when(key_spans_boundary, F.col("_before")[value_col]).otherwise(
        F.col(output_col)
    )
    return (
        partitioned.withColumn(
            output_col, F.lag(value_col).over(_partition_window(keys))
        )
        .join(F.broadcast(boundary_rows), "_slice")
        .withColumn(output_col, previous)
        .drop("_slice", "_row", "_before")
    )


def with_running_sums(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], **columns: str
) -> DataFrame:
    """Add a per-key running sum, including the current row, for each ``name=column``.

    Keys and values must not be null.
    """

    def build_running_sums(window: WindowSpec) -> dict[str, Column]:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return {
            name: F.sum(column).over(running_window) for name, column in columns.items()
        }

    if fits_broadcast(df):
        return df.withColumns(
            build_running_sums(Window.partitionBy(*keys).orderBy(*order_by))
        )

    partitioned = _range_partition_and_sort(df, [*keys, *order_by])
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = {
        f"_carried_{name}": F.sum(F.sum(column)).over(preceding_window)
        for name, column in columns.items()
    }
    # Only a partition's first key can have earlier rows, so at most one row per partition remains.
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(*(total.alias(name) for name, total in offset_cols.items()))
        .dropna(subset=list(offset_cols))
    )
    return (
        partitioned.withColumns(build_running_sums(_partition_window(keys)))
        .join(F.broadcast(offsets), [*keys, "_slice"], "left")
        .withColumns(
            {name: F.col(name) + F.zeroifnull(f"_carried_{name}") for name in columns}
        )
        .drop("_slice", "_row", *offset_cols)
    )


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Sort globally and add the partition id ``_slice`` and its 0-based row index ``_row``.

    Range boundaries are sampled, so the checkpoint is needed to keep them consistent across
    downstream reads and task retries.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    )
    return sorted_df.selectExpr(
        "* EXCEPT (_id)",
        f"int(shiftright(_id, {_ROW_BITS})) AS _slice",
        f"_id & {2**_ROW_BITS - 1} AS _row",
    )


def _partition_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy("_slice", *keys).orderBy("_row")

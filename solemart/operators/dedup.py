"""Deduplication by key, within a batch and against stored rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solemart.functions.columns import ColumnOrName
from solemart.operators.joins import find_hot_keys
from solemart.operators.sizes import (
    repartition_by_keys,
    fits_broadcast,
    input_bytes,
    estimate_task_count,
)

# Maximum number of 64-bit cells in the Bloom filter (16 MB), regardless of the key count.
_FILTER_CELLS = 1 << 21
# Building the filter scans the batch, which pays off once the table is this many times larger.
_MIN_FILTER_SIZE_RATIO = 4


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_column: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_column``.

    Up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default), Spark also applies
    the limit before the shuffle, so each task emits at most ``limit`` rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key. Unlike ``dropDuplicates``, the choice is deterministic."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def prefilter_for_join(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prune most rows of ``existing`` that cannot match in a join with ``incoming``.

    A large table is filtered during the scan so that a load does not shuffle its full history.
    A small batch broadcasts its keys; a larger one uses a fixed-size, single-hash Bloom filter.
    """
    if fits_broadcast(existing):
        return existing
    incoming_keys = incoming.select(
        *(F.col(key).cast(existing.schema[key].dataType) for key in keys)
    )
    if fits_broadcast(incoming) and estimate_task_count(incoming) == 1:
        return existing.join(
            F.broadcast(incoming_keys.distinct()), list(keys), "left_semi"
        )
    if input_bytes(existing) < _MIN_FILTER_SIZE_RATIO * input_bytes(incoming):
        return existing

    bit_index = F.pmod(F.xxhash64(*keys), F.lit(64 * _FILTER_CELLS))
    cell_index = F.shiftright(bit_index, 6)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    bloom_filter = incoming_keys.groupBy(cell_index.alias("_cell")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_bit_set = (cell_index == F.col("_cell")) & (
        F.col("_bits").bitwiseAND(bit_mask) != 0
    )
    return existing.join(F.broadcast(bloom_filter), is_bit_set, "left_semi")


def find_new_rows(
    incoming: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Return the first incoming row for each key that is not in ``existing``.

    Key sets that exceed one task's row limit are never broadcast, however small they are on disk.
    """
    existing_keys = prefilter_for_join(existing.select(*keys), incoming, keys)
    if (num_tasks := estimate_task_count(incoming, existing)) > 1:
        if find_hot_keys(incoming, keys) is not None:
            # Deduplicate first so that a hot key's rows are not all shuffled to one task.
            incoming = first_per_key(incoming, keys, order_by)
        incoming = repartition_by_keys(incoming, keys, num_tasks)
        existing_keys = repartition_by_keys(existing_keys, keys, num_tasks).hint(
            "merge"
        )
    return first_per_key(incoming, keys, order_by).join(
        existing_keys, list(keys), "left_anti"
    )

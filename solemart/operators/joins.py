"""Many-to-one joins that broadcast small lookup tables and salt hot keys to handle skew."""

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solemart.operators.sizes import (
    repartition_by_keys,
    fits_broadcast,
    rows_per_task,
    shuffle_partitions,
)
from solemart.sources.scratch import checkpoint

# Keys with fewer rows than this are not worth salting.
MIN_HOT_ROWS_SETTING = "spark.solemart.minHotKeyRows"
DEFAULT_MIN_HOT_ROWS = 100_000

# Expected number of sampled rows for the smallest hot key. Determines the sampling fraction.
_MIN_SAMPLE_HITS = 200
# Salt buckets are smaller than a partition, so several can hash to the same one and still fit.
_SALT_BUCKETS_PER_PARTITION = 4

_HOT_KEYS_BY_FRAME = WeakKeyDictionary()


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return keys with more rows than an average shuffle partition or a task holds, or None.

    Column ``_ways`` is the number of salt buckets per key. There are fewer hot keys than
    partitions or tasks, so the result can always be broadcast. It is an estimate that affects
    only partitioning, never the join result. Results are cached per DataFrame and key columns,
    so repeated joins do not sample again.
    """
    if fits_broadcast(df):
        return None
    cache = _HOT_KEYS_BY_FRAME.setdefault(df, {})
    if tuple(keys) not in cache:
        cache[tuple(keys)] = _sample_hot_keys(df, keys)
    return cache[tuple(keys)]


def _sample_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    min_rows = int(
        df.sparkSession.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS))
    )
    fraction = _MIN_SAMPLE_HITS / max(min_rows, _MIN_SAMPLE_HITS)
    counts = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    avg_partition_rows = counts.agg(F.sum("count") / shuffle_partitions(df)).scalar()
    hot_keys = checkpoint(
        counts.withColumn(
            "_average", F.least(avg_partition_rows, F.lit(rows_per_task(df) * fraction))
        )
        .filter(f"count > _average AND count > {min_rows * fraction}")
        .selectExpr(
            *keys,
            f"int(ceil({_SALT_BUCKETS_PER_PARTITION} * count / _average)) AS _ways",
        )
    )
    return None if hot_keys.isEmpty() else hot_keys


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    profile: DataFrame | None = None,
    tasks: int = 1,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with one row per join key (inner, left, semi or anti).

    A small lookup is broadcast. A large one uses a shuffle join: rows with a hot key are salted
    by the hash of ``spread_by``, and the matching lookup row is replicated for each salt value.

    If given, ``profile`` is sampled for hot keys instead of ``df`` and should have a similar key
    distribution. Use it when ``df`` is expensive to recompute or is a stream and cannot be counted.

    For a highly compressed lookup that may have many rows, pass ``tasks`` from
    ``estimate_task_count``. If it is greater than 1, neither side is broadcast.
    """
    on = list(on)
    if tasks == 1 and fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), on, how)
    hot_keys = find_hot_keys(df if profile is None else profile, on)
    if hot_keys is None:
        return _shuffled_join(df, lookup, on, how, tasks)

    salted_df = _with_salt(
        df, hot_keys, on, F.pmod(F.xxhash64(*spread_by), "_ways").cast("int")
    )
    salted_lookup = _with_salt(
        lookup, hot_keys, on, F.expr("explode(sequence(0, _ways - 1))")
    )
    return _shuffled_join(salted_df, salted_lookup, [*on, "_salt"], how, tasks).drop(
        "_salt"
    )


def _shuffled_join(
    df: DataFrame, lookup: DataFrame, on: list[str], how: str, tasks: int
) -> DataFrame:
    if tasks == 1:
        return df.join(lookup, on, how)
    return repartition_by_keys(df, on, tasks).join(
        repartition_by_keys(lookup, on, tasks).hint("merge"), on, how
    )


def _with_salt(
    df: DataFrame, hot_keys: DataFrame, keys: list[str], salt: Column
) -> DataFrame:
    """Add ``_salt``, computed from the key's bucket count ``_ways`` (1 unless the key is hot)."""
    # Struct comparison is null-safe, so null keys can be salted too.
    hot_key_structs = hot_keys.select(F.struct(*keys).alias("_hot_key"), "_ways")
    return (
        df.join(
            F.broadcast(hot_key_structs), F.struct(*keys) == F.col("_hot_key"), "left"
        )
        .fillna({"_ways": 1})
        .withColumn("_salt", salt)
        .drop("_hot_key", "_ways")
    )

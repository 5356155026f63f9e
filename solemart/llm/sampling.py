"""Deterministic, size-limited sampling of labelled rows for classifier training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, key_cols: Sequence[str], limit: int) -> DataFrame:
    """Sample up to ``limit`` rows by a hash of ``key_cols``, independent of partitioning."""
    return df.orderBy(F.xxhash64(*key_cols), *key_cols).limit(limit)

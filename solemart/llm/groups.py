"""Join group-level aggregates back to their rows, using salting to handle skewed keys."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solemart.operators.sizes import shuffle_partitions


def with_salted_aggregate(
    df: DataFrame,
    key: str,
    output_col: str,
    partial_agg: Column,
    combine: Callable[[str], Column],
) -> DataFrame:
    """Add ``output_col``, an aggregate over all rows with the same non-null ``key``.

    Every group is salted by ``doc_id``, with no more salts than shuffle partitions. ``partial_agg``
    aggregates each salted subgroup and ``combine`` merges the results. ``df`` is read twice.
    """
    salted = df.withColumn(
        "salt", F.pmod(F.xxhash64("doc_id"), F.lit(shuffle_partitions(df)))
    )
    partials = salted.groupBy(key, "salt").agg(partial_agg.alias(output_col))
    combined = partials.withColumn(
        output_col, combine(output_col).over(Window.partitionBy(key))
    )
    return salted.join(combined, [key, "salt"]).drop("salt")

"""The four check types. Each returns its violations, so an empty result means it passed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solemart.operators.joins import join_lookup
from solemart.operators.sizes import fits_broadcast, measured


def find_null_cells(df: DataFrame, row_key: str, columns: Sequence[str]) -> DataFrame:
    """Count null ``occurrences`` in ``columns``, grouped by ``column_name`` and ``row_key``."""
    null_columns = F.array_compact(
        F.array(*(F.when(F.isnull(name), name) for name in columns))
    )
    return (
        df.filter(" OR ".join(f"`{name}` IS NULL" for name in columns))
        .select(
            F.explode(null_columns).alias("column_name"),
            F.col(row_key).alias("row_key"),
        )
        .groupBy("column_name", "row_key")
        .agg(F.count("*").alias("occurrences"))
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str], origin: str) -> DataFrame:
    """Return duplicate keys with their counts of ``occurrences`` and distinct ``origins``."""
    return (
        df.groupBy(*keys)
        .agg(
            F.count("*").alias("occurrences"), F.count_distinct(origin).alias("origins")
        )
        .filter("occurrences > 1")
    )


def find_orphan_rows(
    df: DataFrame, row_key: str, join_key: str, parents: DataFrame
) -> DataFrame:
    """Return ``row_key`` and ``join_key`` for rows whose non-null join key is not in ``parents``.

    If ``parents`` is too large to broadcast, only the distinct keys are shuffled for the anti
    join. A semi join on the few missing keys then selects the orphan rows.
    """
    children = df.filter(F.isnotnull(join_key)).select(
        F.col(row_key).alias("row_key"), join_key
    )
    if fits_broadcast(parents):
        unmatched = children.join(F.broadcast(parents), join_key, "left_anti")
    else:
        missing_keys = measured(
            children.select(join_key).distinct().join(parents, join_key, "left_anti")
        )
        unmatched = join_lookup(
            children, missing_keys, [join_key], "left_semi", spread_by=["row_key"]
        )
    return unmatched.select("row_key", join_key)


def find_unaccepted_values(
    df: DataFrame, column: str, accepted: Sequence[str]
) -> DataFrame:
    """Return each ``bad_value`` not in ``accepted`` with its ``row_count``, ignoring nulls."""
    return (
        df.filter(~F.col(column).isin(*accepted))
        .groupBy(F.col(column).alias("bad_value"))
        .agg(F.count("*").alias("row_count"))
    )

"""Helpers for building and combining DataFrames and running independent actions concurrently."""

import json
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from solemart.functions.columns import ColumnOrName, alias_columns

Result = TypeVar("Result")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)


def literal_frame(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few config or result rows without starting a Python worker."""
    parsed = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.tvf.inline(parsed)


def with_placeholder_rows(
    df: DataFrame, column: str, labels: Iterable[str]
) -> DataFrame:
    """Add a row of nulls per label so that labels with no data still appear after grouping."""
    rows = ({column: label} for label in labels)
    return union_all([df, literal_frame(df.sparkSession, rows, f"{column} string")])


def with_pushdown_barrier(df: DataFrame, **columns: ColumnOrName) -> DataFrame:
    """Add expensive columns so that downstream filters reuse their computed values.

    Predicate pushdown through a projection copies each expression into the filter, which would
    parse the same text several times. Filters on a generator's output are not pushed down.
    """
    return df.select("*", F.inline(F.array(F.struct(*alias_columns(**columns)))))


def observe_counts(
    df: DataFrame, conditions: Mapping[str, str]
) -> tuple[DataFrame, Observation]:
    """Count the rows matching each named SQL condition during the DataFrame's next action."""
    observation = Observation()
    counts = {name: f"count_if({condition})" for name, condition in conditions.items()}
    return df.observe(observation, *alias_columns(**counts)), observation


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent Spark actions concurrently, wait for all, and return their results."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}

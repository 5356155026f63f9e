"""Helpers for applying vectorised Python functions to text in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from solemart.llm.arrays import cuts
from solemart.sources.scratch import materialize

Columns = Sequence[np.ndarray | pa.Array | list]

# Keep slices small: intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 1 << 19
# Per-row overhead added to the text size, so that a slice of empty texts is also bounded.
ROW_BYTES = 128

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(column: str = "text") -> Column:
    """Cast to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the sanitized ``text`` to avoid column name collisions."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes."""
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``limit`` bytes of ``text``."""
    for batch in batches:
        for row_slice in cuts(byte_lengths(batch["text"]) + ROW_BYTES, limit):
            yield batch[row_slice]


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from array-like columns, casting them to ``schema``."""
    arrays = [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def with_text_metrics(
    df: DataFrame,
    compute_metrics: Callable[[pa.Array], Columns],
    output_ddl: str,
    column: str = "text",
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Add the ``output_ddl`` columns by applying ``compute_metrics`` to slices of a text column."""
    schema = arrow_schema(output_ddl)

    @F.arrow_udf(StructType.fromDDL(output_ddl))
    def metrics_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in cuts(byte_lengths(texts) + ROW_BYTES, limit):
                yield record_batch(
                    compute_metrics(texts[row_slice]), schema
                ).to_struct_array()

    metrics = metrics_udf(sanitize_text(column))
    return df.withColumns({name: metrics[name] for name in schema.names})


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    output_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches and cast the result to ``output_ddl``."""
    schema = arrow_schema(output_ddl)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (record_batch(columns, schema) for columns in func(batches))

    return df.mapInArrow(map_partition, output_ddl)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    output_ddl: str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of about ``limit`` bytes of ``text`` via ``map_batches``."""
    return map_batches(
        df, lambda batches: map(func, rebatch_by_text_size(batches, limit)), output_ddl
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], output_ddl: str
) -> DataFrame:
    """Apply ``func`` to each group as an Arrow table. Each group must fit in memory."""
    schema = arrow_schema(output_ddl)

    def apply_to_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([record_batch(func(group), schema)])

    return df.groupBy(key).applyInArrow(apply_to_group, output_ddl)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared scratch storage and clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)

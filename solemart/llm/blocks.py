"""Shuffle large numbers of small records as compressed blocks and find shared keys.

One Spark row per word costs several times the size of the corpus. Instead, each task emits one
row per bucket for a whole batch of records, and buckets are sized to fit in worker memory.

Bucket assignment must not depend on row order. A task retried after an executor loss may read
its rows in a different order, by which time some buckets have already been processed.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solemart.llm.arrays import find_in_sorted, mix64, run_offsets, count_unique
from solemart.llm.batches import Columns, map_batches, map_groups
from solemart.operators.sizes import shuffle_partitions

BLOCK_FIELDS = "bucket int, block binary"
BUCKET_BYTES = 16 << 20
# Maximum number of tasks, unless the session is configured with more shuffle partitions.
_MOST_TASKS = 20_000

# One occurrence of a hashed key. ``tag`` is a caller-defined position within the document.
ENTRY_DTYPE = np.dtype(
    [("key", "u8"), ("owner", "i8"), ("doc_id", "i8"), ("tag", "i4")]
)
EntryProducer = Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]]

# The upper 32 bits of a key select its bucket, so only the lower 32 are shuffled. Bit 32 flags
# an entry as shared regardless of its owner.
_SHUFFLE_BITS_MASK = np.uint64(0xFFFFFFFF)
_RESOLVED_FLAG = np.uint64(1 << 32)
# A key is hot if it alone would fill this fraction of a bucket. The sample is sized to hit such a
# key this many times. Tasks receive the hottest keys (up to 8 MB); the rest are routed normally.
_HOT_KEY_FRACTION = 1 / 8
_HOT_KEY_SAMPLE_HITS = 32
_MAX_HOT_KEYS = 1 << 20


def choose_bucket_count(
    df: DataFrame, total_bytes: float, bucket_bytes: int = BUCKET_BYTES
) -> int:
    """Return a bucket count that targets ``bucket_bytes`` each, with at least one per core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, math.ceil(total_bytes / bucket_bytes))


def repartition_by_bucket(rows: DataFrame, column: str, num_buckets: int) -> DataFrame:
    """Repartition evenly by bucket id: one bucket per partition, or several above the task cap."""
    num_partitions = min(num_buckets, max(_MOST_TASKS, shuffle_partitions(rows)))
    return rows.repartitionById(num_partitions, column)


def to_records(dtype: np.dtype, *columns: np.ndarray | int) -> np.ndarray:
    """Build a structured array from columns, broadcasting scalars to constant columns."""
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def coalesce_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate record arrays into batches, flushing at ``BUCKET_BYTES`` and at end of input."""
    buffer, buffered_bytes = [], 0
    for array in arrays:
        buffer.append(array)
        buffered_bytes += array.nbytes
        if buffered_bytes >= BUCKET_BYTES:
            yield np.concatenate(buffer)
            buffer, buffered_bytes = [], 0
    if buffered_bytes:
        yield np.concatenate(buffer)


def to_blocks(records: np.ndarray, bucket_ids: np.ndarray) -> Columns:
    """Compress a batch of records into one ``BLOCK_FIELDS`` row per non-empty bucket."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max())), kind="stable"
    )
    starts = run_offsets(bucket_ids[order])[:-1]
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = [
        _compress(chunk, compressor)
        for chunk in np.split(records.take(order), starts[1:])
    ]
    return bucket_ids[order[starts]], blocks


def _compress(records: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Compress records column by column, byte-shuffling scalar fields to group similar bytes."""
    stream = compressor.compressobj(records.nbytes)
    chunks = []
    for name in records.dtype.names:
        column = np.ascontiguousarray(records[name])
        planes = column.view(np.uint8).reshape(len(records), -1)
        chunks.append(
            stream.compress((planes.T if column.ndim == 1 else planes).tobytes())
        )
        chunks.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, stream.flush()])


def from_blocks(bucket: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Decompress all of a bucket's blocks into one structured array."""
    decompressor = zstandard.ZstdDecompressor()
    chunks = []
    for block in bucket["block"].to_pylist():
        data = np.frombuffer(decompressor.decompress(block), np.uint8)
        count = len(data) // dtype.itemsize
        chunk = np.empty((count, dtype.itemsize), np.uint8)
        for field_dtype, start in dtype.fields.values():
            end = start + field_dtype.itemsize
            field = data[start * count : end * count]
            chunk[:, start:end] = field.reshape(
                count, -1, order="C" if field_dtype.shape else "F"
            )
        chunks.append(chunk)
    return np.concatenate(chunks).view(dtype).ravel()


def find_shared_key_entries(
    rows: DataFrame, producer: EntryProducer, expected: float
) -> DataFrame:
    """Return the ``doc_id`` and ``tag`` of each entry whose key may be shared with another owner.

    ``producer`` maps a partition to ``ENTRY_DTYPE`` arrays, and ``expected`` estimates the total
    number of entries. There are no false negatives. A few false positives come from key collisions
    and from hot keys, which are assumed to be shared and salted across all buckets to avoid skew.
    """
    num_buckets = choose_bucket_count(rows, expected * ENTRY_DTYPE.itemsize)
    hot_keys = _detect_hot_keys(
        rows, producer, _HOT_KEY_FRACTION * expected / num_buckets
    )

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        task = TaskContext.get().partitionId()
        return (
            to_blocks(*route_to_buckets(entries, hot_keys, num_buckets, task))
            for entries in coalesce_arrays(producer(batches))
        )

    blocks = repartition_by_bucket(
        map_batches(rows, build_blocks, BLOCK_FIELDS), "bucket", num_buckets
    )
    return map_groups(blocks, "bucket", _find_shared_in_bucket, "doc_id long, tag int")


def route_to_buckets(
    entries: np.ndarray, hot_keys: np.ndarray, num_buckets: int, task: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode the keys in place for the shuffle and return the entries with their bucket ids.

    Entries with ``hot_keys`` are salted by ``doc_id``, ``tag`` and the partition id ``task``.
    """
    hashes = entries["key"].copy()
    is_hot = find_in_sorted(hot_keys, hashes)[0]
    for salt in (entries["doc_id"][is_hot], entries["tag"][is_hot], np.array(task)):
        hashes[is_hot] = mix64(hashes[is_hot] + salt.astype(np.uint64))
    entries["key"] = (entries["key"] & _SHUFFLE_BITS_MASK) | (is_hot * _RESOLVED_FLAG)
    return entries, (hashes >> 32) % num_buckets


def _detect_hot_keys(
    rows: DataFrame, producer: EntryProducer, min_count: float
) -> np.ndarray:
    """Return sorted keys estimated to have at least ``min_count`` entries, for skew handling."""

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            count_unique(entries["key"].view(np.int64))
            for entries in coalesce_arrays(producer(batches))
        )

    sample = rows.sample(
        _HOT_KEY_SAMPLE_HITS / max(min_count, _HOT_KEY_SAMPLE_HITS), seed=0
    )
    hot_keys = (
        map_batches(sample, count_keys, "key long, n long")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= _HOT_KEY_SAMPLE_HITS)
        .orderBy(F.desc("n"), "key")
        .limit(_MAX_HOT_KEYS)
    )
    return np.sort(hot_keys.toArrow()["key"].to_numpy().view(np.uint64))


def _find_shared_in_bucket(bucket: pa.Table) -> Columns:
    entries = from_blocks(bucket, ENTRY_DTYPE)
    entries = entries.take(np.argsort(entries["key"]))
    offsets = run_offsets(entries["key"])
    run_starts = offsets[:-1]
    run_lengths = np.diff(offsets)
    owner_differs = entries["owner"] != np.repeat(
        entries["owner"][run_starts], run_lengths
    )
    implies_shared = owner_differs | (entries["key"] >= _RESOLVED_FLAG)
    is_shared = np.repeat(
        np.logical_or.reduceat(implies_shared, run_starts), run_lengths
    )
    return entries["doc_id"][is_shared], entries["tag"][is_shared]

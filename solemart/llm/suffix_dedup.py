"""Exact substring deduplication across documents, using a distributed suffix array.

1. Prune suffixes that cannot match by shuffling short hashes of their prefixes.
2. Sample the remaining suffixes to choose splitters, then range-partition them by prefix.
3. Sort each bucket with multikey quicksort and find equal substrings among adjacent suffixes.
4. Compare substrings that may also occur in an adjacent bucket (``open_string``) across bucket
   boundaries, since a passage shared by very many documents is split over several buckets.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solemart.llm.arrays import (
    to_list_array,
    find_in_sorted,
    list_offsets,
    merge_spans,
    counts_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
)
from solemart.llm.batches import (
    Columns,
    byte_lengths,
    map_batches,
    map_groups,
    map_texts,
    stored,
    rebatch_by_text_size,
)
from solemart.llm.blocks import (
    BLOCK_FIELDS,
    BUCKET_BYTES,
    ENTRY_DTYPE,
    choose_bucket_count,
    repartition_by_bucket,
    from_blocks,
    coalesce_arrays,
    to_records,
    find_shared_key_entries,
    to_blocks,
)
from solemart.llm.groups import with_salted_aggregate
from solemart.llm.suffix_sort import (
    SuffixShape,
    common_prefix_lengths,
    argsort_with_lcp,
)

_SAMPLES_PER_BUCKET = 32
_MAX_SAMPLES = 4_000_000

# The checksum distinguishes different texts that share an id.
_DOCUMENT_KEY = ["doc_id", "checksum"]
_SPAN_FIELDS = "doc_id long, checksum long, start int, end int, open_string binary"
_RESULT_FIELDS = (
    "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary"
)


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 50, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (zero-based, end-exclusive) and
    the ``kept`` bytes, which may be cut mid-character. Substrings are matched against the original
    input and never cross documents. Repeats within a document, or between rows that share an id,
    are not duplicates. A null text is treated as empty. Rows with a null id cannot be ordered, so
    they are left intact and cause no removals from other rows.
    """
    shape = SuffixShape(length)
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit(""))
        .cast("binary")
        .alias("text"),
    ).withColumn("checksum", F.crc32("text"))
    eligible = texts.filter(f"doc_id IS NOT NULL AND length(text) >= {length}")

    flagged = stored(_flag_exact_duplicates(eligible), "versions")
    # An exact duplicate is removed as a single span and adds no suffixes beyond the original's.
    duplicate_spans = flagged.filter("is_copy").selectExpr(
        *_DOCUMENT_KEY, "0 AS start", "n_bytes AS end"
    )
    originals = flagged.filter("NOT is_copy")
    positions = _find_shared_anchors(
        eligible, shape, flagged.agg(F.sum("n_bytes")).first()[0] or 0
    )
    positions = stored(positions.join(originals, "doc_id", "left_semi"), "anchors")

    spans = (
        _find_duplicate_spans(texts, positions, shape, bucket_bytes)
        .unionByName(duplicate_spans)
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("checksum", "start", "end")).alias("spans"))
    )
    return map_texts(texts.join(spans, "doc_id", "left"), _remove_spans, _RESULT_FIELDS)


def _flag_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Return each text's size and whether it exactly duplicates a document with a smaller id."""
    digests = texts.selectExpr(
        *_DOCUMENT_KEY, "length(text) AS n_bytes", "sha2(text, 256) AS digest"
    )
    digests = stored(digests, "digests")
    return with_salted_aggregate(
        digests, "digest", "first_id", F.min("doc_id"), F.min
    ).selectExpr(*_DOCUMENT_KEY, "n_bytes", "doc_id > first_id AS is_copy")


def _find_shared_anchors(
    texts: DataFrame, shape: SuffixShape, total_bytes: int
) -> DataFrame:
    """Return each document's anchor ``positions`` whose prefix may occur in another document."""

    def build_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for rows in rebatch_by_text_size(batches):
            for anchors in map(shape.thinned, shape.anchors(rows["text"])):
                ids = rows["doc_id"].to_numpy()[anchors.texts]
                yield to_records(
                    ENTRY_DTYPE, shape.lead_hashes(anchors), ids, ids, anchors.positions
                )

    shared = find_shared_key_entries(
        texts, build_entries, 2 * total_bytes / (shape.reach + 2)
    )
    positions = F.sort_array(F.collect_list("tag")).alias("positions")
    return shared.repartition("doc_id").groupBy("doc_id").agg(positions)


def _find_duplicate_spans(
    texts: DataFrame, positions: DataFrame, shape: SuffixShape, bucket_bytes: int
) -> DataFrame:
    """Return the span covered by the duplicate substrings at each anchor that has any."""
    splitters = _compute_bucket_boundaries(texts, positions, shape, bucket_bytes)

    def partition_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for suffixes in coalesce_arrays(_extract_suffixes(shape, batches)):
            yield to_blocks(
                suffixes,
                _as_strings(splitters).searchsorted(_sort_keys(suffixes), "right"),
            )

    # Use a left join, as when applying the spans, so that both joins reuse one shuffle of texts.
    blocks = map_batches(
        texts.join(positions, "doc_id", "left"), partition_suffixes, BLOCK_FIELDS
    )
    blocks = repartition_by_bucket(blocks, "bucket", len(splitters) + 1)
    spans = map_groups(
        blocks,
        "bucket",
        partial(_find_bucket_duplicates, shape, splitters),
        _SPAN_FIELDS,
    )
    if not splitters[:, shape.lead :].any():
        return spans.drop("open_string")

    # Each bucket emits its first document per boundary substring. All but the earliest are duplicates.
    null_salt = F.when(F.col("open_string").isNull(), F.col("doc_id"))
    first_id = F.min("doc_id").over(Window.partitionBy("open_string", null_salt))
    return (
        spans.withColumn("first_id", first_id)
        .filter("open_string IS NULL OR doc_id > first_id")
        .drop("open_string", "first_id")
    )


def _extract_suffixes(
    shape: SuffixShape, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Yield suffix records for the listed ``positions`` of each text."""
    filtered_batches = (
        batch.filter(pc.is_valid(batch["positions"])) for batch in batches
    )
    for rows in rebatch_by_text_size(filtered_batches):
        row_indices = offsets_to_parent_indices(list_offsets(rows["positions"]))
        anchor_keys = np.sort(
            row_indices << 32 | rows["positions"].flatten().to_numpy()
        )
        ids, checksums = (rows[name].to_numpy() for name in _DOCUMENT_KEY)
        for anchors in shape.anchors(rows["text"]):
            anchors = anchors.only(
                find_in_sorted(anchor_keys, anchors.texts << 32 | anchors.positions)[0]
            )
            yield to_records(
                shape.layout,
                shape.contexts(anchors),
                ids[anchors.texts],
                checksums[anchors.texts],
                anchors.positions,
                anchors.least,
                anchors.greatest,
            )


def _sort_keys(suffixes: np.ndarray) -> np.ndarray:
    """Build (context, id, position) sort keys, so that even runs of equal contexts can be split."""
    tiebreakers = (
        suffixes[name].copy()[:, None].view(np.uint8) for name in ("doc_id", "position")
    )
    return _as_strings(np.hstack([suffixes["context"], *tiebreakers]))


def _as_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def _compute_bucket_boundaries(
    texts: DataFrame, positions: DataFrame, shape: SuffixShape, bucket_bytes: int
) -> np.ndarray:
    """Return the lower-bound sort key of every bucket except the first, as rows of bytes.

    Each splitter is truncated to its ``lead``-byte prefix to keep potential matches in one bucket,
    unless the previous splitter has the same prefix. Sampling only affects bucket balance.
    """
    num_suffixes = positions.agg(F.sum(F.size("positions"))).first()[0] or 0
    num_buckets = choose_bucket_count(
        texts, num_suffixes * shape.layout.itemsize, bucket_bytes
    )
    sample_modulus = (
        -(-num_suffixes // min(num_buckets * _SAMPLES_PER_BUCKET, _MAX_SAMPLES)) or 1
    )
    sampled_positions = F.filter(
        "positions", lambda pos: F.xxhash64("doc_id", pos) % sample_modulus == 0
    )
    sample = positions.withColumn("positions", sampled_positions).filter(
        "size(positions) > 0"
    )

    def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            [_sort_keys(suffixes).tolist()]
            for suffixes in coalesce_arrays(_extract_suffixes(shape, batches))
        )

    sampled_keys = map_batches(
        texts.join(F.broadcast(sample), "doc_id"), extract_keys, "key binary"
    ).distinct()
    key_type = _sort_keys(np.empty(0, shape.layout)).dtype
    sorted_keys = np.sort(np.array(sampled_keys.toArrow()["key"].to_pylist(), key_type))
    split_indices = np.arange(1, min(num_buckets, len(sorted_keys))) * max(
        len(sorted_keys) / num_buckets, 1
    )
    splitters = (
        sorted_keys[split_indices.astype(int)]
        .view(np.uint8)
        .reshape(-1, key_type.itemsize)
    )
    is_new_prefix = np.ones(len(splitters), bool)
    is_new_prefix[1:] = (
        common_prefix_lengths(splitters[1:], splitters[:-1]) < shape.lead
    )
    splitters[is_new_prefix, shape.lead :] = 0
    return splitters


def _find_bucket_duplicates(
    shape: SuffixShape, splitters: np.ndarray, bucket: pa.Table
) -> Columns:
    """Return a bucket's duplicate spans and the first occurrences of its boundary substrings.

    Two substrings with the same shift are equal if their suffixes share both a run in the forward
    sort order (the bytes from the anchor on) and a run in the backward order (the bytes before it).
    """
    suffixes = from_blocks(bucket, shape.layout)
    order, forward_lcp = argsort_with_lcp(suffixes["context"][:, : shape.length])
    contexts, ids, checksums, positions, min_shifts, max_shifts = (
        suffixes[name][order] for name in shape.layout.names
    )
    backward_order, backward_lcp = argsort_with_lcp(contexts[:, shape.length :])
    backward_rank = np.argsort(backward_order)

    bucket_id = bucket["bucket"][0].as_py()
    boundary_lcp = np.zeros(len(ids), int)
    for splitter in splitters[max(bucket_id - 1, 0) : bucket_id + 1]:
        if splitter[shape.lead :].any():
            lcp = common_prefix_lengths(
                contexts[:, : shape.length], splitter[: shape.length]
            )
            boundary_lcp = np.maximum(boundary_lcp, lcp)

    min_dup_shifts, max_dup_shifts = np.full((2, len(ids)), -1)
    output_indices = []
    starts = []
    boundary_substrings = []
    for shift in range(shape.reach + 1):
        forward_length = shape.length - shift
        candidates = np.flatnonzero((min_shifts <= shift) & (shift <= max_shifts))
        substring_keys = np.cumsum(forward_lcp < forward_length)[candidates] << 32
        substring_keys |= np.cumsum(backward_lcp < shift)[backward_rank[candidates]]
        key_order = np.argsort(substring_keys, kind="stable")
        candidates = candidates[key_order]
        runs = run_offsets(substring_keys[key_order])
        first_ids = np.minimum.reduceat(ids[candidates], runs[:-1])
        is_duplicate = ids[candidates] > np.repeat(first_ids, np.diff(runs))

        duplicates = candidates[is_duplicate]
        originals = candidates[~is_duplicate]
        max_dup_shifts[duplicates] = shift
        min_dup_shifts[duplicates[min_dup_shifts[duplicates] < 0]] = shift
        boundary_indices = originals[boundary_lcp[originals] >= forward_length]
        text_order = np.r_[
            shape.length + shift - 1 : shape.length - 1 : -1, :forward_length
        ]
        output_indices.append(boundary_indices)
        starts.append(positions[boundary_indices] - shift)
        boundary_substrings += map(bytes, contexts[boundary_indices][:, text_order])

    duplicates = np.flatnonzero(max_dup_shifts >= 0)
    starts = np.concatenate(starts)
    output_indices = np.concatenate([*output_indices, duplicates])
    return (
        ids[output_indices],
        checksums[output_indices],
        np.append(starts, (positions - max_dup_shifts)[duplicates]),
        np.append(starts, (positions - min_dup_shifts)[duplicates]) + shape.length,
        pa.concat_arrays(
            [
                pa.array(boundary_substrings, pa.binary()),
                pa.nulls(len(duplicates), "binary"),
            ]
        ),
    )


def _remove_spans(rows: pa.RecordBatch) -> Columns:
    """Merge each text's spans and remove the bytes they cover."""
    spans = rows["spans"].flatten()
    row_indices = offsets_to_parent_indices(list_offsets(rows["spans"]))
    checksums, starts, ends = (column.to_numpy() for column in spans.flatten())
    checksum_matches = checksums == rows["checksum"].to_numpy()[row_indices]
    # Leave a one-byte gap between texts so that spans of adjacent texts are never merged.
    sizes = byte_lengths(rows["text"])
    bounds = counts_to_offsets(sizes + 1)
    starts, ends = merge_spans(
        (bounds[row_indices] + starts)[checksum_matches],
        (bounds[row_indices] + ends)[checksum_matches],
    )
    offsets = np.searchsorted(starts, bounds)
    starts, ends = (
        positions - bounds[offsets_to_parent_indices(offsets)]
        for positions in (starts, ends)
    )

    output_texts = rows["text"].to_pylist()
    for row in np.flatnonzero(np.diff(offsets)).tolist():
        row_spans = slice(offsets[row], offsets[row + 1])
        retained_ranges = zip(
            [0, *ends[row_spans].tolist()],
            [*starts[row_spans].tolist(), None],
            strict=True,
        )
        output_texts[row] = b"".join(
            output_texts[row][start:end] for start, end in retained_ranges
        )
    merged_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return rows["doc_id"], sizes, to_list_array(merged_spans, offsets), output_texts

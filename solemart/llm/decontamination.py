"""Benchmark decontamination: a prefix-filtered containment join of documents and item windows.

A window is a set of word shingles, ordered by ascending corpus frequency. A document that
contains the window contains all of its shingles, so the join prefix is just the rarest one.
Length and position filters then leave one candidate location per hit, which is verified word
by word.

The benchmark is never collected to the driver, so it can be of any size. The corpus scan uses a
fixed-size Bloom filter instead, so tasks emit only shingles that may match in the join.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solemart.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    count_unique,
)
from solemart.llm.batches import (
    Columns,
    select_id_and_text,
    map_texts,
    stored,
    sanitize_text,
)
from solemart.llm.words import LOWERCASE_ALPHANUMERIC_TABLE, Words, ngram_hashes
from solemart.operators.dedup import first_per_key
from solemart.operators.joins import join_lookup

SHINGLE_WORDS = 3

_FILTER_BITS = 26

_WINDOW_FIELDS = "item_id string, words array<string>, width int, shingles array<long>"
_SCAN_FIELDS = (
    "doc_id long, text_hash long, n_words long, "
    "hits array<struct<shingle: long, position: long, context_start: long, context: array<string>>>"
)
_DOCUMENT_KEYS = ("doc_id", "text_hash")


@dataclass(frozen=True)
class _ShingleFilter:
    """A single-hash Bloom filter over shingles of the given widths. May give false positives."""

    widths: list[int]
    bits: np.ndarray

    @classmethod
    def of(cls, shingles: DataFrame, widths: list[int]) -> "_ShingleFilter":
        bit_index_sql = f"shiftrightunsigned(shingle, {64 - _FILTER_BITS})"
        bitmasks = (
            shingles.groupBy(F.expr(f"{bit_index_sql} div 64"))
            .agg(F.expr(f"bit_or(shiftleft(1L, int({bit_index_sql} % 64)))"))
            .toArrow()
        )
        bits = np.zeros(2**_FILTER_BITS // 64, "<i8")
        bits[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
        return cls(widths, bits.view(np.uint8))

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingles that pass the filter and their start indices, in word order."""
        word_hashes = words.hashes()
        shingles = [word_hashes[:0]]
        starts = [words.offsets[:0]]
        for width in self.widths:
            shingle_hashes = ngram_hashes(word_hashes, width)
            bit_indices = (shingle_hashes >> (64 - _FILTER_BITS)).astype(np.int32)
            candidates = np.flatnonzero(
                self.bits[bit_indices >> 3] >> (bit_indices & 7) & 1
            )
            text_end = words.offsets[
                np.searchsorted(words.offsets, candidates, "right")
            ]
            starts.append(candidates[candidates + width <= text_end])
            shingles.append(shingle_hashes[starts[-1]])
        order = np.argsort(np.concatenate(starts), kind="stable")
        return (
            np.concatenate(shingles)[order].view(np.int64),
            np.concatenate(starts)[order],
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
) -> DataFrame:
    """Measure each document's overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    Words are runs of ASCII letters, digits and characters from other scripts, with A-Z
    lowercased. Each item is split into sliding windows of ``window_words`` words; a shorter item
    is one window, and an item without words has none. Every word in a matched window is a hit.

    Returns one row per row of ``docs``, with ``doc_id``, ``text_hash``, ``n_words``, ``n_hit``,
    ``spans`` (zero-based, half-open ranges of hits), ``item_ids`` (sorted strings) and
    ``contaminated`` (true if there are hits and they cover at least ``min_hit_percent`` of the
    words). Null text has no words. Null or duplicate ids do not affect a row's result. A null
    item id is treated as the empty string.
    """
    items = benchmark.select(
        sanitize_text("item_id").alias("item_id"), sanitize_text().alias("text")
    )
    windows = stored(
        map_texts(items, partial(_build_windows, window_words), _WINDOW_FIELDS),
        "windows",
    )
    widths = [row.width for row in windows.select("width").distinct().collect()]
    texts = select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))

    prefixes = stored(_select_rarest_shingles(windows, widths, texts), "prefixes")
    scan_batch = partial(_scan, _ShingleFilter.of(prefixes, widths), window_words)
    scanned = stored(map_texts(texts, scan_batch, _SCAN_FIELDS), "scanned")

    matches = _find_verified_matches(scanned, prefixes).groupBy(
        F.struct(*_DOCUMENT_KEYS).alias("document")
    )
    matches = matches.agg(
        _merge_spans(F.array_sort(F.collect_set(F.struct("start", "end")))).alias(
            "spans"
        ),
        F.array_sort(F.collect_set("item_id")).alias("item_ids"),
    )
    return (
        scanned.join(matches, F.struct(*_DOCUMENT_KEYS) == F.col("document"), "left")
        .selectExpr(
            *_DOCUMENT_KEYS,
            "n_words",
            "zeroifnull(aggregate(spans, 0L, (n, span) -> n + span.end - span.start)) AS n_hit",
            "coalesce(spans, array()) AS spans",
            "coalesce(item_ids, array()) AS item_ids",
        )
        .withColumn(
            "contaminated",
            F.expr(f"n_hit > 0 AND 100 * n_hit >= {min_hit_percent} * n_words"),
        )
    )


def drop_contaminated(docs: DataFrame, contamination: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_contamination``, leaving the rest unchanged."""
    flagged = contamination.filter("contaminated").select(
        F.struct(*_DOCUMENT_KEYS).alias("document")
    )
    flagged = flagged.distinct()
    join_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(sanitize_text()).alias("text_hash"),
    )
    return docs.join(flagged, join_key == flagged["document"], "left_anti")


def _build_windows(window_words: int, items: pa.RecordBatch) -> Columns:
    """Return one row per window, with its shingle hashes in word order."""
    words = Words.of(items["text"], LOWERCASE_ALPHANUMERIC_TABLE)
    counts = np.where(
        words.counts > 0, np.maximum(words.counts - window_words + 1, 1), 0
    )
    item_indices = offsets_to_parent_indices(counts_to_offsets(counts))
    starts = concat_ranges(words.offsets[:-1], counts)
    lengths = np.minimum(words.counts[item_indices], window_words)
    widths = np.minimum(lengths, SHINGLE_WORDS)

    num_shingles = lengths - widths + 1
    shingle_starts = concat_ranges(starts, num_shingles)
    shingle_widths = np.repeat(widths, num_shingles)
    shingles = np.zeros(len(shingle_starts), np.uint64)
    for width in np.unique(widths).tolist():
        mask = shingle_widths == width
        shingles[mask] = ngram_hashes(words.hashes(), width)[shingle_starts[mask]]
    return (
        items["item_id"].take(item_indices),
        to_list_array(
            words.spelled(concat_ranges(starts, lengths)), counts_to_offsets(lengths)
        ),
        widths,
        to_list_array(shingles.view(np.int64), counts_to_offsets(num_shingles)),
    )


def _select_rarest_shingles(
    windows: DataFrame, widths: list[int], texts: DataFrame
) -> DataFrame:
    """Select each window's rarest ``shingle`` in the corpus and its window offset, ``lead``."""
    shingles = windows.selectExpr(
        "item_id", "words", "posexplode(shingles) AS (lead, shingle)"
    )
    shingle_filter = _ShingleFilter.of(shingles, widths)

    def count_shingles(rows: pa.RecordBatch) -> Columns:
        return count_unique(
            shingle_filter.search(Words.of(rows["text"], LOWERCASE_ALPHANUMERIC_TABLE))[
                0
            ]
        )

    counts = map_texts(texts.select("text"), count_shingles, "shingle long, n long")
    frequencies = counts.groupBy("shingle").agg(F.sum("n").alias("frequency"))
    frequency_order = [F.asc_nulls_first("frequency"), "shingle", "lead"]
    rarest = first_per_key(
        shingles.join(frequencies, "shingle", "left"),
        ["item_id", "words"],
        frequency_order,
    )
    # A window cannot match if one of its shingles is absent from the corpus.
    return rarest.filter("frequency IS NOT NULL").drop("frequency")


def _scan(prefixes: _ShingleFilter, window_words: int, rows: pa.RecordBatch) -> Columns:
    """Find each document's candidate prefix shingles, with enough context to verify a window."""
    words = Words.of(rows["text"], LOWERCASE_ALPHANUMERIC_TABLE)
    shingles, positions = prefixes.search(words)
    offsets = np.searchsorted(positions, words.offsets)
    text_indices = offsets_to_parent_indices(offsets)
    text_start = words.offsets[text_indices]
    starts = np.maximum(positions - window_words + 1, text_start)
    lengths = (
        np.minimum(positions + window_words, words.offsets[text_indices + 1]) - starts
    )
    context = to_list_array(
        words.spelled(concat_ranges(starts, lengths)), counts_to_offsets(lengths)
    )
    hits = pa.StructArray.from_arrays(
        [shingles, positions - text_start, starts - text_start, context],
        ["shingle", "position", "context_start", "context"],
    )
    return rows["doc_id"], rows["text_hash"], words.counts, to_list_array(hits, offsets)


def _find_verified_matches(scanned: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join on the prefix, apply the length and position filters, and verify the words."""
    hits = scanned.select(*_DOCUMENT_KEYS, "n_words", F.inline("hits"))
    return (
        join_lookup(
            hits, prefixes, ["shingle"], spread_by=[*_DOCUMENT_KEYS, "position"]
        )
        .withColumns({"start": F.expr("position - lead"), "length": F.size("words")})
        .filter("length <= n_words AND start BETWEEN 0 AND n_words - length")
        .filter(
            "slice(context, int(greatest(start - context_start, 0)) + 1, length) = words"
        )
        .withColumn("end", F.col("start") + F.col("length"))
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. ``spans`` must be sorted by start."""
    starts = spans["start"]
    ends = F.array_sort(spans["end"])
    count = F.size(spans)
    gaps = F.filter(
        F.arrays_zip(
            F.slice(ends, 1, count - 1).alias("end"),
            F.slice(starts, 2, count).alias("start"),
        ),
        lambda gap: gap["start"] > gap["end"],
    )
    return F.arrays_zip(
        F.array_prepend(gaps["start"], F.array_min(starts)).alias("start"),
        F.array_append(gaps["end"], F.array_max(ends)).alias("end"),
    )

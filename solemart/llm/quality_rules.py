"""Text quality rules based on word counts, repetition and compression ratio.

Prose of a given length has a fairly stable compression ratio. A much lower ratio indicates
repetitive text, and a much higher one indicates random or encoded data. Long texts are also
checked per chunk, so that the overall ratio does not mask low-quality sections.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solemart.llm.arrays import (
    GOLDEN_RATIO_64,
    find_in_sorted,
    list_sums,
    merge_spans,
    counts_to_offsets,
    offsets_to_parent_indices,
    count_unique,
)
from solemart.llm.batches import Columns, byte_lengths, with_text_metrics
from solemart.llm.words import WHITESPACE_TABLE, Words, ngram_hashes

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

_SYMBOLS = b"#*$%&|<>"
_WHITE_SPACE = b" \t\n\v\f\r"
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
# UTF-8 lead bytes for U+3000 to U+DFFF, which covers CJK scripts at three bytes per character.
_DENSE_SCRIPT_LEADS = bytes(range(0xE3, 0xEE))

# Fitted limits are _SPREAD_MULTIPLIER interquartile ranges from a length band's median ratio,
# with a minimum margin of _MIN_MARGIN times the median.
_SPREAD_MULTIPLIER = 3
_MIN_MARGIN = 0.14
_BANDS_PER_DOUBLING = 2
_MIN_TEXTS_PER_BAND = 30

_METRIC_FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, min_ratio double, max_ratio double, "
    "n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long"
)


@dataclass(frozen=True)
class CompressionBands:
    """Acceptable compression ratios (compressed / uncompressed size) for prose, by text length.

    ``limits`` holds (bytes, min ratio, max ratio) tuples, interpolated linearly in log length.
    The defaults suit alphabetic scripts. Chinese, Japanese and Korean are denser, so the upper
    limit is raised by ``dense_script_allowance`` times the fraction of bytes in those scripts.
    ``chunk_allowance`` is the fraction by which a chunk may fall below its lower limit.
    """

    limits: tuple[tuple[float, float, float], ...] = (
        (64, 0.45, 1.30),
        (128, 0.40, 1.02),
        (256, 0.34, 0.84),
        (512, 0.30, 0.74),
        (1024, 0.26, 0.68),
        (2048, 0.23, 0.64),
        (8192, 0.19, 0.59),
        (65536, 0.15, 0.56),
    )
    chunk_bytes: int = 1024
    chunk_allowance: float = 0.2
    max_bad_chunk_share: float = 0.3
    dense_script_allowance: float = 0.15
    level: int = 3

    def at(
        self, sizes: np.ndarray, dense_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum allowed ratios for texts of the given byte sizes."""
        lengths, min_ratios, max_ratios = zip(*self.limits, strict=True)
        sizes = np.maximum(sizes, 1)
        log_sizes, knots = np.log(sizes), np.log(lengths)
        allowance = self.dense_script_allowance * dense_bytes / sizes
        return (
            np.interp(log_sizes, knots, min_ratios),
            np.interp(log_sizes, knots, max_ratios) + allowance,
        )


def fit_compression_bands(
    docs: DataFrame, defaults: CompressionBands | None = None
) -> CompressionBands:
    """Fit compression ratio limits on the full corpus for each length band with enough texts.

    Each band's statistics are median-smoothed with its two neighbours, so many duplicates of one
    text cannot skew its limits. Upper limits never fall below the defaults, and sparse bands use
    the defaults. Only a histogram of ratios, rounded to three decimals, is shuffled.
    """
    defaults = defaults or CompressionBands()

    def compute_sizes_and_ratios(texts: pa.Array) -> Columns:
        return (
            byte_lengths(texts),
            _compute_compression_ratios(
                texts.cast(pa.large_binary()).to_pylist(), defaults
            )[0],
        )

    quartiles = dict(
        with_text_metrics(
            docs.select("text"), compute_sizes_and_ratios, "n_bytes long, ratio double"
        )
        .groupBy(
            F.round(
                _BANDS_PER_DOUBLING * F.log2(F.greatest("n_bytes", F.lit(1)))
            ).alias("band"),
            F.round("ratio", 3).alias("ratio"),
        )
        .count()
        .groupBy("band")
        .agg(
            F.percentile("ratio", [0.25, 0.5, 0.75], F.col("count")),
            F.sum("count").alias("n"),
        )
        .filter(F.col("n") >= _MIN_TEXTS_PER_BAND)
        .drop("n")
        .collect()
    )
    limits = []
    max_default_band = _BANDS_PER_DOUBLING * np.log2(defaults.limits[-1][0])
    for band in range(int(max([*quartiles, max_default_band])) + 1):
        length = 2 ** (band / _BANDS_PER_DOUBLING)
        min_ratio, max_ratio = defaults.at(length, 0)
        window_quartiles = [quartiles.get(band + offset) for offset in (-1, 0, 1)]
        if all(window_quartiles):
            median = np.median([q2 for _, q2, _ in window_quartiles])
            iqr = np.median([q3 - q1 for q1, _, q3 in window_quartiles])
            margin = max(_SPREAD_MULTIPLIER * iqr, _MIN_MARGIN * median)
            min_ratio = min(median, max_ratio) - margin
            max_ratio = max(median + margin, max_ratio)
        limits.append((length, float(min_ratio), float(max_ratio)))
    return replace(defaults, limits=tuple(limits))


def apply_quality_rules(
    docs: DataFrame, bands: CompressionBands | None = None
) -> DataFrame:
    """Add full-text quality metrics and the ``base_failed``, ``reject_reason`` and ``kept`` columns.

    Words are split on ASCII whitespace. The metrics are ``n_words``, ``word_chars`` (code
    points), ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line),
    ``n_repeat_words`` (words covered by 8-grams that repeat within the text), the zstandard
    ``ratio`` with its ``min_ratio`` and ``max_ratio``, and the total and out-of-range chunk
    counts. The last chunk is aligned to the end of the text so that all chunks are the same size.

    A text fails the base rules if it has under 20 words or over 30% repeated words. Otherwise it
    is kept unless its ratio, or that of too many chunks, is out of range. Null or empty text gets
    zero counts and is rejected as too short. Rows are evaluated independently, so ids may be null
    or duplicated.
    """
    bands = bands or CompressionBands()
    metrics_df = with_text_metrics(
        docs,
        lambda texts: [
            *_compute_count_metrics(texts),
            *_compute_compression_metrics(texts, bands),
        ],
        _METRIC_FIELDS,
    )
    is_too_short = F.col("n_words") < MIN_WORDS
    exceeds_repeat_limit = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )

    def exceeds_bad_chunk_limit(count_col: str) -> Column:
        return F.col(count_col) > bands.max_bad_chunk_share * F.col("n_chunks")

    reason = (
        F.when(is_too_short, "too_short")
        .when(exceeds_repeat_limit, "repeated_words")
        .when(F.col("ratio") < F.col("min_ratio"), "repetitive")
        .when(F.col("ratio") > F.col("max_ratio"), "incompressible")
        .when(exceeds_bad_chunk_limit("n_repetitive_chunks"), "repetitive_chunks")
        .when(
            exceeds_bad_chunk_limit("n_incompressible_chunks"), "incompressible_chunks"
        )
    )
    return metrics_df.withColumns(
        {
            "base_failed": is_too_short | exceeds_repeat_limit,
            "reject_reason": reason,
            "kept": reason.isNull(),
        }
    )


def _compute_count_metrics(texts: pa.Array) -> Columns:
    words = Words.of(texts, WHITESPACE_TABLE)
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return (
        words.counts,
        [
            len(text.translate(None, _WHITE_SPACE + _UTF8_CONTINUATIONS))
            for text in encoded
        ],
        [len(text) - len(text.translate(None, _SYMBOLS)) for text in encoded],
        [_count_duplicate_lines(text) for text in encoded],
        _count_repeated_words(words),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(_WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    window_starts, offsets = words.windows(REPEAT_WINDOW)
    keys = ngram_hashes(words.hashes(), REPEAT_WINDOW)[window_starts]
    keys += offsets_to_parent_indices(offsets).view(np.uint64) * GOLDEN_RATIO_64
    unique_keys, counts = count_unique(keys)
    repeat_starts = window_starts[find_in_sorted(unique_keys[counts > 1], keys)[0]]
    # Shift positions by the text index so that spans from adjacent texts are not merged.
    shifted_starts = (
        repeat_starts + np.searchsorted(words.offsets, repeat_starts, "right") - 1
    )
    starts, ends = merge_spans(shifted_starts, shifted_starts + REPEAT_WINDOW)
    text_starts = words.offsets + np.arange(len(words.offsets))
    return list_sums(ends - starts, np.searchsorted(starts, text_starts))


def _compute_compression_metrics(texts: pa.Array, bands: CompressionBands) -> Columns:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    chunk_size = bands.chunk_bytes
    chunks_per_text = [
        (
            [
                *(
                    text[start : start + chunk_size]
                    for start in range(0, len(text) - chunk_size, chunk_size)
                ),
                text[-chunk_size:],
            ]
            if len(text) > chunk_size
            else []
        )
        for text in encoded
    ]
    offsets = counts_to_offsets(
        np.array([len(chunks) for chunks in chunks_per_text], int)
    )
    ratios, min_ratios, max_ratios = _compute_compression_ratios(
        [chunk for chunks in chunks_per_text for chunk in chunks], bands
    )
    return (
        *_compute_compression_ratios(encoded, bands),
        np.diff(offsets),
        list_sums(ratios < min_ratios * (1 - bands.chunk_allowance), offsets),
        list_sums(ratios > max_ratios, offsets),
    )


def _compute_compression_ratios(
    texts: list[bytes], bands: CompressionBands
) -> tuple[np.ndarray, ...]:
    """Return each text's compression ratio (1 if empty) and its lower and upper limits."""
    compress = zstandard.ZstdCompressor(level=bands.level).compress
    sizes = np.array([len(text) for text in texts], int)
    sizes_without_leads = np.array(
        [len(text.translate(None, _DENSE_SCRIPT_LEADS)) for text in texts], int
    )
    ratios = np.array(
        [len(compress(text)) / len(text) if text else 1.0 for text in texts]
    )
    return ratios, *bands.at(sizes, 3 * (sizes - sizes_without_leads))

"""Language identification using rank-order profiles of character n-grams.

Based on Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile lists n-grams
in descending order of frequency. Each text is assigned the language whose profile has the
smallest out-of-place distance to the text's own profile.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solemart.llm.arrays import (
    find_in_sorted,
    list_sums,
    counts_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    count_unique,
)
from solemart.llm.batches import (
    Columns,
    map_batches,
    stored,
    rebatch_by_text_size,
    sanitize_text,
    with_text_metrics,
)
from solemart.operators.dedup import top_n_per_key

UNDETERMINED = "und"
LONGEST_NGRAM = 4

# N-grams are identified by a 32-bit hash. Any odd multiplier with well-distributed bits works.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_WORD_BOUNDARY = ord("_")
_CHUNK_CHARACTERS = 1 << 20
_COUNTS_PER_FLUSH = 1 << 21
_BINS_PER_DOUBLING = 8


@dataclass(frozen=True)
class LanguageProfiles:
    """``ranks[i, j]`` is the rank of ``ngrams[j]`` in the profile of ``languages[i]``, or -1 if absent."""

    languages: list[str]
    ngrams: np.ndarray
    ranks: np.ndarray
    size: int

    def identify(self, docs: DataFrame, document_ngrams: int = 300) -> DataFrame:
        """Add ``lang_pred`` and ``score`` columns based on the most frequent n-grams of each full text.

        The score is 1 - distance / maximum distance. N-grams with equal frequency share a rank
        range, and ties between languages are broken alphabetically. The result is ``und`` with a
        score of 0 if the text is null or has no letters, or if no languages were fitted. Reads only
        the text and does not shuffle, so ids may be null or duplicated.
        """
        return with_text_metrics(
            docs,
            lambda texts: self._nearest(texts, document_ngrams),
            "lang_pred string, score double",
        )

    def _nearest(self, texts: pa.Array, limit: int) -> Columns:
        ngrams, first_rank, last_rank, offsets = _build_document_profiles(texts, limit)
        is_known, ngram_idx = find_in_sorted(self.ngrams, ngrams)
        first_rank = first_rank[is_known]
        last_rank = last_rank[is_known]
        known_offsets = counts_to_offsets(is_known)[offsets]
        # Maximum distance minus actual distance, for each language and text.
        similarity = np.zeros((max(len(self.languages), 1), len(texts)), np.int64)
        for language_idx, ranks in enumerate(self.ranks):
            rank = ranks[ngram_idx]
            distance = np.maximum(first_rank - rank, rank - last_rank).clip(
                0, self.size
            )
            similarity[language_idx] = list_sums(
                (self.size - distance) * (rank >= 0), known_offsets
            )
        sizes = np.diff(offsets)
        best_idx = np.where(sizes > 0, similarity.argmax(axis=0), len(self.languages))
        predictions = pa.array([*self.languages, UNDETERMINED]).take(best_idx)
        return predictions, similarity.max(axis=0) / (self.size * np.maximum(sizes, 1))


def fit_language_profiles(docs: DataFrame, size: int = 1000) -> LanguageProfiles:
    """Build a profile of the ``size`` most frequent n-grams across all texts of each ``lang``.

    Rows with a null ``lang`` are ignored. Counts are pre-aggregated before the shuffle, and
    only the profiles are collected to the driver.
    """
    labelled = docs.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    ).dropna()
    counts = (
        map_batches(
            labelled, _count_ngrams_by_language, "lang string, ngram long, n long"
        )
        .groupBy("lang", "ngram")
        .agg(F.sum("n").alias("n"))
    )
    top_ngrams = _select_top_ngrams(stored(counts, "ngram-counts"), size).toArrow()
    languages, language_idx = np.unique(
        top_ngrams["lang"].to_numpy(), return_inverse=True
    )
    ngrams, ngram_idx = np.unique(
        top_ngrams["ngram"].to_numpy().astype(np.uint32), return_inverse=True
    )
    ranks = np.full((len(languages), len(ngrams)), -1, np.int32)
    ranks[language_idx, ngram_idx] = top_ngrams["position"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), ngrams, ranks, size)


def _select_top_ngrams(counts: DataFrame, size: int) -> DataFrame:
    """Select each language's top n-grams, prefiltering by a count histogram to keep ranking tasks small."""
    binned = counts.withColumn("grade", F.floor(_BINS_PER_DOUBLING * F.log2("n")))
    bin_window = Window.partitionBy("lang").orderBy(F.desc("grade"))
    # Small enough to broadcast: at most a few hundred bins per language.
    top_bins = (
        binned.groupBy("lang", "grade")
        .count()
        .withColumn("above", F.sum("count").over(bin_window) - F.col("count"))
        .filter(F.col("above") < size)
    )
    candidates = binned.join(F.broadcast(top_bins), ["lang", "grade"], "left_semi")
    return top_n_per_key(candidates, ["lang"], [F.desc("n"), "ngram"], size)


def _count_ngrams_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def merge_counts(tables: list[pa.Table]) -> Columns:
        grouped = pa.concat_tables(tables).group_by(
            ["lang", "ngram"], use_threads=False
        )
        return [
            column.combine_chunks()
            for column in grouped.aggregate([("n", "sum")]).columns
        ]

    pending = []
    for batch in rebatch_by_text_size(batches):
        for language in batch["lang"].unique():
            code_points, _ = _to_normalized_code_points(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            ngrams, counts = _count_ngrams(code_points)
            lang_column = pa.repeat(language, len(ngrams))
            pending.append(
                pa.table({"lang": lang_column, "ngram": ngrams, "n": counts})
            )
        if sum(map(len, pending)) > _COUNTS_PER_FLUSH:
            yield merge_counts(pending)
            pending = []
    if pending:
        yield merge_counts(pending)


def _build_document_profiles(texts: pa.Array, limit: int) -> tuple[np.ndarray, ...]:
    """Return each text's top n-grams, the first and last rank of their ties, and per-text offsets."""
    code_points, text_offsets = _to_normalized_code_points(texts)
    counts_per_text = [
        _count_ngrams(code_points[start : end + 1])
        for start, end in zip(
            text_offsets[:-1].tolist(), text_offsets[1:].tolist(), strict=True
        )
    ]
    ngrams, counts = map(np.concatenate, zip(*counts_per_text, strict=True))
    offsets = counts_to_offsets(
        np.array([len(text_ngrams) for text_ngrams, _ in counts_per_text])
    )

    key_stride = counts.max(initial=0) + 1
    sort_keys = offsets_to_parent_indices(offsets) * key_stride - counts
    order = np.argsort(sort_keys, kind="stable")
    tie_offsets = run_offsets(sort_keys[order])

    sizes = np.minimum(np.diff(offsets), limit)
    top_idx = concat_ranges(offsets[:-1], sizes)
    text_start = np.repeat(offsets[:-1], sizes)
    tie_idx = offsets_to_parent_indices(tie_offsets)[top_idx]
    first_rank = tie_offsets[tie_idx] - text_start
    last_rank = tie_offsets[tie_idx + 1] - 1 - text_start
    return ngrams[order[top_idx]], first_rank, last_rank, counts_to_offsets(sizes)


def _to_normalized_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points with single word-boundary markers, and each text's first marker index."""
    lowercased = pc.utf8_lower(texts)
    joined = " ".join(["", *lowercased.to_pylist(), ""])
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    alphabet = np.flatnonzero(np.bincount(code_points))
    char_map = np.zeros(alphabet[-1] + 1, np.uint32)
    char_map[alphabet] = [
        code if chr(code).isalpha() else _WORD_BOUNDARY for code in alphabet.tolist()
    ]
    code_points = char_map[code_points]
    is_letter = code_points != _WORD_BOUNDARY
    retained_idx = np.flatnonzero(is_letter | np.append(True, is_letter[:-1]))
    separator_idx = counts_to_offsets(pc.utf8_length(lowercased).to_numpy() + 1)
    return (
        code_points[retained_idx],
        np.searchsorted(retained_idx, separator_idx, "right") - 1,
    )


def _count_ngrams(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct within-word n-grams, including boundary markers, and their counts."""
    if len(code_points) <= _CHUNK_CHARACTERS:
        return count_unique(_hash_ngrams(code_points))
    chunks = (
        code_points[start : start + _CHUNK_CHARACTERS + LONGEST_NGRAM]
        for start in range(0, len(code_points), _CHUNK_CHARACTERS)
    )
    ngrams, counts = zip(
        *(count_unique(_hash_ngrams(chunk)) for chunk in chunks), strict=True
    )
    unique_ngrams, inverse = np.unique(np.concatenate(ngrams), return_inverse=True)
    return unique_ngrams, np.bincount(inverse, np.concatenate(counts)).astype(np.int64)


def _hash_ngrams(code_points: np.ndarray) -> np.ndarray:
    """Hash the n-grams that start within one chunk."""
    is_letter = code_points != _WORD_BOUNDARY
    hashes = code_points[:_CHUNK_CHARACTERS] * _HASH_MULTIPLIER
    hash_arrays = [hashes[is_letter[: len(hashes)]]]
    within_word = np.ones(len(hashes), bool)
    for shift in range(1, LONGEST_NGRAM):
        next_chars = code_points[shift : shift + len(hashes)]
        hashes = (hashes[: len(next_chars)] + next_chars) * _HASH_MULTIPLIER
        within_word = within_word[: len(next_chars)]
        hash_arrays.append(hashes[within_word])
        within_word = within_word & is_letter[shift : shift + len(next_chars)]
    return np.concatenate(hash_arrays)

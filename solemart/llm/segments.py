"""Shingle sets and pigeonhole signatures for candidate generation in a set similarity join.

Based on Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity
Joins" (2015). Sets are grouped into power-of-two size bands, and each band hash-partitions the
shingle universe into its own number of segments. A pair is compared in the smaller set's band.
Similar sets differ in at most ``budget`` shingles. A mismatched segment accounts for at least one
difference, or at least two if it still mismatches after any single deletion. Probing any choice of
segments worth ``budget`` + 1 differences is therefore guaranteed to find every similar set.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from solemart.llm.arrays import (
    GOLDEN_RATIO_64,
    find_in_sorted,
    list_sums,
    mix64,
    counts_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
)
from solemart.llm.words import LOWERCASE_WHITESPACE_TABLE, Words, ngram_hashes

# Use more segments than the minimum so that probe allocation has cheap ones to choose from.
_SEGMENT_SURPLUS = 1.25
_EXTRA_SEGMENTS = 16


@dataclass(frozen=True)
class ShingleSets:
    """A batch of sets of 64-bit shingle hashes, each sorted."""

    tokens: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def __getitem__(self, number: int) -> np.ndarray:
        return self.tokens[self.offsets[number] : self.offsets[number + 1]]

    def overlaps(self, indices: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Return the size of each selected set's intersection with ``other``."""
        starts = self.offsets[indices]
        sizes = self.offsets[indices + 1] - starts
        return list_sums(
            find_in_sorted(other, self.tokens[concat_ranges(starts, sizes)])[0],
            counts_to_offsets(sizes),
        )


@dataclass(frozen=True)
class Segments:
    """The non-empty segments of each *partitioning*: one set partitioned for one size band.

    A signature is the key of a posting list in the inverted index. The list holds the sets that
    have a given subset either as a whole segment or as a segment with one shingle deleted.
    """

    sets: np.ndarray
    bands: np.ndarray
    budgets: np.ndarray
    offsets: np.ndarray
    tokens: np.ndarray
    token_offsets: np.ndarray

    def whole(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's signature and partitioning index."""
        return _signature(self._sums()), offsets_to_parent_indices(self.offsets)

    def indexed(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the signature and set index of every inverted index entry."""
        sums = self._sums()
        partitionings = offsets_to_parent_indices(self.offsets)
        deletion_sums, segments = self._deletions(sums)
        signatures = (
            _signature(sums),
            _signature(deletion_sums, shortened=True),
            self._band_lists(),
        )
        set_indices = (
            self.sets[partitionings],
            self.sets[partitionings[segments]],
            self.sets,
        )
        return np.concatenate(signatures), np.concatenate(set_indices)

    def options(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the signature, set index and budget unit of every candidate probe.

        Segment i contributes units 2i and 2i + 1. These are followed by one fallback unit per
        partitioning, which probes the whole band when the segments provide too few units.
        """
        sums = self._sums()
        partitionings = offsets_to_parent_indices(self.offsets)
        deletion_sums, segments = self._deletions(sums)
        first_units = 2 * np.arange(len(sums))
        signatures = (
            _signature(sums),
            _signature(sums, shortened=True),
            _signature(deletion_sums),
        )
        units = np.r_[first_units, first_units + 1, 2 * segments + 1]
        return (
            np.concatenate([*signatures, self._band_lists()]),
            np.r_[self.sets[partitionings[units // 2]], self.sets],
            np.r_[units, 2 * len(sums) + np.arange(len(self.sets))],
        )

    def allocate(self, units: np.ndarray, costs: np.ndarray) -> np.ndarray:
        """Return a mask over ``options`` for each partitioning's cheapest ``budget`` + 1 units."""
        num_units = 2 * self.offsets[-1]
        first_cost, second_cost = (
            np.bincount(units, costs, num_units)[:num_units].reshape(-1, 2).T
        )
        # Deleting a segment's only shingle leaves the empty subset, which is not indexed.
        second_cost = np.where(np.diff(self.token_offsets) > 1, second_cost, np.inf)
        # The second unit requires the first, so average their costs when the second is cheaper.
        mean = (first_cost + second_cost) / 2
        unit_costs = np.column_stack(
            [np.minimum(first_cost, mean), np.maximum(second_cost, mean)]
        ).ravel()
        cost_order = np.lexsort(
            [unit_costs, offsets_to_parent_indices(2 * self.offsets)]
        )

        has_enough = list_sums(unit_costs < np.inf, 2 * self.offsets) > self.budgets
        selected = np.append(np.zeros(num_units, bool), ~has_enough)
        selected[
            cost_order[
                concat_ranges(2 * self.offsets[:-1], has_enough * (self.budgets + 1))
            ]
        ] = True
        return selected[units]

    def _band_sums(self) -> np.ndarray:
        return (self.bands + 1).astype(np.uint64) * GOLDEN_RATIO_64

    def _band_lists(self) -> np.ndarray:
        return _signature(self._band_sums())

    def _sums(self) -> np.ndarray:
        """Hash each segment by summing its shingles, so that a deletion is a subtraction."""
        sums = np.add.reduceat(self.tokens, self.token_offsets[:-1])
        return sums + np.repeat(self._band_sums(), np.diff(self.offsets))

    def _deletions(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        segments = offsets_to_parent_indices(self.token_offsets)
        is_deletable = np.diff(self.token_offsets)[segments] > 1
        return (sums[segments] - self.tokens)[is_deletable], segments[is_deletable]


def _signature(sums: np.ndarray, shortened: bool = False) -> np.ndarray:
    return mix64(sums + np.uint64(shortened)).view(np.int64)


@dataclass(frozen=True)
class Similarity:
    """A minimum Jaccard similarity ``threshold`` over shingles of ``shingle_words`` words."""

    threshold: Fraction
    shingle_words: int

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The similarity threshold must be above 0 and at most 1.")

    def holds(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        """Check whether each pair of sets meets the threshold, using integer arithmetic."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return denominator * overlap >= numerator * (size + other_size - overlap)

    def sets(self, texts: pa.Array) -> ShingleSets:
        """Return each text's distinct shingles. A text with too few words is a single shingle."""
        words = Words.of(texts, LOWERCASE_WHITESPACE_TABLE)
        width = self.shingle_words
        hashes, counts = words.hashes(), words.counts
        sizes = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
        offsets = counts_to_offsets(sizes)
        tokens = ngram_hashes(np.pad(hashes, (0, width)), width)[
            concat_ranges(words.offsets[:-1], sizes)
        ]
        for length in np.unique(counts[(counts > 0) & (counts < width)]).tolist():
            short_texts = np.flatnonzero(counts == length)
            short_hashes = hashes[
                concat_ranges(words.offsets[short_texts], counts[short_texts])
            ]
            tokens[offsets[short_texts]] = ngram_hashes(short_hashes, length)[::length]
        for start, end in pairwise(offsets.tolist()):
            tokens[start:end].sort()
        distinct_indices = run_offsets(offsets_to_parent_indices(offsets), tokens)[:-1]
        return ShingleSets(
            tokens[distinct_indices], np.searchsorted(distinct_indices, offsets)
        )

    def segments(self, sets: ShingleSets) -> Segments:
        """Partition each set for its own band and every lower band that may hold a similar set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        min_band = _size_band(-(-sets.sizes * numerator // denominator))
        own_band = _size_band(sets.sizes)
        band_counts = np.where(sets.sizes > 0, own_band - min_band + 1, 0)
        set_indices = offsets_to_parent_indices(counts_to_offsets(band_counts))
        bands = concat_ranges(min_band, band_counts)

        sizes = sets.sizes[set_indices]
        max_band_size = (2 << bands) - 1
        max_match_size = np.where(
            sizes > max_band_size, max_band_size, sizes * denominator // numerator
        )
        budgets = (
            (sizes + max_match_size)
            * (denominator - numerator)
            // (denominator + numerator)
        )
        segment_counts = (
            _SEGMENT_SURPLUS * max_band_size * (denominator - numerator) / numerator
        ).astype(np.uint64)

        tokens = sets.tokens[concat_ranges(sets.offsets[set_indices], sizes)]
        # Segments are hash ranges, so each segment's shingles are contiguous in a sorted set.
        segment_ids = (tokens >> 32) * np.repeat(
            segment_counts + _EXTRA_SEGMENTS, sizes
        ) >> 32
        token_offsets = run_offsets(
            offsets_to_parent_indices(counts_to_offsets(sizes)), segment_ids
        )
        offsets = np.searchsorted(token_offsets, counts_to_offsets(sizes))
        return Segments(set_indices, bands, budgets, offsets, tokens, token_offsets)


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band of each size, where band b covers [2 ** b, 2 ** (b + 1))."""
    return np.frexp(sizes)[1].astype(np.int64) - 1

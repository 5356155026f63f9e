"""Suffix selection, sorting and comparison for a sparse, bidirectional suffix array.

Every ``length``-byte substring has an anchor: the minimizer over its leading positions, which
depends only on its content. Equal substrings therefore have their anchors at the same offset, so
only the suffixes that start at anchors (about one in fourteen) need sorting. Each suffix also
stores the few bytes before it, so that all substrings anchored there can be compared exactly. A
substring's shift is the distance from its start to its anchor.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from solemart.llm.arrays import (
    BYTE_PREFIX_MASKS,
    GOLDEN_RATIO_64,
    sliding_uint64_view,
    mix64,
    counts_to_offsets,
    concat_ranges,
    run_offsets,
)
from solemart.llm.batches import byte_lengths

# Substrings are scanned in chunks of 2 ** _CHUNK_BITS, regardless of text length.
_CHUNK_BITS = 16
_POSITION_MASK = np.uint64((1 << _CHUNK_BITS + 1) - 1)


@dataclass(frozen=True)
class Anchors:
    """Anchor offsets in ``data``, with text indices, in-text positions, and min and max shifts."""

    data: np.ndarray
    places: np.ndarray
    texts: np.ndarray
    positions: np.ndarray
    least: np.ndarray
    greatest: np.ndarray

    def only(self, selection: np.ndarray) -> "Anchors":
        """Return the anchors selected by a boolean mask or an index array."""
        columns = self.places, self.texts, self.positions, self.least, self.greatest
        return Anchors(self.data, *(column[selection] for column in columns))


@dataclass(frozen=True)
class SuffixShape:
    """Suffix dimensions derived from the ``length`` of the substrings to compare."""

    length: int

    def __post_init__(self) -> None:
        if not 1 <= self.length <= 500:
            raise ValueError("Repeated strings must be from 1 to 500 bytes long.")

    @property
    def lead(self) -> int:
        """The minimum number of bytes from a substring's anchor to its end."""
        return max(self.length // 2 - 1, 1)

    @property
    def reach(self) -> int:
        """The maximum shift."""
        return self.length - self.lead

    @property
    def layout(self) -> np.dtype:
        """The dtype of a shuffled suffix. ``context`` is its prefix, then the preceding bytes."""
        return np.dtype(
            [
                ("context", "u1", (self.length + self.reach,)),
                ("doc_id", "i8"),
                ("checksum", "u4"),
                ("position", "i4"),
                ("least", "u1"),
                ("greatest", "u1"),
            ]
        )

    def anchors(self, texts: pa.Array) -> Iterator[Anchors]:
        """Yield the anchors of all substrings that lie within a single text."""
        padding = bytes(self.length + 8)
        data = np.frombuffer(b"".join([padding, *texts.to_pylist(), padding]), np.uint8)
        bounds = counts_to_offsets(byte_lengths(texts)) + len(padding)
        for start in range(bounds[0], bounds[-1], 1 << _CHUNK_BITS):
            minimizers = self._minimizers(
                data, start, min(1 << _CHUNK_BITS, bounds[-1] - start)
            )
            runs = run_offsets(minimizers)
            offsets = start + (minimizers[runs[:-1]] & _POSITION_MASK).view(np.int64)
            text_indices = np.searchsorted(bounds[:-1], offsets, "right") - 1
            first = np.maximum(start + runs[:-1], bounds[text_indices])
            last = np.minimum(
                start + runs[1:] - 1, bounds[text_indices + 1] - self.length
            )
            anchors = Anchors(
                data,
                offsets,
                text_indices,
                offsets - bounds[text_indices],
                offsets - last,
                offsets - first,
            )
            yield anchors.only(first <= last)

    def _minimizers(self, data: np.ndarray, start: int, count: int) -> np.ndarray:
        """Return the minimizer hashes of ``count`` substrings, with positions in the low bits."""
        hashes = sliding_uint64_view(data)[start : start + count + self.reach]
        hashes = (hashes & BYTE_PREFIX_MASKS[min(self.lead, 8)]) * GOLDEN_RATIO_64
        hashes &= ~_POSITION_MASK
        hashes |= np.arange(len(hashes), dtype=np.uint64)
        window_size = 1
        while window_size <= self.reach:
            step = min(window_size, self.reach + 1 - window_size)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            window_size += step
        return hashes

    def thinned(self, anchors: Anchors) -> Anchors:
        """Drop redundant anchors in periodic regions, such as padding or a line of dashes.

        Each period has an anchor with the same substrings. Keeping the first, the last, and others
        at most ``length`` bytes apart covers every byte that the dropped anchors would.
        """
        periods = anchors.greatest - anchors.least + 1
        changes = np.diff(anchors.texts) | np.diff(anchors.least) | np.diff(periods)
        candidates = np.flatnonzero(changes == 0)
        contexts, next_contexts = (
            self.contexts(anchors.only(candidates + step)) for step in (0, 1)
        )
        equals_previous = np.zeros(len(periods) + 1, bool)
        equals_previous[candidates + 1] = (contexts == next_contexts).all(axis=1)
        is_interior = equals_previous[:-1] & equals_previous[1:]
        on_grid = anchors.positions // periods % (self.length // periods) == 0
        return anchors.only(on_grid | ~is_interior)

    def lead_hashes(self, anchors: Anchors) -> np.ndarray:
        """Hash the ``lead``-byte prefix at each anchor. Equal substrings get equal hashes."""
        chunks = sliding_uint64_view(anchors.data)
        hashes = np.zeros(len(anchors.places), np.uint64)
        for offset in range(0, self.lead, 8):
            mask = BYTE_PREFIX_MASKS[min(self.lead - offset, 8)]
            hashes = mix64(
                hashes + GOLDEN_RATIO_64 + (chunks[anchors.places + offset] & mask)
            )
        return hashes

    def contexts(self, anchors: Anchors) -> np.ndarray:
        """Return each anchor's forward then backward bytes, zeroed outside its substrings."""
        windows = sliding_window_view(anchors.data, self.reach + self.length)
        windows = windows[anchors.places - self.reach]
        forward_mask = np.arange(self.length) < self.length - anchors.least[:, None]
        backward_mask = np.arange(self.reach) < anchors.greatest[:, None]
        backward_bytes = np.fliplr(windows[:, : self.reach])
        return np.hstack(
            [windows[:, self.reach :] * forward_mask, backward_bytes * backward_mask]
        )


def argsort_with_lcp(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of byte rows and their longest common prefix (LCP) array."""
    padded = np.pad(strings, ((0, 0), (0, -strings.shape[1] % 8)))
    order = multikey_quicksort(
        np.ascontiguousarray(padded).view(">u8").astype(np.uint64)
    )
    sorted_strings = strings[order]
    return order, np.append(
        0, common_prefix_lengths(sorted_strings[1:], sorted_strings[:-1])
    )


def common_prefix_lengths(strings: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return row-wise common prefix lengths in bytes. ``others`` may be a single row."""
    return np.pad(strings != others, ((0, 0), (0, 1)), constant_values=True).argmax(
        axis=1
    )


def multikey_quicksort(tokens: np.ndarray) -> np.ndarray:
    """Return the lexicographic sort order of token rows (Bentley and Sedgewick, 1997).

    Each partition is split three ways on one token of a pivot row, and only the equal partition
    advances to the next token. Each step is vectorized across all partitions to stay in NumPy.
    """
    count, width = tokens.shape
    flat_tokens = tokens.ravel()
    order = np.arange(count)
    rng = np.random.default_rng(0)
    starts, sizes, depths = np.array([[0], [count], [0]])
    while (unsorted := (sizes > 1) & (depths < width)).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        rows = order[concat_ranges(starts, sizes)]
        values = flat_tokens[rows * width + np.repeat(depths, sizes)]
        offsets = counts_to_offsets(sizes)[:-1]
        pivots = np.repeat(values[offsets + rng.integers(sizes)], sizes)
        partitions = []
        for mask, depth_step in (
            (values < pivots, 0),
            (values == pivots, 1),
            (values > pivots, 0),
        ):
            counts = np.add.reduceat(mask, offsets, dtype=np.int64)
            order[concat_ranges(starts, counts)] = rows[mask]
            partitions.append((starts, counts, depths + depth_step))
            starts = starts + counts
        starts, sizes, depths = np.hstack(partitions)
    return order

"""Word splitting and 64-bit n-gram hashing for batches of texts."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from solemart.llm.arrays import (
    BYTE_PREFIX_MASKS,
    GOLDEN_RATIO_64,
    sliding_uint64_view,
    mix64,
    counts_to_offsets,
    concat_ranges,
)
from solemart.llm.batches import byte_lengths

SPACE = ord(" ")


def make_translation_table(separator_pattern: bytes, *, fold_case: bool) -> bytes:
    """Build a translation table that maps the bytes of a character class to spaces.

    ``fold_case`` lowercases ASCII letters only.
    """
    table = re.sub(separator_pattern, b" ", bytes(range(256)))
    return table.lower() if fold_case else table


WHITESPACE_TABLE = make_translation_table(rb"[\x20\x09-\x0D]", fold_case=False)
LOWERCASE_WHITESPACE_TABLE = make_translation_table(rb"[\x20\x09-\x0D]", fold_case=True)
LOWERCASE_ALPHANUMERIC_TABLE = make_translation_table(
    rb"[^0-9A-Za-z\x80-\xFF]", fold_case=True
)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, indexed consecutively across the batch.

    ``edges`` holds alternating start and end offsets of each word in ``data``. Text i contains
    the words from ``offsets[i]`` to ``offsets[i + 1]`` (exclusive).
    """

    data: np.ndarray
    edges: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Split texts into words using a table from ``make_translation_table``."""
        joined = b" ".join([b"", *texts.cast(pa.large_binary()).to_pylist(), b" " * 8])
        data = np.frombuffer(joined.translate(translation_table), np.uint8)
        in_word = data != SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        text_starts = counts_to_offsets(byte_lengths(texts) + 1)
        return cls(data, edges, np.searchsorted(edges, text_starts, "right") // 2)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as strings."""
        bounds = pa.py_buffer(np.append(self.edges, len(self.data)))
        words_and_gaps = pa.Array.from_buffers(
            pa.large_string(), len(self.edges), [None, bounds, pa.py_buffer(self.data)]
        )
        return words_and_gaps.take(2 * indices).cast(pa.string())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        starts = self.edges[0::2]
        lengths = self.edges[1::2] - starts
        chunks = sliding_uint64_view(self.data)
        sums = chunks[starts] & BYTE_PREFIX_MASKS.take(lengths, mode="clip")
        sums += lengths.view(np.uint64) * GOLDEN_RATIO_64

        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_counts)
        byte_offsets = 8 * concat_ranges(np.ones_like(long_words), tail_counts)
        masks = BYTE_PREFIX_MASKS.take(
            lengths[word_indices] - byte_offsets, mode="clip"
        )
        tail_hashes = mix64(
            (chunks[starts[word_indices] + byte_offsets] & masks)
            + byte_offsets.view(np.uint64) * GOLDEN_RATIO_64
        )
        sums[long_words] += np.add.reduceat(
            tail_hashes, counts_to_offsets(tail_counts)[:-1]
        )
        return mix64(sums)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices of each text's ``width``-word n-grams, and per-text offsets."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), counts_to_offsets(counts)


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return an order-sensitive hash of each window ``hashes[i:i + width]``."""
    count = max(len(hashes) - width + 1, 0)
    combined = np.full(count, width, np.uint64)
    for offset in range(width):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + count]
    return mix64(combined)

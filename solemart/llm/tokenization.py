"""Compute token ids and token counts for whole texts using a published vocabulary file."""

import os
import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from solemart.llm.arrays import (
    to_list_array,
    cuts,
    list_offsets,
    list_sums,
    counts_to_offsets,
)
from solemart.llm.batches import byte_lengths, sanitize_text, with_text_metrics

# Larger slices contain more repeated words, which only need to be encoded once.
ENCODING_SLICE_BYTES = 6 << 20

# The tokenizer library needs a few hundred bytes of memory per input byte.
_LIBRARY_BATCH_BYTES = 1 << 16
_MEMO_BYTES = 96 << 20

# Matching pieces can be concatenated in any order and still split at the same boundaries.
_JOINABLE = r"(?s)^[ \n].*[\pL\pN\pP\pS]\z"
_PIECES_PER_CHUNK = 128

# Unicode whitespace, the Mongolian vowel separator (whitespace in older Unicode versions), and
# the sentencepiece space marker.
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_WHITE_SPACE = [
    *filter(str.isspace, map(chr, range(0x3001))),
    chr(0x180E),
    _SPACE_MARKER,
]

# Pieces longer than this many bytes are also split at punctuation that follows a word. Word
# characters are ASCII alphanumerics, hiragana, katakana, common Han characters and Hangul.
_LONG_PIECE = 2048
_PUNCTUATION_AFTER_WORD = re.compile(
    r'(?<=[0-9A-Za-zぁ-ゖァ-ヺ一-龥가-힣])[,.;:!?"()/+\t、。，！？]'
)
_SPLIT_PATTERN = re.compile(rf"(?<=\S)[ \n]|{_PUNCTUATION_AFTER_WORD.pattern}")

# Covers every kind of split point, to check whether splitting is safe for a vocabulary.
_PROBE_TEXT = (
    "It's one of the tests.  Two\nlines, é  12 34 !\n\n  x \N{COMBINING TILDE} y;\n}\n 東京 "
    '{"a":1.5,"b":f(c)}/d/e+1,000\tf!g?晴れ、東京。好，한！カ？ '
)

# Serialized protobuf for ``normalizer_spec { add_dummy_prefix: false }``. Appending it to a
# sentencepiece model overrides only that setting.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"

_Encode = Callable[[list[str]], list[list[int]]]


class _TokenizerBackend(NamedTuple):
    """Batch encoders for whole texts and for pieces, plus the vocabulary's token strings.

    Encoding a text's pieces reproduces its ids if ``opening`` is prepended to the first piece.
    """

    encode_texts: _Encode
    encode_pieces: _Encode
    opening: str
    spellings: list[str]


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns for each whole text, without a shuffle.

    ``vocabulary`` is the path of a ``tokenizers`` .json or a ``sentencepiece`` .model file. No
    BOS or EOS token is added, nothing is truncated or padded, and special token strings inside
    a text get the library's default handling. Both counts are 0 for a null or empty text.
    Rows are counted independently, so ids may be null or duplicated.
    """
    get_encoder = make_encoder_factory(docs.sparkSession, vocabulary)
    return with_text_metrics(
        docs.withColumn("n_bytes", F.octet_length(sanitize_text()).cast("long")),
        lambda texts: [get_encoder().lengths(texts)],
        "n_tokens long",
        limit=ENCODING_SLICE_BYTES,
    )


def make_encoder_factory(
    spark: SparkSession, vocabulary: str
) -> Callable[[], "Encoder"]:
    """Return a function that gets the worker's cached encoder. Executors do not need the file."""
    path = Path(vocabulary)
    broadcast = spark.sparkContext.broadcast(
        {"content": path.read_bytes(), "kind": path.suffix}
    )

    def get_encoder() -> Encoder:
        # Workers reuse broadcast values across tasks, which also preserves the encoder's cache.
        state = broadcast.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["content"], state["kind"])
        return state["encoder"]

    return get_encoder


class Encoder:
    """Encodes texts in pieces, with the same result as tokenizing them whole.

    Texts are split before each space or newline that follows a non-whitespace character. Long runs
    without either, as in Chinese or minified code, are also split before punctuation that follows
    a word. No token spans these split points. Distinct pieces are tokenized in batches of equal
    byte size, and a bounded cache avoids re-encoding them. Falls back to encoding whole texts if
    any token contains a split point, or if splitting changes the tokenizer's output.
    """

    def __init__(self, content: bytes, kind: str) -> None:
        backend = _load_tokenizer(content, kind)
        self._forget()
        expected_ids = _flatten_token_ids(backend.encode_texts([_PROBE_TEXT]))
        pieces, _ = _split_texts(pa.array([_PROBE_TEXT]), backend.opening, long_piece=1)
        ids_match = np.array_equal(
            _flatten_token_ids(backend.encode_pieces(pieces.to_pylist())), expected_ids
        )
        self.splits = ids_match and not any(
            map(_SPLIT_PATTERN.search, backend.spellings)
        )
        self._encode_batch = (
            backend.encode_pieces if self.splits else backend.encode_texts
        )
        self._opening = backend.opening
        token_lengths = np.fromiter(map(len, backend.spellings), int)
        # A byte-level vocabulary represents each byte of a token as one character.
        is_byte_level = self.splits and token_lengths[expected_ids].sum() == len(
            _PROBE_TEXT.encode()
        )
        self._token_bytes = token_lengths if is_byte_level else None

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        encoded, piece_indices, offsets = self._encode(texts)
        return list_sums(encoded.value_lengths().to_numpy()[piece_indices], offsets)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their per-text offsets."""
        encoded, piece_indices, offsets = self._encode(texts)
        ids_by_piece = encoded.take(piece_indices)
        return ids_by_piece.flatten().to_numpy(), list_offsets(ids_by_piece)[offsets]

    def pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pieces to pass to the tokenizer and their per-text offsets."""
        texts = texts.cast(pa.string())
        if not self.splits:
            return texts, np.arange(len(texts) + 1)
        return _split_texts(texts, self._opening, _LONG_PIECE)

    def _encode(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return token ids per distinct piece, dictionary indices, and per-text offsets."""
        pieces, offsets = self.pieces(texts)
        dict_encoded = pieces.dictionary_encode()
        return (
            self._recall(dict_encoded.dictionary),
            dict_encoded.indices.to_numpy(),
            offsets,
        )

    def _recall(self, distinct_pieces: pa.Array) -> pa.ListArray:
        if self._pieces.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._forget()
        input_indices = (
            pc.index_in(self._pieces, distinct_pieces).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[input_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        if self._token_bytes is None:
            joinable = np.zeros(len(misses), bool)
        else:
            joinable = np.asarray(
                pc.match_substring_regex(distinct_pieces.take(misses), _JOINABLE)
            )
        pieces, ids = [self._pieces], [self._ids]
        for mask, encode in (
            (joinable, self._encode_joined),
            (~joinable, self._encode_singly),
        ):
            new_pieces = distinct_pieces.take(misses[mask])
            cache_indices[misses[mask]] = sum(map(len, pieces)) + np.arange(
                len(new_pieces)
            )
            pieces.append(new_pieces)
            ids += (
                encode(new_pieces[batch])
                for batch in cuts(byte_lengths(new_pieces), _LIBRARY_BATCH_BYTES)
            )
        self._pieces, self._ids = pa.concat_arrays(pieces), pa.concat_arrays(ids)
        return self._ids.take(cache_indices)

    def _encode_singly(self, pieces: pa.Array) -> pa.ListArray:
        encoded = self._encode_batch(pieces.to_pylist())
        return to_list_array(
            _flatten_token_ids(encoded),
            counts_to_offsets(np.fromiter(map(len, encoded), int)),
        )

    def _encode_joined(self, pieces: pa.Array) -> pa.ListArray:
        """Encode concatenated chunks of pieces for speed, then split the ids by byte offset."""
        chunk_offsets = np.append(
            np.arange(0, len(pieces), _PIECES_PER_CHUNK), len(pieces)
        )
        ids = _flatten_token_ids(
            self._encode_batch(
                pc.binary_join(to_list_array(pieces, chunk_offsets), "").to_pylist()
            )
        )
        token_starts = counts_to_offsets(self._token_bytes[ids])
        return to_list_array(
            ids, np.searchsorted(token_starts, counts_to_offsets(byte_lengths(pieces)))
        )

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))


def _load_tokenizer(content: bytes, kind: str) -> _TokenizerBackend:
    """Load a vocabulary with the matching tokenizer library, limited to one thread."""
    if kind == ".model":
        text_processor = SentencePieceProcessor(model_proto=content)
        piece_processor = SentencePieceProcessor(model_proto=content + _NO_DUMMY_PREFIX)
        tokens = map(text_processor.id_to_piece, range(len(text_processor)))
        return _TokenizerBackend(
            partial(text_processor.encode, num_threads=1),
            partial(piece_processor.encode, num_threads=1),
            "" if text_processor.encode("a") == piece_processor.encode("a") else " ",
            [token.replace(_SPACE_MARKER, " ") for token in tokens],
        )
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_batch(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    tokens = map(tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1))
    return _TokenizerBackend(
        encode_batch, encode_batch, "", [token or "" for token in tokens]
    )


def _flatten_token_ids(encoded: list[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(encoded), np.uint32)


def _split_texts(
    texts: pa.Array, prefix: str, long_piece: int
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pieces and return them with their per-text offsets."""
    if prefix:
        texts = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise(prefix, texts, "")
        )
    padding = b"\0" * 3
    data = np.frombuffer(
        b"".join([padding, *texts.cast(pa.binary()).to_pylist(), b" "]), np.uint8
    )
    is_boundary = (data == ord(" ")) | (data == ord("\n"))
    separators = np.flatnonzero(is_boundary)
    whitespace_bytes = [character.encode() for character in _WHITE_SPACE]
    maybe_after_space = separators[
        np.isin(data[separators - 1], [sequence[-1] for sequence in whitespace_bytes])
    ]
    for sequence in whitespace_bytes:
        after_space = maybe_after_space
        for lookback, byte in enumerate(reversed(sequence), 1):
            after_space = after_space[data[after_space - lookback] == byte]
        is_boundary[after_space] = False

    text_starts = counts_to_offsets(byte_lengths(texts)) + len(padding)
    is_boundary[text_starts] = True
    bounds = np.flatnonzero(is_boundary).astype(np.int32)
    if len(long_indices := np.flatnonzero(np.diff(bounds) > long_piece)):
        for start, end in zip(
            bounds[long_indices], bounds[long_indices + 1], strict=True
        ):
            piece = data[start:end].tobytes().decode()
            is_boundary[
                [
                    start + offset
                    for offset in _punctuation_split_offsets(piece, long_piece)
                ]
            ] = True
        bounds = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    pieces = pa.Array.from_buffers(pa.string(), len(bounds) - 1, buffers)
    return pieces, np.searchsorted(bounds, text_starts.astype(np.int32))


def _punctuation_split_offsets(piece: str, stride: int) -> Iterator[int]:
    """Yield byte offsets of punctuation after a word, at least ``stride`` characters apart."""
    start = byte_offset = 0
    while match := _PUNCTUATION_AFTER_WORD.search(piece, start + stride):
        byte_offset += len(piece[start : match.start()].encode())
        start = match.start()
        yield byte_offset

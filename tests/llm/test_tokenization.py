"""Tests that token counts and IDs match the tokenizer libraries' output for unsplit text."""

from functools import cache
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from solemart.llm import tokenization
from solemart.llm.tokenization import Encoder, count_tokens, tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_sorted_by_id,
    documents,
)

VOCABULARIES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
FRAGMENTS = [
    *"  \n\n\t\r\x1c\x85aZΣ9.'àé東",
    *',;:!?"()/+、。，！？れカ한',
    *map(chr, (0xA0, 0x301, 0x180E, 0x2003, 0x2028, 0x2581, 0x3000)),
    "'s",
    "the",
    "<|endoftext|>",
]


@cache
def whole_text_ids(name):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_file(name)).encode
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder(name):
    path = Path(tokenizer_file(name))
    return Encoder(path.read_bytes(), path.suffix)


@pytest.mark.parametrize("name", VOCABULARIES)
@pytest.mark.parametrize("long_piece", [1, 2048])
@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), min_size=1)
)
def test_splitting_preserves_token_ids(name, long_piece, texts):
    with patch.object(tokenization, "_LONG_PIECE", long_piece):
        ids, offsets = encoder(name).ids(pa.array(texts))
    actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == [whole_text_ids(name)(text) for text in texts]


@pytest.mark.parametrize("name", VOCABULARIES)
@pytest.mark.parametrize(
    "unit", ["東京の天気は晴れです。", '{"id":12,"tags":["a","b"]},', "a few words "]
)
def test_long_text_is_split_before_tokenization(name, unit):
    text = pa.array([unit * 3000])
    assert max(map(len, encoder(name).pieces(text)[0].to_pylist())) < 2100
    assert encoder(name).ids(text)[0].tolist() == whole_text_ids(name)(unit * 3000)


@pytest.mark.parametrize("token", ["New York", "example.com"])
def test_splitting_is_disabled_when_token_spans_split_boundary(token):
    tokenizer = Tokenizer.from_file(tokenizer_file(VOCABULARIES[0]))
    text = f"{token}," * 1000
    tokenizer.add_tokens([token])
    extended_encoder = Encoder(tokenizer.to_str().encode(), ".json")
    assert not extended_encoder.splits
    assert extended_encoder.lengths(pa.array([text])) == [2000]


def test_token_counts_are_correct_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokenization, "_MEMO_BYTES", 500)
    name = VOCABULARIES[0]
    generator = TextGenerator(1)
    for text in (generator.text(80) for _ in range(4)):
        assert encoder(name).lengths(pa.array([text])) == [
            len(whole_text_ids(name)(text))
        ]


def test_counts_cover_full_text_and_overwrite_conflicting_columns(spark):
    name = "word_bpe_49k.json"
    texts = [*EDGE_CASE_TEXTS, TextGenerator(2).text(20_000)]
    docs = documents(
        spark, texts, n_tokens=["old"] * len(texts), note=["kept"] * len(texts)
    )
    rows = collect_sorted_by_id(count_tokens(docs, tokenizer_file(name)))
    assert [(row["n_bytes"], row["n_tokens"], row["note"]) for row in rows] == [
        (len((text or "").encode()), len(whole_text_ids(name)(text or "")), "kept")
        for text in texts
    ]


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    path = tokenizer_file("word_bpe_49k.json")
    docs = documents(spark, ["a b", "a b", "c"], ids=[1, 1, None])
    assert [
        row["n_tokens"] for row in collect_sorted_by_id(count_tokens(docs, path))
    ] == [2, 2, 1]
    assert count_tokens(documents(spark, []), path).collect() == []


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # The 0xFF byte is intentionally invalid UTF-8.
    docs = spark.range(1).selectExpr("id AS doc_id", "string(X'61FF') AS text")
    assert (
        count_tokens(docs, tokenizer_file(VOCABULARIES[0]))
        .select("n_tokens")
        .first()[0]
        == 2
    )

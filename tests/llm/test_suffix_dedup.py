"""Tests for substring deduplication against a brute-force reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from solemart.llm import blocks
from solemart.llm.suffix_dedup import remove_duplicate_substrings
from solemart.llm.suffix_sort import SuffixShape, multikey_quicksort
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_sorted_by_id,
    documents,
)


def brute_force_dedup(texts, ids, length):
    """Return (byte count, removed spans, retained bytes) for each text, ordered by ID."""
    seen, results = set(), []
    for _, text in sorted(zip(ids, texts, strict=True)):
        data = (text or "").encode()
        substrings = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        duplicate_mask = np.zeros(len(data), bool)
        for start, substring in enumerate(substrings):
            if substring in seen:
                duplicate_mask[start : start + length] = True
        seen.update(substrings)
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        spans = [{"start": start, "end": end} for start, end in boundaries.tolist()]
        results.append(
            (len(data), spans, np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes())
        )
    return results


def assert_matches_brute_force(spark, texts, length, bucket_bytes):
    ids = random.Random(0).sample(range(-(2**40), 2**40), len(texts))
    docs = documents(spark, texts, ids, spans=["clash"] * len(texts))
    result = remove_duplicate_substrings(docs, length, bucket_bytes)
    actual = [
        (row["n_bytes"], row["spans"], row["kept"])
        for row in collect_sorted_by_id(result)
    ]
    assert actual == brute_force_dedup(texts, ids, length)
    return result


@given(st.lists(st.lists(st.sampled_from([0, 1, 2**63]), min_size=3, max_size=3)))
def test_multikey_quicksort_sorts_lexicographically(rows):
    tokens = np.array(rows, np.uint64).reshape(-1, 3)
    assert tokens[multikey_quicksort(tokens)].tolist() == sorted(rows)


@pytest.mark.usefixtures("cluster_like")
def test_frequent_substring_is_deduplicated_across_buckets(spark, capsys):
    generator = TextGenerator(12)
    boilerplate = generator.text(12)
    long_text = generator.text(25_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "x" * 49,
        "x" * 50,
        "y" + "x" * 60,
        long_text,
        generator.edited(long_text, 300),
    ]
    texts += [
        f"{generator.text(n % 5)} {boilerplate[n % 7 :]} {generator.text(n % 3)}"
        for n in range(1500)
    ]
    texts += [f"é{long_text[n * 997 :][: 47 + n % 6]}é" for n in range(60)]
    assert_matches_brute_force(spark, texts, 50, bucket_bytes=40_000).explain()
    assert "open_string" in capsys.readouterr().out.partition("Window")[2]


@pytest.mark.parametrize("length", [1, 9, 21])
def test_matches_brute_force_with_small_alphabet_and_many_buckets_per_task(
    spark, monkeypatch, length
):
    monkeypatch.setattr(blocks, "_MOST_TASKS", 1)
    rng = random.Random(length)
    texts = ["".join(rng.choices("aaa\0", k=rng.randint(0, 150))) for _ in range(150)]
    assert_matches_brute_force(spark, texts, length, bucket_bytes=2000)


@pytest.mark.parametrize("unit", [b"-", b"a ", b"0,0;", b"n/a | "])
def test_suffix_count_is_bounded_for_periodic_text(unit):
    shape, text = SuffixShape(50), unit * 200_000
    pruned_anchors = map(shape.thinned, shape.anchors(pa.array([text])))
    assert sum(len(anchors.places) for anchors in pruned_anchors) < len(text) / 25


@pytest.mark.parametrize("length", [9, 50])
def test_handles_periodic_substrings_matching_only_at_some_offsets(spark, length):
    rng = random.Random(length)
    texts = ["-" * 140_000, "-" * 140_001, "ab" * 70_000]
    for period in range(1, 31):
        periodic_text = "".join(rng.choices("abcdefgh", k=period)) * 400
        texts += [
            periodic_text[rng.randrange(period) :][: length + delta]
            for delta in (-1, 0, 1)
        ]
        texts += [
            f"<{periodic_text[: rng.randint(length, 400)]}>{periodic_text[:300]}"
            for _ in range(2)
        ]
    assert_matches_brute_force(spark, texts, length, bucket_bytes=50_000)


def test_handles_null_and_duplicate_ids(spark):
    generator = TextGenerator(13)
    text_a = generator.text(30)
    text_b = generator.text(30)
    docs = documents(
        spark,
        [text_a, text_a, text_a, text_b, text_a + text_a, text_a],
        ids=[1, 1, 2, 2, 3, None],
    )
    actual = sorted(
        (row["doc_id"] or 9, row["kept"].decode())
        for row in collect_sorted_by_id(remove_duplicate_substrings(docs))
    )
    assert actual == [
        (1, text_a),
        (1, text_a),
        (2, ""),
        (2, text_b),
        (3, ""),
        (9, text_a),
    ]

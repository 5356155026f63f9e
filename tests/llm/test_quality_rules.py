"""Tests for quality rule counts against brute force and compression bands on synthetic text."""

import base64
import random
import re
from collections import Counter

from solemart.llm.quality_rules import (
    CompressionBands,
    apply_quality_rules,
    fit_compression_bands,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_sorted_by_id,
    documents,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def get_reject_reasons(spark, texts, bands=None):
    rows = collect_sorted_by_id(apply_quality_rules(documents(spark, texts), bands))
    assert all(row["kept"] == (row["reject_reason"] is None) for row in rows)
    return [row["reject_reason"] for row in rows]


def test_counts_match_brute_force(spark):
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n \n \na\na \na",
        "a b c d e f g h",
        "a b c d e f g h",
    ]
    texts += [
        "".join(rng.choices(["a ", "a ", "é\n", "#|"], k=n % 90)) for n in range(300)
    ]
    docs = documents(
        spark, texts, kept=["clash"] * len(texts), ratio=["clash"] * len(texts)
    )
    for text, row in zip(
        texts, collect_sorted_by_id(apply_quality_rules(docs)), strict=True
    ):
        counts = brute_force_counts(text or "")
        assert tuple(row[name] for name in COUNT_COLUMNS) == counts
        assert row["base_failed"] == (
            counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
        )
        assert not (row["base_failed"] and row["kept"])


def test_reports_reject_reason_for_each_quality_rule(spark):
    generator = TextGenerator(6)

    def make_noise(n_words):
        blobs = (
            base64.b85encode(generator.random.randbytes(32)) for _ in range(n_words)
        )
        return b" ".join(blobs).decode()

    def make_table_text(n_rows):
        return " ".join(
            f"row {n} status unavailable temporarily" for n in range(n_rows)
        )

    expected = {
        generator.text(19): "too_short",
        generator.text(20): None,
        generator.text(30_000): None,
        generator.text(50) * 3: "repeated_words",
        make_table_text(200): "repetitive",
        make_noise(100): "incompressible",
        f"{generator.text(1200)} {make_table_text(170)}": "repetitive_chunks",
        f"{generator.text(1300)} {make_noise(150)}": "incompressible_chunks",
    }
    assert get_reject_reasons(spark, list(expected)) == list(expected.values())


def test_fitted_bands_are_tighter_than_defaults_and_robust_to_duplicates(spark):
    generator = TextGenerator(7)
    prose = [
        generator.text(int(2 ** generator.random.uniform(5, 11))) for _ in range(700)
    ]
    padded = " ***** ".join(generator.words(200))
    blob = base64.b64encode(generator.random.randbytes(1500)).decode()
    bands = fit_compression_bands(documents(spark, [*prose, *[blob] * 400, None]))
    assert get_reject_reasons(spark, [padded]) == [None]
    assert get_reject_reasons(spark, [padded, *prose], bands) == ["repetitive"] + [
        None
    ] * len(prose)


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    docs = documents(spark, [TextGenerator(8).text(60)] * 3, ids=[1, 1, None])
    assert [row.kept for row in apply_quality_rules(docs).collect()] == [True] * 3
    empty_df = documents(spark, [])
    assert fit_compression_bands(empty_df).at(1024, 0) == CompressionBands().at(1024, 0)
    assert apply_quality_rules(empty_df).collect() == []

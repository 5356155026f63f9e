"""Tests for benchmark contamination detection against a brute-force reference."""

import re
from collections import defaultdict

import pytest

from solemart.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_sorted_by_id,
    documents,
)


def words_of(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(text, items):
    ngram_index = defaultdict(set)
    for item_id, item_words in enumerate(map(words_of, items)):
        for start in range(max(len(item_words) - 12, 1) if item_words else 0):
            ngram_index[item_words[start : start + 13]].add(str(item_id))
    words = words_of(text)
    hit_positions = set()
    matched_item_ids = set()
    for width in {len(ngram) for ngram in ngram_index}:
        for start in range(len(words) - width + 1):
            if item_ids := ngram_index.get(words[start : start + width]):
                hit_positions.update(range(start, start + width))
                matched_item_ids |= item_ids
    return (
        len(words),
        sorted(hit_positions),
        sorted(matched_item_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def benchmark(spark, items, ids=None):
    return documents(spark, items, ids).withColumnRenamed("doc_id", "item_id")


@pytest.mark.usefixtures("cluster_like")
def test_contamination_matches_brute_force(spark):
    generator = TextGenerator(14)
    rng = generator.random
    items = [generator.text(size) for size in (2, 3, 4, 12, 13, 14, 40, 40, 60, 25, 31)]
    items += [items[6], "la " * 20, "ONE!", None, "", "?!", f"{items[7]} {items[8]}"]
    texts = [
        *EDGE_CASE_TEXTS,
        *items,
        f"{items[4]} {'pad ' * 247}",
        f"{items[4]} {'pad ' * 248}",
    ]
    for _ in range(150):
        quoted_words = rng.choice(items[:11]).split()[rng.randint(0, 2) :]
        passage = rng.choice([" ", "-", ",\n"]).join(
            quoted_words[: rng.randint(11, 30)]
        )
        before, after = (generator.text(rng.choice([0, 1, 200])) for _ in range(2))
        texts.append(
            f"{before} {passage.upper()} {after} {passage[: rng.randint(0, 150)]}"
        )

    docs = documents(spark, texts, n_words=["clash"] * len(texts))
    rows = collect_sorted_by_id(find_contamination(docs, benchmark(spark, items)))
    for text, row in zip(texts, rows, strict=True):
        hit_positions = [
            position
            for span in row["spans"]
            for position in range(span["start"], span["end"])
        ]
        actual = row["n_words"], hit_positions, row["item_ids"], row["contaminated"]
        assert actual == brute_force_contamination(text, items)
        assert row["n_hit"] == len(hit_positions)


def test_rows_with_null_and_duplicate_ids_are_checked_independently(spark):
    item = TextGenerator(15).text(20)
    texts = [item, item, "clean", item, "clean", None]
    docs = documents(spark, texts, [1, 1, 1, None, None, 2], document=list("aabcde"))
    contamination_df = find_contamination(
        docs, benchmark(spark, [item, item], [None, None])
    )
    assert (
        sorted(row.item_ids for row in contamination_df.collect())
        == [[]] * 3 + [[""]] * 3
    )
    assert sorted(
        row.document for row in drop_contaminated(docs, contamination_df).collect()
    ) == list("bde")


def test_empty_benchmark_yields_no_contamination(spark):
    (row,) = find_contamination(
        documents(spark, ["some words"]), benchmark(spark, [])
    ).collect()
    assert (row.n_words, row.n_hit, row.contaminated) == (2, 0, False)

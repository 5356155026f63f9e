"""Tests that the Jaccard join matches brute force and its signatures give no false negatives."""

import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from solemart.llm import blocks
from solemart.llm.jaccard_join import JaccardJoin, deduplicate_by_component
from solemart.llm.segments import ShingleSets, Similarity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_sorted_by_id,
    documents,
)


def shingle_set(text, width=5):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_links(sets, threshold=Fraction(3, 4)):
    return {
        (left, right)
        for left, right in combinations(sorted(sets), 2)
        if sets[left] and not sets[left].isdisjoint(sets[right])
        if len(sets[left] & sets[right]) >= threshold * len(sets[left] | sets[right])
    }


def brute_force_components(sets):
    component_by_id = {doc_id: doc_id for doc_id in sets}
    edges = brute_force_links(sets)
    while unmerged_edges := [
        edge for edge in edges if component_by_id[edge[0]] != component_by_id[edge[1]]
    ]:
        for left, right in unmerged_edges:
            component_by_id[left] = component_by_id[right] = min(
                component_by_id[left], component_by_id[right]
            )
    return component_by_id


def make_near_duplicates(generator, count):
    """Generate texts of varying length with variants above and below the similarity threshold."""
    texts = []
    for _ in range(count):
        size = int(2 ** generator.random.uniform(1, 8.5))
        text = generator.text(size)
        truncated = " ".join(
            text.split()[: int(size * generator.random.uniform(0.7, 0.9)) + 1]
        )
        texts += [
            text,
            truncated,
            *(generator.edited(text, 1 + size * n // 70) for n in range(4)),
        ]
    return texts


def find_candidate_pairs(segments, cost_fn):
    inverted_index = defaultdict(set)
    for signature, set_id in zip(*segments.indexed(), strict=True):
        inverted_index[signature].add(set_id)
    signatures, set_ids, units = segments.options()
    selected = segments.allocate(units, cost_fn(len(units)))
    lookups = zip(signatures[selected], set_ids[selected], strict=True)
    return {
        (set_id, candidate_id)
        for signature, set_id in lookups
        for candidate_id in inverted_index[signature]
    }


@pytest.mark.parametrize(
    "threshold", [Fraction(percent, 100) for percent in (40, 75, 90, 100)]
)
def test_any_allocation_finds_all_similar_pairs_in_both_directions(threshold):
    texts = make_near_duplicates(TextGenerator(9), 50)
    similarity = Similarity(threshold, 5)
    segments = similarity.segments(similarity.sets(pa.array(texts)))
    expected_pairs = brute_force_links(
        dict(enumerate(map(shingle_set, texts))), threshold
    )
    posting_list_sizes = dict(
        zip(*np.unique(segments.indexed()[0], return_counts=True), strict=True)
    )
    true_costs = np.array(
        [posting_list_sizes.get(signature, 0) for signature in segments.options()[0]],
        float,
    )
    for cost_fn in (np.random.default_rng(0).random, lambda _: true_costs):
        candidate_pairs = find_candidate_pairs(segments, cost_fn)
        assert expected_pairs <= candidate_pairs
        assert {(right, left) for left, right in expected_pairs} <= candidate_pairs


def test_single_segment_set_probes_entire_band():
    tokens = np.array([1, 2, 3, 4, 5, 6, 7, 1, 2, 3, 4, 5, 6, 8], np.uint64)
    segments = Similarity(Fraction(3, 4), 5).segments(
        ShingleSets(tokens, np.array([0, 7, 14]))
    )
    assert {(0, 1), (1, 0)} <= find_candidate_pairs(segments, np.ones)


@pytest.mark.usefixtures("cluster_like")
def test_components_and_pairs_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(blocks, "_MOST_TASKS", 1)
    generator = TextGenerator(10)
    frequent_text = generator.text(110)
    boilerplate = generator.text(16)
    edit_chain = [generator.text(150)]
    for _ in range(25):
        edit_chain.append(generator.edited(edit_chain[-1], 4))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *make_near_duplicates(generator, 40),
        *edit_chain,
        *[frequent_text] * 60,
        *(
            generator.edited(frequent_text, generator.random.randint(1, 7))
            for _ in range(200)
        ),
        *(
            f"{boilerplate} {generator.text(generator.random.randint(1, 6))}"
            for _ in range(60)
        ),
        "a b c d e f g",
        "A\tb c d e f g h",
        "É b",
        "é b",
    ]
    ids = generator.random.sample(range(-(2**40), 2**40), len(texts))
    sets = dict(zip(ids, map(shingle_set, texts), strict=True))
    conflicting_values = ["clash"] * len(texts)
    join = JaccardJoin(
        documents(spark, texts, ids, owner=conflicting_values, rank=conflicting_values),
        shard_bytes=8000,
    )

    component_by_id = brute_force_components(sets)
    assert [tuple(row.values()) for row in collect_sorted_by_id(join.components())] == [
        (doc_id, len(sets[doc_id]), component_by_id[doc_id]) for doc_id in sorted(ids)
    ]
    min_id_by_set = {
        sets[doc_id]: doc_id for doc_id in sorted(ids, reverse=True) if sets[doc_id]
    }
    assert dict(join.membership().collect()) == {
        doc_id: min_id_by_set[sets[doc_id]] for doc_id in ids if sets[doc_id]
    }
    pairs = join.pairs().collect()
    assert sorted(row[:2] for row in pairs) == sorted(
        brute_force_links(
            {doc_id: shingles for shingles, doc_id in min_id_by_set.items()}
        )
    )
    assert min(row.similarity for row in pairs) == 0.75


def test_handles_null_and_duplicate_ids(spark):
    generator = TextGenerator(11)
    text_a = generator.text(100)
    text_b = generator.text(100)
    docs = documents(
        spark,
        [text_a, text_a, text_a, text_b, f"{text_b} more", text_a, None],
        ids=[1, 1, 2, 2, 3, None, 4],
        row=list("aabcdef"),
    )
    components = JaccardJoin(docs).components()
    assert [row["component_id"] for row in collect_sorted_by_id(components)] == [
        1,
        1,
        1,
        1,
        1,
        4,
        None,
    ]
    assert [
        row["row"]
        for row in collect_sorted_by_id(deduplicate_by_component(docs, components))
    ] == list("afe")


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="above 0"):
        JaccardJoin(documents(spark, []), threshold=0)

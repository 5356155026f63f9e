"""Tests for cutting plans against lower bounds and best fit, and for lossless sequence packing."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from solemart.llm.cutting_plan import (
    pack_best_fit_decreasing,
    plan_sequences,
    solve_lp_relaxation,
)
from solemart.llm.packing import (
    assemble_sequences,
    assign_pieces_to_sequences,
    tokenize_into_pieces,
)
from solemart.llm.tokenization import tokenizer_file
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, documents

VOCABULARY = "byte_bpe_50k.json"


def histogram_to_demand(histogram, capacity):
    return np.array([histogram.get(length, 0) for length in range(capacity + 1)])


def assert_places_every_piece(plan, histogram, capacity):
    assigned_counts = Counter()
    for lengths, count in plan.items():
        assert 0 < sum(lengths) <= capacity
        for length in lengths:
            assigned_counts[length] += count
    assert assigned_counts == Counter(histogram)


@settings(max_examples=25, deadline=None)
@given(
    st.dictionaries(
        st.integers(1, 20), st.sampled_from([1, 2, 3, 50, 10**9]), max_size=8
    )
)
def test_plan_assigns_each_piece_exactly_once(histogram):
    assert_places_every_piece(plan_sequences(histogram, 20), histogram, 20)
    assert_places_every_piece(
        pack_best_fit_decreasing(histogram_to_demand(histogram, 20)), histogram, 20
    )


def test_lp_relaxation_finds_optimum_missed_by_best_fit():
    # Best-fit decreasing uses 11 sequences for every 9 in the optimal plan.
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    demand = histogram_to_demand(histogram, 100)
    assert pack_best_fit_decreasing(demand).total() == 11_000
    lp_solution = solve_lp_relaxation(demand, pack_best_fit_decreasing(demand), 30)
    assert sum(lp_solution.values()) == pytest.approx(9000, rel=0.01)
    assert plan_sequences(histogram, 100).total() <= 9010


def test_plan_for_many_lengths_is_close_to_lower_bound():
    rng = random.Random(3)
    histogram = Counter(int(rng.lognormvariate(6, 1)) % 1024 + 1 for _ in range(50_000))
    plan = plan_sequences(histogram, 1024)
    assert_places_every_piece(plan, histogram, 1024)
    assert plan.total() <= 1.001 * sum(histogram.elements()) / 1024


def test_rejects_piece_exceeding_sequence_capacity():
    with pytest.raises(ValueError, match="between 1 and 8"):
        plan_sequences({9: 1}, 8)


@pytest.mark.usefixtures("cluster_like")
def test_packing_round_trip_preserves_document_tokens(spark):
    generator, capacity = TextGenerator(4), 64
    texts = [*EDGE_CASE_TEXTS, " a" * 63, " a" * 64, " a" * 127, *["a tie"] * 100]
    texts += [generator.text(generator.random.randint(1, 90)) for _ in range(200)]
    docs = documents(
        spark, texts, length=["clash"] * len(texts), offset=["clash"] * len(texts)
    )
    assignments = assign_pieces_to_sequences(
        tokenize_into_pieces(docs, tokenizer_file(VOCABULARY), capacity, 2), capacity
    )

    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(assignments).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == capacity
    assert len(sequences) <= sum(map(len, sequences.values())) / capacity + 3

    unpacked = defaultdict(list)
    for piece in assignments.orderBy("doc_id", "piece").collect():
        assert piece.start == len(unpacked[piece.doc_id])
        assert piece.length == capacity or piece.piece == 0
        unpacked[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ]
    tokenizer = Tokenizer.from_file(tokenizer_file(VOCABULARY))
    assert list(unpacked.values()) == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


@pytest.mark.parametrize("ids", [[], [7, 7, None]])
def test_packs_every_row_regardless_of_id(spark, ids):
    pieces = tokenize_into_pieces(
        documents(spark, ["a"] * len(ids), ids), tokenizer_file(VOCABULARY), 8, 2
    )
    assignments = assign_pieces_to_sequences(pieces, 8).collect()
    assert Counter(row.doc_id for row in assignments) == Counter(ids)
    assert sorted(row.offset for row in assignments) == [0, 2, 4][: len(ids)]

"""Tests for the quality classifier and language identification on held-out texts."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from solemart.llm import language_id, quality_classifier
from solemart.llm.language_id import fit_language_profiles
from solemart.llm.quality_classifier import Ftrl, fit_quality_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_sorted_by_id,
    documents,
)
from tests.support import make_df

SYLLABLES = {
    "north": "sch ung ver ach ein ber keit tz ö ü",
    "south": "ción que ado rr ll os as mente ñ í",
    "east": "ка ло ми рен ту ша ор бел ин сте",
}


def make_corrupted_text(generator, index):
    """Generate synthetic low-quality text, using ``index`` to select the type of corruption."""
    words = generator.words(generator.random.randint(20, 200))
    return [
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(words),
        " ".join(f"{word} " * 15 for word in words[:6]),
    ][index % 3]


def make_labelled_texts(seed, count):
    generator = TextGenerator(seed)
    labels = [int(index % 4 > 0) for index in range(count)]
    return labels, [
        (
            generator.text(generator.random.randint(20, 300))
            if label
            else make_corrupted_text(generator, index)
        )
        for index, label in enumerate(labels)
    ]


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id long, label int", list(rows))


def test_single_ftrl_step_matches_manual_calculation():
    example = pa.table(
        {"place": [0], "label": [1.0], "features": [[3, 9]], "values": [[1.0, 0.1]]}
    )
    features, weights = Ftrl(alpha=2, beta=1, l1=0.1, l2=0.25, epochs=1).fit(example)
    # The gradients are -0.5 and -0.05; L1 regularization zeroes the second weight.
    assert features.tolist() == [3]
    assert weights.tolist() == [pytest.approx((0.5 - 0.1) / ((1 + 0.5) / 2 + 0.25))]


def test_sharded_quality_model_generalizes_to_unseen_words(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "_VALUES_PER_SHARD", 20_000)
    labels, texts = make_labelled_texts(16, 400)
    labels_df = make_labels_df(
        spark, [*enumerate(labels), (0, 0), (None, 1), (5, None), (999, 0)]
    )
    model = fit_quality_model(documents(spark, texts), labels_df, max_examples=300)

    labels, texts = make_labelled_texts(17, 200)
    scored = collect_sorted_by_id(
        model.score(documents(spark, texts + EDGE_CASE_TEXTS, score=["clash"] * 211))
    )
    assert [int(row["score"] >= 0.7) for row in scored[:200]] == labels
    assert all(0 <= row["score"] <= 1 for row in scored)
    assert scored[200]["score"] == scored[201]["score"] < 0.7


def test_quality_score_uses_full_text_and_is_independent_of_partitioning(spark):
    labels, texts = make_labelled_texts(18, 80)
    labels_df = make_labels_df(spark, enumerate(labels))
    first_model, second_model = (
        fit_quality_model(documents(spark, texts, partitions=count), labels_df)
        for count in (1, 5)
    )
    prose = TextGenerator(19).text(5000)
    eval_texts = pa.array([prose, prose + " SPAM!!" * 20_000])
    assert (
        first_model.probabilities(eval_texts).tolist()
        == second_model.probabilities(eval_texts).tolist()
    )
    assert (first_model.probabilities(eval_texts) >= 0.7).tolist() == [True, False]


def test_quality_score_defaults_to_one_half_without_labels(spark):
    docs = documents(spark, ["text"] * 3, ids=[1, 1, None])
    model = fit_quality_model(docs, make_labels_df(spark, []))
    assert [row.score for row in model.score(docs).collect()] == [0.5] * 3


@pytest.fixture(scope="module")
def profiles(spark):
    texts = [
        TextGenerator(seed, SYLLABLES[lang]).text(300)
        for seed in range(8)
        for lang in SYLLABLES
    ]
    languages = [*SYLLABLES] * 8
    return fit_language_profiles(
        documents(
            spark, [*texts, "unlabelled", None], lang=[*languages, None, "silent"]
        )
    )


def test_identifies_language_of_held_out_texts(spark, profiles):
    generators = {
        lang: TextGenerator(20, syllables) for lang, syllables in SYLLABLES.items()
    }
    expected = [lang for lang in generators for _ in range(30)]
    texts = [
        generators[lang].text(3 + 7 * index) for index, lang in enumerate(expected)
    ]
    texts += [
        f"{generators['north'].text(500)} {generators['south'].text(20_000)}".upper()
    ]
    rows = collect_sorted_by_id(
        profiles.identify(documents(spark, texts, lang_pred=["clash"] * len(texts)))
    )
    assert profiles.languages == sorted(SYLLABLES)
    assert [row["lang_pred"] for row in rows] == [*expected, "south"]
    assert all(0.3 < row["score"] <= 1 for row in rows)


def test_only_texts_without_letters_are_undetermined(spark, profiles):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 = ²", "_"]
    rows = profiles.identify(documents(spark, texts, ids=[None, *[1] * 12])).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert 0 <= row.score <= 1


def test_language_is_undetermined_without_training_data(spark):
    empty_profiles = fit_language_profiles(documents(spark, [], lang=[]))
    assert empty_profiles.identify(documents(spark, ["words"])).first()[2:] == (
        "und",
        0,
    )


def test_ngram_counts_match_brute_force_across_chunks(monkeypatch):
    monkeypatch.setattr(language_id, "_CHUNK_CHARACTERS", 50)
    text = f"{TextGenerator(21).text(200)} a 1 Ünï-code"
    padded = [f"_{word}_" for word in re.findall(r"[^\W\d_]+", text.lower())]
    expected = Counter(
        word[start : start + n]
        for word in padded
        for n in range(1, 5)
        for start in range(len(word) - n + 1)
    )
    del expected["_"]
    _, counts = language_id._count_ngrams(
        language_id._to_normalized_code_points(pa.array([text]))[0]
    )
    assert np.sort(counts).tolist() == sorted(expected.values())

"""Quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Based on McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Features also
include n-grams of word shapes (case, digits, punctuation, repetition of the previous word),
which generalize to words and languages missing from the training data.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solemart.llm.arrays import (
    to_list_array,
    list_offsets,
    mix64,
    offsets_to_parent_indices,
    count_unique,
)
from solemart.llm.batches import (
    Columns,
    select_id_and_text,
    map_groups,
    map_texts,
    stored,
    with_text_metrics,
)
from solemart.llm.sampling import bounded_sample
from solemart.llm.words import WHITESPACE_TABLE, Words, ngram_hashes

FEATURE_BITS = 20
_NUM_FEATURES = 1 << FEATURE_BITS
_INTERCEPT_INDEX = _NUM_FEATURES
_NGRAM_WIDTHS = (1, 2)
# Long texts have more features than short ones, so an unconstrained intercept would bias the
# model against short texts.
_INTERCEPT_VALUE = 0.1

# Target number of feature values held in memory by each training task.
_VALUES_PER_SHARD = 2_000_000

_REPEAT_SHAPE = 1 << 24


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimizer with L1/L2 penalties and learning rate ``alpha / (beta + sqrt(sum(grad ** 2)))``."""

    alpha: float = 2.0
    beta: float = 0.5
    l1: float = 0.05
    l2: float = 0.01
    epochs: int = 5

    def weights(self, linear_acc: np.ndarray, grad_sq_acc: np.ndarray) -> np.ndarray:
        """Compute the regularized weights from each feature's linear and squared-gradient accumulators."""
        thresholded = np.sign(linear_acc) * np.maximum(np.abs(linear_acc) - self.l1, 0)
        return -thresholded / (
            (self.beta + np.sqrt(grad_sq_acc)) / self.alpha + self.l2
        )

    def fit(self, examples: pa.Table) -> Columns:
        """Train for ``epochs`` passes and return the indices and values of the non-zero weights."""
        examples = examples.sort_by("place")
        offsets = list_offsets(examples["features"].combine_chunks())[1:-1]
        features, values = (
            np.split(examples[name].combine_chunks().flatten().to_numpy(), offsets)
            for name in ("features", "values")
        )
        labels = examples["label"].to_pylist()
        linear_acc, grad_sq_acc = np.zeros((2, _NUM_FEATURES + 1))
        for _ in range(self.epochs):
            for feature_idx, row_values, label in zip(
                features, values, labels, strict=True
            ):
                old_grad_sq = grad_sq_acc[feature_idx]
                weights = self.weights(linear_acc[feature_idx], old_grad_sq)
                gradient = (_sigmoid(weights @ row_values) - label) * row_values
                grad_sq_acc[feature_idx] = new_grad_sq = old_grad_sq + gradient**2
                linear_acc[feature_idx] += (
                    gradient
                    - (new_grad_sq**0.5 - old_grad_sq**0.5) / self.alpha * weights
                )
        weights = self.weights(linear_acc, grad_sq_acc)
        return np.flatnonzero(weights), weights[weights != 0]


@dataclass(frozen=True)
class QualityModel:
    """Sparse model that stores the non-zero weights of the 2 ** ``FEATURE_BITS`` hashed features."""

    features: np.ndarray
    weights: np.ndarray

    @property
    def is_trained(self) -> bool:
        """Whether the model has any weights. An untrained model scores every text 0.5."""
        return len(self.weights) > 0

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the predicted probability of label 1 for each full text.

        Null or empty texts are scored by the intercept alone. Reads only the text and does not
        shuffle, so ids may be null or duplicated.
        """
        return with_text_metrics(
            docs, lambda texts: [self.probabilities(texts)], "score double"
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the sigmoid of the dot product of each text's sparse features and the weights."""
        dense_weights = np.zeros(_NUM_FEATURES + 1, np.float32)
        dense_weights[self.features] = self.weights
        features, values, offsets = extract_hashed_ngrams(texts)
        return _sigmoid(np.add.reduceat(dense_weights[features] * values, offsets[:-1]))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    learner: Ftrl | None = None,
) -> QualityModel:
    """Train a model from ``labels``, a table of ``doc_id`` and a ``label`` of 0 or 1.

    Samples at most ``max_examples`` labelled documents by id hash, partitions them into shards of
    bounded size, trains on each shard in one task, and averages the weights. Null ids and labels
    are dropped, and multiple labels for the same document are averaged. With no examples, the
    model has no weights and scores every text 0.5.
    """
    texts = select_id_and_text(docs)
    valid_labels = labels.groupBy("doc_id").agg(F.avg("label").alias("label")).dropna()
    sampled_labels = bounded_sample(
        valid_labels.join(texts, "doc_id", "left_semi"), ["doc_id"], max_examples
    )

    def featurize(batch: pa.RecordBatch) -> Columns:
        features, values, offsets = extract_hashed_ngrams(batch["text"])
        list_columns = to_list_array(features, offsets), to_list_array(
            values.astype(np.float32), offsets
        )
        return batch["place"], batch["label"], np.diff(offsets), *list_columns

    labelled = texts.join(F.broadcast(sampled_labels), "doc_id")
    schema = (
        "place long, label double, size long, features array<int>, values array<float>"
    )
    examples = stored(
        map_texts(
            labelled.withColumn("place", F.xxhash64("text", "doc_id")),
            featurize,
            schema,
        ),
        "examples",
    )
    num_shards = math.ceil(
        (examples.agg(F.sum("size")).first()[0] or 1) / _VALUES_PER_SHARD
    )
    sharded = examples.withColumn("shard", F.pmod("place", F.lit(num_shards)))
    shard_weights = map_groups(
        sharded, "shard", (learner or Ftrl()).fit, "feature int, weight double"
    )
    mean_weights = (
        shard_weights.groupBy("feature").agg(F.sum("weight") / num_shards).toArrow()
    )
    return QualityModel(*(column.to_numpy() for column in mean_weights.columns))


def extract_hashed_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the intercept and hashed n-gram features in CSR form: indices, values and row offsets.

    N-gram values are square roots of relative frequencies, giving unit L2 norm at any text length.
    """
    words = Words.of(texts, WHITESPACE_TABLE)
    row_starts = np.arange(len(texts) + 1) << (FEATURE_BITS + 1)
    keys = [row_starts[:-1] + _INTERCEPT_INDEX]
    ngram_totals = np.zeros(len(texts))
    hashes = words.hashes()
    hash_streams = hashes, _compute_word_shapes(words, hashes)
    for width in _NGRAM_WIDTHS:
        window_starts, offsets = words.windows(width)
        row_start = row_starts[offsets_to_parent_indices(offsets)]
        for stream in hash_streams:
            feature_idx = ngram_hashes(stream, width)[window_starts] >> (
                64 - FEATURE_BITS
            )
            keys.append(row_start + feature_idx.view(np.int64))
            ngram_totals += np.diff(offsets)
    unique_keys, counts = count_unique(np.concatenate(keys))
    row_idx, features = np.divmod(unique_keys, 2 * _NUM_FEATURES)
    values = np.sqrt(counts / np.maximum(ngram_totals, 1)[row_idx])
    values[features == _INTERCEPT_INDEX] = _INTERCEPT_VALUE
    return features, values, np.searchsorted(unique_keys, row_starts)


def _compute_word_shapes(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Hash the classes of each word's first, middle and last byte; consecutive repeats get a sentinel."""
    byte_classes = np.arange(256, dtype=np.uint64)
    for first, last in ("az", "AZ", "09"):
        byte_classes[ord(first) : ord(last) + 1] = ord(first)
    byte_classes[0x80:] = ord("a")

    first = words.edges[0::2]
    last = words.edges[1::2] - 1
    shapes = np.zeros(len(first), np.uint64)
    for byte_idx in (first, (first + last) // 2, last):
        shapes = shapes << 8 | byte_classes[words.data[byte_idx]]
    bigram_starts, _ = words.windows(2)
    shapes[bigram_starts[hashes[bigram_starts] == hashes[bigram_starts + 1]] + 1] = (
        _REPEAT_SHAPE
    )
    return mix64(shapes)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))

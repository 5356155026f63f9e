"""Train a Spark ML random forest and compile it to SQL, usable in higher-order array functions."""

import re
from collections.abc import Iterator, Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")
_LEAF_PATTERN = re.compile(r"Predict: (\d+)")


def fit_forest(
    train_df: DataFrame, features: Sequence[str], num_trees: int, max_depth: int
) -> str:
    """Fit a random forest that predicts a binary ``label`` from numeric feature columns.

    Returns a SQL lambda that maps a struct of the features to the fraction of trees voting 1.
    """
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(train_df)
    forest = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=64,
        featureSubsetStrategy="0.5",
        seed=0,
    ).fit(assembled)
    votes = (
        _subtree_to_sql(iter(tree.toDebugString.splitlines()[1:]), features)
        for tree in forest.trees
    )
    return f"features -> ({' + '.join(votes)}) / {num_trees}D"


def _subtree_to_sql(lines: Iterator[str], features: Sequence[str]) -> str:
    """Recursively convert the next If/Else subtree of ``toDebugString`` output to SQL."""
    line = next(lines)
    if leaf := _LEAF_PATTERN.search(line):
        return leaf[1]
    feature_index, threshold = _SPLIT_PATTERN.search(line).groups()
    left_sql = _subtree_to_sql(lines, features)
    next(lines)
    return f"IF(features.{features[int(feature_index)]} <= {threshold}D, {left_sql}, {_subtree_to_sql(lines, features)})"

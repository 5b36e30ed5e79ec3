"""Test the tree kernels against row-by-row reference implementations, and both forests on synthetic signals."""

from __future__ import annotations

import pickle

import numpy as np
import pytest
from pyspark.sql import functions as F

from procurelens.ml import trees
from procurelens.ml.anomaly import anomaly_score
from procurelens.ml.classifier import late_probability
from procurelens.sources.literals import literal_table
from tests.support import collect_column

FEATURE_NAMES = ["signal", "noise", "steps", "constant"]


def make_synthetic_data(num_rows, seed):
    """Generate features and labels where lateness is a noisy function of the first feature."""
    rng = np.random.default_rng(seed)
    features = np.column_stack(
        [
            *rng.normal(size=(2, num_rows)),
            rng.integers(3, size=num_rows),
            np.ones(num_rows),
        ]
    )
    return features, (features[:, 0] + 0.5 * rng.normal(size=num_rows) > 0.7).astype(
        np.int64
    )


def make_training_df(spark, features, labels):
    rows = zip(range(len(labels)), features.tolist(), labels.tolist())
    df = literal_table(spark, rows, "id int, features array<double>, is_late int")
    return df.withColumns(
        {"row_hash": F.xxhash64("id"), "indicators": F.array().cast("array<int>")}
    )


def collect_predictions(df, score_col):
    return np.array(
        collect_column(df.withColumn("score", score_col).orderBy("id"), "score")
    )


def traverse_tree(tree, row):
    node = 0
    while tree["left"][node] != node:
        node = tree[
            "right" if row[tree["feature"][node]] > tree["threshold"][node] else "left"
        ][node]
    return tree["value"][node]


@pytest.mark.parametrize("seed", range(3))
def test_each_split_minimizes_gini_impurity_for_its_feature(seed):
    features, labels = make_synthetic_data(300, seed)
    class_weights = (0.7, 1.9)
    ranked = trees.rank_values(
        features, np.empty((300, 0), np.int32), len(FEATURE_NAMES)
    )
    tree = trees.grow_classification_tree(
        ranked, labels, class_weights, 5, np.random.default_rng(seed)
    )
    bootstrap_indices = np.random.default_rng(seed).integers(300, size=300)

    def weighted_counts(rows):
        return np.bincount(labels[rows], minlength=2) * class_weights

    def gini(rows):
        return 2 * weighted_counts(rows).prod() / weighted_counts(rows).sum()

    queue = [(0, bootstrap_indices, 0)]
    for node, rows, depth in queue:
        assert depth <= 5 and tree["value"][node] == pytest.approx(
            weighted_counts(rows)[1] / weighted_counts(rows).sum()
        )
        if tree["left"][node] != node:
            values = features[rows, tree["feature"][node]]
            min_gini = min(
                gini(rows[values <= split]) + gini(rows[values > split])
                for split in np.unique(values)[:-1]
            )
            left = rows[values <= tree["threshold"][node]]
            right = rows[values > tree["threshold"][node]]
            assert gini(left) + gini(right) == pytest.approx(min_gini)
            assert tree["gain"][node] == pytest.approx(gini(rows) - min_gini)
            queue += [
                (tree["left"][node], left, depth + 1),
                (tree["right"][node], right, depth + 1),
            ]
    assert len(queue) == len(tree["value"]) > 7


def test_expected_path_lengths():
    assert [trees.expected_path_length(size) for size in (1, 2, 256)] == pytest.approx(
        [0, 1, 10.2448], abs=1e-4
    )

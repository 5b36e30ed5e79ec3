"""Histogram-based gradient boosting for binary classification, with the trees flattened into three arrays.

Every tree is complete and stored in level order: node i has children 2i + 1 and 2i + 2, and a node with insufficient
split gain sends all rows left. Prediction is therefore vectorized over all rows and trees, one NumPy step per level.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class BoostingSettings(NamedTuple):
    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    l2: float = 1.0
    min_leaf_rows: int = 3
    min_gain: float = 1.0


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


class BoostedTrees(NamedTuple):
    """A boosted tree ensemble with initial log-odds `prior`.

    `feature` and `threshold` are indexed by (tree, internal node), and `leaf` by (tree, leaf).
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    prior: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of a feature matrix."""
        n_trees, n_internal_nodes = self.feature.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(rows), n_trees), np.intp)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(rows, self.feature[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.threshold[tree, node])
        return _sigmoid(
            self.prior + self.leaf[tree, node - n_internal_nodes].sum(axis=1)
        )


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, midway between adjacent values. Unused edges are infinite."""
    edges = np.full(bins, np.inf)
    distinct = np.unique(values)
    if len(distinct) > 1:
        quantiles = np.quantile(values, np.arange(1, bins) / bins, method="lower")
        lower_idx = np.unique(
            np.minimum(np.searchsorted(distinct, quantiles), len(distinct) - 2)
        )
        edges[: len(lower_idx)] = (
            distinct[lower_idx].astype(np.float64) + distinct[lower_idx + 1]
        ) / 2
    return edges


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    grad: np.ndarray,
    hess: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin of the left child for each node in a level."""
    histograms = np.empty((3, n_nodes, len(binned), settings.bins))
    node_offset = node * settings.bins
    for feature, column in enumerate(binned):
        flat_idx = node_offset + column
        for stat, weights in enumerate((grad, hess, None)):
            histograms[stat, :, feature] = np.bincount(
                flat_idx, weights, n_nodes * settings.bins
            ).reshape(n_nodes, -1)
    left = histograms.cumsum(axis=-1)
    parent = left[..., -1:]
    right = parent - left

    def score_node(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + settings.l2)

    is_valid_split = np.minimum(left[2], right[2]) >= settings.min_leaf_rows
    gain = np.where(
        is_valid_split,
        score_node(left) + score_node(right) - score_node(parent),
        -np.inf,
    )
    feature = gain.max(axis=2).argmax(axis=1)
    gain_by_bin = gain[np.arange(n_nodes), feature]
    best_gain = gain_by_bin.max(axis=1, keepdims=True)
    # Splits across empty bins have equal gain. Pick the middle one for the widest margin on both sides.
    tie_counts = (gain_by_bin == best_gain).cumsum(axis=1)
    middle_bin = (2 * tie_counts > tie_counts[:, -1:]).argmax(axis=1)
    return feature, np.where(
        best_gain[:, 0] > settings.min_gain, middle_bin, settings.bins - 1
    )


def fit(
    rows: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Fit the ensemble by minimizing logistic loss with one Newton step per tree.

    Labels must be in [0, 1]. With no training rows, the model always predicts 0.5.
    """
    edges = np.array([_compute_bin_edges(column, settings.bins) for column in rows.T])
    binned = np.array(
        [
            np.searchsorted(upper_edges, column)
            for upper_edges, column in zip(edges, rows.T)
        ],
        np.int16,
    )
    n_leaves = 2**settings.depth
    model = BoostedTrees(
        feature=np.zeros((settings.trees, n_leaves - 1), np.intp),
        threshold=np.zeros((settings.trees, n_leaves - 1)),
        leaf=np.zeros((settings.trees, n_leaves)),
        prior=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
    )
    margins = np.full(len(labels), model.prior)
    row_idx = np.arange(len(labels))
    for tree in range(settings.trees):
        predicted = _sigmoid(margins)
        grad = predicted - labels
        hess = predicted * (1 - predicted)
        node = np.zeros(len(labels), np.intp)
        for n_nodes in 2 ** np.arange(settings.depth):
            feature, split_bin = _find_best_splits(
                binned, node, n_nodes, grad, hess, settings
            )
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            model.feature[tree, level], model.threshold[tree, level] = (
                feature,
                edges[feature, split_bin],
            )
            node = 2 * node + (binned[feature[node], row_idx] > split_bin[node])
        step = np.bincount(node, grad, n_leaves) / (
            np.bincount(node, hess, n_leaves) + settings.l2
        )
        model.leaf[tree] = -settings.learning_rate * step
        margins += model.leaf[tree, node]
    return model

"""The late-delivery classifier: a class-balanced random forest."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelens.ml import trees
from procurelens.ml.forest import Forest, Inputs, TrainingSample
from procurelens.sources.literals import literal_table


@dataclass(frozen=True)
class LateClassifier:
    """Random forest estimator for late deliveries.

    Trains on at most `max_training_rows` labelled rows, sampled by a seeded hash, so no task holds more rows than that.
    Every tree bootstraps from the full sample. The same algorithm is used regardless of input size.
    """

    trees: int = 300
    depth: int = 14
    seed: int = 42
    max_training_rows: int = 50_000

    def fit(self, sample: TrainingSample) -> Forest:
        max_depth, num_features = self.depth, sample.width

        def make_tree_builder(
            examples: trees.Examples,
        ) -> Callable[[np.random.Generator], trees.Tree]:
            ranked = trees.rank_values(
                examples.numbers, examples.indicators, num_features
            )
            class_weights = len(examples.labels) / (
                2 * np.maximum(np.bincount(examples.labels, minlength=2), 1)
            )
            return lambda rng: trees.grow_classification_tree(
                ranked, examples.labels, class_weights, max_depth, rng
            )

        return sample.grow(
            make_tree_builder, self.max_training_rows, self.trees, self.seed
        )


def late_probability(forest: Forest, inputs: Inputs = Inputs()) -> Column:
    """Return the class-weighted probability of late delivery, averaged over the trees, or 0.5 for an empty forest."""
    return F.least(forest.mean_leaf_value(without_trees=0.5, inputs=inputs), F.lit(1.0))


def feature_importance(forest: Forest, feature_names: list[str]) -> DataFrame:
    """Rank features by decrease in Gini impurity, normalized per tree and averaged over the trees that split."""
    importances = forest.gain_shares(len(feature_names))
    ranked = np.argsort(-importances, kind="stable").tolist()
    return literal_table(
        forest.table.sparkSession,
        [
            (feature_names[index], index + 1, importances[index], rank)
            for rank, index in enumerate(ranked, start=1)
        ],
        "feature_name string, feature_position int, importance double, importance_rank int",
    )

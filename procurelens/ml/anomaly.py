"""The anomaly model: an isolation forest (Liu, Ting and Zhou, "Isolation Forest", 2008)."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from procurelens.ml import trees
from procurelens.ml.forest import Forest, Inputs, TrainingSample


@dataclass(frozen=True)
class IsolationForest:
    """Isolation forest estimator. Each tree is fit on its own `sample_size` random rows, or all if there are fewer.

    Trees subsample from a pool of at most `max_training_rows`, which is itself sampled uniformly from all rows.
    """

    trees: int = 200
    sample_size: int = 256
    seed: int = 42
    max_training_rows: int = 50_000

    def fit(self, sample: TrainingSample) -> Forest:
        sample_size = self.sample_size
        num_features = sample.width

        def make_tree_builder(
            pool: trees.Examples,
        ) -> Callable[[np.random.Generator], trees.Tree]:
            def build_tree(rng: np.random.Generator) -> trees.Tree:
                rows = rng.choice(
                    len(pool.labels), min(sample_size, len(pool.labels)), replace=False
                )
                return trees.grow_isolation_tree(
                    trees.to_dense(
                        pool.numbers[rows], pool.indicators[rows], num_features
                    ),
                    rng,
                )

            return build_tree

        return sample.grow(
            make_tree_builder, self.max_training_rows, self.trees, self.seed
        )


def anomaly_score(forest: Forest, inputs: Inputs = Inputs()) -> Column:
    """Return 2^(-mean path length / expected path length), a score between 0 and 1 where higher is more anomalous."""
    return F.pow(2.0, -forest.mean_leaf_value(without_trees=1.0, inputs=inputs))

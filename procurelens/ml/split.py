"""A reproducible, stratified train/test split that preserves class proportions exactly."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.operators.quantiles import find_values_at_ranks
from procurelens.sources.scratch import COMPRESSION_OPTIONS, materialize, release

TRAIN, TEST = "train", "test"

_LOWEST_HASH, _HIGHEST_HASH = -(2**63), 2**63 - 1
# Scoring a row costs far more than reading it, so partitions must be sized by row count as well as bytes.
_STORAGE = {**COMPRESSION_OPTIONS, "maxRecordsPerFile": "25000"}


def with_row_hash(
    df: DataFrame,
    key_columns: Sequence[str],
    seed: int,
    drop_columns: Sequence[str] = (),
) -> DataFrame:
    """Add `row_hash`, a seeded hash of the row's identifying `key_columns`, and materialize without `drop_columns`."""
    # xxhash64 skips nulls, so also hash a null flag for each column.
    hash_args = ", ".join(f"{column}, {column} IS NULL" for column in key_columns)
    return materialize(
        df.withColumn("row_hash", F.expr(f"xxhash64({seed}, {hash_args})")).drop(
            *drop_columns
        ),
        _STORAGE,
    )


@dataclass(frozen=True)
class Split:
    """A fitted split: the highest test-set `row_hash` for each class of a 0/1 label, and the training row count."""

    label: str
    limits: Mapping[int, int]
    training_size: int

    @classmethod
    def fit(
        cls,
        hashed: DataFrame,
        label: str,
        test_share: float,
        margin_factor: float = 8.0,
    ) -> Split:
        """Find the hash thresholds that hold out `test_share` of each class, to the nearest row.

        Hashes are uniform, so each threshold lies within about 1 / sqrt(rows) of that fraction of the hash range. One
        scan materializes the hashes within `margin_factor` times that distance and only counts the rest. If a threshold
        falls outside that margin, the search is retried with a wider one.
        """
        labelled = hashed.where(F.col(label).isin(0, 1))
        class_sizes = {}

        def get_test_size(size: int) -> int:
            return math.floor(size * test_share + 0.5)

        def get_cutoff_ranks(label_value: int, size: int) -> list[int]:
            class_sizes[label_value] = size
            return [get_test_size(size) - 1] if get_test_size(size) else []

        margin = margin_factor / math.sqrt(hashed.count() + 1)
        low = max(_LOWEST_HASH, _LOWEST_HASH + int((test_share - margin) * 2**64))
        high = min(_HIGHEST_HASH, _LOWEST_HASH + int((test_share + margin) * 2**64))
        clamped = F.least(F.greatest("row_hash", F.lit(low)), F.lit(high))
        hash_counts = materialize(
            labelled.groupBy(label, clamped).count().toDF("series", "value", "weight")
        )
        limits = {
            value: limit
            for (value, _), limit in find_values_at_ranks(
                hash_counts, get_cutoff_ranks
            ).items()
        }
        release(hash_counts)
        if ({low, high} - {_LOWEST_HASH, _HIGHEST_HASH}) & {*limits.values()}:
            return cls.fit(hashed, label, test_share, 16 * margin_factor)
        return cls(
            label,
            limits,
            sum(size - get_test_size(size) for size in class_sizes.values()),
        )

    def transform(self, hashed: DataFrame) -> DataFrame:
        label = F.col(self.label)
        cases = [
            F.when((label == value) & (F.col("row_hash") <= limit), TEST)
            for value, limit in self.limits.items()
        ]
        return hashed.withColumn(
            "split", F.coalesce(*cases, F.when(label.isin(0, 1), TRAIN))
        )


def stratified_split(
    df: DataFrame,
    key_columns: Sequence[str],
    label: str = "is_late",
    test_share: float = 0.25,
    seed: int = 42,
) -> DataFrame:
    """Add `split` and `row_hash`, holding out the `test_share` of rows with the lowest hashes in each class.

    The split is independent of row order and file layout, and few rows are reassigned when new data arrives. Input
    rows are never sorted or shuffled. Rows without a label get a null split.
    """
    hashed = with_row_hash(df, key_columns, seed)
    return Split.fit(hashed, label, test_share).transform(hashed)

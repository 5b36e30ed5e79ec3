"""Encode the feature table as sparse vectors stored in two array columns.

`features` holds the numeric features. `indicators` holds, for each categorical column, the index of its active one-hot
indicator in the full vector, or -1 if there is none. Row size is therefore independent of category cardinality.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import batched

from pyspark.ml.feature import OneHotEncoder, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.functions.exact import zero_if_null
from procurelens.operators.joins import add_scalar_columns, union_all
from procurelens.sources.literals import literal_table
from procurelens.sources.scratch import materialize

# The model's numeric features in vector order, followed by the categorical columns to one-hot encode.
NUMERIC_FEATURES = (
    "quantity_ordered",
    "unit_price_usd",
    "total_value_usd",
    "defect_rate_pct",
    "order_value_per_unit",
    "high_value_order",
    "tier_num",
    "is_sole_source_b",
    "lead_time_days",
    "otd",
    "quality",
    "cost",
    "respons",
    "sustain",
    "composite",
    "incidents",
    "n_disruptions",
    "disruption_loss",
    "avg_dis_duration",
    "n_downstream",
    "n_upstream",
    "n_critical_edges",
    "supplier_age",
    "crit_flag",
    "unit_cost_usd",
    "bom_components",
)
CATEGORICAL_FEATURES = ("status", "risk_band", "category", "criticality")

# Spark's codegen supports at most 100 aggregation buffer fields, and the scaler needs seven per feature.
_FEATURES_PER_AGGREGATE = 9


def _position(column: str, levels: Sequence[str], offset: int) -> Column:
    """Return the one-hot index of the column's value, starting at `offset`, or -1 if it is not in `levels`."""
    level_position = F.array_position(
        F.from_json(F.lit(json.dumps(levels)), "array<string>"), F.col(column)
    )
    return (
        F.when(level_position > 0, level_position + (offset - 1))
        .otherwise(-1)
        .cast("int")
    )


@dataclass(frozen=True)
class Encoder:
    """Fills numeric nulls with 0 and one-hot encodes categorical columns. Null and unseen levels give all zeros."""

    numeric: Sequence[str]
    levels: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric: Sequence[str] = NUMERIC_FEATURES,
        categorical: Sequence[str] = CATEGORICAL_FEATURES,
    ) -> Encoder:
        """Collect the distinct non-null values of each categorical column, in code point order."""
        distinct_values = (
            df.select(F.posexplode(F.array(*categorical))).dropna().distinct().collect()
        )
        levels = {
            column: sorted(
                value for index, value in distinct_values if index == position
            )
            for position, column in enumerate(categorical)
        }
        return cls(list(numeric), levels)

    @property
    def names(self) -> list[str]:
        return [
            *self.numeric,
            *(
                f"{column}_{value}"
                for column, values in self.levels.items()
                for value in values
            ),
        ]

    def name_table(self, spark: SparkSession) -> DataFrame:
        """Return a lookup table of 1-based `feature_position` and `feature_name`."""
        return literal_table(
            spark,
            enumerate(self.names, start=1),
            "feature_position int, feature_name string",
        )

    @property
    def numbers(self) -> list[str]:
        """The SQL expression for each numeric feature."""
        return [f"coalesce(double({column}), 0)" for column in self.numeric]

    def arrays(self) -> tuple[Column, Column]:
        """Return the column expressions for `features` and `indicators`."""
        features = F.expr(f"array({', '.join(self.numbers)})")
        positions, offset = [], len(self.numeric)
        for column, values in self.levels.items():
            positions.append(_position(column, values, offset))
            offset += len(values)
        return features, F.array(*positions).cast("array<int>")

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(dict(zip(("features", "indicators"), self.arrays())))

    def to_vectors(self, encoded: DataFrame) -> DataFrame:
        """Assemble `features` and `indicators` into one MLlib vector `features`, sparse when that is more compact."""
        df = encoded.withColumn("_numbers", array_to_vector("features"))
        offset = len(self.numeric)
        df = VectorSizeHint(
            inputCol="_numbers", size=offset, handleInvalid="optimistic"
        ).transform(df)
        for index, values in enumerate(self.levels.values()):
            # Null and unseen values map to an extra level that the encoder drops. The metadata avoids a scan in `fit`.
            position = F.col("indicators")[index]
            meta = {"ml_attr": {"type": "nominal", "num_vals": len(values) + 1}}
            level = (
                F.when(position < 0, len(values))
                .otherwise(position - offset)
                .alias("_level", metadata=meta)
            )
            if values:
                indexed = df.select("*", level)
                one_hot = OneHotEncoder(
                    inputCol="_level", outputCol=f"_one_hot_{index}"
                ).fit(indexed)
                df = one_hot.transform(indexed).drop("_level")
                offset = offset + len(values)
        input_columns = df.columns[len(encoded.columns) :]
        assembler = VectorAssembler(inputCols=input_columns, outputCol="features")
        return assembler.transform(df.drop("features", "indicators")).drop(
            *input_columns
        )


@dataclass(frozen=True)
class Scaler:
    """Standardizes `features` using the training mean and population standard deviation.

    Indicators stay 0 or 1: centring would make them dense, and tree splits are scale-invariant.
    """

    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def fit(cls, train_df: DataFrame) -> Scaler | None:
        """Fit in a single aggregation, or return None for empty input. Constant features are centred but not scaled."""
        summary = Summarizer.metrics("count", "mean", "std", "min", "max").summary(
            array_to_vector(F.col("features"))
        )
        # Group by a constant so empty input returns no rows; a global summary would fail.
        rows = (
            train_df.groupBy(F.lit(True))
            .agg(summary.alias("summary"))
            .select("summary.*")
            .collect()
        )
        if not rows:
            return None
        count, *stats = rows[0]
        std_correction = math.sqrt((count - 1) / count)
        params = [
            (low, 1.0) if low == high else (mean, std * std_correction)
            for mean, std, low, high in zip(*stats)
        ]
        return cls(
            [float(mean) for mean, _ in params],
            [float(deviation) for _, deviation in params],
        )

    @classmethod
    def fit_columns(
        cls, train_df: DataFrame, feature_exprs: Sequence[str]
    ) -> Scaler | None:
        """Like `fit`, but evaluate `Encoder.numbers` on a materialized table instead of building a vector per row.

        Features are aggregated in batches, and each batch reads only the columns it needs.
        """
        agg_exprs = [
            f"array(avg({x}), stddev_pop({x}), min({x}), max({x}))"
            for x in feature_exprs
        ]
        batch_stats = [
            train_df.selectExpr(
                f"{batch_id} AS part",
                "count(*) AS size",
                f"array({', '.join(batch)}) AS figures",
            )
            for batch_id, batch in enumerate(
                batched(agg_exprs, _FEATURES_PER_AGGREGATE)
            )
        ]
        summaries = (
            sorted(union_all(batch_stats).where("size > 0").collect())
            if batch_stats
            else []
        )
        if not summaries:
            return None
        stats = [feature for summary in summaries for feature in summary.figures]
        params = [
            (low, 1.0) if low == high else (mean, deviation)
            for mean, deviation, low, high in stats
        ]
        return cls([mean for mean, _ in params], [deviation for _, deviation in params])

    def shortened(self, digits: int = 7) -> Scaler:
        """Round to `digits` significant digits, since trailing digits vary with the merge order of partial sums."""
        means, deviations = (
            [float(f"{x:.{digits}g}") for x in xs]
            for xs in (self.means, self.deviations)
        )
        return Scaler(means, deviations)

    def transform(self, df: DataFrame) -> DataFrame:
        # One expression per feature would make the generated method too long for the JVM to compile.
        means, deviations = (
            F.expr(f"array({', '.join(f'{x!r}D' for x in xs)})").cast("array<double>")
            for xs in (self.means, self.deviations)
        )
        return df.withColumn(
            "features",
            F.transform("features", lambda x, i: (x - means[i]) / deviations[i]),
        )


def summarize_features(
    vectors: DataFrame, feature_names: DataFrame, label: str = "is_late"
) -> DataFrame:
    """Return the non-zero count, overall mean and mean over late rows for each feature in `Encoder.name_table`.

    `features` must hold MLlib vectors. Only their explicitly stored entries are processed.
    """
    # Prepend a 1 at position 0 so the same pass also counts total rows and late rows.
    entries = vectors.select(
        label, F.unwrap_udt("features").alias("vector")
    ).selectExpr(
        label,
        "vector.indices",
        "posexplode(concat(array(1D), coalesce(vector.values, array()))) AS (entry, value)",
    )
    sums = entries.groupBy(
        F.expr("coalesce(get(indices, entry - 1) + 1, entry) AS feature_position")
    ).agg(
        F.count_if(F.col("value") != 0).alias("nonzero_rows"),
        F.sum("value").alias("total"),
        F.sum(F.col("value") * F.col(label)).alias("late_total"),
    )
    sums = materialize(sums)
    row_counts = sums.where("feature_position = 0").selectExpr(
        "total AS size", "late_total AS late_size"
    )
    return (
        add_scalar_columns(
            feature_names.join(sums, "feature_position", "left"), row_counts
        )
        .select(
            *feature_names.columns,
            zero_if_null("nonzero_rows").alias("nonzero_rows"),
            F.try_divide(zero_if_null("total"), "size").alias("mean_value"),
            F.try_divide(zero_if_null("late_total"), "late_size").alias(
                "mean_when_late"
            ),
        )
        .orderBy("feature_position")
    )

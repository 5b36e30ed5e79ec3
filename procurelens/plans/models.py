"""Reports that train a model and return its results without publishing any artifacts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.functions.predicates import indicator
from procurelens.ml.anomaly import IsolationForest, anomaly_score
from procurelens.ml.classifier import (
    LateClassifier,
    feature_importance,
    late_probability,
)
from procurelens.ml.forest import Forest
from procurelens.ml.risk_model import (
    Preprocessing,
    TrainingSettings,
    enrich,
    prepare_examples,
)
from procurelens.operators import scoring
from procurelens.sources.scratch import materialize
from procurelens.sources.star import read_star

POST_DELIVERY_COLUMNS = ("defect_rate_pct", "status")


def _learn(
    enriched: DataFrame,
    settings: TrainingSettings,
    estimator: LateClassifier | IsolationForest,
    passthrough_columns: Sequence[str] | None = None,
) -> tuple[DataFrame, Preprocessing, Forest]:
    """Fit `estimator` and return the examples (with `passthrough_columns`), the preprocessing and the forest."""
    examples, preprocessing = prepare_examples(enriched, settings, passthrough_columns)
    return (
        examples,
        preprocessing,
        estimator.fit(preprocessing.sample(examples, estimator.max_training_rows)),
    )


def order_anomaly_scores(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Return each order's isolation forest anomaly score, raw and scaled to 0..100. The label is not a feature."""
    passthrough_columns = ("po_id", "supplier_id", "total_value_usd")
    examples, preprocessing, forest = _learn(
        enrich(read_star(spark, data_dir)),
        settings,
        settings.detector,
        passthrough_columns,
    )
    score = anomaly_score(forest, preprocessing.inputs).alias("anomaly_score")
    scores = materialize(examples.select(*passthrough_columns, score))
    score_range = scoring.anomaly_extent(scores)
    return scores.withColumn(
        "anomaly_score_norm",
        scoring.normalize_anomaly_score(F.col("anomaly_score"), score_range),
    )


def late_feature_importance(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Rank the late-delivery classifier's features by importance."""
    _, preprocessing, forest = _learn(
        enrich(read_star(spark, data_dir)), settings, settings.classifier
    )
    return feature_importance(forest, preprocessing.encoder.names)


def open_order_late_forecast(
    spark: SparkSession,
    data_dir: str,
    settings: TrainingSettings = TrainingSettings(),
    threshold: float = scoring.INTERVENTION_THRESHOLD,
) -> DataFrame:
    """Predict which in-transit orders will arrive late, excluding post-delivery columns to avoid target leakage.

    In-transit orders have no label yet, so they are assigned the `open` split and excluded from training and testing.
    """
    settings = replace(
        settings,
        numeric=[
            name for name in settings.numeric if name not in POST_DELIVERY_COLUMNS
        ],
        categorical=[
            name for name in settings.categorical if name not in POST_DELIVERY_COLUMNS
        ],
    )
    label = F.when(~F.col("status").eqNullSafe("In Transit"), F.col("is_late"))
    enriched = enrich(read_star(spark, data_dir)).withColumn("is_late", label)
    passthrough_columns = ("po_id", "supplier_id", "status")
    examples, preprocessing, forest = _learn(
        enriched, settings, settings.classifier, passthrough_columns
    )
    probability = late_probability(forest, preprocessing.inputs)
    return (
        examples.fillna("open", subset="split")
        .select(
            *passthrough_columns,
            "is_late",
            "split",
            probability.alias("late_probability"),
        )
        .withColumn("intervene", indicator(F.col("late_probability") >= threshold))
    )

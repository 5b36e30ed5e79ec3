"""Jobs that train and evaluate the models and use them to score orders."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.functions.predicates import indicator
from procurelens.ml.classifier import feature_importance
from procurelens.ml.encoding import Encoder, summarize_features
from procurelens.ml.risk_model import (
    MODEL_PARTS,
    RiskModel,
    TrainingSettings,
    enrich,
    prepare_examples,
    materialize_supplier_profile,
)
from procurelens.ml.split import TEST
from procurelens.operators import evaluation, reporting, scoring
from procurelens.operators.features import PROFILE_ATTRIBUTES, get_observed_categories
from procurelens.operators.joins import add_scalar_columns
from procurelens.plans.features import load_orders_with_counts, order_feature_table
from procurelens.schema import ORDER_UPDATES, ORDERS
from procurelens.session import run_concurrently, small_input_partitions
from procurelens.sources import files
from procurelens.sources.scratch import (
    COMPRESSION_OPTIONS,
    materialize,
    new_scratch_path,
)
from procurelens.sources.star import StarSchema, read_raw, read_star

MODEL = "model"
SCORED_ORDERS = "scored_orders"
TOP_RISK_ORDERS = "top_risk_orders"
SUPPLIER_RANKING = "supplier_risk_ranking"
FEATURE_IMPORTANCE = "feature_importance"
METRICS = "metrics"
TRAINING_DATASETS = (
    *(files.join_path(MODEL, part) for part in MODEL_PARTS),
    SCORED_ORDERS,
    TOP_RISK_ORDERS,
    SUPPLIER_RANKING,
    FEATURE_IMPORTANCE,
    METRICS,
)

_SCORE_COLUMNS = ("late_probability", "anomaly_score")
_RANKING_ONLY_COLUMNS = [
    name
    for name in scoring.SUPPLIER_DESCRIPTION_COLUMNS
    if name not in PROFILE_ATTRIBUTES
]


def order_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one labelled MLlib vector per order and the ordered feature names; return a summary per feature."""
    output_dir = output_dir or new_scratch_path(spark, "features")
    star = read_star(spark, data_dir)
    orders_with_counts = load_orders_with_counts(star, "product_id", "status")
    feature_table = order_feature_table(spark, data_dir, orders_with_counts)
    encoder = Encoder.fit(
        get_observed_categories(orders_with_counts, star.suppliers, star.products)
    )
    vectors = encoder.to_vectors(encoder.transform(feature_table)).select(
        "po_id", "is_late", "features"
    )
    vectors = files.publish_parquet(vectors, output_dir, "feature_vectors")
    feature_names = files.publish_parquet(
        encoder.name_table(spark).coalesce(1), output_dir, "feature_names"
    )
    return summarize_features(vectors, feature_names)


def _train(
    enriched: DataFrame, settings: TrainingSettings, kept: Sequence[str]
) -> tuple[DataFrame, RiskModel]:
    examples, preprocessing = prepare_examples(enriched, settings, kept)
    return examples, RiskModel.fit(examples, preprocessing, settings)


def _filter_test_rows(examples: DataFrame) -> DataFrame:
    return examples.where(F.col("split") == TEST)


def _classifier_confusion_matrix(test_df: DataFrame) -> DataFrame:
    """Compute the confusion matrix at the classifier's default threshold: late only if the probability exceeds 0.5."""
    prediction = indicator(F.col("late_probability") > 0.5)
    return evaluation.confusion_matrix(
        test_df.withColumn("verdict", prediction), "verdict"
    )


def _with_classification_metrics(confusion: DataFrame) -> DataFrame:
    return confusion.withColumns(
        {
            f"rf_{name}": metric
            for name, metric in evaluation.positive_class_metrics().items()
        }
    )


def _compute_ranking_metrics(threshold_counts: DataFrame) -> DataFrame:
    """Return one row of late-order ranking metrics for the classifier (rf) and the anomaly model (iso)."""
    return evaluation.ranking_metrics(threshold_counts, _SCORE_COLUMNS).selectExpr(
        "max(roc_auc) FILTER (WHERE score_name = 'late_probability') AS rf_auc",
        "max(average_precision) FILTER (WHERE score_name = 'late_probability') AS rf_ap",
        "max(roc_auc) FILTER (WHERE score_name = 'anomaly_score') AS iso_auc",
    )


def _write_model(model: RiskModel, output_dir: str) -> None:
    model.save(files.join_path(output_dir, MODEL))
    importance = feature_importance(model.classifier, model.feature_names)
    files.publish_parquet(importance.coalesce(1), output_dir, FEATURE_IMPORTANCE)


def _write_metrics(star: StarSchema, scored: DataFrame, output_dir: str) -> None:
    """Write the metrics document, combining three single-row results that are computed concurrently."""
    spark = scored.sparkSession
    test_df = _filter_test_rows(scored)
    metric_tables = run_concurrently(
        spark,
        lambda: reporting.portfolio_metrics(
            scored, star.suppliers, star.disruptions
        ).toArrow(),
        lambda: _with_classification_metrics(
            _classifier_confusion_matrix(test_df)
        ).toArrow(),
        lambda: _compute_ranking_metrics(
            evaluation.counts_by_threshold(test_df, _SCORE_COLUMNS)
        ).toArrow(),
    )
    metrics = spark.createDataFrame(
        pa.table(
            {
                name: table[name]
                for table in metric_tables
                for name in table.column_names
            }
        )
    )
    files.publish_json(
        metrics.withColumn("model_auc", F.col("rf_auc")), output_dir, METRICS
    )


def train_and_score_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
    orders: DataFrame | None = None,
) -> DataFrame:
    """Train both models and assign every order a risk score and level; return the scored orders with their `split`.

    Also writes the model, its feature importances, the 500 riskiest orders, the supplier risk ranking and a metrics
    document, in which the models are evaluated on the test split only.

    Pass deduplicated `orders` to override those in `data_dir`. Any extra columns are written with the scores.
    """
    output_dir = output_dir or new_scratch_path(spark, "training")
    star = read_star(spark, data_dir)
    columns = ORDERS.columns if orders is None else orders.columns
    profile = materialize_supplier_profile(star, _RANKING_ONLY_COLUMNS)
    examples, model = _train(
        enrich(star, orders, profile=profile.drop(*_RANKING_ONLY_COLUMNS)),
        settings,
        columns,
    )
    with small_input_partitions(spark):
        predictions = materialize(
            model.predict(examples).select(
                *columns, *_SCORE_COLUMNS, "is_late", "split"
            ),
            COMPRESSION_OPTIONS,
        )
    model = replace(model, anomaly_extent=scoring.anomaly_extent(predictions))
    scored = scoring.with_risk(predictions, model.anomaly_extent)
    published_scores, *_ = run_concurrently(
        spark,
        lambda: files.publish_parquet(scored, output_dir, SCORED_ORDERS),
        lambda: files.write_csv(
            scoring.top_risk_orders(scored), output_dir, TOP_RISK_ORDERS
        ),
        lambda: files.write_csv(
            scoring.rank_supplier_risk_from_profile(scored, profile),
            output_dir,
            SUPPLIER_RANKING,
        ),
        lambda: _write_metrics(star, scored, output_dir),
        lambda: _write_model(model, output_dir),
    )
    return published_scores.select(*scoring.SCORED_COLUMNS, "split")


def read_scores(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the scored orders, with all columns, that an earlier job wrote to `output_dir`."""
    return spark.read.parquet(
        files.require_committed(
            spark, files.join_path(output_dir, SCORED_ORDERS), "a scoring job"
        )
    )


def read_rankings(
    star: StarSchema, scored: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the supplier risk ranking and riskiest orders that `train_and_score_orders` wrote for `scored`, unsorted."""

    def read_dataset(name: str, template_df: DataFrame) -> DataFrame:
        path = files.require_committed(
            template_df.sparkSession,
            files.join_path(output_dir, name),
            "the training job",
        )
        return files.read_csv(template_df.sparkSession, path, template_df.schema)

    ranking = scoring.supplier_risk_ranking(
        scored, star.suppliers, star.scorecards, star.disruptions
    )
    return read_dataset(SUPPLIER_RANKING, ranking), read_dataset(
        TOP_RISK_ORDERS, scoring.top_risk_orders(scored)
    )


def read_metrics(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the metrics document that `train_and_score_orders` wrote to `output_dir`."""
    schema = """
        total_orders bigint, late_orders bigint, late_rate_pct double, high_risk_orders bigint, critical_orders bigint,
        suppliers bigint, disruption_events bigint, disruption_loss_usd decimal(28,2),
        rf_precision double, rf_recall double, rf_f1 double, rf_auc double, rf_ap double, iso_auc double,
        model_auc double
    """
    path = files.require_committed(
        spark, files.join_path(output_dir, METRICS), "the training job"
    )
    return files.read_json(spark, path, schema)


def late_model_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train both models and evaluate them on the test split; return the metrics as a single row.

    Writes both models' ROC points and the classifier's precision-recall points and per-class report.
    """
    output_dir = output_dir or new_scratch_path(spark, "evaluation")
    examples, model = _train(enrich(read_star(spark, data_dir)), settings, kept=())
    test_df = materialize(
        model.predict(_filter_test_rows(examples)).select(*_SCORE_COLUMNS, "is_late")
    )
    confusion = _classifier_confusion_matrix(test_df)
    threshold_counts = materialize(
        evaluation.counts_by_threshold(test_df, _SCORE_COLUMNS)
    )
    precision_recall = evaluation.precision_recall_curve(
        threshold_counts.where(F.col("score_name") == "late_probability")
    )
    run_concurrently(
        spark,
        lambda: files.write_csv(
            evaluation.roc_curve(threshold_counts), output_dir, "roc_points"
        ),
        lambda: files.write_csv(
            precision_recall, output_dir, "precision_recall_points"
        ),
        lambda: files.write_csv(
            evaluation.classification_report(confusion), output_dir, "class_report"
        ),
    )
    order_counts = examples.selectExpr(
        "count(*) AS total_orders", "count_if(is_late = 1) AS late_orders"
    )
    return add_scalar_columns(
        order_counts,
        _with_classification_metrics(confusion),
        _compute_ranking_metrics(threshold_counts),
    )


def train_and_save(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    settings: TrainingSettings = TrainingSettings(),
) -> str:
    """Train on the order history, save only the model, and return the model directory."""
    examples, model = _train(enrich(read_star(spark, data_dir)), settings, kept=())
    model_dir = files.join_path(output_dir, MODEL)
    replace(model, anomaly_extent=scoring.anomaly_extent(model.predict(examples))).save(
        model_dir
    )
    return model_dir


def score_updates(
    spark: SparkSession, data_dir: str, model_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Score every order version in the update feed with a saved model, without refitting."""
    updates = enrich(
        read_star(spark, data_dir),
        read_raw(spark, data_dir, ORDER_UPDATES),
        drop_repeats=True,
    )
    return (
        RiskModel.load(spark, model_dir)
        .transform(updates)
        .select("update_id", "po_id", "supplier_id", "is_late", *_SCORE_COLUMNS)
        .withColumn("predicted_late", indicator(F.col("late_probability") >= threshold))
    )


def score_with_saved_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train on the order history, save the model, then reload it to score the update feed."""
    model_dir = train_and_save(
        spark, data_dir, output_dir or new_scratch_path(spark, "training"), settings
    )
    return score_updates(spark, data_dir, model_dir)

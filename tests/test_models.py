"""Tests for the model jobs with default settings: held-out accuracy, consistency and model persistence."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from procurelens.errors import MissingInputError
from procurelens.jobs import training
from procurelens.ml.anomaly import IsolationForest
from procurelens.ml.classifier import LateClassifier
from procurelens.ml.encoding import NUMERIC_FEATURES
from procurelens.ml.risk_model import (
    RiskModel,
    TrainingSettings,
    enrich,
    prepare_examples,
    filter_training_rows,
)
from procurelens.operators.scoring import ORDER_FACT_COLUMNS
from procurelens.plans import models
from procurelens.plans.features_sql import ORDER_FEATURE_TABLE_SQL, SUPPLIER_PROFILE_SQL
from procurelens.plans.shared_sql import CLEAN_TABLES_CTES
from procurelens.sources import files
from procurelens.sources.star import read_star
from tests.support import (
    assert_same_rows,
    collect_column,
    brute_force_roc_auc,
    collect_rows,
    run_sql,
    arrow_to_tuples,
)

FAST_TRAINING_SETTINGS = TrainingSettings(
    classifier=LateClassifier(trees=8), detector=IsolationForest(trees=8)
)


def check_against_on_time_baseline(data_dir, held_out_pdf):
    """Assert that ROC AUC exceeds 0.55 and trails the supplier on-time baseline by less than 0.05, then return it."""
    otd = held_out_pdf.merge(
        run_sql(data_dir, SUPPLIER_PROFILE_SQL).to_pandas(), "left", "supplier_id"
    ).otd.fillna(0)
    auc = brute_force_roc_auc(held_out_pdf.is_late, held_out_pdf.late_probability)
    assert auc > max(0.55, brute_force_roc_auc(held_out_pdf.is_late, -otd) - 0.05)
    return auc


@pytest.fixture(scope="module")
def trained(spark, sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("trained")
    return (
        training.train_and_score_orders(spark, sample_dir, str(output_dir)),
        output_dir,
    )


def test_every_distinct_order_is_scored_once(trained, sample_dir):
    expected = run_sql(
        sample_dir,
        f"{CLEAN_TABLES_CTES} SELECT {', '.join(ORDER_FACT_COLUMNS)}, is_late FROM po",
    )
    assert_same_rows(
        collect_rows(trained[0], *ORDER_FACT_COLUMNS, "is_late"),
        arrow_to_tuples(expected),
    )


def test_scores_risk_levels_and_predictions_are_consistent(trained):
    scored_pdf = trained[0].drop(*ORDER_FACT_COLUMNS).toPandas()
    assert (
        scored_pdf.notna().all(axis=None)
        and scored_pdf.late_probability.between(0, 1).all()
    )
    assert (
        scored_pdf.anomaly_score_norm.min(),
        scored_pdf.anomaly_score_norm.max(),
    ) == (0, 100)
    assert (
        scored_pdf.risk_score
        - 70 * scored_pdf.late_probability
        - 0.3 * scored_pdf.anomaly_score_norm
    ).abs().max() < 0.005001
    levels = pd.cut(
        scored_pdf.risk_score,
        [-np.inf, 25, 50, 75, np.inf],
        labels=["Low", "Medium", "High", "Critical"],
    )
    assert (scored_pdf.risk_level == levels).all() and (
        scored_pdf.predicted_late == (scored_pdf.late_probability >= 0.5)
    ).all()


def test_saved_metrics_are_computed_on_held_out_rows(trained, sample_dir):
    scored_df, output_dir = trained
    held_out_pdf = scored_df.where("split = 'test'").toPandas()
    (metrics_file,) = (output_dir / training.METRICS).glob("*.json")
    metrics = json.loads(metrics_file.read_text())
    assert metrics["model_auc"] == round(
        check_against_on_time_baseline(sample_dir, held_out_pdf), 4
    )
    assert (
        metrics["tp"]
        == ((held_out_pdf.late_probability > 0.5) & (held_out_pdf.is_late == 1)).sum()
    )
    assert metrics["total_orders"] == scored_df.count()


def test_retraining_for_evaluation_reproduces_metrics(
    spark, trained, sample_dir, tmp_path
):
    metrics = (
        training.late_model_evaluation(spark, sample_dir, str(tmp_path))
        .first()
        .asDict()
    )
    (metrics_file,) = (trained[1] / training.METRICS).glob("*.json")
    assert metrics.items() <= json.loads(metrics_file.read_text()).items()
    assert abs(metrics["tp"] + metrics["fn"] - metrics["late_orders"] / 4) <= 0.5
    assert metrics["rf_precision"] == round(
        metrics["tp"] / (metrics["tp"] + metrics["fp"]), 4
    )
    output_names = ("roc_points", "precision_recall_points", "class_report")
    roc_df, precision_recall_df, report_df = (
        files.read_csv(spark, str(tmp_path / name)) for name in output_names
    )
    assert set(collect_column(roc_df, "score_name")) == {
        "late_probability",
        "anomaly_score",
    }
    assert set(collect_column(precision_recall_df, "score_name")) == {
        "late_probability"
    }
    assert collect_column(report_df.where("class_name = 'late'"), "f1") == [
        metrics["rf_f1"]
    ]


def test_saved_model_scores_order_updates(spark, trained, sample_dir):
    scored_pdf = training.score_updates(
        spark, sample_dir, str(trained[1] / training.MODEL)
    ).toPandas()
    assert_same_rows(
        zip(scored_pdf.update_id),
        arrow_to_tuples(
            run_sql(sample_dir, "SELECT DISTINCT update_id FROM order_updates")
        ),
    )
    assert scored_pdf.anomaly_score.between(0, 1).all()
    check_against_on_time_baseline(sample_dir, scored_pdf)


def test_forecast_excludes_open_orders_from_training(spark, sample_dir):
    forecast_pdf = models.open_order_late_forecast(spark, sample_dir).toPandas()
    is_open = forecast_pdf.status == "In Transit"
    assert (
        is_open.any()
        and is_open.equals(forecast_pdf.split == "open")
        and is_open.equals(forecast_pdf.is_late.isna())
    )
    assert (forecast_pdf.intervene == (forecast_pdf.late_probability >= 0.23)).all()
    check_against_on_time_baseline(
        sample_dir, forecast_pdf[forecast_pdf.split == "test"]
    )


def test_orders_with_several_extreme_features_are_more_anomalous(spark, sample_dir):
    features_pdf = run_sql(sample_dir, ORDER_FEATURE_TABLE_SQL).to_pandas()
    numeric_pdf = features_pdf[list(NUMERIC_FEATURES)].astype(float).fillna(0)
    features_pdf["extremes"] = (
        (numeric_pdf - numeric_pdf.mean()).abs() > 2 * numeric_pdf.std()
    ).sum(axis=1)
    scored_pdf = models.order_anomaly_scores(spark, sample_dir).toPandas()
    assert (
        len(scored_pdf) == len(features_pdf)
        and scored_pdf.anomaly_score.between(0, 1).all()
    )
    joined_pdf = scored_pdf.drop_duplicates("po_id", keep=False).merge(
        features_pdf, on="po_id"
    )
    assert (
        joined_pdf[joined_pdf.extremes >= 3].anomaly_score.mean()
        > joined_pdf[joined_pdf.extremes == 0].anomaly_score.mean()
    )


def test_importances_cover_every_feature_without_target_leakage(spark, small_dir):
    ranking_pdf = models.late_feature_importance(spark, small_dir).toPandas()
    assert (
        ranking_pdf.importance.sum() == pytest.approx(1)
        and ranking_pdf.importance.is_monotonic_decreasing
    )
    assert (
        list(ranking_pdf.importance_rank)
        == sorted(ranking_pdf.feature_position)
        == list(range(1, len(ranking_pdf) + 1))
    )
    assert (
        tuple(ranking_pdf.sort_values("feature_position").feature_name[:26])
        == NUMERIC_FEATURES
    )
    assert not ranking_pdf.feature_name.str.match(
        "delay_days|actual_delivery|on_time_delivery"
    ).any()


def test_model_with_capped_training_rows_scores_every_order_and_meets_baseline(
    spark, sample_dir
):
    settings = TrainingSettings(classifier=LateClassifier(max_training_rows=2_000))
    scored_df = training.train_and_score_orders(spark, sample_dir, settings=settings)
    assert scored_df.count() == read_star(spark, sample_dir).orders.count() > 5 * 2_000
    check_against_on_time_baseline(
        sample_dir, scored_df.where("split = 'test'").toPandas()
    )


def test_held_out_and_open_rows_do_not_affect_fitted_forests(spark, awkward_dir):
    label_expr = F.expr("if(status = 'In Transit', NULL, is_late)")
    orders_df = enrich(read_star(spark, awkward_dir)).withColumn("is_late", label_expr)
    examples_df, preprocessing = prepare_examples(orders_df, FAST_TRAINING_SETTINGS)

    def fit_and_get_checksums(perturb_condition):
        perturbed_columns = {
            "features": F.expr(f"if({perturb_condition}, reverse(features), features)"),
            "is_late": F.expr(
                f"if({perturb_condition}, 1 - coalesce(is_late, 0), is_late)"
            ),
        }
        model = RiskModel.fit(
            examples_df.withColumns(perturbed_columns),
            preprocessing,
            FAST_TRAINING_SETTINGS,
        )
        return {model.classifier.checksum, model.detector.checksum}

    assert set(collect_column(examples_df, "split")) == {"train", "test", None}
    assert (
        baseline_checksums := fit_and_get_checksums("false")
    ) == fit_and_get_checksums("NOT split <=> 'train'")
    assert not baseline_checksums & fit_and_get_checksums("split = 'train'")


def test_loaded_model_matches_original_and_mismatched_artifacts_are_rejected(
    spark, awkward_dir, tmp_path
):
    orders_df = enrich(read_star(spark, awkward_dir))
    examples_df, preprocessing = prepare_examples(orders_df, FAST_TRAINING_SETTINGS)
    assert np.mean(
        collect_column(filter_training_rows(examples_df), "features"), axis=0
    ) == pytest.approx(0, abs=1e-5)
    model = RiskModel.fit(examples_df, preprocessing, FAST_TRAINING_SETTINGS)
    for _ in range(2):
        model.save(str(tmp_path))
    loaded_model = RiskModel.load(spark, str(tmp_path))
    assert loaded_model.preprocessing == model.preprocessing
    columns = (*ORDER_FACT_COLUMNS, "late_probability", "anomaly_score")
    expected = collect_rows(model.predict(examples_df), *columns)
    assert_same_rows(
        collect_rows(loaded_model.transform(orders_df), *columns), expected
    )
    assert set(
        collect_rows(
            loaded_model.transform(orders_df.orderBy("po_id").limit(1)), *columns
        )
    ) < set(expected)

    files.publish_parquet(model.detector.table, str(tmp_path), "late_classifier")
    with pytest.raises(MissingInputError, match="do not belong"):
        RiskModel.load(spark, str(tmp_path))


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("job", "source"),
    [
        (training.train_and_score_orders, "fact_purchase_orders"),
        (models.open_order_late_forecast, "fact_purchase_orders"),
        (training.score_with_saved_models, "order_updates"),
    ],
)
def test_edge_case_and_empty_inputs_yield_valid_probabilities(
    request, spark, tables, job, source
):
    data_dir = request.getfixturevalue(tables)
    probabilities = collect_column(
        job(spark, data_dir, settings=FAST_TRAINING_SETTINGS), "late_probability"
    )
    assert (
        len(probabilities)
        == run_sql(data_dir, f"SELECT DISTINCT * FROM {source}").num_rows
    )
    assert all(0 <= probability <= 1 for probability in probabilities)

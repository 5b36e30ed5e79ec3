"""Test that training, scoring and reporting avoid recomputation without changing results. All data is synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from procurelens.jobs import publishing, training
from procurelens.ml import trees
from procurelens.ml.anomaly import IsolationForest, anomaly_score
from procurelens.ml.classifier import LateClassifier, late_probability
from procurelens.ml.encoding import Encoder, Scaler
from procurelens.ml.risk_model import RiskModel, TrainingSettings, enrich
from procurelens.operators import scoring
from procurelens.session import small_input_partitions
from procurelens.sources import files
from procurelens.sources.star import read_star
from tests.support import assert_same_rows, get_executed_plan, collect_rows

FAST_TRAINING_SETTINGS = TrainingSettings(
    classifier=LateClassifier(trees=8), detector=IsolationForest(trees=8)
)


@pytest.fixture(scope="module")
def trained_dir(spark, awkward_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("trained"))
    training.train_and_score_orders(
        spark, awkward_dir, output_dir, FAST_TRAINING_SETTINGS
    )
    return output_dir


def test_in_task_scaling_matches_scores_from_prescaled_features(
    spark, awkward_dir, trained_dir
):
    model = RiskModel.load(spark, files.join_path(trained_dir, training.MODEL))
    scored_df = model.transform(enrich(read_star(spark, awkward_dir)))
    actual_df = scored_df.select("late_probability", "anomaly_score")
    expected_df = scored_df.select(
        late_probability(model.classifier), anomaly_score(model.detector)
    )
    assert "lambdafunction" not in get_executed_plan(actual_df)
    assert sorted(collect_rows(actual_df)) == sorted(collect_rows(expected_df))


def test_scaler_fit_on_columns_matches_fit_on_vectors(spark):
    column_exprs = [f"nullif(id * id % {2 + 7 * i}, 1) / 3 AS x{i}" for i in range(20)]
    df = spark.range(211).selectExpr(*column_exprs, "0.1D AS constant")
    encoder = Encoder(df.columns)
    actual = Scaler.fit_columns(df, encoder.numbers)
    expected = Scaler.fit(encoder.transform(df))
    assert actual.shortened() == expected.shortened() and (
        actual.means[-1],
        actual.deviations[-1],
    ) == (0.1, 1.0)
    assert Scaler.fit_columns(df.limit(0), encoder.numbers) is None


@pytest.mark.parametrize(("setting", "inside"), [("128m", 16 * 2**20), ("1m", 2**20)])
def test_small_input_partitions_caps_partition_size_and_restores_config(
    spark, configure, setting, inside
):
    configure({"spark.sql.files.maxPartitionBytes": setting})
    with small_input_partitions(spark):
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == str(inside)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == setting


def test_supplier_ranking_from_profile_matches_ranking_from_history(
    spark, awkward_dir, trained_dir
):
    star = read_star(spark, awkward_dir)
    scored_df = training.read_scores(spark, trained_dir)
    actual_df, _ = training.read_rankings(star, scored_df, trained_dir)
    expected_df = scoring.supplier_risk_ranking(
        scored_df, star.suppliers, star.scorecards, star.disruptions
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


def test_report_reuses_rankings_written_by_training(
    spark, awkward_dir, trained_dir, monkeypatch
):
    star = read_star(spark, awkward_dir)
    scored_df = training.read_scores(spark, trained_dir)
    sources_by_table = {}
    original_publish_csv = files.publish_csv

    def publish_csv_spy(df, folder, name):
        sources_by_table[name] = {path.split("/")[-2] for path in df.inputFiles()}
        return original_publish_csv(df, folder, name)

    monkeypatch.setattr(files, "publish_csv", publish_csv_spy)
    tables = publishing.write_report_tables(spark, star, trained_dir)
    ranking_df = scoring.supplier_risk_ranking(
        scored_df, star.suppliers, star.scorecards, star.disruptions
    )

    assert collect_rows(tables["top_risk_suppliers"]) == collect_rows(
        ranking_df.limit(40)
    )
    assert collect_rows(tables["top_risk_orders"]) == collect_rows(
        scoring.top_risk_orders(scored_df, 200)
    )
    assert sources_by_table["top_risk_suppliers"] == {training.SUPPLIER_RANKING}
    assert sources_by_table["top_risk_orders"] == {training.TOP_RISK_ORDERS}

"""Test the weekly refresh pipeline, its published outputs and the CLI."""

from __future__ import annotations

import json
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from procurelens import cli
from procurelens.errors import MissingInputError
from procurelens.jobs import exports, publishing, training
from procurelens.jobs.refresh import STAGES, RefreshPipeline, weekly_refresh_run
from procurelens.operators.thresholds import MisclassificationCosts
from procurelens.plans.inventory_sql import INVENTORY_KPIS_SQL
from procurelens.plans.risk_sql import PORTFOLIO_METRICS_SQL
from procurelens.registry import discover_queries
from procurelens.sources.catalog import register_views
from procurelens.sources.star import read_star
from tests.plain_reports import ReferenceReports
from tests.support import collect_rows, run_sql


@pytest.fixture(scope="module")
def unbroken(spark, small_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("refresh")
    return weekly_refresh_run(spark, small_dir, str(output_dir)).first(), output_dir


def read_datasets(output_dir):
    """Return the sorted records of each dataset under a directory, regardless of how they are split into files."""
    datasets = {}
    for path in output_dir.rglob("part-*"):
        if path.suffix == ".parquet":
            records = map(repr, pq.read_table(path).to_pylist())
        else:
            records = path.read_text().splitlines()[path.suffix == ".csv" :]
        datasets.setdefault(str(path.parent.relative_to(output_dir)), []).extend(
            records
        )
    return {name: sorted(records) for name, records in datasets.items()}


def read_json_document(output_dir, name):
    (path,) = (output_dir / name).glob("*.json")
    return json.loads(path.read_text())


def cheapest(scores):
    """Return the minimum misclassification cost and its threshold, found by brute force."""
    late, on_time = (
        scores.late_probability[scores.is_late == label] for label in (1, 0)
    )
    thresholds = [pct / 100 for pct in range(5, 96)]
    return min(
        (12_000 * (late < t).sum() + 600 * (on_time >= t).sum(), t) for t in thresholds
    )


def test_summary_matches_source_tables_and_written_scores(unbroken, small_dir):
    summary, output_dir = unbroken
    model_columns = ["high_risk_orders", "critical_orders"]
    expected = (
        run_sql(small_dir, PORTFOLIO_METRICS_SQL)
        .drop_columns(model_columns)
        .to_pylist()[0]
    )
    expected |= (
        run_sql(small_dir, INVENTORY_KPIS_SQL)
        .select(["total_sku_lines", "below_reorder"])
        .to_pylist()[0]
    )
    assert expected.items() <= summary.asDict().items()
    scores = pq.read_table(output_dir / training.SCORED_ORDERS).to_pandas()
    assert (summary.expected_cost_usd, summary.recommended_threshold) == cheapest(
        scores
    )
    assert [summary.high_risk_orders, summary.critical_orders] == [
        (scores.risk_score > t).sum() for t in (50, 75)
    ]


def test_refresh_publishes_expected_outputs(unbroken):
    summary, output_dir = unbroken
    datasets = read_datasets(output_dir)
    assert [
        sum(name.startswith(f"{prefix}/") for name in datasets)
        for prefix in ("bi", "report", "sql")
    ] == [7, 6, 7]
    for name, row_count in {
        "top_risk_orders": 500,
        "report/top_risk_orders": 200,
        "threshold_sweep": 91,
    }.items():
        assert len(datasets[name]) == row_count
    assert sum(line.startswith("-- ") for line in datasets["sql/queries"]) == 5
    policy = read_json_document(output_dir, publishing.POLICY)
    dashboard = read_json_document(output_dir, publishing.DASHBOARD)
    assert policy["cost_assumptions"] == {
        "missed_late_usd": 12_000,
        "false_intervention_usd": 600,
    }
    assert list(policy["tier_actions"]) == ["CRITICAL", "HIGH", "MEDIUM", "LOW"]
    assert {"metric": "Model ROC AUC", "value": summary.model_auc} in dashboard["kpi"]
    assert (
        dashboard["optimum"]["recommended_threshold"] == summary.recommended_threshold
    )
    riskiest_supplier = dashboard["supplier"][0]
    assert {
        "supplier_name",
        "category",
        "tier",
        "avg_risk",
        "late_rate",
        "n_disruptions",
    } <= set(riskiest_supplier)


def test_resumed_run_matches_uninterrupted_run(
    spark, small_dir, unbroken, tmp_path, monkeypatch
):
    pipeline = RefreshPipeline(spark, small_dir, str(tmp_path))
    for stage in STAGES[:3]:
        assert pipeline.run(through=stage) == [stage]

    def raise_disk_error(*_):
        raise OSError("the disk is gone")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(publishing, "write_dashboard", raise_disk_error)
        pipeline.run()
    assert pipeline.run() == ["publish", "export"]
    assert pipeline.run() == []
    (tmp_path / "sql" / exports.INVENTORY_KPIS / "_SUCCESS").unlink()
    assert pipeline.run() == ["export"]
    assert pipeline.summary().first() == unbroken[0]
    expected = read_datasets(unbroken[1])
    actual = read_datasets(tmp_path)
    assert [
        name for name in expected | actual if expected.get(name) != actual.get(name)
    ] == []

    assert replace(pipeline, costs=MisclassificationCosts(missed_late=1)).run(
        through="clean"
    ) == ["clean"]
    assert pipeline.run(through="clean") == ["clean"]


@pytest.mark.parametrize("stage", STAGES)
def test_stage_raises_on_missing_input(spark, tmp_path, stage):
    with pytest.raises(MissingInputError, match=str(tmp_path)):
        getattr(
            RefreshPipeline(spark, str(tmp_path / "in"), str(tmp_path / "out")), stage
        )()


def test_restart_checks_every_output_dataset(unbroken):
    assert set(read_datasets(unbroken[1])) == {
        name for names in RefreshPipeline.DATASETS.values() for name in names
    }


def test_report_tables_match_written_scores(spark, sample_dir, tmp_path):
    report = publishing.export_report_tables(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    tables = {
        name: rows.set_index("label").measure
        for name, rows in report.groupby("table_name")
    }
    scores = pq.read_table(tmp_path / training.SCORED_ORDERS).to_pandas()
    reference = ReferenceReports(sample_dir)
    supplier_risk = scores.groupby("supplier_id").risk_score.mean()

    assert set(tables) == set(publishing.REPORT_TABLES)
    assert tables["late_by_category"].to_dict() == {
        row[0]: row[3] for row in reference.late_by_category()
    }
    assert tables["loss_by_type"].to_dict() == {
        row[0]: row[2] for row in reference.loss_by_type()
    }
    assert sorted(tables["top_risk_orders"]) == sorted(scores.risk_score)[-200:]
    assert sorted(tables["top_risk_suppliers"]) == pytest.approx(
        sorted(supplier_risk)[-40:], abs=0.005001
    )
    assert (tables["top_risk_suppliers"] - supplier_risk).abs().max() < 0.005001
    assert list(tables["kpi_summary"][["total_orders", "late_orders"]]) == [
        len(scores),
        scores.is_late.sum(),
    ]
    assert tables["feature_importance"].sum() == pytest.approx(1)


def test_held_out_policy_ignores_training_rows(spark, small_dir, tmp_path):
    policy = publishing.held_out_alert_policy(spark, small_dir, str(tmp_path)).first()
    held_out = (
        pq.read_table(tmp_path / training.SCORED_ORDERS)
        .to_pandas()
        .query("split == 'test'")
    )
    assert (policy.expected_cost_usd, policy.recommended_threshold) == cheapest(
        held_out
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_standard_sql_queries_match_corresponding_reports(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    register_views(read_star(spark, data_dir))
    for name, sql in exports.load_standard_queries().items():
        sql_df = spark.sql(sql)
        report_df = discover_queries()[name](spark, data_dir)
        assert (sql_df.dtypes, collect_rows(sql_df)) == (
            report_df.dtypes,
            collect_rows(report_df),
        )


def test_cli_list_run_and_sql_commands(spark, small_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "weekly_refresh_run" in capsys.readouterr().out
    for name in ("risk_band_distribution", "date_dimension"):
        assert (
            cli.main(["run", name, "--data", small_dir, "--output", str(tmp_path)]) == 0
        )
    assert set(read_datasets(tmp_path)) == {"risk_band_distribution", "dim_date"}
    assert (
        cli.main(
            [
                "sql",
                "SELECT concat(count(*), ' plants') FROM dim_plants",
                "--data",
                small_dir,
            ]
        )
        == 0
    )
    assert "36 plants" in capsys.readouterr().out


def test_cli_reports_missing_input(spark, tmp_path, capsys):
    assert cli.main(["run", "late_by_year", "--data", str(tmp_path)]) == 1
    assert "fact_purchase_orders.parquet" in capsys.readouterr().err


@pytest.mark.parametrize(
    "command", [["run", "date_dimension"], ["triage", "--model", "model"]]
)
def test_cli_requires_output_dir_for_jobs(small_dir, capsys, command):
    with pytest.raises(SystemExit):
        cli.main([*command, "--data", small_dir])
    assert "needs --output" in capsys.readouterr().err

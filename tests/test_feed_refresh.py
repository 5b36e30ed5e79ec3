"""Tests for the order feed refresh, triage with the saved model, and SQL queries on the published tables."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from procurelens import cli
from procurelens.errors import MissingInputError
from procurelens.jobs import exports, publishing, training
from procurelens.jobs.refresh import (
    STAGES,
    FeedRefreshPipeline,
    refresh_from_order_feeds,
)
from procurelens.jobs.triage import ACTION_TRACKER, triage, triage_current_orders
from procurelens.ml.anomaly import IsolationForest
from procurelens.ml.classifier import LateClassifier
from procurelens.ml.risk_model import TrainingSettings
from procurelens.schema import INVENTORY, ORDER_UPDATES, ORDERS, SUPPLIERS, UPLOAD_LINES
from procurelens.sources import files
from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    collect_column,
    get_executed_plan,
    collect_rows,
    arrow_to_tuples,
    write_tables,
)

FAST_TRAINING_SETTINGS = TrainingSettings(
    classifier=LateClassifier(trees=8), detector=IsolationForest(trees=8)
)
SCORE_COLUMNS = ("late_probability", "anomaly_score_norm", "risk_score", "risk_level")


def version(update_id, po_id, day, value):
    return {
        "update_id": update_id,
        "extracted_at": datetime(2025, 1, day),
        "po_id": po_id,
        "total_value_usd": value,
    }


def write_feeds(data_dir, *extra_updates):
    """Write the edge-case tables plus synthetic stored, uploaded and updated orders whose IDs start with X."""
    tables = make_edge_case_tables(seed=3, scale=0.5)
    defaults = {"delay_days": 0, "defect_rate_pct": 0, "on_time_delivery": "Y"}
    tables[ORDERS] += [
        {"po_id": po_id, "total_value_usd": 1, **defaults} for po_id in ("X1", "X2")
    ]
    lines = [
        "PO ID,Total Value (USD)",
        "X1,1",
        "X1,2",
        "X3,3",
        "X3,3",
        "X4,4",
        "X5,five",
    ]
    tables[UPLOAD_LINES] = [
        {"file_name": "a", "line_no": n, "line_text": line}
        for n, line in enumerate(lines, 1)
    ]
    tables[ORDER_UPDATES] += [
        version(901, "X2", 9, 20),
        version(902, "X2", 2, 21),
        version(903, "X4", 2, 40),
    ]
    tables[ORDER_UPDATES] += extra_updates
    return write_tables(data_dir, tables)


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    data_dir = write_feeds(tmp_path_factory.mktemp("feeds"))
    output_dir = str(tmp_path_factory.mktemp("refreshed"))
    return (
        data_dir,
        output_dir,
        refresh_from_order_feeds(
            spark, data_dir, output_dir, FAST_TRAINING_SETTINGS
        ).collect(),
    )


def test_refresh_merges_stored_uploaded_and_updated_orders(refreshed):
    synthetic_rows = [row for row in refreshed[2] if row.po_id.startswith("X")]
    assert Counter(
        (row.po_id, row.total_value_usd, row.origin) for row in synthetic_rows
    ) == Counter(
        [
            ("X1", 1, "stored"),
            ("X1", 2, "upload"),
            ("X2", 20, "update"),
            ("X3", 3, "upload"),
            ("X4", 40, "update"),
        ]
    )


def test_origin_is_read_from_scores_without_join(spark, refreshed):
    data_dir, output_dir, rows = refreshed
    written_rows = collect_rows(
        training.read_scores(spark, output_dir), "po_id", "total_value_usd", "origin"
    )
    assert Counter(written_rows) == Counter(
        (row.po_id, row.total_value_usd, row.origin) for row in rows
    )
    assert "unit_price_usd" not in get_executed_plan(
        FeedRefreshPipeline(
            spark, data_dir, output_dir, FAST_TRAINING_SETTINGS
        ).rated_orders()
    )


def test_sla_matches_risk_level_and_threshold_minimizes_cost(refreshed):
    rows = refreshed[2]

    def compute_cost(threshold):
        return sum(
            (
                600 * (1 - row.is_late)
                if row.late_probability >= threshold
                else 12_000 * row.is_late
            )
            for row in rows
        )

    sla_hours = {"Low": None, "Medium": None, "High": 24, "Critical": 4}
    assert {(row.risk_level, row.tracker_sla_hours) for row in rows} == set(
        sla_hours.items()
    )
    assert {row.recommended_threshold for row in rows} == {
        min((n / 100 for n in range(5, 96)), key=compute_cost)
    }


def test_sql_exposes_all_published_tables_unchanged(spark, refreshed):
    data_dir, output_dir, rows = refreshed
    session = spark.newSession()
    report_df = exports.query_published(
        session, output_dir, exports.read_analysis_sql("late_by_supplier_category")
    )

    assert {
        view.name for view in session.catalog.listTables() if view.isTemporary
    } == set(publishing.FULL_STAR_TABLES)
    sources = {
        table: pq.read_table(f"{data_dir}/{table.name}.parquet")
        for table in (SUPPLIERS, INVENTORY)
    }
    for table, name in [(SUPPLIERS, "dim_suppliers"), (INVENTORY, "fact_inventory")]:
        assert_same_rows(
            collect_rows(session.table(name), *table.columns),
            set(arrow_to_tuples(sources[table])),
        )
    categories = dict(
        arrow_to_tuples(sources[SUPPLIERS].select(["supplier_id", "category"]))
    )
    for report_row in report_df.collect():
        orders = [
            row
            for row in rows
            if row.supplier_id in categories
            and categories[row.supplier_id] == report_row[0]
        ]
        late_count = sum(row.is_late for row in orders)
        high_risk_count = sum(row.risk_score > 50 for row in orders)
        total_value = sum(row.total_value_usd or 0 for row in orders)
        assert report_row[1:] == (
            len(orders),
            late_count,
            pytest.approx(100 * late_count / len(orders), abs=0.005001),
            total_value,
            high_risk_count,
        )
    assert sum(collect_column(report_df, "purchase_orders")) == sum(
        row.supplier_id in categories for row in rows
    )


def test_sql_requires_published_star_schema(spark, refreshed, tmp_path, capsys):
    assert (
        cli.main(
            [
                "sql",
                "SELECT concat(count(*), ' levels') FROM dim_risk_level",
                "--published",
                refreshed[1],
            ]
        )
        == 0
    )
    assert "4 levels" in capsys.readouterr().out
    with pytest.raises(MissingInputError):
        exports.query_published(spark, str(tmp_path), "SELECT 1")


def test_triage_scores_match_training_and_are_unaffected_by_new_orders(spark, tmp_path):
    data_dir = write_feeds(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    scored_df = training.train_and_score_orders(
        spark, data_dir, settings=FAST_TRAINING_SETTINGS
    )
    before = triage_current_orders(
        spark, data_dir, output_dir, FAST_TRAINING_SETTINGS
    ).collect()
    unchanged = Counter(
        (row.po_id, *(row[name] for name in SCORE_COLUMNS))
        for row in before
        if row.change_kind == "kept"
    )
    assert unchanged and unchanged <= Counter(
        collect_rows(scored_df, "po_id", *SCORE_COLUMNS)
    )

    updated_dir = write_feeds(tmp_path / "more", version(904, "X9", 3, 10**15))
    after = triage(
        spark, updated_dir, files.join_path(output_dir, training.MODEL), output_dir
    ).collect()

    (new_row,) = (Counter(after) - Counter(before)).elements()
    assert (new_row.po_id, new_row.change_kind, len(after)) == (
        "X9",
        "inserted",
        len(before) + 1,
    )
    for row in after:
        scaled = (
            100
            * (row.anomaly_score - row.anomaly_min)
            / (row.anomaly_max - row.anomaly_min)
        )
        assert row.anomaly_score_norm == pytest.approx(
            min(max(scaled, 0), 100), abs=0.005001
        )
        assert row.queued == (row.risk_score > 50) == (row.sla_hours in (4, 24))
    tracker_df = files.read_published_csv(
        spark, files.join_path(output_dir, ACTION_TRACKER)
    )
    assert Counter(collect_column(tracker_df, "po_id")) == Counter(
        row.po_id for row in after if row.queued
    )


def test_refresh_reruns_only_when_feed_has_new_rows(spark, tmp_path):
    pipeline = FeedRefreshPipeline(
        spark,
        write_feeds(tmp_path / "in"),
        str(tmp_path / "out"),
        FAST_TRAINING_SETTINGS,
    )
    assert [pipeline.run(through=STAGES[0]) for _ in range(2)] == [[STAGES[0]], []]
    updates_file = f"{ORDER_UPDATES.name}.parquet"
    updated_dir = write_feeds(tmp_path / "more", version(904, "X1", 3, 7))
    pq.write_table(
        pq.read_table(f"{updated_dir}/{updates_file}"), tmp_path / "in" / updates_file
    )

    assert pipeline.run(through=STAGES[0]) == [STAGES[0]]

    orders_df = spark.read.parquet(
        str(tmp_path / "out" / "clean" / f"{ORDERS.name}.parquet")
    )
    assert collect_column(orders_df.where("po_id = 'X1'"), "total_value_usd") == [7]

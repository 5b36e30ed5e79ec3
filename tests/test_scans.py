"""Test that jobs avoid redundant scans of the orders table without changing results. All data is synthetic."""

from __future__ import annotations

import uuid

import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql.types import StructType

from procurelens.jobs import publishing
from procurelens.jobs.training import order_feature_matrix
from procurelens.jobs.training_sql import ORDER_FEATURE_MATRIX_SQL
from procurelens.ml.encoding import NUMERIC_FEATURES, Encoder, summarize_features
from procurelens.operators import features, joins, reporting, scoring, thresholds
from procurelens.operators.quantiles import find_values_at_ranks
from procurelens.schema import DISRUPTIONS, ORDERS, PRODUCTS, SUPPLIERS
from procurelens.sources.literals import literal_table
from procurelens.sources.star import read_star
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_column,
    make_df,
    collect_rows,
    write_tables,
)

ORDER_COUNT = 5_000


@pytest.fixture(scope="module")
def orders_dir(tmp_path_factory):
    """Write a dataset dominated by orders, so the number of orders scans can be derived from the rows read."""
    orders = [
        {
            "supplier_id": f"S{i % 7}",
            "product_id": "A",
            "order_date": "2024-01-05",
            "total_value_usd": i**2,
        }
        for i in range(ORDER_COUNT)
    ]
    tables = {
        ORDERS: orders,
        SUPPLIERS: [{"supplier_id": "S1", "lead_time_days": 9}],
        PRODUCTS: [{"product_id": "A"}],
    }
    return write_tables(tmp_path_factory.mktemp("orders"), tables)


def rows_read(spark, action):
    """Run an action and return the number of rows read from files across all its stages."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def test_feature_matrix_scans_orders_six_times(spark, orders_dir, as_if_large):
    assert (
        rows_read(spark, lambda: order_feature_matrix(spark, orders_dir).collect())
        // ORDER_COUNT
        == 6
    )


def test_one_hot_encodes_only_categories_present_in_orders(
    spark, tmp_path, as_if_large
):
    orders = [
        {
            "po_id": "P",
            "supplier_id": "S",
            "product_id": "unknown",
            "status": "a",
            "on_time_delivery": "N",
        },
        {"po_id": "P", "supplier_id": "", "product_id": "S", "status": "A "},
        {"po_id": "Q", "supplier_id": "X"},
        {"po_id": "R", "status": ""},
    ]
    suppliers = [
        {"supplier_id": "S", "risk_band": "Low"},
        {"supplier_id": "", "category": "Glass"},
        {"supplier_id": "unknown", "risk_band": "High", "category": "Steel"},
    ]
    products = [
        {"product_id": "S", "criticality": "Low"},
        {"product_id": "X", "criticality": "High"},
    ]
    data_dir = write_tables(
        tmp_path, {ORDERS: orders * 2, SUPPLIERS: suppliers * 2, PRODUCTS: products * 2}
    )
    summary_df = order_feature_matrix(spark, data_dir)
    indicators = [
        "status_",
        "status_A ",
        "status_a",
        "risk_band_Low",
        "category_Glass",
        "criticality_Low",
    ]
    assert collect_column(summary_df, "feature_name") == [
        *NUMERIC_FEATURES,
        *indicators,
    ]
    assert_matches_sql(summary_df, data_dir, ORDER_FEATURE_MATRIX_SQL)


def test_detects_hot_keys_from_preaggregated_order_counts(spark, monkeypatch):
    monkeypatch.setattr(joins, "_ROWS_PER_PART", 2)
    orders_df = make_df(
        spark,
        ORDERS,
        [
            {"supplier_id": supplier_id}
            for supplier_id in [*"AAAAABB", None, None, None]
        ],
    )
    counts_df = features.OrdersWithCounts.count(
        orders_df, ["supplier_id", "status"]
    ).per("supplier_id")
    assert dict(
        collect_rows(joins.KeySalter.count(counts_df, "supplier_id", "count").hot_keys)
    ) == {"A": 3, None: 2}


def test_feature_means_include_empty_and_null_vectors(spark):
    rows = [
        (1, Vectors.dense(4, 0)),
        (0, Vectors.sparse(2, {1: 8})),
        (1, Vectors.sparse(2, {})),
        (None, None),
    ]
    vectors_df = spark.createDataFrame(
        rows, StructType().add("is_late", "integer").add("features", VectorUDT())
    )
    summary_df = summarize_features(vectors_df, Encoder(["a", "b"]).name_table(spark))
    assert collect_rows(summary_df) == [(1, "a", 1, 1.0, 2.0), (2, "b", 1, 2.0, 0.0)]


def test_weighted_ranks_are_exact_for_adjacent_values_at_any_magnitude(spark):
    values = [
        sign * 2**bits + offset
        for sign in (-1, 1)
        for bits in (2, 9, 53, 62)
        for offset in (-1, 0, 1)
    ]
    rows = [("a", value, 1 + i % 2) for i, value in enumerate(values)]
    expected = sorted(value for _, value, weight in rows for _ in range(weight))
    df = literal_table(spark, rows, "series string, value bigint, weight int")
    assert find_values_at_ranks(df, lambda _, size: range(size)) == {
        ("a", rank): x for rank, x in enumerate(expected)
    }


def test_publish_full_star_scans_orders_ten_times(spark, orders_dir):
    assert (
        rows_read(
            spark, lambda: publishing.publish_full_star(spark, orders_dir).collect()
        )
        // ORDER_COUNT
        == 10
    )


@pytest.mark.parametrize("size", [0, 20_001])
def test_preaggregation_reduces_row_count_and_preserves_metrics(spark, size):
    scored_df = spark.range(size).selectExpr(
        "nullif(id, 7) / 20000 AS late_probability",
        "array('Low', 'Medium', 'High', 'Critical', NULL)[int(id % 5)] AS risk_level",
        "nullif(int(id % 3), 2) AS is_late",
        "date_from_unix_date(int(id)) AS order_date",
    )
    agg_df = reporting.preaggregate_orders(scored_df)
    empty_dfs = [make_df(spark, table) for table in (SUPPLIERS, DISRUPTIONS)]
    assert agg_df.count() < scored_df.count() / 10 + 1
    assert collect_rows(
        thresholds.threshold_sweep(agg_df, weight="orders")
    ) == collect_rows(thresholds.threshold_sweep(scored_df))
    metrics_df = reporting.portfolio_metrics(agg_df, *empty_dfs, weight="orders")
    assert collect_rows(metrics_df) == collect_rows(
        reporting.portfolio_metrics(scored_df, *empty_dfs)
    )


def test_star_tables_match_with_and_without_preaggregation(
    spark, awkward_dir, tmp_path
):
    star = read_star(spark, awkward_dir)
    scored_df = scoring.baseline_scores(
        star.orders, star.scorecards, "quantity_ordered"
    )
    metrics_df = reporting.compute_baseline_metrics(
        scored_df, star.suppliers, star.disruptions
    )
    policy_df = thresholds.alert_policy(thresholds.threshold_sweep(scored_df))
    expected = publishing.write_bi_tables(
        star, scored_df, metrics_df, policy_df, str(tmp_path / "plain"), full=True
    )
    actual = publishing.write_baseline_star(
        spark, awkward_dir, str(tmp_path / "tallied"), full=True
    )
    for name in publishing.FULL_STAR_TABLES:
        assert actual[name].dtypes == expected[name].dtypes
        assert_same_rows(collect_rows(actual[name]), collect_rows(expected[name]))

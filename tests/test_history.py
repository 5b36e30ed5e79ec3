"""Tests for point-in-time supplier history on synthetic data: shuffle volume, skew handling and correctness."""

from __future__ import annotations

import pytest

from procurelens.operators import history
from procurelens.plans.features import supplier_history_at_order
from procurelens.plans.features_sql import SUPPLIER_HISTORY_AT_ORDER_SQL
from procurelens.schema import DISRUPTIONS, ORDERS, SCORECARDS
from tests.support import assert_matches_sql, collect_column, write_tables
from tests.test_data_movement import count_shuffled_rows


def make_orders(supplier_ids):
    return [
        {
            "supplier_id": supplier_id,
            "order_date": f"2024-{i % 11 + 1:02}-{i % 27 + 1:02}",
            "actual_delivery": "2024-06-15",
        }
        for i, supplier_id in enumerate(supplier_ids)
    ]


def test_orders_are_shuffled_at_most_twice_for_deduplication_and_history(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path, {ORDERS: make_orders(f"S{i % 100}" for i in range(3_000))}
    )
    assert (
        sum(count_shuffled_rows(supplier_history_at_order(spark, data_dir)))
        <= 2 * 3_000
    )


@pytest.mark.parametrize("busy", ["S", None])
def test_hot_supplier_key_is_spread_across_partitions(
    spark, tmp_path, as_if_large, busy
):
    data_dir = write_tables(
        tmp_path, {ORDERS: make_orders([busy] * 4_000 + [f"S{i}" for i in range(200)])}
    )
    history_df = supplier_history_at_order(spark, data_dir).selectExpr(
        "spark_partition_id() AS task", "prior_deliveries"
    )
    partition_ids = collect_column(history_df, "task")
    assert (
        len(partition_ids) == 4_200
        and max(map(partition_ids.count, set(partition_ids))) < 1_000
    )


@pytest.mark.parametrize("busy_rows", [1, 60, 1_000])
def test_nulls_duplicates_and_ties_match_sql_at_any_skew_threshold(
    spark, tmp_path, monkeypatch, busy_rows
):
    monkeypatch.setattr(history, "_BUSY_ROWS", busy_rows)
    suppliers = ["A", "A", "", None]
    dates = [None, "2024-03-30", "2024-03-31", "2024-04-01"]
    intervals = [
        (supplier, start, end)
        for supplier in suppliers
        for start in dates
        for end in dates
    ]
    orders = [
        {
            "po_id": "P",
            "supplier_id": supplier,
            "order_date": start,
            "actual_delivery": end,
            "on_time_delivery": "NYy"[i % 3],
        }
        for i, (supplier, start, end) in enumerate(intervals)
    ]
    disruptions = [
        {
            "disruption_id": "D",
            "supplier_id": supplier,
            "start_date": start,
            "end_date": end,
        }
        for supplier, start, end in intervals
    ]
    scorecards = [
        {
            "score_id": "C",
            "supplier_id": supplier,
            "fiscal_year": year,
            "quarter": quarter,
            "otd_score": score,
        }
        for supplier in [*suppliers, "no orders"]
        for year, quarter in [(2023, 4), (2024, 1), (2023, 5), (None, 1), (2023, None)]
        for score in (None, 10.25 * (quarter or 7))
    ]
    data_dir = write_tables(
        tmp_path,
        {
            ORDERS: orders + orders[::3],
            DISRUPTIONS: disruptions,
            SCORECARDS: scorecards,
        },
    )
    assert_matches_sql(
        supplier_history_at_order(spark, data_dir),
        data_dir,
        SUPPLIER_HISTORY_AT_ORDER_SQL,
    )

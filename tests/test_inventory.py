"""Tests for inventory reports against hand-calculated results."""

from __future__ import annotations

import pytest

from procurelens.operators import inventory
from procurelens.schema import INVENTORY, ORDERS, PLANTS, PRODUCTS, SUPPLIERS
from tests.support import assert_same_rows, make_df, collect_rows

INVENTORY_KEY = {"plant_id": "L1", "product_id": "P1"}


def compute_stock_position(spark, days_of_stock):
    return inventory.build_stock_position(
        make_df(
            spark,
            INVENTORY,
            [INVENTORY_KEY | {"days_of_stock": value} for value in days_of_stock],
        ),
        make_df(spark, PLANTS, [{"plant_id": "L1"}]),
        make_df(spark, PRODUCTS, [{"product_id": "P1"}]),
    )


@pytest.mark.parametrize(
    ("count_once", "sources"),
    [(False, ["Acme", "Acme", "Acme", None]), (True, ["Acme"])],
)
def test_replenishment_lists_one_row_per_order_or_per_supplier(
    spark, count_once, sources
):
    low_stock = INVENTORY_KEY | {"current_stock": 1, "reorder_point": 5}
    stock_rows = [
        low_stock | {"safety_stock": 2},
        low_stock | {"product_id": "P2"},
        low_stock | {"current_stock": 5},
    ]
    deliveries = [("S1", "Delivered")] * 3 + [
        ("unknown", "Delivered"),
        ("S1", "Delayed"),
    ]
    orders = [
        {"product_id": "P1", "supplier_id": supplier_id, "status": status}
        for supplier_id, status in deliveries
    ]
    result_df = inventory.build_replenishment_list(
        make_df(spark, INVENTORY, stock_rows),
        make_df(spark, PLANTS, [{"plant_id": "L1"}]),
        make_df(spark, PRODUCTS, [{"product_id": "P1"}, {"product_id": "P2"}]),
        make_df(spark, ORDERS, orders),
        make_df(spark, SUPPLIERS, [{"supplier_id": "S1", "supplier_name": "Acme"}]),
        count_once,
    )
    expected = [(name, inventory.BELOW_SAFETY_STOCK) for name in sources] + [
        (None, inventory.BELOW_REORDER_POINT)
    ]
    assert_same_rows(
        collect_rows(result_df, "supplier_name", "replenishment_status"), expected
    )


def test_ties_share_a_percent_rank(spark):
    inventory_df = make_df(
        spark,
        INVENTORY,
        [INVENTORY_KEY | {"days_of_stock": days} for days in (4, 1, 3, 1, 2)],
    )
    quartiles_df = inventory.compute_stock_quartiles(inventory_df).orderBy(
        "days_of_stock"
    )
    assert collect_rows(quartiles_df, "stock_quartile", "pct_rank") == [
        (1, 0),
        (1, 0),
        (2, 0.5),
        (3, 0.75),
        (4, 1),
    ]


def test_bins_are_left_inclusive_and_last_bin_includes_maximum(spark):
    histogram_df = inventory.compute_stock_cover_histogram(
        compute_stock_position(spark, [0, 0.1, 0.3, 0.4, None]), bins=4
    )
    expected_bins = [
        (1, 0, 0.1, 1),
        (2, 0.1, 0.2, 1),
        (3, 0.2, 0.3, 0),
        (4, 0.3, 0.4, 2),
    ]
    assert collect_rows(histogram_df) == [(*row, 0.2) for row in expected_bins]


def test_equal_values_all_fall_into_the_first_bin(spark):
    histogram_df = inventory.compute_stock_cover_histogram(
        compute_stock_position(spark, [7, 7]), bins=2
    )
    assert collect_rows(histogram_df) == [(1, 7, 7, 2, 7), (2, 7, 7, 0, 7)]


@pytest.mark.parametrize(
    ("days", "median"), [([0.2, 0.3], 0.2), ([0.3, 0.4], 0.4), ([None], None)]
)
def test_median_rounds_half_to_even(spark, days, median):
    assert collect_rows(
        inventory.compute_kpis(compute_stock_position(spark, days)),
        "median_days_of_stock",
    ) == [(median,)]

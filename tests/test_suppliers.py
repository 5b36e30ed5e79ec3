"""Test supplier and disruption reports against hand-computed results."""

from __future__ import annotations

import pytest

from procurelens.operators import disruptions as disruption_reports
from procurelens.operators import network, suppliers
from procurelens.schema import DISRUPTIONS, ORDERS, SCORECARDS, SUPPLIERS
from tests.support import collect_column, make_df, collect_rows

S1 = {"supplier_id": "S1"}


@pytest.fixture
def one_busy_supplier(spark):
    """One supplier with orders of $1M, $2M and $3M, two disruptions costing $1M each, and four scorecards."""
    return (
        make_df(spark, SUPPLIERS, [S1 | {"is_sole_source": "Y", "risk_band": "High"}]),
        make_df(
            spark, ORDERS, [S1 | {"total_value_usd": n * 1_000_000} for n in (1, 2, 3)]
        ),
        make_df(spark, SCORECARDS, [S1 | {"composite_score": 80}] * 4),
        make_df(spark, DISRUPTIONS, [S1 | {"financial_loss_usd": 1_000_000}] * 2),
    )


@pytest.mark.parametrize(
    ("count_once", "failure_point", "concentration", "quadrant"),
    [
        (False, (6, 12.0, 6), (12.0, 6, 6.0), (48.0, 24)),
        (True, (3, 6.0, 2), (6.0, 2, 2.0), (6.0, 2)),
    ],
)
def test_count_once_controls_join_fan_out(
    one_busy_supplier, count_once, failure_point, concentration, quadrant
):
    suppliers_df, orders_df, scorecards_df, disruptions_df = one_busy_supplier
    failure_points_df = network.find_single_points_of_failure(
        suppliers_df, orders_df, disruptions_df, count_once
    )
    assert collect_rows(
        failure_points_df, "total_orders", "spend_usd_m", "past_disruptions"
    ) == [failure_point]
    continents_df = disruption_reports.geographic_concentration(
        suppliers_df, orders_df, disruptions_df, count_once
    )
    assert collect_rows(
        continents_df, "total_spend_usd_m", "disruption_events", "disruption_loss_usd_m"
    ) == [concentration]
    quadrants_df = suppliers.assign_quadrants(
        suppliers_df, orders_df, scorecards_df, disruptions_df, count_once
    )
    assert collect_rows(quadrants_df, "spend_usd_m", "disruptions", "quadrant") == [
        (*quadrant, suppliers.STRATEGIC_PARTNER)
    ]


def test_groups_by_supplier_name_before_applying_ten_order_minimum(spark):
    names = {"S1": "Twin", "S2": "Twin", "S3": "Small", "S4": "Punctual"}
    suppliers_df = make_df(
        spark,
        SUPPLIERS,
        [{"supplier_id": key, "supplier_name": name} for key, name in names.items()],
    )
    on_time_flags = {
        "S1": "NNNYY",
        "S2": "NYYYY",
        "S3": "N" * 9,
        "S4": "Y" * 10,
        "unknown": "N" * 10,
    }
    orders = [
        {"supplier_id": key, "on_time_delivery": flag}
        for key, flags in on_time_flags.items()
        for flag in flags
    ]
    ranking_df = suppliers.rank_by_late_rate(
        make_df(spark, ORDERS, orders), suppliers_df
    )
    assert collect_rows(ranking_df, "supplier_name", "total_orders", "late_pct") == [
        ("Twin", 10, 40.0),
        ("Punctual", 10, 0.0),
    ]


def make_scorecard_history(spark, column, scores):
    periods = [(2023, 1), (2023, 2), (2023, 4), (2024, 1), (2024, 2)]
    rows = [
        S1 | {"fiscal_year": year, "quarter": quarter, column: score}
        for (year, quarter), score in zip(periods, scores)
    ]
    return make_df(spark, SCORECARDS, reversed(rows))


def test_scorecard_trend_boundaries(spark):
    trend_df = suppliers.compute_scorecard_trend(
        make_scorecard_history(spark, "composite_score", [80, 75, 69, 74, 80])
    )
    expected = [
        "Stable",
        "Slight Decline",
        "Declining Fast",
        "Stable",
        "Improving Fast",
    ]
    assert (
        collect_column(trend_df.orderBy("fiscal_year", "quarter"), "trend") == expected
    )


def test_rolling_mean_uses_row_frame_and_skips_missing_quarter(spark):
    rolling_df = suppliers.compute_rolling_on_time_score(
        make_scorecard_history(spark, "otd_score", [10, 20, 30, 40, 50])
    )
    assert collect_column(
        rolling_df.orderBy("fiscal_year", "quarter"), "rolling_4q_otd"
    ) == [10, 15, 20, 25, 35]


def test_rank_and_status_use_unrounded_mean(spark):
    scores_by_id = {"S1": [90, 90, 89.99], "S2": [90], "S3": [80, 100], "S4": [None]}
    scorecards = [
        {"supplier_id": key, "fiscal_year": 2024, "composite_score": score}
        for key, scores in scores_by_id.items()
        for score in scores
    ]
    suppliers_df = make_df(
        spark, SUPPLIERS, [{"supplier_id": key} for key in scores_by_id]
    )
    ranking_df = suppliers.rank_by_composite_score(
        make_df(spark, SCORECARDS, scorecards), suppliers_df
    )
    assert collect_rows(
        ranking_df, "supplier_id", "avg_composite", "global_rank", "supplier_status"
    ) == [
        ("S2", 90.0, 1, "Preferred"),
        ("S3", 90.0, 1, "Preferred"),
        ("S1", 90.0, 3, "Approved"),
        ("S4", None, 4, "At Risk"),
    ]


def test_delay_outliers_include_on_time_orders_and_exclude_exactly_two_stddevs(spark):
    delayed = [S1 | {"status": "Delayed", "delay_days": days} for days in (9, 10, 11)]
    delivered = [
        S1 | {"status": "Delivered", "delay_days": days} for days in (0, 8, 12, None)
    ]
    outliers_df = suppliers.find_delay_outliers(
        make_df(spark, ORDERS, delayed + delivered), make_df(spark, SUPPLIERS, [S1])
    )
    assert collect_rows(outliers_df, "delay_days", "supplier_avg_delay", "z_score") == [
        (0, 10.0, -10.0)
    ]


def test_delay_statistics_do_not_overflow_at_max_int(spark):
    orders_df = make_df(
        spark,
        ORDERS,
        [
            S1 | {"status": "Delayed", "delay_days": days}
            for days in [1] + [2**31 - 1] * 9
        ],
    )
    suppliers_df = make_df(spark, SUPPLIERS, [S1 | {"lead_time_days": 2**31 - 1}])
    assert collect_rows(
        suppliers.find_delay_outliers(orders_df, suppliers_df), "delay_days", "z_score"
    ) == [(1, -2.85)]
    assert collect_column(
        suppliers.compute_lead_time_volatility(orders_df, suppliers_df), "delay_cv_pct"
    ) == [35.1]


def test_risk_bands_are_sorted_by_descending_risk(spark):
    suppliers_df = make_df(
        spark,
        SUPPLIERS,
        [{"risk_band": band} for band in ("Low", None, "High", "Medium")],
    )
    overview_df = suppliers.risk_band_overview(
        suppliers_df, make_df(spark, SCORECARDS), make_df(spark, DISRUPTIONS)
    )
    assert collect_rows(overview_df, "risk_band", "total_disruptions") == [
        (b, None) for b in ("High", "Medium", "Low", None)
    ]


def test_events_with_null_loss_count_toward_expected_annual_loss(spark):
    events_df = make_df(
        spark,
        DISRUPTIONS,
        [S1 | {"financial_loss_usd": loss} for loss in (100, 201, None)],
    )
    loss_df = disruption_reports.expected_annual_loss(
        events_df, make_df(spark, SUPPLIERS, [S1]), years=1.5
    )
    assert collect_rows(
        loss_df, "avg_loss_per_event", "events_per_year", "expected_annual_loss"
    ) == [(151.0, 2.0, 301.0)]

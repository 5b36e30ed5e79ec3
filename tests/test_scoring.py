"""Test model evaluation, risk levels, thresholds and measures against hand-computed or brute-force results."""

from __future__ import annotations

import math
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from procurelens.jobs.publishing import publish_dashboard_document
from procurelens.operators import evaluation, measures, scoring, thresholds
from procurelens.operators.measures import Attribute
from procurelens.plans.shared_sql import CLEAN_TABLES_CTES
from procurelens.schema import DISRUPTIONS, ORDERS, PLANTS, SCORECARDS, SUPPLIERS
from procurelens.sources.literals import literal_table
from procurelens.sources.star import read_star
from tests.support import (
    assert_same_rows,
    collect_column,
    make_df,
    collect_rows,
    run_sql,
    arrow_to_tuples,
    write_tables,
)

SCORE_COLUMNS = ["late_probability"]


def scored(spark, rows):
    return literal_table(spark, rows, "is_late int, late_probability double")


@pytest.fixture
def four_orders(spark):
    return scored(spark, [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)])


def test_average_precision_is_not_interpolated(four_orders):
    metrics_df = evaluation.ranking_metrics(
        evaluation.counts_by_threshold(four_orders, SCORE_COLUMNS), SCORE_COLUMNS
    )
    assert collect_rows(metrics_df) == [("late_probability", 2, 2, 0.75, 0.8333)]


def test_roc_auc_matches_pairwise_comparison(spark, as_if_large):
    rng = random.Random(5)
    rows = [
        (rng.randint(0, 1), rng.choice([None, 0.5, round(rng.random(), 2)]))
        for _ in range(400)
    ]
    late, on_time = (
        [score for label, score in rows if label == target and score is not None]
        for target in (1, 0)
    )
    auc = sum((a > b) + (a == b) / 2 for a in late for b in on_time) / (
        len(late) * len(on_time)
    )
    metrics_df = evaluation.ranking_metrics(
        evaluation.counts_by_threshold(scored(spark, rows), SCORE_COLUMNS),
        SCORE_COLUMNS,
    )
    assert collect_rows(metrics_df, "positives", "negatives", "roc_auc") == [
        (len(late), len(on_time), round(auc, 4))
    ]


def test_ranking_metrics_with_single_class(spark):
    metrics_df = evaluation.ranking_metrics(
        evaluation.counts_by_threshold(
            scored(spark, [(1, 0.2), (1, 0.3)]), SCORE_COLUMNS
        ),
        SCORE_COLUMNS,
    )
    assert collect_rows(metrics_df, "roc_auc", "average_precision") == [(None, 1.0)]


def test_policy_selects_lowest_threshold_with_minimum_cost(four_orders):
    sweep_df = thresholds.threshold_sweep(four_orders)
    assert collect_column(sweep_df, "threshold") == [
        Decimal(pct) / 100 for pct in range(5, 96)
    ]
    assert set(collect_column(sweep_df.where("threshold > 0.80"), "precision")) == {0}
    policy_df = thresholds.flatten_alert_policy(thresholds.alert_policy(sweep_df))
    assert collect_rows(
        policy_df, "recommended_threshold", "expected_cost_usd", "saving_pct"
    ) == [(0.11, 600, 97.5)]


def test_custom_costs_change_recommended_threshold(four_orders):
    costs = thresholds.MisclassificationCosts(missed_late=100, false_intervention=1_000)
    policy_df = thresholds.alert_policy(
        thresholds.threshold_sweep(four_orders, costs), costs
    )
    assert collect_rows(
        policy_df, "recommended_threshold", "baseline_cost_usd", "saving_pct"
    ) == [(0.41, 200, 50.0)]


def test_flags_probability_at_threshold_but_not_just_below(spark):
    rows = [(1, pct / 100) for pct in range(101)] + [
        (0, math.nextafter(pct / 100, 0)) for pct in range(1, 101)
    ]
    sweep_df = thresholds.threshold_sweep(scored(spark, rows))
    assert collect_rows(sweep_df, "tp", "fp") == [
        (101 - pct, 100 - pct) for pct in range(5, 96)
    ]


def test_risk_level_upper_bounds_are_inclusive(spark):
    scores_df = literal_table(
        spark,
        [(score,) for score in (0, 25, 25.01, 50, 75, 75.01, 100)],
        "score double",
    )
    levels_df = scores_df.select(scoring.risk_level(F.col("score")).alias("level"))
    assert collect_column(levels_df, "level") == [
        "Low",
        "Low",
        "Medium",
        "Medium",
        "High",
        "Critical",
        "Critical",
    ]


def test_constant_anomaly_scores_and_unknown_suppliers(spark):
    orders = [
        {"supplier_id": "S1", "defect_rate_pct": 3, "on_time_delivery": flag}
        for flag in "NYY"
    ]
    result_df = scoring.baseline_scores(
        make_df(spark, ORDERS, orders), make_df(spark, SCORECARDS)
    )
    assert set(
        collect_rows(result_df, "late_probability", "anomaly_score_norm", "risk_score")
    ) == {(0.5, 0.0, 35.0)}
    assert collect_column(scoring.aggregate_supplier_risk(result_df), "late_rate") == [
        33.0
    ]
    assert collect_column(
        scoring.aggregate_supplier_risk(result_df, late_rate_digits=1), "late_rate"
    ) == [33.3]


def test_anomaly_scores_round_half_even_for_narrow_range_of_large_values(spark):
    orders_df = make_df(
        spark,
        ORDERS,
        [{"defect_rate_pct": f"999.{hundredths:02d}"} for hundredths in range(33)],
    )
    result_df = scoring.baseline_scores(orders_df, make_df(spark, SCORECARDS)).orderBy(
        "defect_rate_pct"
    )
    expected = [
        float(round(Decimal(100 * hundredths) / 32, 2)) for hundredths in range(33)
    ]
    assert collect_column(result_df, "anomaly_score_norm") == expected


def test_measures_by_single_attribute_match_sliced_measures(spark, awkward_dir):
    star = read_star(spark, awkward_dir)
    orders_df = scoring.baseline_scores(star.orders, star.scorecards)
    sliced_rows = measures.compute_sliced_measures(star, orders_df).collect()
    for name, attribute in measures.DASHBOARD_BREAKDOWNS.items():
        expected = [row[1:] for row in sliced_rows if row.slicing == name]
        assert_same_rows(
            collect_rows(
                measures.compute_measures_by(star, orders_df, {name: attribute})
            ),
            expected,
        )
    grand_totals = [row[2:] for row in sliced_rows if row.slicing == "all"]
    assert_same_rows(
        collect_rows(measures.compute_measures_by(star, orders_df, {})), grand_totals
    )


def test_measures_by_multiple_attributes_with_filter(spark, awkward_dir):
    star = read_star(spark, awkward_dir)
    result_df = measures.compute_measures_by(
        star,
        scoring.baseline_scores(star.orders, star.scorecards),
        by={
            "seat": Attribute("continent", SUPPLIERS),
            "site": Attribute("continent", PLANTS),
            "year": Attribute("fiscal_year"),
        },
        where={Attribute("tier", SUPPLIERS): ["Tier 1", "Tier 2"]},
    )
    reference_sql = f"""{CLEAN_TABLES_CTES}
        SELECT sup.continent, plant.continent, fiscal_year, count(*), NULL, NULL
        FROM po JOIN sup USING (supplier_id) LEFT JOIN plant USING (plant_id)
        WHERE tier IN ('Tier 1', 'Tier 2') GROUP BY ALL"""
    actual = collect_rows(
        result_df,
        "seat",
        "site",
        "year",
        "orders",
        "disruption_loss_usd",
        "shortage_lines",
    )
    assert actual
    assert_same_rows(actual, arrow_to_tuples(run_sql(awkward_dir, reference_sql)))


def test_filter_does_not_affect_unrelated_fact_tables(spark, awkward_dir):
    star = read_star(spark, awkward_dir)
    orders_df = scoring.baseline_scores(star.orders, star.scorecards)
    year_filter = {Attribute("fiscal_year"): [2024]}
    unfiltered, filtered = (
        measures.compute_measures_by(star, orders_df, {}, filters).first()
        for filters in ({}, year_filter)
    )
    assert filtered.orders < unfiltered.orders and filtered[-2:] == unfiltered[-2:]


def test_dashboard_series_are_not_truncated(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {DISRUPTIONS: [{"disruption_type": str(i)} for i in range(100_001)]}
    )
    assert (
        publish_dashboard_document(spark, data_dir).where("section = 'loss'").count()
        == 100_001
    )


def test_policy_text_matches_risk_level_boundaries(spark, four_orders):
    tier_actions = (
        thresholds.alert_policy(thresholds.threshold_sweep(four_orders))
        .first()
        .tier_actions.asDict()
    )
    for tier, text in tier_actions.items():
        lower, upper = re.match(r"(?:(\d+)<)?risk<=(\d+) -> ", text).groups("0")
        levels_df = spark.range(1).select(
            *[scoring.risk_level(F.lit(s)) for s in (int(lower) + 0.01, int(upper))]
        )
        assert set(levels_df.first()) == {tier.title()}

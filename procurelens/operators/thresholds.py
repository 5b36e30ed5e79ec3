"""Cost-based selection of the late probability threshold for intervening on an order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelens.functions.exact import RoundingMode, count_where, percent
from procurelens.operators.evaluation import positive_class_metrics
from procurelens.operators.scoring import RISK_LEVELS, RiskLevel

# Buyer action that the alert policy recommends for each risk level.
TIER_ACTIONS = {
    "Critical": "escalate to procurement lead + activate backup supplier",
    "High": "expedite review, contact supplier (SLA 24h)",
    "Medium": "monitor weekly",
    "Low": "standard processing",
}

# Inclusive bounds of the threshold sweep, in hundredths.
LOWEST_CUT, HIGHEST_CUT = 5, 95


@dataclass(frozen=True)
class MisclassificationCosts:
    """Cost in USD of a false negative (missed late order) and a false positive (unnecessary intervention)."""

    missed_late: int = 12_000
    false_intervention: int = 600


def threshold_bucket() -> Column:
    """Return the highest threshold, in hundredths, at or below `late_probability`, or `LOWEST_CUT - 1` if none."""
    rounded_expr = "rint(late_probability * 100)"
    bucket_expr = f"{rounded_expr} - if(late_probability < {rounded_expr} / 100, 1, 0)"
    return F.expr(
        f"int(least(greatest({bucket_expr}, {LOWEST_CUT - 1}), {HIGHEST_CUT}))"
    )


def threshold_sweep(
    scored: DataFrame,
    costs: MisclassificationCosts = MisclassificationCosts(),
    weight: str | None = None,
) -> DataFrame:
    """Compute the confusion matrix and expected cost of `late_probability >= threshold` for 0.05, 0.06, ... 0.95.

    Orders are scanned once and aggregated into at most 92 buckets, which are then summed for each threshold.
    For pre-aggregated input, `weight` names the column that holds each row's order count.
    """
    bucket_counts = scored.groupBy(threshold_bucket().alias("step")).agg(
        count_where(F.col("is_late") == 1, weight).alias("late"),
        count_where(F.col("is_late") == 0, weight).alias("on_time"),
    )

    def build_count_expr(alias: str, outcome: str, comparison: str) -> str:
        return f"aggregate(filter(steps, s -> s.step {comparison} cut), 0L, (n, s) -> n + s.{outcome}) AS {alias}"

    return (
        bucket_counts.selectExpr("collect_list(struct(*)) AS steps")
        .selectExpr("steps", f"explode(sequence({LOWEST_CUT}, {HIGHEST_CUT})) AS cut")
        .selectExpr(
            "cast(cut * 0.01 AS decimal(5,2)) AS threshold",
            build_count_expr("tp", "late", ">="),
            build_count_expr("fp", "on_time", ">="),
            build_count_expr("fn", "late", "<"),
            build_count_expr("tn", "on_time", "<"),
        )
        .withColumns(
            {
                "interventions": F.col("tp") + F.col("fp"),
                **positive_class_metrics(),
                "expected_cost": F.col("fn") * costs.missed_late
                + F.col("fp") * costs.false_intervention,
            }
        )
    )


def select_best_thresholds(sweep: DataFrame) -> DataFrame:
    """Return the minimum-cost sweep row with `max_f1_threshold` added. Ties are broken by the lowest threshold."""
    return sweep.selectExpr(
        "min_by(struct(*), struct(expected_cost, threshold)) AS cheapest",
        "min_by(threshold, struct(-f1, threshold)) AS max_f1_threshold",
    ).select("cheapest.*", "max_f1_threshold")


def _format_tier_rule(level: RiskLevel) -> Column:
    lower_bound = "" if level is RISK_LEVELS[0] else f"{level.score_min}<"
    return F.lit(
        f"{lower_bound}risk<={level.score_max} -> {TIER_ACTIONS[level.risk_level]}"
    ).alias(level.risk_level.upper())


def alert_policy(
    sweep: DataFrame, costs: MisclassificationCosts = MisclassificationCosts()
) -> DataFrame:
    """Build the policy as one nested row: cost assumptions, minimum-cost threshold with its metrics, and tier actions.

    Savings are measured against a baseline of never intervening.
    """
    baseline_cost = (F.col("tp") + F.col("fn")) * costs.missed_late
    divisor = F.greatest(baseline_cost, F.lit(1))
    return select_best_thresholds(sweep).select(
        F.struct(
            F.lit(costs.missed_late).alias("missed_late_usd"),
            F.lit(costs.false_intervention).alias("false_intervention_usd"),
        ).alias("cost_assumptions"),
        F.col("threshold").cast("double").alias("recommended_threshold"),
        F.struct(
            F.col("tp").alias("late_caught"),
            F.col("fn").alias("late_missed"),
            F.col("fp").alias("false_interventions"),
            "interventions",
            F.col("expected_cost").alias("expected_cost_usd"),
            "precision",
            "recall",
            "f1",
        ).alias("at_recommended"),
        F.col("max_f1_threshold").cast("double"),
        baseline_cost.alias("baseline_cost_usd"),
        percent(divisor - F.col("expected_cost"), divisor, 1, RoundingMode.EVEN).alias(
            "saving_pct"
        ),
        F.struct(*map(_format_tier_rule, reversed(RISK_LEVELS))).alias("tier_actions"),
    )


def flatten_alert_policy(policy: DataFrame) -> DataFrame:
    """Flatten the thresholds and metrics of an `alert_policy` into a single row."""
    return policy.select(
        "recommended_threshold",
        "at_recommended.*",
        "max_f1_threshold",
        "baseline_cost_usd",
        "saving_pct",
    )

"""Order risk scores and levels derived from late probability and anomaly score, and their aggregations."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.functions.exact import (
    RoundingMode,
    mean,
    zero_if_null,
    percent,
    round_double,
    total,
    sum_or_zero,
)
from procurelens.functions.predicates import (
    indicator,
    is_below_reorder,
    is_high_or_critical,
)
from procurelens.functions.sorting import desc_with_tie_breakers
from procurelens.operators.features import add_late_label
from procurelens.operators.joins import lookup, materialize_for_size_estimate
from procurelens.sources.literals import literal_table

ValueRange = tuple[float, float] | tuple[Decimal, Decimal]


class RiskLevel(NamedTuple):
    """A risk level covering scores from `score_min` (exclusive) to `score_max` (inclusive)."""

    risk_level: str
    risk_order: int
    score_min: int
    score_max: int
    action: str
    sla_hours: int | None


# The four risk levels with their score ranges, actions and SLAs.
RISK_LEVELS = (
    RiskLevel("Low", 1, 0, 25, "Standard processing", None),
    RiskLevel("Medium", 2, 25, 50, "Monitor weekly", 168),
    RiskLevel("High", 3, 50, 75, "Expedite review (SLA 24h)", 24),
    RiskLevel("Critical", 4, 75, 100, "Escalate + activate backup", 4),
)

ORDER_FACT_COLUMNS = (
    "po_id",
    "supplier_id",
    "product_id",
    "plant_id",
    "order_date",
    "fiscal_year",
    "status",
    "total_value_usd",
    "delay_days",
    "defect_rate_pct",
)
SCORED_COLUMNS = (
    *ORDER_FACT_COLUMNS,
    "late_probability",
    "anomaly_score_norm",
    "risk_score",
    "risk_level",
    "predicted_late",
    "is_late",
)
SUPPLIER_DESCRIPTION_COLUMNS = ("supplier_name", "risk_band", "tier", "category")
SUPPLIER_COLUMNS = ("supplier_name", "is_sole_source")
ACTION_COLUMNS = (
    "action",
    "sla_hours",
    *SUPPLIER_COLUMNS,
    "criticality",
    "below_reorder",
)

UNKNOWN_SUPPLIER_PROBABILITY = 0.5
INTERVENTION_THRESHOLD = 0.23


def compute_scorecard_probabilities(scorecards: DataFrame) -> DataFrame:
    """Estimate `late_probability` per supplier with on-time scores as 1 - mean score / 100, clamped to [0, 1].

    Uses a single division of whole numbers, so the result equals a threshold exactly when the true value does.
    """
    max_points = F.count("otd_score") * 10_000
    missed_points = F.least(
        max_points, F.greatest(max_points - total("otd_score") * 100, F.lit(0))
    )
    return (
        scorecards.dropna(subset=["supplier_id", "otd_score"])
        .groupBy("supplier_id")
        .agg((missed_points.cast("double") / max_points).alias("late_probability"))
    )


def build_baseline_signals(orders: DataFrame, scorecards: DataFrame) -> DataFrame:
    """Add the late label and heuristic signals: the scorecard probability, and the defect rate as `anomaly_score`.

    Reports use these until a model has been trained. They are also the baseline that a model must outperform.
    """
    return (
        add_late_label(
            lookup(
                orders,
                materialize_for_size_estimate(
                    compute_scorecard_probabilities(scorecards)
                ),
                "supplier_id",
            )
        )
        .fillna(UNKNOWN_SUPPLIER_PROBABILITY, subset="late_probability")
        .withColumn("anomaly_score", zero_if_null("defect_rate_pct"))
    )


def baseline_scores(
    orders: DataFrame, scorecards: DataFrame, *extra_columns: str
) -> DataFrame:
    """Score every order using `build_baseline_signals` and return `SCORED_COLUMNS` plus `extra_columns`."""
    anomaly_range = anomaly_extent(
        orders.select(zero_if_null("defect_rate_pct").alias("anomaly_score"))
    )
    return with_risk(build_baseline_signals(orders, scorecards), anomaly_range).select(
        *SCORED_COLUMNS, *extra_columns
    )


def anomaly_extent(signals: DataFrame) -> ValueRange:
    """Return the min and max `anomaly_score`. Decimal types are preserved so that subtraction stays exact."""
    min_score, max_score = signals.agg(
        F.min("anomaly_score"), F.max("anomaly_score")
    ).first()
    return min_score or 0, max_score or 0


def normalize_anomaly_score(score: Column, anomaly_range: ValueRange) -> Column:
    """Min-max scale the score to [0, 100], clamping values outside `anomaly_range`. Return 0 if min equals max."""
    min_score, max_score = anomaly_range
    if min_score == max_score:
        return F.lit(0.0)
    scaled = 100 * (score - min_score).cast("double") / float(max_score - min_score)
    return round_double(
        F.when(scaled < 0, 0).when(scaled > 100, 100).otherwise(scaled),
        2,
        RoundingMode.EVEN,
    )


def compute_composite_risk(
    probability: Column, anomaly: Column, weights: tuple[float, float] = (0.7, 0.3)
) -> Column:
    """Return the weighted sum of the late probability and normalized anomaly score on a 0-100 scale."""
    return round_double(
        weights[0] * 100 * probability + weights[1] * anomaly, 2, RoundingMode.EVEN
    )


def risk_level(score: Column, levels: Sequence[RiskLevel] = RISK_LEVELS) -> Column:
    """Map a risk score to its level. A score exactly on a boundary belongs to the lower level."""
    return F.coalesce(
        *[F.when(score <= level.score_max, level.risk_level) for level in levels]
    )


def with_risk(
    signals: DataFrame,
    anomaly_range: ValueRange,
    weights: tuple[float, float] = (0.7, 0.3),
    threshold: float = 0.5,
) -> DataFrame:
    """Add the normalized anomaly, risk score, risk level and prediction from `late_probability` and `anomaly_score`."""
    probability = F.col("late_probability")
    return (
        signals.withColumn(
            "anomaly_score_norm",
            normalize_anomaly_score(F.col("anomaly_score"), anomaly_range),
        )
        .withColumn(
            "risk_score",
            compute_composite_risk(probability, F.col("anomaly_score_norm"), weights),
        )
        .withColumn("risk_level", risk_level(F.col("risk_score")))
        .withColumn("predicted_late", indicator(probability >= threshold))
    )


def build_risk_level_dimension(spark: SparkSession) -> DataFrame:
    """Return `RISK_LEVELS` as a DataFrame."""
    schema = "risk_level string, risk_order int, score_min int, score_max int, action string, sla_hours int"
    return literal_table(spark, RISK_LEVELS, schema)


def top_risk_orders(scored: DataFrame, k: int = 500) -> DataFrame:
    """Return the top `k` orders by risk score."""
    return (
        scored.select(*SCORED_COLUMNS)
        .orderBy(*desc_with_tie_breakers("risk_score", *SCORED_COLUMNS))
        .limit(k)
    )


def aggregate_supplier_risk(scored: DataFrame, late_rate_digits: int = 0) -> DataFrame:
    """Compute order count, mean risk, late percentage (no decimals by default) and value per non-null supplier ID."""
    return (
        scored.dropna(subset="supplier_id")
        .groupBy("supplier_id")
        .agg(
            F.count("*").alias("pos"),
            mean("risk_score", 2, RoundingMode.EVEN).alias("avg_risk"),
            percent(
                F.sum("is_late"), F.count("*"), late_rate_digits, RoundingMode.EVEN
            ).alias("late_rate"),
            sum_or_zero("total_value_usd").alias("total_value"),
        )
    )


def supplier_risk_ranking(
    scored: DataFrame,
    suppliers: DataFrame,
    scorecards: DataFrame,
    disruptions: DataFrame,
    late_rate_digits: int = 0,
) -> DataFrame:
    """Enrich `aggregate_supplier_risk` with each known supplier's attributes and history, highest risk first."""
    profile = (
        suppliers.select("supplier_id", *SUPPLIER_DESCRIPTION_COLUMNS)
        .join(
            scorecards.groupBy("supplier_id").agg(
                mean("composite_score").alias("composite")
            ),
            "supplier_id",
            "left",
        )
        .join(
            disruptions.groupBy("supplier_id").agg(F.count("*").alias("n_disruptions")),
            "supplier_id",
            "left",
        )
        .fillna(0, subset="n_disruptions")
    )
    return rank_supplier_risk_from_profile(scored, profile, late_rate_digits)


def rank_supplier_risk_from_profile(
    scored: DataFrame, profile: DataFrame, late_rate_digits: int = 0
) -> DataFrame:
    """Compute `supplier_risk_ranking` from a profile with `SUPPLIER_DESCRIPTION_COLUMNS` and pre-aggregated history."""
    supplier_attributes = profile.select(
        "supplier_id", *SUPPLIER_DESCRIPTION_COLUMNS, "composite", "n_disruptions"
    )
    return (
        aggregate_supplier_risk(scored, late_rate_digits)
        .join(supplier_attributes, "supplier_id", "left")
        .orderBy(*supplier_risk_sort_keys())
    )


def supplier_risk_sort_keys() -> list[Column]:
    return desc_with_tie_breakers("avg_risk", "supplier_id")


def count_orders_by_risk_level(scored: DataFrame) -> DataFrame:
    """Count orders for each of the four risk levels, including levels with no orders."""
    counts = scored.groupBy("risk_level").agg(F.count("*").alias("orders"))
    levels = build_risk_level_dimension(scored.sparkSession)
    return (
        levels.join(counts, "risk_level", "left")
        .fillna(0, subset="orders")
        .orderBy("risk_order")
    )


def with_actions(
    scored: DataFrame, suppliers: DataFrame, products: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Add `ACTION_COLUMNS`: each order's action, SLA, supplier and product attributes, and stock status.

    Skips the lookup for product and supplier columns that are already present.
    """
    inventory_keys = ["plant_id", "product_id", "fiscal_year"]
    understocked = materialize_for_size_estimate(
        inventory.where(is_below_reorder()).select(*inventory_keys).distinct()
    )
    orders = scored.join(
        F.broadcast(build_risk_level_dimension(scored.sparkSession)),
        "risk_level",
        "left",
    )
    orders = lookup(
        orders, understocked.withColumn("understocked", F.lit(True)), inventory_keys
    )
    for dimension, join_key, columns in (
        (products, "product_id", ["criticality"]),
        (suppliers, "supplier_id", SUPPLIER_COLUMNS),
    ):
        if missing_columns := [name for name in columns if name not in scored.columns]:
            orders = lookup(
                orders, dimension.select(join_key, *missing_columns), join_key
            )
    orders = orders.withColumn("below_reorder", F.col("understocked").isNotNull())
    return orders.select(*scored.drop(*ACTION_COLUMNS).columns, *ACTION_COLUMNS)


def action_tracker(orders: DataFrame) -> DataFrame:
    """Filter `with_actions` output to High and Critical orders and select the buyer-facing columns."""
    display_columns = (
        "po_id",
        "supplier_id",
        "product_id",
        "plant_id",
        "status",
        "total_value_usd",
        "risk_score",
        "risk_level",
    )
    return orders.where(is_high_or_critical("risk_level")).select(
        *display_columns, *ACTION_COLUMNS
    )


def build_escalation_queue(
    scored: DataFrame, suppliers: DataFrame, products: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Build the buyers' action tracker: High and Critical orders with their action, SLA, supplier and stock status."""
    return action_tracker(
        with_actions(
            scored.where(is_high_or_critical("risk_level")),
            suppliers,
            products,
            inventory,
        )
    )

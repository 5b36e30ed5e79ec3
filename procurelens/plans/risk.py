"""Order risk reports using the scorecard baseline, which does not require a trained model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procurelens.operators import measures, reporting, scoring, thresholds
from procurelens.sources.scratch import materialize
from procurelens.sources.star import StarSchema, read_star


def _scored(star: StarSchema) -> DataFrame:
    return scoring.baseline_scores(star.orders, star.scorecards)


def order_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order with its late probability, normalized anomaly score, risk score, risk level and prediction."""
    return _scored(read_star(spark, data_dir))


def top_risk_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 500 orders by risk score."""
    return scoring.top_risk_orders(order_risk_scores(spark, data_dir))


def supplier_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank suppliers by mean order risk, with late rates rounded to whole percentages."""
    star = read_star(spark, data_dir)
    return scoring.supplier_risk_ranking(
        _scored(star), star.suppliers, star.scorecards, star.disruptions
    )


def supplier_risk_ranking_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank suppliers by mean order risk, with late percentages rounded to one decimal place (1/3 becomes 33.3)."""
    star = read_star(spark, data_dir)
    return scoring.supplier_risk_ranking(
        _scored(star),
        star.suppliers,
        star.scorecards,
        star.disruptions,
        late_rate_digits=1,
    )


def risk_level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by risk level, including each level's score range, action and SLA."""
    return scoring.count_orders_by_risk_level(order_risk_scores(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics and expected cost at each of 91 probability thresholds for intervention."""
    star = read_star(spark, data_dir)
    return thresholds.threshold_sweep(
        scoring.build_baseline_signals(star.orders, star.scorecards)
    )


def portfolio_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize portfolio-wide orders, late deliveries, high-risk orders, suppliers and disruption losses in one row."""
    star = read_star(spark, data_dir)
    return reporting.portfolio_metrics(_scored(star), star.suppliers, star.disruptions)


def kpi_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine KPIs for the executive dashboard cards."""
    star = read_star(spark, data_dir)
    scored_orders = materialize(
        _scored(star).select("late_probability", "risk_level", "is_late")
    )
    policy = thresholds.alert_policy(thresholds.threshold_sweep(scored_orders))
    return reporting.kpi_measures(
        reporting.compute_baseline_metrics(
            scored_orders, star.suppliers, star.disruptions
        ),
        policy,
    )


def supplier_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the supplier dimension for BI tools, with each supplier's mean order risk and late rate."""
    star = read_star(spark, data_dir)
    return reporting.supplier_dimension(star.suppliers, _scored(star))


def sliced_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard measures overall and by supplier category, country, criticality, plant and risk level."""
    star = read_star(spark, data_dir)
    return measures.compute_sliced_measures(star, _scored(star))


def measures_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the supplier, plant and trend dashboard views, each filtered by its slicers and grouped by two attributes."""
    star = read_star(spark, data_dir)
    unused_columns = (
        "po_id",
        "order_date",
        "status",
        "delay_days",
        "defect_rate_pct",
        "anomaly_score_norm",
        "predicted_late",
    )
    scored_orders = materialize(_scored(star).drop(*unused_columns))
    return measures.build_dashboard_views(
        star,
        scored_orders,
        thresholds.alert_policy(thresholds.threshold_sweep(scored_orders)),
    )


def escalation_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every High or Critical order with its action, SLA, supplier and inventory status."""
    star = read_star(spark, data_dir)
    return scoring.build_escalation_queue(
        _scored(star), star.suppliers, star.products, star.inventory
    )

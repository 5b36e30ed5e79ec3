"""Disruption reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procurelens.operators import disruptions, monitoring
from procurelens.sources.star import read_star


def disruption_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate event counts, durations and losses by disruption type and severity."""
    return disruptions.summarize_losses(read_star(spark, data_dir).disruptions)


def disruption_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 combinations of disruption type and severity by total loss."""
    return disruptions.top_loss_groups(read_star(spark, data_dir).disruptions)


def chronic_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suppliers with at least three disruptions."""
    star = read_star(spark, data_dir)
    return disruptions.frequently_disrupted_suppliers(star.disruptions, star.suppliers)


def geographic_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend and disruptions by continent.

    Join fan-out inflates the totals: each of a supplier's order-disruption pairs is counted.
    """
    star = read_star(spark, data_dir)
    return disruptions.geographic_concentration(
        star.suppliers, star.orders, star.disruptions
    )


def geographic_concentration_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend, disruptions and losses by continent without join fan-out."""
    star = read_star(spark, data_dir)
    return disruptions.geographic_concentration(
        star.suppliers, star.orders, star.disruptions, count_once=True
    )


def disruption_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count disruptions by fiscal month and type."""
    return disruptions.count_events_by_month(read_star(spark, data_dir).disruptions)


def expected_annual_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each supplier's annualized disruption loss and loss quintile, assuming a four-year history."""
    star = read_star(spark, data_dir)
    return disruptions.expected_annual_loss(star.disruptions, star.suppliers)


def loss_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate event counts and financial loss by disruption type."""
    return disruptions.loss_by_type(read_star(spark, data_dir).disruptions)


def severity_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate disruptions by type and severity."""
    return disruptions.severity_crosstab(read_star(spark, data_dir).disruptions)


def loss_by_supplier_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate disruption losses by type, severity and supplier category."""
    star = read_star(spark, data_dir)
    return disruptions.loss_by_supplier_category(star.disruptions, star.suppliers)


def weekly_monitoring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders, late deliveries and active disruptions by week."""
    star = read_star(spark, data_dir)
    return monitoring.build_weekly_report(star.orders, star.disruptions)


def order_disruption_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with the disruptions overlapping its lead time and the receiving plant's stock cover."""
    star = read_star(spark, data_dir)
    return monitoring.compute_disruption_exposure(
        star.orders, star.disruptions, star.inventory
    )

"""Supplier performance reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procurelens.operators import suppliers
from procurelens.sources.star import read_star


def supplier_late_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 suppliers by late rate, among those with at least ten orders."""
    star = read_star(spark, data_dir)
    return suppliers.rank_by_late_rate(star.orders, star.suppliers)


def scorecard_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank suppliers by mean 2024 composite score and assign each an approval status."""
    star = read_star(spark, data_dir)
    return suppliers.rank_by_composite_score(star.scorecards, star.suppliers)


def delivery_by_supplier_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-time rate, defect rate and spend per supplier and fiscal year."""
    star = read_star(spark, data_dir)
    return suppliers.summarize_delivery_by_year(star.orders, star.suppliers)


def scorecard_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each supplier's composite score between consecutive scorecards."""
    return suppliers.compute_scorecard_trend(read_star(spark, data_dir).scorecards)


def top_suppliers_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five suppliers by spend for each continent."""
    star = read_star(spark, data_dir)
    return suppliers.get_top_suppliers_by_continent(star.orders, star.suppliers)


def rolling_on_time_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each supplier's rolling average on-time score over its last four scorecards."""
    return suppliers.compute_rolling_on_time_score(
        read_star(spark, data_dir).scorecards
    )


def risk_band_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize scorecard results, disruptions and losses by risk band."""
    star = read_star(spark, data_dir)
    return suppliers.risk_band_overview(
        star.suppliers, star.scorecards, star.disruptions
    )


def supplier_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign spend-versus-score quadrants, with totals inflated by join fan-out of orders, scorecards and disruptions."""
    star = read_star(spark, data_dir)
    return suppliers.assign_quadrants(
        star.suppliers, star.orders, star.scorecards, star.disruptions
    )


def supplier_quadrants_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign spend-versus-score quadrants using actual spend, counting each order and disruption once."""
    star = read_star(spark, data_dir)
    return suppliers.assign_quadrants(
        star.suppliers, star.orders, star.scorecards, star.disruptions, count_once=True
    )


def delay_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose delay is more than two standard deviations from their supplier's mean for delayed orders."""
    star = read_star(spark, data_dir)
    return suppliers.find_delay_outliers(star.orders, star.suppliers)


def lead_time_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each supplier's delay variability and effective lead time for delayed orders."""
    star = read_star(spark, data_dir)
    return suppliers.compute_lead_time_volatility(star.orders, star.suppliers)


def supplier_review_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize deliveries, scorecards and disruptions per supplier and fiscal year."""
    star = read_star(spark, data_dir)
    return suppliers.build_review_pack(
        star.suppliers, star.orders, star.scorecards, star.disruptions
    )

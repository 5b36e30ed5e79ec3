"""Exploratory reports on late deliveries and the predictive power of individual order and supplier features."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.functions.predicates import indicator
from procurelens.operators import evaluation, features, profiles
from procurelens.operators.joins import lookup
from procurelens.session import run_concurrently
from procurelens.sources.scratch import materialize
from procurelens.sources.star import read_star

# Order columns evaluated as predictors of late delivery; a higher value is treated as more likely to be late.
CANDIDATE_SCORES = ("defect_rate_pct", "total_value_usd")


def _read_labelled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.add_late_label(read_star(spark, data_dir).orders)


def delivery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late orders."""
    return profiles.count_delivery_outcomes(_read_labelled_orders(spark, data_dir))


def late_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate late deliveries and order value by supplier category."""
    star = read_star(spark, data_dir)
    return profiles.late_by_category(
        features.add_late_label(star.orders), star.suppliers
    )


def late_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late deliveries by fiscal year."""
    return profiles.late_by_year(_read_labelled_orders(spark, data_dir))


def risk_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count suppliers by risk band."""
    return profiles.risk_band_distribution(read_star(spark, data_dir).suppliers)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations between order measures, supplier history and the late label."""
    star = read_star(spark, data_dir)
    orders, supplier_profile = (
        df.select(
            "supplier_id",
            *[name for name in profiles.CORRELATION_FEATURES if name in df.columns],
        )
        for df in (
            features.add_late_label(star.orders),
            features.build_supplier_profile(
                star.suppliers, star.scorecards, star.disruptions, star.network
            ),
        )
    )
    orders, supplier_profile = run_concurrently(
        spark, partial(materialize, orders), partial(materialize, supplier_profile)
    )
    order_features = lookup(orders, supplier_profile, "supplier_id")
    median_lead_time = features.median_lead_time(orders, supplier_profile)
    return profiles.compute_correlation_matrix(
        features.impute(order_features, "lead_time_days", median_lead_time)
    )


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC curves for defect rate and order value against the late label."""
    return evaluation.roc_curve(
        evaluation.counts_by_threshold(
            _read_labelled_orders(spark, data_dir), CANDIDATE_SCORES
        )
    )


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall for late orders at every distinct defect rate and order value threshold."""
    return evaluation.precision_recall_curve(
        evaluation.counts_by_threshold(
            _read_labelled_orders(spark, data_dir), CANDIDATE_SCORES
        )
    )


def score_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC and average precision for defect rate and order value as predictors of late delivery."""
    threshold_counts = evaluation.counts_by_threshold(
        _read_labelled_orders(spark, data_dir), CANDIDATE_SCORES
    )
    return evaluation.ranking_metrics(threshold_counts, CANDIDATE_SCORES)


def late_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the buyer-assigned High risk band as a lateness predictor: confusion matrix, precision, recall, F1."""
    star = read_star(spark, data_dir)
    orders_with_band = lookup(
        features.add_late_label(star.orders),
        star.suppliers.select("supplier_id", "risk_band"),
        "supplier_id",
    )
    predictions = orders_with_band.withColumn(
        "predicted_late", indicator(F.col("risk_band") == "High")
    )
    return evaluation.classification_report(evaluation.confusion_matrix(predictions))

"""Feature tables for late-delivery prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.ml.encoding import Encoder, Scaler
from procurelens.ml.risk_model import enrich
from procurelens.ml.split import stratified_split
from procurelens.operators import features, history
from procurelens.schema import ORDER_UPDATES, ORDERS
from procurelens.session import run_concurrently
from procurelens.sources.scratch import materialize
from procurelens.sources.star import StarSchema, read_star, read_table

# Maps each order-level measure to the name of its z-score column.
STANDARDIZED_MEASURES = {
    "quantity_ordered": "quantity_z",
    "unit_price_usd": "unit_price_z",
    "total_value_usd": "total_value_z",
    "defect_rate_pct": "defect_rate_z",
}


def scorecard_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mean scores and reported incidents by supplier id, including ids not in the supplier table."""
    return features.build_scorecard_features(read_star(spark, data_dir).scorecards)


def disruption_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate disruption count, loss and mean duration by supplier id, including ids not in the supplier table."""
    return features.build_disruption_features(read_star(spark, data_dir).disruptions)


def network_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outgoing, incoming and critical outgoing edges by supplier id, including ids not in the supplier table."""
    return features.build_network_features(read_star(spark, data_dir).network)


def supplier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one feature row per supplier from its scorecards, disruptions, network edges and attributes."""
    star = read_star(spark, data_dir)
    profile = features.build_supplier_profile(
        star.suppliers, star.scorecards, star.disruptions, star.network
    )
    return profile.select("supplier_id", *features.PROFILE_FIGURES)


def load_orders_with_counts(
    star: StarSchema, *extra_group_columns: str
) -> features.OrdersWithCounts:
    """Materialize the orders for the feature table and count them by supplier and any `extra_group_columns`."""
    orders = materialize(star.orders.select(*features.ORDER_INPUTS))
    return features.OrdersWithCounts.count(
        orders, ["supplier_id", *extra_group_columns]
    )


def order_feature_table(
    spark: SparkSession,
    data_dir: str,
    orders_with_counts: features.OrdersWithCounts | None = None,
) -> DataFrame:
    """Enrich each order with supplier history, product and plant attributes, derived features and the late label.

    Pass `orders_with_counts` to reuse an existing result of `load_orders_with_counts`.
    """
    star = read_star(spark, data_dir)
    orders_with_counts = orders_with_counts or load_orders_with_counts(star)
    orders = orders_with_counts.rows
    supplier_counts = orders_with_counts.per("supplier_id")
    statistics, enriched = run_concurrently(
        spark,
        lambda: features.OrderStatistics.fit(
            orders, star.suppliers, per_supplier=supplier_counts.hint("merge")
        ),
        lambda: enrich(star, orders, per_supplier=supplier_counts),
    )
    return statistics.transform(enriched).select(*features.FEATURE_TABLE_COLUMNS)


def supplier_history_at_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time supplier delivery, scorecard and disruption features as of each order's date."""
    star = read_star(spark, data_dir)
    return history.build_point_in_time_supplier_history(
        star.orders, star.scorecards, star.disruptions
    )


def stratified_order_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split orders deterministically into 75% training and 25% test rows, stratified by the late label."""
    labelled = features.add_late_label(read_star(spark, data_dir).orders)
    return stratified_split(labelled, ORDERS.columns).select(
        "po_id", "fiscal_year", "is_late", "split"
    )


def standardize_order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize order updates with a scaler fitted only on historical orders.

    The z-scores are null if there is no order history.
    """
    encoder = Encoder(list(STANDARDIZED_MEASURES))
    scaler = Scaler.fit(encoder.transform(read_star(spark, data_dir).orders))
    updates = encoder.transform(read_table(spark, data_dir, ORDER_UPDATES))
    scaled = (
        scaler.transform(updates)
        if scaler
        else updates.withColumn("features", F.lit(None).cast("array<double>"))
    )
    measures = [
        F.col("features")[index].alias(name)
        for index, name in enumerate(STANDARDIZED_MEASURES.values())
    ]
    return scaled.select("update_id", "po_id", *measures)

"""Supplier profiles and the per-order feature table used for model training."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.functions.exact import mean, zero_if_null, total
from procurelens.functions.predicates import (
    indicator,
    is_high_or_critical,
    is_late,
    is_yes,
)
from procurelens.operators.joins import KeySalter, fits_broadcast, lookup, union_all
from procurelens.operators.network import compute_degrees
from procurelens.operators.quantiles import compute_exact_quantiles
from procurelens.sources.scratch import materialize

# Maps each profile column to the scorecard column it averages.
SCORE_MEANS = {
    "otd": "otd_score",
    "quality": "quality_score",
    "cost": "cost_score",
    "respons": "responsiveness_score",
    "sustain": "sustainability_score",
    "composite": "composite_score",
}
HISTORY_COUNTS = (
    "incidents",
    "n_disruptions",
    "disruption_loss",
    "avg_dis_duration",
    "n_downstream",
    "n_upstream",
    "n_critical_edges",
)
PROFILE_FIGURES = (
    *SCORE_MEANS,
    *HISTORY_COUNTS,
    "is_sole_source_b",
    "tier_num",
    "supplier_age",
)
PROFILE_ATTRIBUTES = ("risk_band", "category", "continent", "lead_time_days")
PRODUCT_ATTRIBUTES = ("criticality", "unit_cost_usd", "bom_components")
ORDER_MEASURES = (
    "quantity_ordered",
    "unit_price_usd",
    "total_value_usd",
    "defect_rate_pct",
)
ORDER_INPUTS = (
    "po_id",
    "supplier_id",
    "product_id",
    "plant_id",
    "status",
    *ORDER_MEASURES,
    "on_time_delivery",
)
FEATURE_TABLE_COLUMNS = (
    "po_id",
    "supplier_id",
    "status",
    *ORDER_MEASURES,
    *PROFILE_FIGURES,
    *PROFILE_ATTRIBUTES,
    *PRODUCT_ATTRIBUTES,
    "plant_continent",
    "order_value_per_unit",
    "is_late",
    "crit_flag",
    "high_value_order",
)


def build_scorecard_features(scorecards: DataFrame) -> DataFrame:
    """Compute each supplier's six mean scores and total reported incidents across all periods."""
    means = [mean(column).alias(name) for name, column in SCORE_MEANS.items()]
    return (
        scorecards.dropna(subset="supplier_id")
        .groupBy("supplier_id")
        .agg(*means, zero_if_null(F.sum("incidents_reported")).alias("incidents"))
    )


def build_disruption_features(disruptions: DataFrame) -> DataFrame:
    """Compute each supplier's disruption count, total loss and mean disruption duration."""
    return (
        disruptions.dropna(subset="supplier_id")
        .groupBy("supplier_id")
        .agg(
            F.count("*").alias("n_disruptions"),
            zero_if_null(total("financial_loss_usd")).alias("disruption_loss"),
            mean("duration_days").alias("avg_dis_duration"),
        )
    )


def build_network_features(network: DataFrame) -> DataFrame:
    """Count each supplier's outgoing (downstream), incoming (upstream) and critical outgoing edges."""
    return (
        compute_degrees(network)
        .dropna(subset="supplier_id")
        .selectExpr(
            "supplier_id",
            "outgoing AS n_downstream",
            "incoming AS n_upstream",
            "critical_outgoing AS n_critical_edges",
        )
    )


def add_supplier_attributes(suppliers: DataFrame, as_of_year: int = 2025) -> DataFrame:
    """Add the sole-source flag as 0/1, the first digit of the tier and the supplier's age."""
    return suppliers.withColumns(
        {
            "is_sole_source_b": indicator(is_yes("is_sole_source")),
            "tier_num": F.regexp_substr("tier", F.lit("[0-9]")).cast("int"),
            "supplier_age": F.try_subtract(F.lit(as_of_year), "established_year"),
        }
    )


def build_supplier_profile(
    suppliers: DataFrame,
    scorecards: DataFrame,
    disruptions: DataFrame,
    network: DataFrame,
    as_of_year: int = 2025,
    further_columns: Sequence[str] = (),
) -> DataFrame:
    """Build one row per supplier with `PROFILE_FIGURES`, `PROFILE_ATTRIBUTES` and `further_columns` of `suppliers`.

    For suppliers without history, `HISTORY_COUNTS` are 0 and mean scores are null.
    """
    return (
        add_supplier_attributes(suppliers, as_of_year)
        .join(build_scorecard_features(scorecards), "supplier_id", "left")
        .join(build_disruption_features(disruptions), "supplier_id", "left")
        .join(build_network_features(network), "supplier_id", "left")
        .fillna(0, subset=HISTORY_COUNTS)
        .select("supplier_id", *PROFILE_FIGURES, *PROFILE_ATTRIBUTES, *further_columns)
    )


def add_late_label(orders: DataFrame) -> DataFrame:
    """Add the 0/1 label `is_late`."""
    return orders.withColumn("is_late", indicator(is_late()))


@dataclass(frozen=True)
class OrdersWithCounts:
    """Orders with precomputed value counts for selected string columns."""

    rows: DataFrame
    counts: DataFrame

    @classmethod
    def count(cls, orders: DataFrame, columns: Sequence[str]) -> OrdersWithCounts:
        """Compute value counts for each of the `columns` in a single pass."""
        values = orders.unpivot([], list(columns), "column", "value")
        return cls(orders, materialize(values.groupBy("column", "value").count()))

    def per(self, column: str) -> DataFrame:
        """Return each value of a counted column, including null, with its `count`."""
        return self.counts.where(F.col("column") == column).select(
            F.col("value").alias(column), "count"
        )


def get_observed_categories(
    orders: OrdersWithCounts, suppliers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the statuses, risk bands, categories and criticalities that `enrich_orders` would produce.

    Uses value counts instead of joining the order rows, so `orders` must be counted by supplier, product and status.
    Each output row populates only the columns of its source table.
    """

    def filter_referenced(dimension: DataFrame, key: str) -> DataFrame:
        # The counts grow with the dimension and are far larger in memory than on disk, so they are not broadcast.
        return dimension.join(orders.per(key).hint("merge"), key)

    return union_all(
        [
            orders.per("status").select("status"),
            filter_referenced(suppliers, "supplier_id").select("risk_band", "category"),
            filter_referenced(products, "product_id").select("criticality"),
        ]
    )


def enrich_orders(
    orders: DataFrame,
    profile: DataFrame,
    products: DataFrame,
    plants: DataFrame,
    deduplicate: bool = False,
    per_supplier: DataFrame | None = None,
) -> DataFrame:
    """Add the label and every feature that depends only on the order itself and its supplier, product and plant.

    The joins never drop or duplicate orders; unmatched ids get null attributes. With `deduplicate`, exact duplicate
    rows are removed; if the profile is too large to broadcast, this reuses the shuffle that the join needs anyway.
    Pass the orders' `count` by supplier id as `per_supplier` to avoid an extra scan.
    """

    def join_dimensions(df: DataFrame) -> DataFrame:
        with_plant = lookup(
            df,
            plants.select("plant_id", F.col("continent").alias("plant_continent")),
            "plant_id",
        )
        return lookup(
            with_plant, products.select("product_id", *PRODUCT_ATTRIBUTES), "product_id"
        )

    if fits_broadcast(profile):
        enriched = join_dimensions(orders)
        enriched = lookup(
            enriched.distinct() if deduplicate else enriched, profile, "supplier_id"
        )
    else:
        keys, weight = (
            (orders, None) if per_supplier is None else (per_supplier, "count")
        )
        salter = KeySalter.count(keys, "supplier_id", weight)
        enriched = join_dimensions(salter.thin(orders) if deduplicate else orders)
        enriched = salter.lookup(enriched, profile, deduplicate, thinned=True)
    return add_late_label(enriched).withColumns(
        {
            "order_value_per_unit": F.try_divide(
                "total_value_usd", F.col("quantity_ordered") + 1.0
            ),
            "crit_flag": indicator(is_high_or_critical("criticality")),
        }
    )


def _count_orders_by_lead_time(
    orders: DataFrame, suppliers: DataFrame, per_supplier: DataFrame | None = None
) -> DataFrame:
    if per_supplier is None:
        per_supplier = orders.groupBy("supplier_id").count()
    suppliers_with_orders = per_supplier.join(suppliers, "supplier_id")
    return materialize(
        suppliers_with_orders.groupBy("lead_time_days").agg(
            F.sum("count").alias("orders")
        )
    )


def median_lead_time(orders: DataFrame, suppliers: DataFrame) -> Decimal | None:
    """Compute the exact median supplier lead time, weighted by each supplier's order count."""
    lead_time_counts = _count_orders_by_lead_time(orders, suppliers)
    return compute_exact_quantiles(lead_time_counts, {"lead_time_days": 0.5}, "orders")[
        "lead_time_days"
    ]


@dataclass(frozen=True)
class OrderStatistics:
    """Statistics over the full order history, fitted once and applied unchanged to new orders."""

    high_value_cut: Decimal | None
    median_lead_time: Decimal | None

    @classmethod
    def fit(
        cls,
        orders: DataFrame,
        suppliers: DataFrame | None = None,
        high_value_quantile: float = 0.9,
        per_supplier: DataFrame | None = None,
    ) -> OrderStatistics:
        """Compute the exact high-value threshold and median lead time in a single quantile search.

        `orders` is read several times, so pass a materialized table.
        Lead times come from `suppliers` if given, otherwise from the orders themselves.
        Pass the orders' `count` by supplier id as `per_supplier` to avoid an extra scan.
        """
        values = orders.withColumn("orders", F.lit(1))
        if suppliers is not None:
            lead_times = _count_orders_by_lead_time(orders, suppliers, per_supplier)
            values = union_all([values.select("total_value_usd", "orders"), lead_times])
        quantiles = compute_exact_quantiles(
            values,
            {"total_value_usd": high_value_quantile, "lead_time_days": 0.5},
            "orders",
        )
        return cls(quantiles["total_value_usd"], quantiles["lead_time_days"])

    def transform(self, enriched: DataFrame) -> DataFrame:
        """Flag orders strictly above the high-value threshold and impute missing lead times with the median."""
        flagged = enriched.withColumn(
            "high_value_order",
            indicator(F.col("total_value_usd") > self.high_value_cut),
        )
        return impute(flagged, "lead_time_days", self.median_lead_time)


def impute(df: DataFrame, column: str, value: Decimal | None) -> DataFrame:
    """Cast `column` to double and replace its nulls with `value`."""
    return df.withColumn(
        column, F.coalesce(F.col(column).cast("double"), F.lit(value).cast("double"))
    )

"""Supply disruption aggregations: losses, seasonality and supplier exposure."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.functions.exact import (
    RoundingMode,
    left_join_row_count,
    mean,
    to_millions,
    zero_if_null,
    percent,
    round_ratio,
    total,
    sum_or_zero,
)
from procurelens.functions.predicates import is_high_or_critical, is_unresolved, is_yes
from procurelens.functions.sorting import (
    asc_nulls_last,
    desc_with_tie_breakers,
    ntile_from_position,
)
from procurelens.operators.joins import lookup
from procurelens.operators.ordering import with_row_index
from procurelens.operators.suppliers import (
    SUPPLIER_SUMMARY_COLUMNS,
    compute_disruption_totals,
    compute_order_totals,
)
from procurelens.schema import SEVERITY_LEVELS
from procurelens.sources.scratch import materialize

# Maps each disruption type reported separately in the monthly counts to its output column.
CALENDAR_TYPES = {
    "Natural Disaster": "natural_disaster",
    "Port Strike": "port_strike",
    "Geopolitical": "geopolitical",
    "Logistics Delay": "logistics_delay",
    "Raw Material Shortage": "raw_material",
    "Pandemic": "pandemic",
    "Cyber Attack": "cyber_attack",
}

_GROUP_KEYS = ("disruption_type", "severity")
_LOSS_COLUMN = "financial_loss_usd"


def summarize_losses(disruptions: DataFrame) -> DataFrame:
    """Aggregate events, durations, losses and recovery by type and severity, highest total loss first."""
    return (
        disruptions.groupBy(*_GROUP_KEYS)
        .agg(
            F.count("*").alias("event_count"),
            mean("duration_days", 1).alias("avg_duration_days"),
            to_millions(total(_LOSS_COLUMN)).alias("total_loss_usd_m"),
            mean(_LOSS_COLUMN, 0).alias("avg_loss_per_event"),
            F.count_if(is_unresolved()).alias("unresolved"),
            F.count_if(is_yes("alternative_supplier_activated")).alias("alt_sup_used"),
        )
        .orderBy(*desc_with_tie_breakers("total_loss_usd_m", *_GROUP_KEYS))
    )


def top_loss_groups(disruptions: DataFrame, k: int = 20) -> DataFrame:
    """Return the `k` combinations of type and severity with the largest losses."""
    return (
        disruptions.groupBy(*_GROUP_KEYS)
        .agg(
            F.count("*").alias("events"),
            to_millions(total(_LOSS_COLUMN)).alias("loss_musd"),
            mean("duration_days", 0).alias("avg_duration_days"),
            F.count_if(is_yes("is_resolved")).alias("resolved"),
        )
        .orderBy(*desc_with_tie_breakers("loss_musd", *_GROUP_KEYS))
        .limit(k)
    )


def frequently_disrupted_suppliers(
    disruptions: DataFrame, suppliers: DataFrame, min_events: int = 3
) -> DataFrame:
    """Return suppliers with at least `min_events` disruptions, highest count first."""
    history = (
        disruptions.groupBy("supplier_id")
        .agg(
            F.count("*").alias("total_disruptions"),
            F.count_if(is_high_or_critical("severity")).alias("critical_events"),
            to_millions(total(_LOSS_COLUMN)).alias("total_loss_usd_m"),
            mean("duration_days", 1).alias("avg_disruption_days"),
            F.count_if(is_unresolved()).alias("open_disruptions"),
            F.min("start_date").alias("first_incident"),
            F.max("start_date").alias("latest_incident"),
        )
        .where(F.col("total_disruptions") >= min_events)
    )
    return (
        suppliers.select(*SUPPLIER_SUMMARY_COLUMNS)
        .join(history, "supplier_id")
        .orderBy(
            F.desc("total_disruptions"),
            *desc_with_tie_breakers("total_loss_usd_m", "supplier_id"),
        )
    )


def geographic_concentration(
    suppliers: DataFrame,
    orders: DataFrame,
    disruptions: DataFrame,
    count_once: bool = False,
) -> DataFrame:
    """Aggregate spend, disruptions and lead times by supplier continent, highest spend first.

    By default every metric is counted once per (order, disruption) pair of a supplier, matching reports built on a
    flat join of the two tables. The join fan-out is reproduced by multiplication, without materializing the pairs.
    With `count_once` every order, disruption and supplier counts once.
    """
    order_fanout = F.lit(1) if count_once else left_join_row_count("events")
    event_fanout = F.lit(1) if count_once else left_join_row_count("orders")
    weight = F.when(
        F.col("lead_time_days").isNotNull(),
        order_fanout.cast("decimal(19,0)") * event_fanout,
    )
    continents = materialize(
        suppliers.join(compute_order_totals(orders), "supplier_id", "left")
        .join(compute_disruption_totals(disruptions), "supplier_id", "left")
        .groupBy("continent")
        .agg(
            F.count("*").alias("supplier_count"),
            F.sum(F.col("spend") * order_fanout).alias("spend"),
            F.sum(zero_if_null("events") * event_fanout).alias("disruption_events"),
            to_millions(F.sum(F.col("loss") * event_fanout)).alias(
                "disruption_loss_usd_m"
            ),
            round_ratio(
                F.sum(weight * F.col("lead_time_days")), F.sum(weight), 1
            ).alias("avg_lead_time_days"),
        )
    )
    total_spend = continents.agg(F.sum("spend")).first()[0]
    return continents.select(
        "continent",
        "supplier_count",
        to_millions(F.col("spend")).alias("total_spend_usd_m"),
        percent(F.col("spend"), F.lit(total_spend or 0)).alias("spend_share_pct"),
        "disruption_events",
        "disruption_loss_usd_m",
        "avg_lead_time_days",
    ).orderBy(*desc_with_tie_breakers("total_spend_usd_m", "continent"))


def count_events_by_month(
    disruptions: DataFrame, type_columns: Mapping[str, str] = CALENDAR_TYPES
) -> DataFrame:
    """Count events by fiscal month and type across all years. `total` includes types not in `type_columns`."""
    counts = [
        F.count_if(F.col("disruption_type") == name).alias(column)
        for name, column in type_columns.items()
    ]
    return (
        disruptions.groupBy("fiscal_month")
        .agg(*counts, F.count("*").alias("total"))
        .orderBy(*asc_nulls_last("fiscal_month"))
    )


def expected_annual_loss(
    disruptions: DataFrame, suppliers: DataFrame, years: float = 4, n_tiles: int = 5
) -> DataFrame:
    """Compute each disrupted supplier's events per year times its mean loss; quintile 1 holds the highest losses."""
    events = F.count("*")
    n_years = F.lit(years).cast("decimal(6,2)")
    rates = disruptions.groupBy("supplier_id").agg(
        events.alias("event_count"),
        mean(_LOSS_COLUMN, 0).alias("avg_loss_per_event"),
        round_ratio(events, n_years, 2).alias("events_per_year"),
        round_ratio(
            events * total(_LOSS_COLUMN), n_years * F.count(_LOSS_COLUMN), 0
        ).alias("expected_annual_loss"),
    )
    exposure = suppliers.select(
        "supplier_id", "supplier_name", "continent", "risk_band"
    ).join(rates, "supplier_id")
    ranked = with_row_index(
        exposure, desc_with_tie_breakers("expected_annual_loss", "supplier_id")
    )
    quintile = ntile_from_position(F.col("position"), F.lit(ranked.count()), n_tiles)
    return (
        ranked.withColumn("loss_quintile", quintile)
        .orderBy("position")
        .drop("position")
    )


def loss_by_type(disruptions: DataFrame, keep_exact: bool = False) -> DataFrame:
    """Sum events and losses by non-null type, highest loss first. `keep_exact` adds the unrounded `exact_loss`."""
    loss = sum_or_zero(_LOSS_COLUMN)
    totals = (
        disruptions.where(F.col("disruption_type").isNotNull())
        .groupBy("disruption_type")
        .agg(
            F.count("*").alias("events"),
            F.bround(loss).cast("long").alias("loss_usd"),
            to_millions(loss, 1, RoundingMode.EVEN).alias("loss_usd_m"),
            loss.alias("exact_loss"),
        )
        .orderBy(*desc_with_tie_breakers("exact_loss", "disruption_type"))
    )
    return totals if keep_exact else totals.drop("exact_loss")


def severity_crosstab(disruptions: DataFrame) -> DataFrame:
    """Count events by type, with one zero-filled column per severity."""
    counts = [
        F.count_if(F.col("severity") == level).alias(level.lower())
        for level in SEVERITY_LEVELS
    ]
    return (
        disruptions.dropna(subset=_GROUP_KEYS)
        .groupBy("disruption_type")
        .agg(*counts)
        .orderBy("disruption_type")
    )


def loss_by_supplier_category(
    disruptions: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Aggregate events and exact losses by type, severity and supplier category, excluding unknown suppliers."""
    return (
        lookup(
            disruptions,
            suppliers.select("supplier_id", "category"),
            "supplier_id",
            "inner",
        )
        .groupBy(*_GROUP_KEYS, "category")
        .agg(F.count("*").alias("events"), total(_LOSS_COLUMN).alias("loss_usd"))
    )

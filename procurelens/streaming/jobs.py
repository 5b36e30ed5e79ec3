"""Streaming jobs whose results are unaffected by duplicate rows, arrival order, batch sizes and restarts.

Each job takes a source directory and an output directory, and returns its output table. Rerun it with the same
output directory to process newly arrived files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.functions.exact import sum_or_zero
from procurelens.functions.predicates import has_status, is_high_or_critical, is_late
from procurelens.operators import scoring
from procurelens.operators.joins import lookup
from procurelens.operators.monitoring import week_start
from procurelens.operators.versions import get_latest_versions
from procurelens.schema import DISRUPTIONS, ORDER_UPDATES, ORDERS
from procurelens.sources.scratch import materialize, new_scratch_path
from procurelens.sources.star import read_star
from procurelens.streaming.runtime import (
    StreamSettings,
    append_stream,
    upsert_stream,
    read_stream,
    deduplicate_stream,
)

# Salt buckets per supplier, to reduce join skew in a micro-batch when the lookup table is too large to broadcast.
_NUM_SALT_BUCKETS = 16


def stream_order_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Upsert the latest version and version count of each order from the update feed."""
    updates_df = deduplicate_stream(
        read_stream(spark, data_dir, ORDER_UPDATES, settings), ["update_id"], settings
    )
    state_df = get_latest_versions(updates_df).select(
        *ORDERS.columns, "update_id", "versions"
    )
    return upsert_stream(
        state_df,
        ["po_id"],
        output_dir or new_scratch_path(spark, "streams"),
        "order_state",
        settings,
    )


def stream_supplier_late_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Incrementally aggregate order counts, late rate and spend by supplier and order month."""
    orders_df = read_stream(spark, data_dir, ORDERS, settings).dropna(
        subset=["supplier_id", "order_date"]
    )
    orders_df = deduplicate_stream(orders_df, ORDERS.columns, settings)
    late_rates_df = orders_df.groupBy(
        "supplier_id", F.trunc("order_date", "month").alias("month_start")
    ).agg(
        F.count("*").alias("orders"),
        F.count_if(is_late()).alias("late_orders"),
        (100 * F.count_if(is_late()) / F.count("*")).alias("late_pct"),
        sum_or_zero("total_value_usd").alias("spend_usd"),
    )
    keys = ["supplier_id", "month_start"]
    return upsert_stream(
        late_rates_df,
        keys,
        output_dir or new_scratch_path(spark, "streams"),
        "supplier_late_rates",
        settings,
    )


def stream_disruption_losses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Incrementally aggregate disruption counts and losses by week, disruption type and supplier continent."""
    continents_df = materialize(
        read_star(spark, data_dir).suppliers.select("supplier_id", "continent")
    )
    disruptions_df = read_stream(spark, data_dir, DISRUPTIONS, settings).dropna(
        subset="start_date"
    )
    disruptions_df = deduplicate_stream(disruptions_df, DISRUPTIONS.columns, settings)
    keys = ["week_start", "disruption_type", "continent"]
    timeline_df = (
        lookup(
            disruptions_df, continents_df, "supplier_id", min_salts=_NUM_SALT_BUCKETS
        )
        .withColumn("week_start", week_start("start_date"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_high_or_critical("severity")).alias("severe_events"),
            sum_or_zero("financial_loss_usd").alias("loss_usd"),
        )
    )
    return upsert_stream(
        timeline_df,
        keys,
        output_dir or new_scratch_path(spark, "streams"),
        "disruption_timeline",
        settings,
    )


def stream_intervention_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = StreamSettings(),
    threshold: float = scoring.INTERVENTION_THRESHOLD,
) -> DataFrame:
    """Append one alert per in-transit order update whose scorecard-based late probability is at least `threshold`."""
    probabilities_df = materialize(
        scoring.compute_scorecard_probabilities(read_star(spark, data_dir).scorecards)
    )
    alert_columns = (
        "update_id",
        "po_id",
        "supplier_id",
        "scheduled_delivery",
        "total_value_usd",
    )
    in_transit_df = (
        read_stream(spark, data_dir, ORDER_UPDATES, settings)
        .where(has_status("In Transit"))
        .select(*alert_columns)
    )
    alerts_df = (
        lookup(
            deduplicate_stream(in_transit_df, ["update_id"], settings),
            probabilities_df,
            "supplier_id",
            min_salts=_NUM_SALT_BUCKETS,
        )
        .fillna(scoring.UNKNOWN_SUPPLIER_PROBABILITY, subset="late_probability")
        .where(F.col("late_probability") >= threshold)
        .select(*alert_columns, "late_probability")
    )
    return append_stream(
        alerts_df,
        output_dir or new_scratch_path(spark, "streams"),
        "intervention_alerts",
        settings,
    )

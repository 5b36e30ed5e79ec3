"""Time-based analysis of orders and disruptions.

Overlaps are counted with running sums of start and end events, which avoids both a range join between orders and
disruptions and exploding each disruption into one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelens.functions.exact import (
    MONEY_TOTAL_TYPE,
    zero_if_null,
    total,
    sum_or_zero,
)
from procurelens.functions.predicates import is_late
from procurelens.operators.joins import (
    KeySalter,
    lookup,
    materialize_for_size_estimate,
    union_all,
)
from procurelens.operators.ordering import with_running_sums
from procurelens.sources.scratch import materialize


def week_start(date_col: str) -> Column:
    """Return the Monday on or before the given date."""
    return F.trunc(date_col, "week")


def _has_valid_interval() -> Column:
    """Check that a disruption starts on or before its inclusive end date. A null end date means it is open-ended."""
    return F.col("start_date") <= F.coalesce("end_date", "start_date")


def build_weekly_report(orders: DataFrame, disruptions: DataFrame) -> DataFrame:
    """Aggregate orders, lateness, and new and active disruptions for every week from the first to the last order."""
    weekly_orders = (
        orders.dropna(subset="order_date")
        .groupBy(week_start("order_date").alias("week_start"))
        .agg(
            F.count("*").alias("orders"),
            F.count_if(is_late()).alias("late"),
            total("total_value_usd").alias("value"),
        )
    )
    disruption_starts = (
        disruptions.dropna(subset="start_date")
        .groupBy(week_start("start_date").alias("week_start"))
        .agg(
            F.count("*").alias("started"),
            total("financial_loss_usd").alias("loss"),
            F.count_if(_has_valid_interval()).alias("change"),
        )
    )
    disruption_ends = (
        disruptions.where(_has_valid_interval() & F.col("end_date").isNotNull())
        .groupBy(F.date_add(week_start("end_date"), 7).alias("week_start"))
        .agg((-F.count("*")).alias("change"))
    )
    events = materialize(union_all([weekly_orders, disruption_starts, disruption_ends]))
    week_spine = (
        events.dropna(subset="orders")
        .selectExpr(
            "sequence(min(week_start), max(week_start), INTERVAL 7 DAYS) AS weeks"
        )
        .selectExpr("explode(weeks) AS week_start", "true AS reported")
    )
    weekly_metrics = (
        union_all([events, week_spine])
        .groupBy("week_start")
        .agg(
            zero_if_null(F.sum("orders")).alias("orders"),
            zero_if_null(F.sum("late")).alias("late_orders"),
            F.try_divide(100 * F.sum("late"), F.sum("orders")).alias("late_pct"),
            sum_or_zero("value").alias("order_value_usd"),
            zero_if_null(F.sum("started")).alias("disruptions_started"),
            sum_or_zero("loss").alias("loss_usd"),
            F.sum("change").alias("change"),
            F.bool_or("reported").alias("reported"),
        )
    )
    return (
        with_running_sums(weekly_metrics, ["week_start"], ["change"])
        .where("reported")
        .select(
            *weekly_metrics.drop("change", "reported").columns,
            F.col("running_change").alias("disruptions_active"),
        )
        .orderBy("week_start")
    )


def _compute_cumulative_disruptions(disruptions: DataFrame) -> DataFrame:
    """Compute cumulative `events` and `loss` per supplier for each day on which they change.

    `begun` covers disruptions that started on or before that day, and `ended` those that ended before it. Rows are
    aggregated per day before the window, so its partition size is bounded even for skewed suppliers.
    """
    deltas = (
        disruptions.where(_has_valid_interval())
        .selectExpr(
            "supplier_id",
            """stack(2, start_date,            1, financial_loss_usd, 0, NULL,
                        date_add(end_date, 1), 0, NULL,               1, financial_loss_usd)
               AS (day, begun, begun_loss, ended, ended_loss)""",
        )
        .dropna(subset=["supplier_id", "day"])
    )
    window = (
        Window.partitionBy("supplier_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def running_totals(boundary: str) -> Column:
        events, loss = (
            F.sum(metric).over(window) for metric in (boundary, f"{boundary}_loss")
        )
        return F.struct(events.alias("events"), loss.alias("loss")).alias(boundary)

    return (
        deltas.groupBy("supplier_id", "day")
        .agg(
            *[
                F.sum(metric).alias(metric)
                for metric in ("begun", "begun_loss", "ended", "ended_loss")
            ]
        )
        .select("supplier_id", "day", running_totals("begun"), running_totals("ended"))
    )


def compute_disruption_exposure(
    orders: DataFrame, disruptions: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Enrich each order with supplier disruptions during its lead time and its plant's minimum days of stock.

    The overlap is the disruptions started by the scheduled delivery minus those ended before the order date. Both
    come from as-of lookups against the supplier's cumulative totals, which share a single shuffle.
    """
    output_cols = ["po_id", "supplier_id", "order_date", "scheduled_delivery"]
    stock_keys = ["plant_id", "product_id", "fiscal_year"]
    orders = materialize(orders.select(*output_cols, *stock_keys))
    salter = KeySalter.count(orders, "supplier_id")
    min_stock = materialize_for_size_estimate(
        inventory.groupBy(*stock_keys).agg(
            F.min("days_of_stock").alias("min_days_of_stock")
        )
    )
    orders_with_stock = lookup(orders, min_stock, stock_keys).select(
        *output_cols, "min_days_of_stock"
    )
    cumulative_totals = _compute_cumulative_disruptions(disruptions).selectExpr(
        "supplier_id",
        "day AS order_date",
        "day AS scheduled_delivery",
        "begun",
        "ended",
        "true AS is_entry",
    )

    timeline = union_all(
        [salter.deal(orders_with_stock), salter.copy(cumulative_totals)]
    )
    for date_col, boundary in (
        ("scheduled_delivery", "begun"),
        ("order_date", "ended"),
    ):
        date_window = Window.partitionBy("supplier_id", "_part").orderBy(
            date_col, F.asc_nulls_last("is_entry")
        )
        as_of_window = date_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        timeline = timeline.withColumn(
            boundary, F.last(boundary, ignorenulls=True).over(as_of_window)
        )

    def compute_overlap(metric: str) -> Column:
        dates_valid = F.col("order_date") <= F.col("scheduled_delivery")
        return zero_if_null(
            F.when(
                dates_valid,
                zero_if_null(f"begun.{metric}") - zero_if_null(f"ended.{metric}"),
            )
        )

    return timeline.where(F.col("is_entry").isNull()).select(
        *output_cols,
        compute_overlap("events").alias("overlapping_disruptions"),
        compute_overlap("loss").cast(MONEY_TOTAL_TYPE).alias("overlapping_loss_usd"),
        "min_days_of_stock",
    )

"""Point-in-time supplier history as of each order date.

Every delivery, scorecard and disruption becomes an event dated on the first day it is known, and cumulative sums
over the events give the history as of any date. Orders are never joined to individual earlier rows.

Most orders are sorted together with their supplier's events, which takes one shuffle. For a hot supplier key this
would overload a single task, so its events are pre-aggregated to one row per day and its orders are joined by date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelens.functions.exact import zero_if_null, divide_as_double
from procurelens.operators.features import add_late_label
from procurelens.operators.joins import lookup, get_shuffle_partitions, union_all
from procurelens.sources.scratch import COMPRESSION_OPTIONS, materialize

# Clamp years to this magnitude: anything beyond is before or after every order, and could overflow a date.
_FARTHEST_YEAR = 1_000_000
# Suppliers with more rows are hot keys. All other windows fit the 4,096 rows that Spark buffers without a sorter.
_BUSY_ROWS = 2_048

_KEY = ("supplier_id", "order_date")
_SHOWN = ("po_id", *_KEY, "is_late")
_FIGURES = (
    "deliveries",
    "late",
    "days",
    "otd",
    "quality",
    "otd_marks",
    "quality_marks",
    "begun",
    "ended",
)


def _day_after_latest(*dates: str) -> Column:
    """Return the day after the latest of `dates`, or null if any of them is null."""
    latest = F.array_max(F.array(*dates))
    return F.when(
        F.expr(" AND ".join(f"{date} IS NOT NULL" for date in dates)),
        F.date_add(latest, 1),
    )


def _day_after_quarter() -> Column:
    year = F.col("fiscal_year")
    clamped_year = F.when(year > _FARTHEST_YEAR, _FARTHEST_YEAR).when(
        year < -_FARTHEST_YEAR, -_FARTHEST_YEAR
    )
    year_start = F.make_date(clamped_year.otherwise(year), F.lit(1), F.lit(1))
    return F.when(
        F.col("quarter").between(1, 4), F.add_months(year_start, 3 * F.col("quarter"))
    )


def _to_events(df: DataFrame, day: Column, **metrics: Column) -> DataFrame:
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return df.select("supplier_id", day.alias("order_date"), *metric_cols).dropna(
        subset=["supplier_id", "order_date"]
    )


def _build_scorecard_and_disruption_events(
    scorecards: DataFrame, disruptions: DataFrame
) -> DataFrame:
    """Build scorecard and disruption events with a single scan of each table."""
    score_metrics = {name: F.col(f"{name}_score") for name in ("otd", "quality")}
    score_metrics |= {
        f"{name}_marks": score.isNotNull().cast("int")
        for name, score in score_metrics.items()
    }
    event_dates = F.array(
        _day_after_latest("start_date"), _day_after_latest("start_date", "end_date")
    )
    changes = disruptions.select(
        "supplier_id", F.posexplode(event_dates).alias("is_end", "day")
    )
    is_end = F.col("is_end")
    events = [
        _to_events(scorecards, _day_after_quarter(), **score_metrics),
        _to_events(changes, F.col("day"), begun=1 - is_end, ended=is_end),
    ]
    return union_all(events)


def _is_order() -> Column:
    """Distinguish orders, which always have an `is_late` label, from scorecard and disruption events."""
    return F.col("is_late").isNotNull()


def _add_delivery_events(df: DataFrame) -> DataFrame:
    """Flag the orders in a union of orders and events as `placed`, and add an event for each delivery."""
    known_date = F.when(
        F.col("supplier_id").isNotNull(),
        _day_after_latest("order_date", "actual_delivery"),
    )
    metrics = {
        "deliveries": F.lit(1),
        "late": F.col("is_late"),
        "days": F.datediff("actual_delivery", "order_date"),
    }
    is_delivery = F.col("step") == 1
    return (
        df.select(
            "*", F.posexplode(F.array("order_date", known_date)).alias("step", "day")
        )
        .where(~is_delivery | F.col("day").isNotNull())
        .withColumns(
            {name: F.when(is_delivery, metric) for name, metric in metrics.items()}
        )
        .withColumns(
            {
                "order_date": F.col("day"),
                "placed": (~is_delivery & _is_order()).cast("int"),
            }
        )
        .select(*_SHOWN, "placed", *_FIGURES)
    )


def _sum_events_as_of_order(events: DataFrame) -> DataFrame:
    """Return the `placed` rows with cumulative sums of their supplier's events up to and including the order date."""
    supplier_window = Window.partitionBy("supplier_id").orderBy(
        F.asc_nulls_first("order_date"), "placed"
    )
    cumulative_window = supplier_window.rowsBetween(Window.unboundedPreceding, 0)
    return events.withColumns(
        {metric: F.sum(metric).over(cumulative_window) for metric in _FIGURES}
    ).where("placed > 0")


def _compute_history_by_row_window(df: DataFrame) -> DataFrame:
    """Compute cumulative metrics for the orders in `df`, using a window over all rows of each supplier."""
    # Each order is one row in the shuffle but two in the sort, so double the partition count.
    by_supplier = df.repartition(2 * get_shuffle_partitions(df), "supplier_id")
    return _sum_events_as_of_order(_add_delivery_events(by_supplier))


def _compute_history_by_daily_lookup(df: DataFrame) -> DataFrame:
    """Compute cumulative metrics for the orders in `df`, using a window over each supplier's daily totals."""
    daily_totals = (
        _add_delivery_events(df)
        .groupBy(*_KEY)
        .agg(*[F.sum(name).alias(name) for name in ("placed", *_FIGURES)])
    )
    return lookup(
        df.where(_is_order()).select(*_SHOWN),
        _sum_events_as_of_order(daily_totals),
        _KEY,
        max_salts=1,
    )


def build_point_in_time_supplier_history(
    orders: DataFrame, scorecards: DataFrame, disruptions: DataFrame
) -> DataFrame:
    """Return every order with its supplier's history from strictly before the order date, avoiding data leakage.

    A delivery counts once its order and delivery dates have passed, and a scorecard once its quarter has ended. A
    disruption is active from its start until its end has passed. Orders without a supplier or date have no history.
    """
    orders = add_late_label(orders).select(*_SHOWN, "actual_delivery")
    events = materialize(
        union_all(
            [orders, _build_scorecard_and_disruption_events(scorecards, disruptions)]
        ),
        COMPRESSION_OPTIONS,
    )
    hot_suppliers = materialize(
        events.groupBy("supplier_id").count().where(F.col("count") > _BUSY_ROWS)
    )
    with_counts = lookup(events, hot_suppliers, "supplier_id")
    # Treat null as a hot key too, since orders without a supplier would all land in one window partition.
    is_hot_key = F.col("count").isNotNull() | F.col("supplier_id").isNull()
    regular_history = _compute_history_by_row_window(
        with_counts.where(~is_hot_key).drop("count")
    )
    hot_key_history = _compute_history_by_daily_lookup(
        materialize(with_counts.where(is_hot_key).drop("count"), COMPRESSION_OPTIONS)
    )
    return union_all([regular_history, hot_key_history]).select(
        *_SHOWN,
        zero_if_null("deliveries").alias("prior_deliveries"),
        F.try_divide("late", "deliveries").alias("prior_late_rate"),
        F.try_divide("days", "deliveries").alias("prior_lead_days"),
        divide_as_double(F.col("otd"), F.col("otd_marks")).alias("prior_otd"),
        divide_as_double(F.col("quality"), F.col("quality_marks")).alias(
            "prior_quality"
        ),
        zero_if_null("begun").alias("prior_disruptions"),
        (zero_if_null("begun") - zero_if_null("ended")).alias("running_disruptions"),
    )

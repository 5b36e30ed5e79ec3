"""Supplier performance: deliveries, scorecards, spend and delays.

Summaries aggregate each fact table by supplier before joining the supplier dimension, so orders with a skewed
supplier key are combined map-side instead of being joined row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurelens.functions.exact import (
    left_join_row_count,
    mean,
    to_millions,
    zero_if_null,
    percent,
    divide_as_double,
    round_ratio,
    round_double,
    total,
)
from procurelens.functions.predicates import has_status, is_late, is_yes
from procurelens.functions.sorting import asc_nulls_last, desc_with_tie_breakers
from procurelens.operators.joins import lookup, materialize_for_size_estimate, union_all
from procurelens.operators.ordering import with_trailing_window, with_running_sums
from procurelens.operators.quantiles import compute_exact_quantiles
from procurelens.sources.scratch import materialize

# Minimum mean composite score required for each approval status.
APPROVAL_STATUSES = {"Preferred": 90, "Approved": 75, "Conditional": 60}
UNAPPROVED_STATUS = "At Risk"

# Quadrant labels; their padding is part of the published text.
STRATEGIC_PARTNER = "Strategic Partner   (High Spend, High Score)"
URGENT_FIX = "URGENT FIX          (High Spend, Low Score)"
DEVELOP_FURTHER = "Develop Further     (Low Spend, High Score)"
MONITOR_OR_EXIT = "Monitor / Exit      (Low Spend, Low Score)"

SUPPLIER_SUMMARY_COLUMNS = (
    "supplier_id",
    "supplier_name",
    "continent",
    "tier",
    "risk_band",
)
_SCORECARD_SORT_KEYS = ("fiscal_year", "quarter", "score_id")
_WIDE_INTEGER = "decimal(38,0)"


def compute_order_totals(orders: DataFrame) -> DataFrame:
    """Compute the order count (`orders`), exact `spend` and rounded mean defect rate (`avg_defect`) per supplier."""
    return orders.groupBy("supplier_id").agg(
        F.count("*").alias("orders"),
        total("total_value_usd").alias("spend"),
        mean("defect_rate_pct", 2).alias("avg_defect"),
    )


def compute_disruption_totals(disruptions: DataFrame) -> DataFrame:
    """Compute the disruption count (`events`) and exact total `loss` per supplier."""
    return disruptions.groupBy("supplier_id").agg(
        F.count("*").alias("events"), total("financial_loss_usd").alias("loss")
    )


def rank_by_late_rate(
    orders: DataFrame, suppliers: DataFrame, min_orders: int = 10, k: int = 20
) -> DataFrame:
    """Return the top `k` suppliers by late rate. Suppliers with the same name, category and tier are grouped."""
    group_keys = ("supplier_name", "category", "tier")
    per_supplier = orders.groupBy("supplier_id").agg(
        F.count("*").alias("orders"),
        F.count_if(is_late()).alias("late"),
        F.sum("delay_days").alias("delay"),
        F.count("delay_days").alias("delays"),
    )
    return (
        per_supplier.join(suppliers, "supplier_id")
        .groupBy(*group_keys)
        .agg(
            F.sum("orders").alias("total_orders"),
            F.sum("late").alias("late_orders"),
            percent(F.sum("late"), F.sum("orders")).alias("late_pct"),
            round_ratio(F.sum("delay"), F.sum("delays"), 1).alias("avg_delay_days"),
        )
        .where(F.col("total_orders") >= min_orders)
        .orderBy(*desc_with_tie_breakers("late_pct", *group_keys))
        .limit(k)
    )


def rank_by_composite_score(
    scorecards: DataFrame, suppliers: DataFrame, year: int = 2024
) -> DataFrame:
    """Rank suppliers by mean composite score for `year`. Rank and approval status use the unrounded mean."""
    scorecard_metrics = (
        scorecards.where(F.col("fiscal_year") == year)
        .groupBy("supplier_id")
        .agg(
            mean("composite_score", 2).alias("avg_composite"),
            mean("otd_score", 2).alias("avg_otd"),
            mean("quality_score", 2).alias("avg_quality"),
            mean("cost_score", 2).alias("avg_cost"),
            F.sum("incidents_reported").alias("total_incidents"),
            mean("composite_score").alias("composite"),
        )
    )
    supplier_scores = suppliers.select(
        "supplier_id", "supplier_name", "continent", "tier", "category"
    ).join(scorecard_metrics, "supplier_id")
    supplier_scores = materialize(supplier_scores)
    score_counts = with_running_sums(
        supplier_scores.groupBy("composite").count(),
        desc_with_tie_breakers("composite"),
        ["count"],
    )
    # Wrap the key in a struct for a null-safe join, so suppliers without a composite score still match.
    join_key = F.struct("composite").alias("same_mean")
    ranks = score_counts.select(
        join_key, (F.col("running_count") - F.col("count") + 1).alias("global_rank")
    )
    ranked = lookup(
        supplier_scores.select("*", join_key), ranks, "same_mean", "inner", max_salts=1
    )
    status_cases = [
        F.when(F.col("composite") >= min_score, status)
        for status, min_score in APPROVAL_STATUSES.items()
    ]
    return ranked.select(
        *supplier_scores.drop("composite").columns,
        "global_rank",
        F.coalesce(*status_cases, F.lit(UNAPPROVED_STATUS)).alias("supplier_status"),
    ).orderBy("global_rank", "supplier_id")


def summarize_delivery_by_year(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Compute yearly on-time rate, defect rate and spend by supplier name, continent and tier, lowest OTD first."""
    group_keys = ("supplier_name", "continent", "tier", "fiscal_year")
    per_supplier = orders.groupBy("supplier_id", "fiscal_year").agg(
        F.count("*").alias("orders"),
        F.count_if(is_yes("on_time_delivery")).alias("punctual"),
        total("defect_rate_pct").alias("defect"),
        F.count("defect_rate_pct").alias("inspected"),
        total("total_value_usd").alias("spend"),
        F.count_if(has_status("Delayed")).alias("delayed"),
    )
    return (
        per_supplier.join(suppliers, "supplier_id")
        .groupBy(*group_keys)
        .agg(
            F.sum("orders").alias("total_orders"),
            F.sum("punctual").alias("on_time"),
            percent(F.sum("punctual"), F.sum("orders")).alias("otd_pct"),
            round_ratio(F.sum("defect"), F.sum("inspected"), 2).alias("avg_defect_pct"),
            to_millions(F.sum("spend")).alias("spend_usd_m"),
            F.sum("delayed").alias("delayed_orders"),
        )
        .orderBy(*asc_nulls_last("otd_pct", *group_keys))
    )


def compute_scorecard_trend(
    scorecards: DataFrame, change_threshold: float = 5
) -> DataFrame:
    """Compute the change in composite score from each supplier's previous scorecard, regardless of the time gap."""
    lagged = with_trailing_window(
        scorecards.select("supplier_id", *_SCORECARD_SORT_KEYS, "composite_score"),
        group=["supplier_id"],
        order=asc_nulls_last(*_SCORECARD_SORT_KEYS, "composite_score"),
        preceding=1,
        columns=lambda window: {"prev_qtr": F.lag("composite_score").over(window)},
    )
    change = F.col("composite_score") - F.col("prev_qtr")
    trend = (
        F.when(change < -change_threshold, "Declining Fast")
        .when(change < 0, "Slight Decline")
        .when(change > change_threshold, "Improving Fast")
        .otherwise("Stable")
    )
    return lagged.drop("score_id").withColumns(
        {"qoq_change": change.cast("double"), "trend": trend}
    )


def compute_rolling_on_time_score(scorecards: DataFrame, periods: int = 4) -> DataFrame:
    """Average each supplier's last `periods` on-time scores. The window is row-based, so it skips missing quarters."""
    rolling_scores = with_trailing_window(
        scorecards.select("supplier_id", *_SCORECARD_SORT_KEYS, "otd_score"),
        group=["supplier_id"],
        order=asc_nulls_last(*_SCORECARD_SORT_KEYS, "otd_score"),
        preceding=periods - 1,
        columns=lambda window: {
            "recent": F.avg(F.col("otd_score").cast("double")).over(
                window.rowsBetween(1 - periods, 0)
            )
        },
    )
    return rolling_scores.select(
        "supplier_id",
        "fiscal_year",
        "quarter",
        "otd_score",
        round_double(F.col("recent"), 2).alias(f"rolling_{periods}q_otd"),
        round_double(F.col("otd_score") - F.col("recent"), 2).alias("deviation"),
    )


def get_top_suppliers_by_continent(
    orders: DataFrame, suppliers: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top `k` suppliers by spend per continent, including ties, grouped by name, tier and category.

    Spark also applies the rank limit before the shuffle, so a continent's task receives only each partition's top rows.
    """
    group_keys = ("supplier_name", "continent", "tier", "category")
    spend_window = Window.partitionBy("continent").orderBy(
        *desc_with_tie_breakers("spend")
    )
    return (
        compute_order_totals(orders)
        .join(suppliers, "supplier_id")
        .groupBy(*group_keys)
        .agg(F.sum("spend").alias("spend"))
        .withColumn("place", F.rank().over(spend_window))
        .where(F.col("place") <= k)
        .select(
            *group_keys,
            to_millions(F.col("spend")).alias("spend_usd_m"),
            F.col("place").cast("long").alias("rank_in_continent"),
        )
        .orderBy(*asc_nulls_last("continent", "rank_in_continent", "supplier_name"))
    )


def risk_band_overview(
    suppliers: DataFrame, scorecards: DataFrame, disruptions: DataFrame
) -> DataFrame:
    """Summarize scores, disruptions and losses per risk band, highest risk first. Suppliers are weighted equally."""
    scorecard_metrics = scorecards.groupBy("supplier_id").agg(
        mean("composite_score").alias("composite")
    )
    band = F.col("risk_band")
    return (
        suppliers.join(scorecard_metrics, "supplier_id", "left")
        .join(compute_disruption_totals(disruptions), "supplier_id", "left")
        .groupBy("risk_band")
        .agg(
            F.count("*").alias("suppliers"),
            round_double(F.avg("composite"), 1).alias("avg_scorecard"),
            F.sum("events").alias("total_disruptions"),
            to_millions(F.sum("loss"), 1).alias("total_loss_musd"),
        )
        .orderBy(
            band.eqNullSafe("High").desc(),
            band.eqNullSafe("Medium").desc(),
            *asc_nulls_last("risk_band"),
        )
    )


def assign_quadrants(
    suppliers: DataFrame,
    orders: DataFrame,
    scorecards: DataFrame,
    disruptions: DataFrame,
    count_once: bool = False,
) -> DataFrame:
    """Assign suppliers that have orders and scorecards to quadrants split at the median spend and median score.

    By default, spend and disruption counts reproduce the fan-out seen in reports over a flat join of orders,
    scorecards and disruptions. The fan-out is computed by multiplication, without materializing the joined rows.
    Set `count_once` to count each order and disruption only once.
    """
    scorecard_metrics = scorecards.groupBy("supplier_id").agg(
        F.count("*").alias("scorecards"), mean("composite_score", 2).alias("avg_score")
    )
    spend = F.col("spend")
    events = zero_if_null("events")
    if not count_once:
        spend = spend * F.col("scorecards") * left_join_row_count("events")
        events = events * F.col("orders") * F.col("scorecards")
    supplier_metrics = materialize(
        suppliers.join(compute_order_totals(orders), "supplier_id")
        .join(scorecard_metrics, "supplier_id")
        .join(compute_disruption_totals(disruptions), "supplier_id", "left")
        .select(
            *SUPPLIER_SUMMARY_COLUMNS,
            to_millions(spend).alias("spend_usd_m"),
            "avg_score",
            "avg_defect",
            events.alias("disruptions"),
        )
    )
    medians = compute_exact_quantiles(
        supplier_metrics, {"spend_usd_m": 0.5, "avg_score": 0.5}
    )
    med_spend, med_score = (
        F.lit(medians[column]).cast("double") for column in ("spend_usd_m", "avg_score")
    )
    high_spend = F.col("spend_usd_m") >= med_spend
    high_score = F.col("avg_score") >= med_score
    quadrant = (
        F.when(high_spend & high_score, STRATEGIC_PARTNER)
        .when(high_spend & ~high_score, URGENT_FIX)
        .when(~high_spend & high_score, DEVELOP_FURTHER)
        .otherwise(MONITOR_OR_EXIT)
    )
    return supplier_metrics.withColumns(
        {"med_spend": med_spend, "med_score": med_score, "quadrant": quadrant}
    ).orderBy("quadrant", *desc_with_tie_breakers("spend_usd_m", "supplier_id"))


def _compute_delay_moments(orders: DataFrame) -> DataFrame:
    """Aggregate non-null delays per supplier: count `n`, `delay_sum`, sample standard `deviation` and `spread`.

    `spread` is n(n-1) times the sample variance, an exact integer.
    """
    delay = F.col("delay_days").cast("long")
    n = F.count("delay_days")
    delay_sum = F.sum(delay).cast(_WIDE_INTEGER)
    scaled_variance = (
        n * F.sum((delay * delay).cast("decimal(28,0)")) - delay_sum * delay_sum
    )
    return orders.groupBy("supplier_id").agg(
        n.alias("n"),
        delay_sum.alias("delay_sum"),
        scaled_variance.alias("spread"),
        F.sqrt(
            F.try_divide(scaled_variance.cast("double"), n.cast("double") * (n - 1))
        ).alias("deviation"),
    )


def find_delay_outliers(
    orders: DataFrame, suppliers: DataFrame, z: int = 2
) -> DataFrame:
    """Find orders whose delay is more than `z` standard deviations from the mean of their supplier's Delayed orders.

    Orders of every status are tested, so an on-time order from a consistently late supplier can be an outlier. The
    comparison uses squared integers, so an order exactly `z` standard deviations away is never flagged.
    """
    n, bound = F.col("n"), F.col("spread") * z**2
    baselines = (
        _compute_delay_moments(orders.where(has_status("Delayed")))
        .where(F.col("spread") > 0)
        .join(
            suppliers.select("supplier_id", "supplier_name", "continent"), "supplier_id"
        )
        .withColumns(
            {
                "usual_up_to": bound
                + F.try_divide(bound - F.try_mod(bound, n - 1), n - 1),
                "supplier_avg_delay": round_ratio(F.col("delay_sum"), n, 1),
            }
        )
    )
    scaled_residual = n.cast(_WIDE_INTEGER) * F.col("delay_days") - F.col("delay_sum")
    return (
        lookup(orders, materialize_for_size_estimate(baselines), "supplier_id", "inner")
        .where(scaled_residual * scaled_residual > F.col("usual_up_to"))
        .select(
            "po_id",
            "supplier_id",
            "supplier_name",
            "continent",
            "order_date",
            "delay_days",
            "supplier_avg_delay",
            round_double(
                scaled_residual.cast("double") / (n * F.col("deviation")), 2
            ).alias("z_score"),
            "total_value_usd",
        )
    )


def compute_lead_time_volatility(
    orders: DataFrame, suppliers: DataFrame, min_orders: int = 5
) -> DataFrame:
    """Compute delay variability and effective lead time per supplier from positive delays, most volatile first."""
    n = F.col("n")
    delay_sum = F.col("delay_sum")
    stddev = F.col("deviation")
    return (
        _compute_delay_moments(orders.where(F.col("delay_days") > 0))
        .where(n >= min_orders)
        .join(suppliers, "supplier_id")
        .select(
            "supplier_id",
            "supplier_name",
            "continent",
            "tier",
            F.col("lead_time_days").alias("contracted_lead_time"),
            round_ratio(delay_sum, n, 1).alias("avg_actual_delay"),
            round_double(stddev, 1).alias("delay_stddev"),
            round_double(100 * stddev / divide_as_double(delay_sum, n), 1).alias(
                "delay_cv_pct"
            ),
            round_ratio(delay_sum + n * F.col("lead_time_days"), n, 1).alias(
                "effective_lead_time"
            ),
            n.alias("sample_orders"),
        )
        .orderBy(*desc_with_tie_breakers("delay_cv_pct", "supplier_id"))
    )


def build_review_pack(
    suppliers: DataFrame,
    orders: DataFrame,
    scorecards: DataFrame,
    disruptions: DataFrame,
) -> DataFrame:
    """Build one review row per supplier and fiscal year. Fact tables are aggregated separately to avoid fan-out."""
    group_keys = ("supplier_id", "fiscal_year")
    summaries = union_all(
        [
            orders.groupBy(*group_keys).agg(
                F.count("*").alias("orders"),
                F.count_if(is_late()).alias("late_orders"),
                total("total_value_usd").alias("spend_usd"),
                mean("defect_rate_pct").alias("avg_defect_pct"),
            ),
            scorecards.groupBy(*group_keys).agg(
                mean("composite_score").alias("avg_composite"),
                F.sum("incidents_reported").alias("incidents"),
            ),
            disruptions.groupBy(*group_keys).agg(
                F.count("*").alias("disruptions"),
                total("financial_loss_usd").alias("loss_usd"),
            ),
        ]
    )
    metric_columns = [
        column for column in summaries.columns if column not in group_keys
    ]
    mean_columns = ("avg_defect_pct", "avg_composite")
    return (
        summaries.where(F.col("fiscal_year").isNotNull())
        .groupBy(*group_keys)
        .agg(
            *[
                (
                    F.max(name) if name in mean_columns else zero_if_null(F.max(name))
                ).alias(name)
                for name in metric_columns
            ]
        )
        .join(suppliers, "supplier_id")
        .select(*group_keys, "supplier_name", "risk_band", *metric_columns)
    )

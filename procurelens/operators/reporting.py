"""Tables and documents for BI tools and the executive dashboard."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelens.functions.exact import (
    MONEY_TOTAL_TYPE,
    RoundingMode,
    count_where,
    zero_if_null,
    percent,
    round_double,
    sum_or_zero,
)
from procurelens.functions.predicates import is_high_or_critical
from procurelens.functions.sorting import asc_nulls_last
from procurelens.operators import evaluation, profiles, scoring
from procurelens.operators.disruptions import loss_by_type
from procurelens.operators.joins import add_scalar_columns, union_all
from procurelens.operators.ordering import with_row_index
from procurelens.operators.thresholds import flatten_alert_policy, threshold_bucket
from procurelens.sources.literals import literal_table

# Maps each KPI card caption to its metric column, in display order.
KPI_CARDS = {
    "Total Purchase Orders": "total_orders",
    "Late Deliveries": "late_orders",
    "Late Rate %": "late_rate_pct",
    "Suppliers Monitored": "suppliers",
    "Disruption Events": "disruption_events",
    "Total Disruption Loss USD": "disruption_loss_usd",
    "High+Critical Risk POs": "high_risk_orders",
    "Model ROC AUC": "model_auc",
    "Recommended Threshold": "recommended_threshold",
}


class Relationship(NamedTuple):
    """A foreign key from a fact table's `column` to a dimension's first column. `amount` is the fact's main measure."""

    fact: str
    column: str
    dimension: str
    amount: str


def with_surrogate_key(
    scored: DataFrame, columns: Sequence[str] = scoring.SCORED_COLUMNS
) -> DataFrame:
    """Select `columns` and prepend `po_key`, a unique surrogate key from 1 to n in `po_id` order."""
    indexed = with_row_index(scored.select(*columns), asc_nulls_last(*columns))
    return indexed.select((F.col("position") + 1).alias("po_key"), *columns)


def compute_relationship_coverage(
    tables: Mapping[str, DataFrame], relationships: Sequence[Relationship]
) -> DataFrame:
    """Check referential integrity by counting matched, null-key and orphan fact rows for each relationship.

    Each fact table is scanned once and aggregated by key rather than joined to its dimensions row by row.
    """

    def unpivot_keys(
        table: str, key_columns: Mapping[int, str], *extra_columns: Column
    ) -> DataFrame:
        stack_args = ", ".join(
            f"{rel_id}, string({column})" for rel_id, column in key_columns.items()
        )
        return tables[table].select(
            F.expr(f"stack({len(key_columns)}, {stack_args}) AS (link, key)"),
            *extra_columns,
        )

    relationships_by_id = dict(enumerate(relationships))
    key_dfs = []
    for fact, amount in dict.fromkeys((rel.fact, rel.amount) for rel in relationships):
        columns = {
            rel_id: rel.column
            for rel_id, rel in relationships_by_id.items()
            if rel.fact == fact
        }
        key_dfs.append(
            unpivot_keys(
                fact,
                columns,
                F.lit(1).alias("facts"),
                F.col(amount).cast("decimal(18,2)").alias("amount"),
            )
        )
    for dimension in dict.fromkeys(rel.dimension for rel in relationships):
        primary_key = tables[dimension].columns[0]
        columns = {
            rel_id: primary_key
            for rel_id, rel in relationships_by_id.items()
            if rel.dimension == dimension
        }
        key_dfs.append(unpivot_keys(dimension, columns, F.lit(1).alias("members")))
    per_key = union_all(key_dfs).groupBy("link", "key")
    per_key = per_key.agg(
        *map(
            F.expr,
            ["count(facts) facts", "count(members) members", "sum(amount) amount"],
        )
    )
    metric_exprs = {
        "fact_rows": "sum(facts)",
        "dimension_rows": "sum(members)",
        "matched_rows": "sum(facts) FILTER (WHERE key IS NOT NULL AND members > 0)",
        "null_key_rows": "sum(facts) FILTER (WHERE key IS NULL)",
        "orphan_rows": "sum(facts) FILTER (WHERE key IS NOT NULL AND members = 0)",
        "matched_total": f"cast(sum(amount) FILTER (WHERE key IS NOT NULL AND members > 0) AS {MONEY_TOTAL_TYPE})",
    }
    totals = per_key.groupBy("link").agg(
        *[F.expr(expr).alias(name) for name, expr in metric_exprs.items()]
    )
    relationship_rows = [
        (rel_id, rel.fact, rel.dimension) for rel_id, rel in relationships_by_id.items()
    ]
    return (
        literal_table(
            totals.sparkSession,
            relationship_rows,
            "link int, fact_table string, dimension_table string",
        )
        .join(totals, "link", "left")
        .orderBy("link")
        .select(
            "fact_table",
            "dimension_table",
            *[zero_if_null(name).alias(name) for name in metric_exprs],
        )
    )


def supplier_dimension(suppliers: DataFrame, scored: DataFrame) -> DataFrame:
    """Add `avg_risk` and `late_rate` to each supplier. Both are null for suppliers with no orders."""
    return suppliers.join(
        scoring.aggregate_supplier_risk(scored).select(
            "supplier_id", "avg_risk", "late_rate"
        ),
        "supplier_id",
        "left",
    )


def preaggregate_orders(scored: DataFrame) -> DataFrame:
    """Pre-aggregate orders to under 1,000 rows for the threshold sweep, portfolio metrics and calendar.

    Each combination of threshold bucket, risk level and label has its count (`orders`), minimum `late_probability`,
    and min and max dates (`order_dates`). The result is computed eagerly, so reusing it does not rescan the orders.
    """
    aggregated = scored.groupBy(
        threshold_bucket().alias("step"), "risk_level", "is_late"
    ).agg(
        F.count("*").alias("orders"),
        F.min("late_probability").alias("late_probability"),
        F.array(F.min("order_date"), F.max("order_date")).alias("order_dates"),
    )
    return literal_table(
        scored.sparkSession, aggregated.collect(), aggregated.schema
    ).coalesce(1)


def portfolio_metrics(
    scored: DataFrame,
    suppliers: DataFrame,
    disruptions: DataFrame,
    weight: str | None = None,
) -> DataFrame:
    """Return portfolio-wide volume, late delivery, risk and disruption loss metrics as a single row.

    For pre-aggregated input, `weight` names the column of `scored` that holds each row's order count.
    """
    order_count = count_where(F.lit(True), weight)
    late_count = count_where(F.col("is_late") == 1, weight)
    order_metrics = scored.agg(
        order_count.alias("total_orders"),
        late_count.alias("late_orders"),
        percent(late_count, order_count, 2, RoundingMode.EVEN).alias("late_rate_pct"),
        count_where(is_high_or_critical("risk_level"), weight).alias(
            "high_risk_orders"
        ),
        count_where(F.col("risk_level") == "Critical", weight).alias("critical_orders"),
    )
    disruption_metrics = disruptions.agg(
        F.count("*").alias("disruption_events"),
        sum_or_zero("financial_loss_usd").alias("disruption_loss_usd"),
    )
    return add_scalar_columns(
        order_metrics,
        suppliers.agg(F.count("*").alias("suppliers")),
        disruption_metrics,
    )


def compute_baseline_metrics(
    scored: DataFrame,
    suppliers: DataFrame,
    disruptions: DataFrame,
    preaggregated: DataFrame | None = None,
) -> DataFrame:
    """Return `portfolio_metrics` plus `model_auc` over all orders. The AUC is only valid for out-of-sample scores.

    Pass the output of `preaggregate_orders` as `preaggregated` to save one scan of the orders.
    """
    score_columns = ["late_probability"]
    ranking_metrics = evaluation.ranking_metrics(
        evaluation.counts_by_threshold(scored, score_columns), score_columns
    )
    orders, weight = (
        (scored, None) if preaggregated is None else (preaggregated, "orders")
    )
    return add_scalar_columns(
        portfolio_metrics(orders, suppliers, disruptions, weight),
        ranking_metrics.selectExpr("roc_auc AS model_auc"),
    )


def _build_kpi_cards() -> Column:
    return F.array(
        *[
            F.struct(
                F.lit(caption).alias("metric"),
                F.col(column).cast("double").alias("value"),
            )
            for caption, column in KPI_CARDS.items()
        ]
    )


def kpi_measures(metrics: DataFrame, policy: DataFrame) -> DataFrame:
    """Return the nine KPIs as (`metric`, `value`) rows from `portfolio_metrics`, `model_auc` and an alert policy."""
    return add_scalar_columns(metrics, policy.select("recommended_threshold")).select(
        F.inline(_build_kpi_cards())
    )


def _collect_series(
    df: DataFrame, *sort_keys: Column | str, **overrides: Column
) -> Column:
    """Collect the rows into a sorted array. `overrides` replaces output columns without affecting the sort order."""
    point = F.struct(
        *[overrides.get(name, F.col(name)).alias(name) for name in df.columns]
    )
    return (
        df.select(
            F.struct(F.struct(*sort_keys).alias("rank"), point.alias("point")).alias(
                "entry"
            )
        )
        .agg(F.sort_array(F.collect_list("entry"))["point"])
        .scalar()
    )


def build_dashboard_document(
    scored: DataFrame,
    suppliers: DataFrame,
    disruptions: DataFrame,
    supplier_ranking: DataFrame,
    metrics: DataFrame,
    sweep: DataFrame,
    policy: DataFrame,
    top_suppliers: int = 12,
) -> DataFrame:
    """Build one nested row with all executive dashboard metrics and series. Series are never truncated."""
    optimum = flatten_alert_policy(policy).select(
        "recommended_threshold", "recall", "interventions", "saving_pct"
    )
    top_risk_suppliers = (
        supplier_ranking.orderBy(*scoring.supplier_risk_sort_keys())
        .limit(top_suppliers)
        .select(
            "supplier_id",
            "supplier_name",
            "category",
            "tier",
            "avg_risk",
            "late_rate",
            "n_disruptions",
        )
    )
    cost_curve = sweep.where(F.col("threshold") * 100 % 2 == 1).select(
        "threshold", "expected_cost"
    )
    losses = loss_by_type(disruptions, keep_exact=True).drop("loss_usd")
    risk = F.col("avg_risk")
    series = {
        "category": _collect_series(
            profiles.late_by_category(scored, suppliers), "category"
        ),
        "risk": _collect_series(
            scoring.count_orders_by_risk_level(scored), "risk_order"
        ),
        "loss": _collect_series(losses, -F.col("exact_loss"), "disruption_type"),
        "year": _collect_series(profiles.late_by_year(scored), "fiscal_year"),
        "supplier": _collect_series(
            top_risk_suppliers,
            -risk,
            "supplier_id",
            avg_risk=round_double(risk, 1, RoundingMode.EVEN),
        ),
        "cost": _collect_series(cost_curve, "threshold"),
    }
    return add_scalar_columns(metrics, optimum).select(
        _build_kpi_cards().alias("kpi"),
        F.struct(*metrics.columns).alias("metrics"),
        *[points.alias(name) for name, points in series.items()],
        F.struct(*optimum.columns).alias("optimum"),
    )


def flatten_dashboard_document(document: DataFrame) -> DataFrame:
    """Flatten `build_dashboard_document` output to one row per data point: section, position, label and value."""
    section_fields = {
        "kpi": ("metric", "value"),
        "category": ("category", "late_pct"),
        "risk": ("risk_level", "orders"),
        "loss": ("disruption_type", "loss_usd_m"),
        "year": ("fiscal_year", "late_pct"),
        "supplier": ("supplier_name", "avg_risk"),
        "cost": ("threshold", "expected_cost"),
    }
    section_exprs = [
        f"'{section}', transform(`{section}`, p -> struct(string(p.{label}) AS label, double(p.{value}) AS value))"
        for section, (label, value) in section_fields.items()
    ]
    optimum_fields = document.schema["optimum"].dataType.names
    optimum_sql = ", ".join(
        f"struct('{name}' AS label, double(optimum.{name}) AS value)"
        for name in optimum_fields
    )
    return (
        document.selectExpr(
            f"explode(map({', '.join(section_exprs)}, 'optimum', array({optimum_sql}))) AS (section, points)"
        )
        .selectExpr("section", "posexplode(points) AS (index, point)")
        .selectExpr("section", "index + 1 AS position", "point.label", "point.value")
    )


def digest(
    tables: Mapping[str, DataFrame], measures: Mapping[str, str], source_column: str
) -> DataFrame:
    """Union tables into a common schema: table name in `source_column`, first column as `label`, and one `measure`."""
    return union_all(
        table.select(
            F.lit(table_name).alias(source_column),
            F.col(table.columns[0]).alias("label"),
            F.col(measures[table_name]).cast("double").alias("measure"),
        )
        for table_name, table in tables.items()
    )

"""Jobs that publish outputs derived from scored orders: the alert policy, BI tables, dashboard and report tables.

The `write_*` steps accept any scored orders. Jobs taking `(spark, data_dir)` run them on the scorecard baseline, except
for the report job, which trains the models; `procurelens.jobs.refresh` runs them on model scores.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.functions.predicates import indicator, is_yes
from procurelens.jobs import training
from procurelens.ml.risk_model import TrainingSettings
from procurelens.ml.split import TEST
from procurelens.operators import (
    dimensions,
    disruptions,
    profiles,
    reporting,
    scoring,
    thresholds,
)
from procurelens.operators.joins import lookup
from procurelens.operators.reporting import Relationship
from procurelens.operators.thresholds import MisclassificationCosts
from procurelens.session import run_concurrently
from procurelens.sources import files
from procurelens.sources.scratch import materialize, new_scratch_path
from procurelens.sources.star import StarSchema, read_star

SWEEP = "threshold_sweep"
POLICY = "alert_policy"
DASHBOARD = "dashboard"
BI_FOLDER = "bi"
REPORT_FOLDER = "report"
SCORED_FACT = "fact_purchase_orders_scored"

BI_TABLES = (
    SCORED_FACT,
    "fact_disruptions",
    "dim_suppliers",
    "dim_products",
    "dim_plants",
    "dim_risk_level",
    "kpi_measures",
)
FULL_STAR_TABLES = (*BI_TABLES, "fact_inventory", "dim_date", "dim_disruption_type")
FULL_STAR_RELATIONSHIPS = (
    Relationship(SCORED_FACT, "supplier_id", "dim_suppliers", "total_value_usd"),
    Relationship(SCORED_FACT, "product_id", "dim_products", "total_value_usd"),
    Relationship(SCORED_FACT, "plant_id", "dim_plants", "total_value_usd"),
    Relationship(SCORED_FACT, "order_date", "dim_date", "total_value_usd"),
    Relationship(SCORED_FACT, "risk_level", "dim_risk_level", "total_value_usd"),
    Relationship(
        "fact_disruptions", "supplier_id", "dim_suppliers", "financial_loss_usd"
    ),
    Relationship(
        "fact_disruptions",
        "disruption_type_id",
        "dim_disruption_type",
        "financial_loss_usd",
    ),
    Relationship("fact_inventory", "product_id", "dim_products", "shortage_risk_flag"),
    Relationship("fact_inventory", "plant_id", "dim_plants", "shortage_risk_flag"),
)
# Maps each table of the analysis report to its primary measure column.
REPORT_TABLES = {
    "kpi_summary": "value",
    "late_by_category": "late_pct",
    "loss_by_type": "loss_usd",
    "top_risk_suppliers": "avg_risk",
    "top_risk_orders": "risk_score",
    "feature_importance": "importance",
}

_SWEEP_SCHEMA = (
    "threshold decimal(5,2), tp bigint, fp bigint, fn bigint, tn bigint, interventions bigint, "
    "precision double, recall double, f1 double, expected_cost bigint"
)


def _publish_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    write_tasks = [
        partial(files.publish_csv, table, folder, name)
        for name, table in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *write_tasks)))


def write_alert_policy(
    scored: DataFrame,
    output_dir: str,
    costs: MisclassificationCosts = MisclassificationCosts(),
) -> DataFrame:
    """Write the threshold sweep as CSV and the alert policy as a JSON document; return the policy."""
    sweep = files.publish_csv(
        thresholds.threshold_sweep(scored, costs), output_dir, SWEEP
    )
    return files.publish_json(thresholds.alert_policy(sweep, costs), output_dir, POLICY)


def read_alert_policy(
    spark: SparkSession, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the threshold sweep and alert policy written by `write_alert_policy`."""
    sweep_path, policy_path = (
        files.require_committed(
            spark, files.join_path(output_dir, name), "the alert policy job"
        )
        for name in (SWEEP, POLICY)
    )
    sweep = files.read_csv(spark, sweep_path, _SWEEP_SCHEMA)
    return sweep, files.read_json(
        spark, policy_path, thresholds.alert_policy(sweep).schema
    )


def write_bi_tables(
    star: StarSchema,
    scored: DataFrame,
    metrics: DataFrame,
    policy: DataFrame,
    output_dir: str,
    full: bool = False,
    order_aggregates: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Overwrite the `BI_TABLES` of the reporting star schema as CSV under `bi/` and return them keyed by name.

    With `full`, also include the inventory fact, the date and disruption type dimensions, and order quantities.
    Pass the output of `preaggregate_orders` as `order_aggregates` to build the date dimension without rescanning orders.
    """
    spark = scored.sparkSession
    order_columns = (
        (*scoring.SCORED_COLUMNS, "quantity_ordered")
        if full
        else scoring.SCORED_COLUMNS
    )
    tables = {
        SCORED_FACT: reporting.with_surrogate_key(scored, order_columns),
        "fact_disruptions": star.disruptions,
        "dim_suppliers": reporting.supplier_dimension(star.suppliers, scored),
        "dim_products": star.products,
        "dim_plants": star.plants,
        "dim_risk_level": scoring.build_risk_level_dimension(spark).coalesce(1),
        "kpi_measures": reporting.kpi_measures(metrics, policy),
    }
    if full:
        disruption_types = materialize(
            dimensions.disruption_type_dimension(star.disruptions)
        )
        order_dates = (
            scored
            if order_aggregates is None
            else order_aggregates.select(F.explode("order_dates").alias("order_date"))
        )
        tables |= {
            "fact_disruptions": dimensions.with_type_id(
                star.disruptions, disruption_types
            ),
            "fact_inventory": star.inventory.withColumn(
                "shortage_risk_flag", indicator(is_yes("is_shortage_risk"))
            ),
            "dim_date": dimensions.date_dimension(order_dates),
            "dim_disruption_type": disruption_types,
        }
    return _publish_tables(spark, tables, files.join_path(output_dir, BI_FOLDER))


def write_baseline_star(
    spark: SparkSession, data_dir: str, output_dir: str, full: bool
) -> dict[str, DataFrame]:
    """Run `write_bi_tables` on the scorecard baseline."""
    star = read_star(spark, data_dir)
    scored = materialize(
        scoring.baseline_scores(star.orders, star.scorecards, "quantity_ordered")
    )
    order_aggregates = reporting.preaggregate_orders(scored)
    policy = thresholds.alert_policy(
        thresholds.threshold_sweep(order_aggregates, weight="orders")
    )
    metrics = reporting.compute_baseline_metrics(
        scored, star.suppliers, star.disruptions, order_aggregates
    )
    return write_bi_tables(
        star, scored, metrics, policy, output_dir, full, order_aggregates
    )


def write_dashboard(
    star: StarSchema,
    scored: DataFrame,
    metrics: DataFrame,
    sweep: DataFrame,
    policy: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Overwrite the dashboard's JSON document and return it."""
    ranking = scoring.supplier_risk_ranking(
        scored, star.suppliers, star.scorecards, star.disruptions
    )
    document = reporting.build_dashboard_document(
        scored, star.suppliers, star.disruptions, ranking, metrics, sweep, policy
    )
    return files.publish_json(document, output_dir, DASHBOARD)


def tune_alert_policy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    costs: MisclassificationCosts = MisclassificationCosts(),
) -> DataFrame:
    """Write the baseline scores, select the lowest-cost alert threshold, and return the flattened policy."""
    output_dir = output_dir or new_scratch_path(spark, "policy")
    star = read_star(spark, data_dir)
    scored = files.publish_parquet(
        scoring.baseline_scores(star.orders, star.scorecards),
        output_dir,
        "baseline_scores",
    )
    return thresholds.flatten_alert_policy(
        write_alert_policy(scored, output_dir, costs)
    )


def held_out_alert_policy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
    costs: MisclassificationCosts = MisclassificationCosts(),
) -> DataFrame:
    """Train the models and tune the alert threshold on the test split only; return the flattened policy.

    A random forest is overconfident on its training rows, so tuning on all orders would overestimate performance.
    """
    output_dir = output_dir or new_scratch_path(spark, "policy")
    scored = training.train_and_score_orders(spark, data_dir, output_dir, settings)
    return thresholds.flatten_alert_policy(
        write_alert_policy(scored.where(F.col("split") == TEST), output_dir, costs)
    )


def publish_bi_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the reporting star schema; return the order fact joined to the risk level and supplier dimensions."""
    tables = write_baseline_star(
        spark, data_dir, output_dir or new_scratch_path(spark, "bi"), full=False
    )
    fact = lookup(tables[SCORED_FACT], tables["dim_risk_level"], "risk_level")
    return lookup(
        fact,
        tables["dim_suppliers"].select("supplier_id", "avg_risk", "late_rate"),
        "supplier_id",
    ).select(
        "po_key",
        "po_id",
        "supplier_id",
        "total_value_usd",
        "risk_score",
        "risk_level",
        "sla_hours",
        "avg_risk",
        "late_rate",
    )


def publish_full_star(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all ten reporting tables; return the join coverage of each fact-to-dimension relationship."""
    tables = write_baseline_star(
        spark, data_dir, output_dir or new_scratch_path(spark, "bi"), full=True
    )
    return reporting.compute_relationship_coverage(tables, FULL_STAR_RELATIONSHIPS)


def publish_dashboard_document(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the executive dashboard's JSON document; return it flattened to one row per plotted point."""
    star = read_star(spark, data_dir)
    scored = materialize(scoring.baseline_scores(star.orders, star.scorecards))
    sweep = materialize(thresholds.threshold_sweep(scored))
    policy = thresholds.alert_policy(sweep)
    metrics = reporting.compute_baseline_metrics(
        scored, star.suppliers, star.disruptions
    )
    document = write_dashboard(
        star,
        scored,
        metrics,
        sweep,
        policy,
        output_dir or new_scratch_path(spark, "dashboard"),
    )
    return reporting.flatten_dashboard_document(document)


def write_report_tables(
    spark: SparkSession, star: StarSchema, output_dir: str
) -> dict[str, DataFrame]:
    """Overwrite the six CSV tables of the analysis report under `report/` using the training job's output."""
    scored = training.read_scores(spark, output_dir)
    metrics = training.read_metrics(spark, output_dir).drop("model_auc")
    importance_path = files.require_committed(
        spark,
        files.join_path(output_dir, training.FEATURE_IMPORTANCE),
        "the training job",
    )
    ranking, riskiest_orders = training.read_rankings(star, scored, output_dir)
    tables = {
        "kpi_summary": metrics.unpivot([], metrics.columns, "metric", "value"),
        "late_by_category": profiles.late_by_category(scored, star.suppliers),
        "loss_by_type": disruptions.loss_by_type(star.disruptions),
        "top_risk_suppliers": ranking.orderBy(*scoring.supplier_risk_sort_keys()).limit(
            40
        ),
        "top_risk_orders": scoring.top_risk_orders(riskiest_orders, 200),
        "feature_importance": spark.read.parquet(importance_path),
    }
    return _publish_tables(spark, tables, files.join_path(output_dir, REPORT_FOLDER))


def export_report_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train the models and write the six tables of the analysis report.

    Returns one row per written row: its `table_name`, its first column as `label` and its primary metric as `measure`.
    """
    output_dir = output_dir or new_scratch_path(spark, "report")
    training.train_and_score_orders(spark, data_dir, output_dir, settings)
    tables = write_report_tables(spark, read_star(spark, data_dir), output_dir)
    return reporting.digest(tables, REPORT_TABLES, "table_name")

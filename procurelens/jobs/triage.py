"""Jobs that score current orders between training runs and escalate high-risk orders to buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.jobs import orders, training
from procurelens.ml.risk_model import RiskModel, TrainingSettings, enrich
from procurelens.operators import scoring
from procurelens.operators.joins import lookup, union_all
from procurelens.session import limit_codegen_method_size
from procurelens.sources import files
from procurelens.sources.scratch import new_scratch_path
from procurelens.sources.star import read_star

TRIAGED_ORDERS = "triaged_orders"
ACTION_TRACKER = "action_tracker"

_ORDER_COLUMNS = (
    "po_id",
    "supplier_id",
    "product_id",
    "plant_id",
    "status",
    "total_value_usd",
    "change_kind",
    "is_late",
)
_SCORE_COLUMNS = (
    "late_probability",
    "anomaly_score",
    "anomaly_min",
    "anomaly_max",
    "anomaly_score_norm",
    "risk_score",
)


def with_tracker_deadline(scored: DataFrame, tracker: DataFrame) -> DataFrame:
    """Add `tracker_sla_hours` from the action tracker to each scored order; null for orders not in the tracker.

    Only orders whose risk level appears in the tracker are shuffled for the join.
    """
    tracked_levels = [
        level for (level,) in tracker.select("risk_level").distinct().collect()
    ]
    has_tracked_level = F.col("risk_level").isin(tracked_levels).eqNullSafe(True)
    sla_lookup = tracker.selectExpr(
        "po_id", "risk_level", "sla_hours AS tracker_sla_hours"
    ).distinct()
    joined = lookup(
        scored.where(has_tracked_level),
        sla_lookup,
        ["po_id", "risk_level"],
        max_salts=1,
    )
    return union_all([joined, scored.where(~has_tracked_level)]).select(
        *scored.columns, "tracker_sla_hours"
    )


def triage(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str
) -> DataFrame:
    """Merge the update feed into the orders and score them all with a saved model, without refitting.

    Overwrites `triaged_orders` (every order with its risk level and action) and `action_tracker` (High and Critical
    orders, as CSV). Returns the triaged orders, with `queued` flagging those in the tracker. Anomaly scores are
    normalized using the range saved at training time, so updating one order never changes another's risk level.
    """
    model = RiskModel.load(spark, model_dir)
    star = read_star(spark, data_dir)
    current_orders = orders.merge_order_updates(spark, data_dir, output_dir)
    scored = scoring.with_risk(
        model.transform(enrich(star, current_orders, scoring.SUPPLIER_COLUMNS)),
        model.anomaly_extent,
    )
    scored = scored.withColumns(
        dict(zip(("anomaly_min", "anomaly_max"), map(F.lit, model.anomaly_extent)))
    )
    orders_with_actions = scoring.with_actions(
        scored, star.suppliers, star.products, star.inventory
    )
    with limit_codegen_method_size(spark):
        triaged = files.publish_parquet(
            orders_with_actions.select(
                *_ORDER_COLUMNS, *_SCORE_COLUMNS, "risk_level", *scoring.ACTION_COLUMNS
            ),
            output_dir,
            TRIAGED_ORDERS,
        )
    tracker = files.publish_csv(
        scoring.action_tracker(triaged), output_dir, ACTION_TRACKER
    )
    is_queued = F.col("tracker_sla_hours").isNotNull()
    return with_tracker_deadline(triaged, tracker).select(
        *triaged.columns, is_queued.alias("queued")
    )


def triage_current_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train on the order history, save the model, then reload it to `triage` the current orders."""
    output_dir = output_dir or new_scratch_path(spark, "triage")
    return triage(
        spark,
        data_dir,
        training.train_and_save(spark, data_dir, output_dir, settings),
        output_dir,
    )

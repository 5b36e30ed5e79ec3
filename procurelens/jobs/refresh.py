"""Weekly refresh that rebuilds the models, scores, alert policy, BI tables, dashboard and exports from source tables."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import dropwhile
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from procurelens.jobs import exports, loading, orders, publishing, training, triage
from procurelens.ml.risk_model import TrainingSettings
from procurelens.operators import scoring, versions
from procurelens.operators.joins import add_scalar_columns
from procurelens.operators.thresholds import (
    MisclassificationCosts,
    flatten_alert_policy,
)
from procurelens.schema import ORDER_UPDATES, ORDERS, STAR_TABLES, UPLOAD_LINES, Table
from procurelens.session import run_concurrently
from procurelens.sources import files
from procurelens.sources.scratch import new_scratch_path
from procurelens.sources.star import find_table_path, read_raw, read_star, store_table

_CLEAN = "clean"
_CURRENT_ORDERS = "current_orders"

_log = logging.getLogger(__name__)


def _list_published_datasets(bi_tables: Sequence[str]) -> list[str]:
    return [
        publishing.DASHBOARD,
        *(files.join_path(publishing.BI_FOLDER, name) for name in bi_tables),
        *(
            files.join_path(publishing.REPORT_FOLDER, name)
            for name in publishing.REPORT_TABLES
        ),
    ]


@dataclass(frozen=True)
class RefreshPipeline:
    """Resumable pipeline that refreshes `output_dir` from `data_dir`.

    Stages exchange data only through files and fully overwrite their outputs, so any stage can be rerun. A progress
    file records the completed stages for the current inputs and settings: a restart resumes after them, while changed
    inputs or settings trigger a full rerun. A stage with a missing output dataset is treated as incomplete.
    """

    INPUTS: ClassVar[Sequence[Table]] = STAR_TABLES
    # Maps each stage, in execution order, to all of its output datasets.
    DATASETS: ClassVar[Mapping[str, Sequence[str]]] = {
        "clean": [
            files.join_path(_CLEAN, f"{table.name}.parquet") for table in STAR_TABLES
        ],
        "train": training.TRAINING_DATASETS,
        "tune": [publishing.SWEEP, publishing.POLICY],
        "publish": _list_published_datasets(publishing.BI_TABLES),
        "export": exports.EXPORTED_DATASETS,
    }
    FULL_STAR: ClassVar[bool] = False

    spark: SparkSession
    data_dir: str
    output_dir: str
    settings: TrainingSettings = TrainingSettings()
    costs: MisclassificationCosts = MisclassificationCosts()
    single_line: Collection[str] = ()

    def run(self, through: str = "export") -> list[str]:
        """Run the pending stages up to and including `through`; return their names."""
        stages = list(self.DATASETS)
        progress_path = self._output("_progress")
        fingerprint = self._fingerprint()
        progress_entries = files.read_marker(self.spark, progress_path).split()

        def is_complete(stage: str) -> bool:
            committed = (
                files.is_committed(self.spark, self._output(name))
                for name in self.DATASETS[stage]
            )
            return (
                fingerprint in progress_entries
                and stage in progress_entries
                and all(committed)
            )

        pending = list(dropwhile(is_complete, stages[: stages.index(through) + 1]))
        for stage in pending:
            prior_entries = [fingerprint, *stages[: stages.index(stage)]]
            files.write_marker(self.spark, progress_path, "\n".join(prior_entries))
            _log.info("refresh of %s: %s", self.output_dir, stage)
            getattr(self, stage)()
            files.write_marker(
                self.spark, progress_path, "\n".join([*prior_entries, stage])
            )
        return pending

    def clean(self) -> None:
        """Validate schemas and drop exact duplicates once, so later stages read only the columns they use."""
        clean_dir = self._output(_CLEAN)
        tables = self._distinct(
            loading.open_sources(self.spark, self.data_dir, clean_dir, self.single_line)
        )
        run_concurrently(
            self.spark,
            *[
                partial(store_table, df, clean_dir, table)
                for table, df in tables.items()
            ],
        )

    def train(self) -> None:
        """Train the models, score all orders, and save models, scores and metrics."""
        training.train_and_score_orders(
            self.spark, self._cleaned(), self.output_dir, self.settings
        )

    def tune(self) -> None:
        """Tune the alert threshold on the saved scores."""
        publishing.write_alert_policy(
            training.read_scores(self.spark, self.output_dir),
            self.output_dir,
            self.costs,
        )

    def publish(self) -> None:
        """Write the BI tables, the dashboard document and the report tables."""
        spark, output_dir = self.spark, self.output_dir
        star = read_star(spark, self._cleaned())
        scored = training.read_scores(spark, output_dir)
        metrics = training.read_metrics(spark, output_dir)
        sweep, policy = publishing.read_alert_policy(spark, output_dir)
        run_concurrently(
            spark,
            lambda: publishing.write_bi_tables(
                star, scored, metrics, policy, output_dir, self.FULL_STAR
            ),
            lambda: publishing.write_dashboard(
                star, scored, metrics, sweep, policy, output_dir
            ),
            lambda: publishing.write_report_tables(spark, star, output_dir),
        )

    def export(self) -> None:
        """Export the SQL analyses and the inventory KPIs."""
        exports.export_sql_analysis(self.spark, self._cleaned(), self.output_dir)

    def summary(self) -> DataFrame:
        """Return the key metrics as a single row, read from the saved outputs."""
        spark, output_dir = self.spark, self.output_dir
        kpi_path = files.join_path(
            output_dir, exports.SQL_FOLDER, exports.INVENTORY_KPIS
        )
        files.require_committed(spark, kpi_path, "the export stage")
        inventory_kpis = files.read_json(
            spark, kpi_path, "total_sku_lines bigint, below_reorder bigint"
        )
        _, policy = publishing.read_alert_policy(spark, output_dir)
        return add_scalar_columns(
            training.read_metrics(spark, output_dir),
            inventory_kpis,
            flatten_alert_policy(policy),
        ).select(
            "total_orders",
            "late_orders",
            "late_rate_pct",
            "suppliers",
            "disruption_events",
            "disruption_loss_usd",
            "total_sku_lines",
            "below_reorder",
            "high_risk_orders",
            "critical_orders",
            "model_auc",
            "recommended_threshold",
            "late_missed",
            "false_interventions",
            "expected_cost_usd",
        )

    def _distinct(self, sources: Mapping[Table, DataFrame]) -> dict[Table, DataFrame]:
        return {table: df.distinct() for table, df in sources.items()}

    def _output(self, name: str) -> str:
        return files.join_path(self.output_dir, name)

    def _cleaned(self) -> str:
        for name in self.DATASETS["clean"]:
            files.require_committed(self.spark, self._output(name), "the clean stage")
        return self._output(_CLEAN)

    def _fingerprint(self) -> str:
        paths = [
            find_table_path(self.spark, self.data_dir, table) for table in self.INPUTS
        ]
        input_fingerprints = run_concurrently(
            self.spark, *[partial(files.stamp, self.spark, path) for path in paths]
        )
        return hashlib.sha256(
            repr((input_fingerprints, self.settings, self.costs)).encode()
        ).hexdigest()


STAGES = tuple(RefreshPipeline.DATASETS)


class FeedRefreshPipeline(RefreshPipeline):
    """Refresh pipeline that merges uploads and updates into the orders and also publishes the buyers' action tracker.

    The feeds are merged from scratch whenever an input changes, so ingestion is idempotent.
    """

    INPUTS = (*STAR_TABLES, ORDER_UPDATES, UPLOAD_LINES)
    DATASETS = {
        **RefreshPipeline.DATASETS,
        "clean": [
            orders.UPLOADED_ORDERS,
            orders.REJECTED_LINES,
            _CURRENT_ORDERS,
            *RefreshPipeline.DATASETS["clean"],
        ],
        "publish": [
            *_list_published_datasets(publishing.FULL_STAR_TABLES),
            triage.ACTION_TRACKER,
        ],
    }
    FULL_STAR = True

    def train(self) -> None:
        """Train on and score the saved current orders, preserving their `origin` column in the scored output."""
        path = files.require_committed(
            self.spark, self._output(_CURRENT_ORDERS), "the clean stage"
        )
        current_orders = self.spark.read.parquet(path)
        training.train_and_score_orders(
            self.spark, self._cleaned(), self.output_dir, self.settings, current_orders
        )

    def publish(self) -> None:
        """Write the full reporting star schema, the dashboard, the report tables and the action tracker."""
        super().publish()
        star = read_star(self.spark, self._cleaned())
        scored = training.read_scores(self.spark, self.output_dir)
        queue = scoring.build_escalation_queue(
            scored, star.suppliers, star.products, star.inventory
        )
        files.publish_csv(queue, self.output_dir, triage.ACTION_TRACKER)

    def rated_orders(self) -> DataFrame:
        """Return every current order with its origin, scores and SLA, read from the saved outputs."""
        spark = self.spark
        scored = training.read_scores(self.spark, self.output_dir)
        order_columns = (
            "po_id",
            "supplier_id",
            "order_date",
            "status",
            "total_value_usd",
            "origin",
            "is_late",
            "split",
        )
        scored = scored.select(
            *order_columns,
            "late_probability",
            "anomaly_score_norm",
            "risk_score",
            "risk_level",
        )
        tracker = files.read_published_csv(spark, self._output(triage.ACTION_TRACKER))
        _, policy = publishing.read_alert_policy(spark, self.output_dir)
        return add_scalar_columns(
            triage.with_tracker_deadline(scored, tracker),
            policy.select("recommended_threshold"),
        )

    def _distinct(self, sources: Mapping[Table, DataFrame]) -> dict[Table, DataFrame]:
        uploaded = orders.ingest_order_uploads(
            self.spark, self.data_dir, self.output_dir
        )
        current_orders = versions.current_orders(
            sources[ORDERS],
            uploaded,
            read_raw(self.spark, self.data_dir, ORDER_UPDATES),
        )
        current_orders = files.publish_parquet(
            current_orders, self.output_dir, _CURRENT_ORDERS
        )
        return super()._distinct(sources) | {ORDERS: current_orders.drop("origin")}

    def _fingerprint(self) -> str:
        # The suffix invalidates progress from runs that wrote scores without the `origin` column.
        return f"{super()._fingerprint()}-origin"


def weekly_refresh_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
    costs: MisclassificationCosts = MisclassificationCosts(),
    single_line: Collection[str] = (),
) -> DataFrame:
    """Run the full refresh, or resume an interrupted one, and return its summary metrics."""
    pipeline = RefreshPipeline(
        spark,
        data_dir,
        output_dir or new_scratch_path(spark, "refresh"),
        settings,
        costs,
        single_line,
    )
    pipeline.run()
    return pipeline.summary()


def refresh_from_order_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
    costs: MisclassificationCosts = MisclassificationCosts(),
    single_line: Collection[str] = (),
) -> DataFrame:
    """Ingest uploads and updates, run the full refresh on the merged orders, and return them with their risk scores."""
    pipeline = FeedRefreshPipeline(
        spark,
        data_dir,
        output_dir or new_scratch_path(spark, "refresh"),
        settings,
        costs,
        single_line,
    )
    pipeline.run()
    return pipeline.rated_orders()

"""Check that jobs avoid unnecessary shuffles, replication and materialization of large tables. All data is synthetic."""

from __future__ import annotations

from datetime import datetime

import pytest

from procurelens.jobs import publishing, training
from procurelens.jobs.orders import merge_order_updates
from procurelens.jobs.triage import with_tracker_deadline
from procurelens.ml import split
from procurelens.ml.anomaly import IsolationForest
from procurelens.ml.classifier import LateClassifier
from procurelens.ml.risk_model import TrainingSettings, enrich
from procurelens.ml.split import with_row_hash
from procurelens.operators import joins, quality, scoring, versions
from procurelens.plans import disruptions, disruptions_sql, models
from procurelens.schema import (
    DIMENSIONS,
    ORDER_UPDATES,
    ORDERS,
    PLANTS,
    PRODUCTS,
    SUPPLIERS,
)
from procurelens.sources.scratch import materialize
from procurelens.sources.star import read_raw, read_star
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_column,
    get_executed_plan,
    collect_rows,
    write_tables,
)

FAST_TRAINING_SETTINGS = TrainingSettings(
    classifier=LateClassifier(trees=8), detector=IsolationForest(trees=8)
)


@pytest.fixture
def small_parts(monkeypatch):
    monkeypatch.setattr(joins, "_ROWS_PER_PART", 20)


@pytest.fixture
def example_columns(monkeypatch):
    """Record the columns that jobs materialize with their ML examples during a test."""
    columns = set()

    def materialize_spy(df, *args):
        columns.update(df.columns)
        return materialize(df, *args)

    monkeypatch.setattr(split, "materialize", materialize_spy)
    return columns


def find_shuffles_on(df, column):
    """Return the hash exchanges in the executed plan that have `column` among their partitioning keys."""
    return [
        line
        for line in get_executed_plan(df).splitlines()
        if "- Exchange hash" in line and f"{column}#" in line
    ]


def count_shuffled_rows(df):
    """Execute the DataFrame and return the number of rows written by each shuffle, in descending order."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    row_counts = []
    for node in nodes:
        if node.nodeName() == "Exchange":
            row_counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        elif node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return sorted(row_counts, reverse=True)


@pytest.mark.parametrize(("size", "is_copied"), [(2_000, False), (100_000, True)])
def test_lookup_table_is_replicated_only_for_much_larger_inputs(
    spark, as_if_large, size, is_copied
):
    joined = joins.lookup(spark.range(size), spark.range(1_000), "id", "inner")
    assert ("explode" in get_executed_plan(joined)) == is_copied
    assert sorted(collect_column(joined, "id")) == list(range(1_000))


def test_only_hot_keys_are_salted(spark, small_parts):
    df = materialize(
        spark.range(300).selectExpr(
            "id", "CASE WHEN id < 100 THEN 0 WHEN id >= 200 THEN id END AS key"
        )
    )
    salter = joins.KeySalter.count(df, "key")
    bucket_sizes = collect_column(
        salter.deal(df).groupBy("key", "_part").count(), "count"
    )
    replica_counts = salter.copy(df.select("key").distinct()).groupBy("key").count()
    assert sum(bucket_sizes) == 300 and max(bucket_sizes) < 40
    assert dict(collect_rows(replica_counts)) == {0: 5, None: 5} | dict.fromkeys(
        range(200, 300), 1
    )


def test_exposure_does_not_shuffle_on_order_dates(
    spark, awkward_dir, as_if_large, small_parts
):
    exposure = disruptions.order_disruption_exposure(spark, awkward_dir)
    assert not find_shuffles_on(exposure, "order_date") and not find_shuffles_on(
        exposure, "scheduled_delivery"
    )
    assert_matches_sql(
        exposure, awkward_dir, disruptions_sql.ORDER_DISRUPTION_EXPOSURE_SQL
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bloom_filter_lookup_matches_join_and_shuffles_few_rows(
    spark, as_if_large, monkeypatch, how
):
    df = spark.range(5_000).selectExpr("nullif(id % 4000, 7) AS key", "id")
    lookup_df = spark.range(0, 4_400, 20).selectExpr(
        "nullif(id, 40) AS key", "-id AS other"
    )
    expected = collect_rows(df.join(lookup_df, "key", how))
    joined = joins.bloom_filter_lookup(df, lookup_df, "key", how)
    assert count_shuffled_rows(joined)[0] < 1_000
    assert_same_rows(collect_rows(joined), expected)
    monkeypatch.setattr(joins, "_MAX_WORDS", 1)
    assert_same_rows(
        collect_rows(joins.bloom_filter_lookup(df, lookup_df, "key", how)), expected
    )


def test_salted_lookup_deduplicates_in_join_shuffle(spark, as_if_large, small_parts):
    df = materialize(
        spark.range(5_000).selectExpr("if(id < 1100, id % 1000, 0) AS key")
    )
    joined = joins.KeySalter.count(df, "key").lookup(
        df, spark.range(10).selectExpr("id AS key", "id"), True
    )
    largest_shuffle, *other_shuffles = count_shuffled_rows(joined)
    assert largest_shuffle <= 1_100 and sum(other_shuffles) < 500
    assert sorted(collect_rows(joined)) == [
        (key, key if key < 10 else None) for key in range(1_000)
    ]


def test_enrich_returns_same_features_with_and_without_broadcast(
    request, spark, awkward_dir, small_parts
):
    star = read_star(spark, awkward_dir)
    broadcast_result = enrich(star, star.orders)
    expected = collect_rows(broadcast_result)
    request.getfixturevalue("as_if_large")
    assert_same_rows(collect_rows(enrich(star), *broadcast_result.columns), expected)


def test_enrich_shuffles_orders_once_per_dimension_without_broadcast(
    spark, tmp_path, as_if_large, small_parts
):
    orders = [
        {
            "po_id": f"P{i}",
            "supplier_id": f"S{max(i, 100)}",
            "product_id": "A",
            "plant_id": "B",
        }
        for i in [*range(1_000), 0, 999]
    ]
    tables = {
        ORDERS: orders,
        PRODUCTS: [{"product_id": "A"}],
        SUPPLIERS: [{"supplier_id": "S100"}],
    }
    enriched = enrich(
        read_star(spark, write_tables(tmp_path, tables | {PLANTS: [{"plant_id": "B"}]}))
    )
    assert len(
        [count for count in count_shuffled_rows(enriched) if count >= 1_000]
    ) == len(DIMENSIONS)
    assert sorted(collect_column(enriched, "po_id")) == sorted(
        f"P{i}" for i in range(1_000)
    )


def test_with_actions_reuses_enriched_supplier_columns(spark, awkward_dir, as_if_large):
    star = read_star(spark, awkward_dir)
    scored = materialize(
        enrich(star, None, scoring.SUPPLIER_COLUMNS).selectExpr(
            "*", "'High' AS risk_level"
        )
    )
    reused_df, rejoined_df = (
        scoring.with_actions(orders, star.suppliers, star.products, star.inventory)
        for orders in (scored, scored.drop(*scoring.ACTION_COLUMNS))
    )
    assert not find_shuffles_on(reused_df, "supplier_id")
    assert_same_rows(collect_rows(reused_df), collect_rows(rejoined_df))


@pytest.mark.parametrize("listed", [0, 30])
def test_tracker_join_shuffles_only_orders_with_tracked_risk_levels(
    spark, as_if_large, listed
):
    risk_level_expr = (
        "CASE WHEN id < 50 THEN 'High' WHEN id < 990 THEN 'Low' END AS risk_level"
    )
    scored = spark.range(1_000).selectExpr("id AS po_id", risk_level_expr)
    result = with_tracker_deadline(
        scored, scored.where(f"po_id < {listed}").selectExpr("*", "24 AS sla_hours")
    )
    assert max(count_shuffled_rows(result), default=0) <= 50
    assert sorted(collect_rows(result, "po_id", "tracker_sla_hours")) == [
        (po_id, 24 if po_id < listed else None) for po_id in range(1_000)
    ]


def test_with_row_hash_splits_single_partition_for_parallel_scoring(spark):
    hashed_df = with_row_hash(spark.range(100_000, numPartitions=1), ["id"], seed=42)
    partition_sizes = collect_column(
        hashed_df.selectExpr("spark_partition_id() AS task").groupBy("task").count(),
        "count",
    )
    assert sum(partition_sizes) == 100_000 and len(hashed_df.inputFiles()) == 4
    assert len(partition_sizes) >= min(2, spark.sparkContext.defaultParallelism)


def test_merge_avoids_shuffling_most_unchanged_orders(spark, tmp_path, as_if_large):
    orders = [{"po_id": f"P{i}"} for i in range(3_000)]
    updates = [
        {"po_id": f"P{i}", "extracted_at": datetime(2025, 1, 6)}
        for i in range(2_920, 3_020)
    ]
    data_dir = write_tables(tmp_path, {ORDERS: orders, ORDER_UPDATES: updates})
    target_df = versions.mark_unchanged(read_raw(spark, data_dir, ORDERS))
    merged = merge_order_updates(spark, data_dir)
    assert (
        count_shuffled_rows(
            versions.get_pending_changes(
                target_df, read_raw(spark, data_dir, ORDER_UPDATES)
            )
        )[0]
        < 500
    )
    assert count_shuffled_rows(merged)[0] < 500
    assert dict(collect_rows(merged.groupBy("change_kind").count())) == {
        "kept": 2_920,
        "updated": 80,
        "inserted": 20,
    }


def test_report_export_does_not_materialize_unused_columns(
    spark, awkward_dir, example_columns
):
    report = publishing.export_report_tables(
        spark, awkward_dir, settings=FAST_TRAINING_SETTINGS
    )
    assert set(collect_column(report, "table_name")) == set(publishing.REPORT_TABLES)
    assert example_columns & {"po_id", "continent", "plant_continent"} == {"po_id"}


def test_held_out_policy_does_not_materialize_unused_columns(
    spark, awkward_dir, example_columns
):
    assert (
        publishing.held_out_alert_policy(
            spark, awkward_dir, settings=FAST_TRAINING_SETTINGS
        ).count()
        == 1
    )
    assert example_columns & {"po_id", "continent", "plant_continent"} == {"po_id"}


def test_duplicate_updates_are_scored_once_and_training_materializes_no_ids(
    spark, awkward_dir, as_if_large, example_columns
):
    scored = training.score_with_saved_models(
        spark, awkward_dir, settings=FAST_TRAINING_SETTINGS
    )
    raw_update_ids = collect_column(
        read_raw(spark, awkward_dir, ORDER_UPDATES), "update_id"
    )
    assert (
        sorted(collect_column(scored, "update_id"))
        == sorted(set(raw_update_ids))
        != sorted(raw_update_ids)
    )
    assert example_columns & {"po_id", "supplier_id", "is_late"} == {"is_late"}


def test_evaluation_materializes_only_label_and_features(
    spark, awkward_dir, example_columns
):
    metrics = training.late_model_evaluation(
        spark, awkward_dir, settings=FAST_TRAINING_SETTINGS
    ).first()
    assert metrics.total_orders == read_star(spark, awkward_dir).orders.count()
    assert example_columns & {"po_id", "supplier_id", "order_date", "is_late"} == {
        "is_late"
    }


def test_anomaly_scoring_materializes_only_output_ids(
    spark, awkward_dir, example_columns
):
    scored = models.order_anomaly_scores(spark, awkward_dir, FAST_TRAINING_SETTINGS)
    assert_same_rows(
        collect_rows(scored, "po_id"),
        collect_rows(read_star(spark, awkward_dir).orders, "po_id"),
    )
    assert example_columns & {"po_id", "product_id", "order_date"} == {"po_id"}


def test_validation_avoids_shuffling_full_rows_when_few_are_invalid(
    spark, awkward_dir, configure
):
    star = read_star(spark, awkward_dir)
    extra_orders = (
        star.orders.limit(1)
        .drop("po_id")
        .selectExpr("explode(sequence(1, 20000)) AS number", "*")
    )
    orders = materialize(
        star.orders.union(
            extra_orders.selectExpr(
                "left(md5(string(number)), 12)", *ORDERS.columns[1:]
            )
        )
    )
    dimensions = {table: materialize(star[table]) for table in DIMENSIONS}
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    expected = collect_rows(
        quality.with_validation_outcome(orders, ORDERS, dimensions), "po_id", "outcome"
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    validated = quality.with_validation_outcome(orders, ORDERS, dimensions).select(
        "po_id", "outcome"
    )
    assert not count_shuffled_rows(validated)
    assert_same_rows(collect_rows(validated), expected)


def test_forecast_materializes_only_output_ids(spark, awkward_dir, example_columns):
    orders = read_star(spark, awkward_dir).orders
    forecast = models.open_order_late_forecast(
        spark, awkward_dir, FAST_TRAINING_SETTINGS
    )
    assert_same_rows(
        collect_rows(forecast, "po_id", "status"),
        collect_rows(orders, "po_id", "status"),
    )
    assert example_columns & {
        "po_id",
        "product_id",
        "order_date",
        "defect_rate_pct",
    } == {"po_id"}

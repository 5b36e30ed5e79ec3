"""Tests for feature engineering, encoding, scaling and the train/test split."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from procurelens.jobs.training import order_feature_matrix
from procurelens.ml.encoding import Encoder, Scaler
from procurelens.ml.split import Split, stratified_split
from procurelens.operators import features
from procurelens.plans.features import stratified_order_split
from procurelens.schema import DISRUPTIONS, NETWORK, ORDERS, SCORECARDS, SUPPLIERS
from procurelens.sources.literals import literal_table
from procurelens.sources.star import read_star
from tests.support import assert_same_rows, collect_column, make_df, collect_rows


def test_supplier_without_history_has_zero_counts_and_null_means(spark):
    suppliers_df = make_df(
        spark, SUPPLIERS, [{"tier": "Top", "established_year": 2000}]
    )
    fact_dfs = [make_df(spark, table) for table in (SCORECARDS, DISRUPTIONS, NETWORK)]
    profile_df = features.build_supplier_profile(
        suppliers_df, *fact_dfs, as_of_year=2030
    )
    assert collect_rows(profile_df, *features.PROFILE_FIGURES) == [
        (*[None] * 6, *[0] * 8, None, 30)
    ]


def test_only_values_above_interpolated_percentile_are_flagged_high(spark):
    rows = [(f"S{value}", value, {1: 10, 2: 15}.get(value)) for value in range(1, 11)]
    orders_df = literal_table(
        spark, rows, "supplier_id string, total_value_usd int, lead_time_days int"
    )
    statistics = features.OrderStatistics.fit(
        orders_df, orders_df.select("supplier_id", "lead_time_days")
    )
    assert statistics == features.OrderStatistics(Decimal("9.1"), Decimal("12.5"))
    assert collect_rows(statistics.transform(orders_df))[-2:] == [
        ("S9", 9, 12.5, 0),
        ("S10", 10, 12.5, 1),
    ]


def test_null_and_unseen_categories_encode_as_zeros(spark):
    train_df = literal_table(
        spark, [(1, "b"), (2, "B"), (3, ""), (None, None)], "amount int, kind string"
    )
    encoder = Encoder.fit(train_df, ["amount"], ["kind"])
    assert encoder.names == ["amount", "kind_", "kind_B", "kind_b"]
    new_df = literal_table(
        spark, [(7, "B"), (None, None), (1, "it's new")], train_df.schema
    )
    vectors = collect_column(encoder.to_vectors(encoder.transform(new_df)), "features")
    assert [vector.toArray().tolist() for vector in vectors] == [
        [7, 0, 1, 0],
        [0, 0, 0, 0],
        [1, 0, 0, 0],
    ]


def test_high_cardinality_column_encodes_as_one_index_per_row(spark):
    train_df = spark.range(10_001).selectExpr(
        "id AS amount", "lpad(id, 5, '0') AS kind"
    )
    encoder = Encoder.fit(train_df, ["amount"], ["kind"])
    assert len(encoder.names) == 10_002
    assert (
        encoder.transform(train_df).where("indicators = array(int(amount + 1))").count()
        == 10_001
    )


def test_scaler_uses_population_stddev_and_leaves_constants_unscaled(spark):
    scaler = Scaler.fit(
        literal_table(
            spark, [([-3.0, 0.1],), ([1.0, 0.1],)] * 3, "features array<double>"
        )
    )
    assert scaler.shortened() == Scaler([-1.0, 0.1], [2.0, 1.0])
    new_df = literal_table(spark, [([5.0, 2.1],)], "features array<double>")
    assert collect_column(scaler.transform(new_df), "features") == [
        pytest.approx([3.0, 2.0])
    ]


def test_split_holds_out_25_percent_per_class_and_per_year(spark, sample_dir):
    split_df = stratified_order_split(spark, sample_dir).withColumn(
        "held_out", F.expr("int(split = 'test')")
    )
    for _, size, held_out in collect_rows(
        split_df.groupBy("is_late").agg(F.count("*"), F.sum("held_out"))
    ):
        assert abs(held_out - size / 4) <= 0.5
    yearly_df = split_df.groupBy("fiscal_year").agg(
        F.count("*").alias("n"), F.avg("held_out").alias("share")
    )
    assert collect_column(yearly_df.where("n >= 2000"), "share") == pytest.approx(
        [0.25] * 4, abs=0.03
    )


def test_split_depends_only_on_rows_and_seed(spark, awkward_dir, as_if_large):
    orders_df = features.add_late_label(read_star(spark, awkward_dir).orders)

    def collect_split(df, seed):
        return collect_rows(
            stratified_split(df, ORDERS.columns, seed=seed), *ORDERS.columns, "split"
        )

    baseline_rows = collect_split(orders_df, 42)
    assert_same_rows(
        collect_split(orders_df.repartition(3, "status"), 42), baseline_rows
    )
    assert set(collect_split(orders_df, 7)) != set(baseline_rows)


def test_split_is_exact_for_skewed_row_hashes(spark):
    skewed_df = spark.range(4_000).selectExpr(
        "id AS row_hash", "int(id % 2) AS is_late"
    )
    assert Split.fit(skewed_df, "is_late", 0.25) == Split(
        "is_late", {0: 998, 1: 999}, training_size=3_000
    )


def test_feature_matrix_is_written_as_labelled_vectors(spark, small_dir, tmp_path):
    summary_df = order_feature_matrix(spark, small_dir, str(tmp_path))
    vectors_df, names_df = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("feature_vectors", "feature_names")
    )
    assert vectors_df.dtypes == [
        ("po_id", "string"),
        ("is_late", "int"),
        ("features", "vector"),
    ]
    assert vectors_df.count() == read_star(spark, small_dir).orders.count()
    assert collect_rows(names_df) == collect_rows(
        summary_df, "feature_position", "feature_name"
    )
    assert len(vectors_df.first().features) == names_df.count()

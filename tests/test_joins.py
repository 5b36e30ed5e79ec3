"""Tests that skew-resistant joins match plain joins and spread hot keys across partitions."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from procurelens.operators import joins
from procurelens.operators.joins import (
    add_scalar_columns,
    salted_many_to_many_join,
    lookup,
)
from tests.support import (
    assert_same_rows,
    collect_column,
    get_executed_plan,
    collect_rows,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_skewed_df(spark, num_rows, payload_column):
    """Build a DataFrame where a third of the rows have key 0 and some keys are null."""
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 50, 7)) AS key",
        f"md5(string(id)) AS {payload_column}",
    )


def largest_partition_share(df):
    counts = Counter(
        collect_column(df.withColumn("task", F.spark_partition_id()), "task")
    ).values()
    return max(counts) / sum(counts)


@pytest.fixture
def too_large_to_copy(monkeypatch):
    monkeypatch.setattr(joins, "_SALTED_COPIES_BYTES", 0)


@pytest.mark.parametrize(
    "strategy", ["BroadcastHashJoin", "ShuffledHashJoin", "SortMergeJoin"]
)
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join_for_every_strategy(
    request, spark, configure, how, strategy
):
    if strategy == "BroadcastHashJoin":
        configure({"spark.sql.autoBroadcastJoinThreshold": "1m"})
    elif strategy == "SortMergeJoin":
        request.getfixturevalue("too_large_to_copy")
    skewed_df = make_skewed_df(spark, 300, "payload")
    lookup_df = make_skewed_df(spark, 30, "other").groupBy("key").count()
    joined_df = lookup(skewed_df, lookup_df, "key", how)
    assert strategy in get_executed_plan(joined_df)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(skewed_df.join(lookup_df, "key", how))
    )


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        lookup(spark.range(3), spark.range(3).selectExpr("int(id) AS id"), "id")


def test_large_lookup_uses_aqe_skew_join_where_plain_join_does_not(
    spark, configure, too_large_to_copy
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = make_skewed_df(spark, 30_000, "payload")
    lookup_df = skewed_df.groupBy("key").count()

    def get_aggregation_plan(joined_df):
        return get_executed_plan(
            joined_df.groupBy("key").agg(F.max("payload"), F.sum("count"))
        )

    assert "skew=true" not in get_aggregation_plan(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert "skew=true" in get_aggregation_plan(lookup(skewed_df, lookup_df, "key"))


def test_salting_spreads_hot_key_without_aqe(spark, configure, too_large_to_copy):
    configure({"spark.sql.adaptive.enabled": "false"})
    skewed_df = make_skewed_df(spark, 3_000, "payload")
    lookup_df = make_skewed_df(spark, 30, "other").groupBy("key").count()
    salted_df, unsalted_df = (
        lookup(skewed_df, lookup_df, "key", min_salts=num_salts) for num_salts in (8, 1)
    )
    assert (
        largest_partition_share(salted_df) < 0.3 < largest_partition_share(unsalted_df)
    )


def test_salted_many_to_many_join_matches_plain_join_and_reduces_skew(spark):
    left_df = make_skewed_df(spark, 90, "mine")
    right_df = make_skewed_df(spark, 900, "yours")
    salted_df = salted_many_to_many_join(
        left_df.union(left_df), right_df, "key", pairs_per_tile=100
    )
    unsalted_df = left_df.union(left_df).join(right_df, "key")
    assert_same_rows(collect_rows(salted_df), collect_rows(unsalted_df))
    assert (
        largest_partition_share(salted_df)
        < 0.35
        < 0.9
        < largest_partition_share(unsalted_df)
    )


@pytest.mark.parametrize("sizes", [(5_000, 900), (500, 9_000), (1_500_000, 1)])
def test_hot_key_stays_spread_when_partitions_are_coalesced(spark, configure, sizes):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "true",
            "spark.sql.shuffle.partitions": "200",
        }
    )
    left_df, right_df = (
        spark.range(-100, size).selectExpr("least(id, 0) AS key") for size in sizes
    )
    partition_sizes = collect_column(
        salted_many_to_many_join(left_df, right_df, "key")
        .groupBy(F.spark_partition_id())
        .count(),
        "count",
    )
    assert sum(partition_sizes) == sizes[0] * sizes[1] + 100
    assert max(partition_sizes) < sum(partition_sizes) / 10


def test_scalar_columns_are_added_without_join(spark):
    df = spark.range(3)
    result_df = add_scalar_columns(
        df,
        df.selectExpr("max(id) AS highest"),
        df.selectExpr("count(*) AS n", "min(id)"),
    )
    assert collect_rows(result_df.orderBy("id")) == [
        (0, 2, 3, 0),
        (1, 2, 3, 0),
        (2, 2, 3, 0),
    ]
    assert "Join" not in get_executed_plan(result_df)

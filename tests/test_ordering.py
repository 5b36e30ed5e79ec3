"""Test distributed ordering against window functions on skewed data where one key has a third of the rows."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from procurelens.functions.sorting import asc_nulls_last
from procurelens.operators.ordering import (
    with_trailing_window,
    with_row_index,
    with_peer_group,
    with_running_sums,
)
from procurelens.operators.quantiles import (
    compute_exact_quantiles,
    find_values_at_ranks,
)
from procurelens.sources.literals import literal_table
from tests.support import assert_same_rows, collect_column, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

ROW_COUNT = 3_000


@pytest.fixture
def skewed(spark):
    return spark.range(ROW_COUNT, numPartitions=5).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 5 = 0 THEN NULL ELSE string(id % 41) END AS owner",
        "nullif(id * 7919 % 13, 0) AS amount",
    )


def test_row_index_and_peer_group_match_row_number_and_rank(skewed):
    order_by = asc_nulls_last("amount", "id")
    ranked_df = with_peer_group(with_row_index(skewed, order_by), ["amount"], "tie")
    expected_df = skewed.select(
        "id",
        F.row_number().over(Window.orderBy(*order_by)) - 1,
        F.rank().over(Window.orderBy(order_by[0])) - 1,
        F.count("*").over(Window.partitionBy("amount")),
    )
    assert_same_rows(
        collect_rows(ranked_df, "id", "position", "tie_start", "tie_size"),
        collect_rows(expected_df),
    )


def test_hot_key_is_sorted_across_multiple_partitions(skewed):
    indexed_df = with_row_index(skewed, ["owner", "id"])
    partition_counts_df = (
        indexed_df.where("owner = 'hot'").groupBy(F.spark_partition_id()).count()
    )
    assert max(collect_column(partition_counts_df, "count")) < ROW_COUNT / 4


@pytest.mark.parametrize("group", [[], ["owner"]])
def test_running_sums_match_window_sums(skewed, group):
    window = Window.partitionBy(*group)
    expected_df = skewed.select(
        "*",
        F.sum("amount").over(window.orderBy(F.desc("id"))),
        F.sum("amount").over(window),
    )
    expected_df = expected_df.toDF(*skewed.columns, "running", "whole").fillna(
        0, subset=["running", "whole"]
    )
    assert_same_rows(
        collect_rows(with_running_sums(skewed, [F.desc("id")], ["amount"], group)),
        collect_rows(expected_df),
    )


@pytest.mark.parametrize("block_rows", [1, 2, 7, 10_000])
def test_trailing_windows_span_block_boundaries(skewed, block_rows):
    def build_columns(window):
        return {
            "before": F.lag("amount", 3).over(window),
            "recent": F.sum("amount").over(window.rowsBetween(-3, 0)),
        }

    result_df = with_trailing_window(
        skewed, ["owner"], ["id"], 3, build_columns, block_rows
    )
    assert_same_rows(
        collect_rows(result_df),
        collect_rows(
            skewed.withColumns(build_columns(Window.partitionBy("owner").orderBy("id")))
        ),
    )


@pytest.mark.parametrize("quantile", [0, 0.25, 0.5, 0.9, 1])
def test_exact_quantiles_interpolate_like_numpy(skewed, quantile):
    df = skewed.withColumn("square", F.col("id") * F.col("id"))
    actual = compute_exact_quantiles(df, {"square": quantile, "amount": quantile})
    for column, value in actual.items():
        values = [value for value in collect_column(df, column) if value is not None]
        assert float(value) == pytest.approx(np.quantile(values, quantile), rel=1e-12)


def test_rank_lookup_handles_full_bigint_range(spark):
    values = sorted(
        [-(2**63), -(2**63) + 1, -1, 0, 0, 0, 1, 4097, 2**40, 2**63 - 2, 2**63 - 1]
    )
    rows = [(series, value, 1) for series in "ab" for value in [*values, None]]
    df = literal_table(spark, rows, "series string, value bigint, weight int")
    actual = find_values_at_ranks(
        df, lambda series, size: range(size) if series == "a" else [size - 1]
    )
    assert actual == {("a", rank): value for rank, value in enumerate(values)} | {
        ("b", 10): values[-1]
    }


def test_quantiles_of_single_value_and_all_null_columns(spark):
    df = literal_table(
        spark, [(Decimal("-1.25"), None)], "single decimal(5,2), nothing int"
    )
    assert compute_exact_quantiles(df, {"single": 0.9, "nothing": 0.5}) == {
        "single": Decimal("-1.25"),
        "nothing": None,
    }

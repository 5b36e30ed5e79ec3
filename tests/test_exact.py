"""Test rounding against Python's exact fractions and ntile bucketing against Spark's built-in function."""

from __future__ import annotations

import math
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from procurelens.functions.exact import (
    RoundingMode,
    to_millions,
    round_ratio,
    round_double,
)
from procurelens.functions.sorting import ntile_from_position
from procurelens.sources.literals import literal_table
from tests.support import collect_rows


def round_exact(value: Fraction, digits: int, mode: RoundingMode) -> float:
    if mode is RoundingMode.EVEN:
        return float(round(value, digits))
    return math.copysign(
        math.floor(abs(value) * 10**digits + Fraction(1, 2)) / 10**digits, value
    )


def check_ratios(spark, pairs, digits, mode):
    df = literal_table(spark, pairs, "top decimal(28,2), bottom decimal(28,2)")
    for numerator, denominator, result in collect_rows(
        df.select("*", round_ratio(F.col("top"), F.col("bottom"), digits, mode))
    ):
        assert result == (
            round_exact(Fraction(numerator) / Fraction(denominator), digits, mode)
            if denominator
            else None
        )


@pytest.mark.parametrize("ties", RoundingMode)
@pytest.mark.parametrize("digits", [0, 1, 2, 4])
def test_round_ratio_handles_small_values_with_many_ties(spark, digits, ties):
    numerators = [Decimal(cents) / 100 for cents in range(-260, 260)]
    check_ratios(
        spark,
        [(num, Decimal(den)) for num in numerators for den in (-8, -1, 0, 1, 2, 3, 40)],
        digits,
        ties,
    )


@pytest.mark.parametrize("ties", RoundingMode)
def test_round_ratio_distinguishes_exact_ties_from_near_ties(spark, ties):
    denominator = Decimal(8 * 10**20)
    check_ratios(
        spark,
        [
            (denominator / 8 + Decimal(offset) / 100, denominator)
            for offset in (-1, 0, 1)
        ],
        2,
        ties,
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.decimals(-(10**9), 10**9, places=2), st.integers(1, 10**12).map(Decimal)
        ),
        min_size=1,
    ),
    st.sampled_from(RoundingMode),
)
def test_round_ratio_is_exact_for_arbitrary_values(spark, pairs, ties):
    check_ratios(spark, pairs, 2, ties)


@pytest.mark.parametrize("ties", RoundingMode)
def test_round_double_detects_ties_despite_floating_point_error(spark, ties):
    df = spark.range(-5_000, 5_000).select(
        "id", round_double(F.col("id") * 0.001, 2, ties)
    )
    assert all(
        result == round_exact(Fraction(value, 1000), 2, ties)
        for value, result in collect_rows(df)
    )


def test_to_millions_respects_rounding_mode(spark):
    df = literal_table(
        spark,
        [(Decimal(value),) for value in ("125000", "124999.99", "-5000")],
        "usd decimal(18,2)",
    )
    result = df.select(
        to_millions(F.col("usd")), to_millions(F.col("usd"), 2, RoundingMode.EVEN)
    )
    assert collect_rows(result) == [(0.13, 0.12), (0.12, 0.12), (-0.01, 0.0)]


@pytest.mark.parametrize("tiles", [1, 4, 5])
def test_ntile_from_position_matches_spark_ntile_across_partition_sizes(spark, tiles):
    df = spark.range(1, 24).selectExpr(
        "id AS size", "explode(sequence(0, id - 1)) AS position"
    )
    expected = F.ntile(tiles).over(Window.partitionBy("size").orderBy("position"))
    assert all(
        a == b
        for a, b in collect_rows(
            df.select(
                ntile_from_position(F.col("position"), F.col("size"), tiles), expected
            )
        )
    )

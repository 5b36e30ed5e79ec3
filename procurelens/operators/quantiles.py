"""Exact order statistics and quantiles for columns of any cardinality, without a global sort.

Spark's built-in `percentile` collects every distinct value in one task. This module instead builds a histogram to
locate the bucket containing the target rank, then repeats within that bucket. The first histogram is logarithmic,
so it needs no min/max pass and outliers do not widen its buckets. Each pass shuffles a few thousand counts per task,
and 64-bit values need at most six passes. The input is scanned once per pass, so materialize it first.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from decimal import Decimal
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET_BITS = 12
# Approximate relative growth in width between logarithmic buckets. The bigint range spans under 23,000 buckets.
_BUCKET_GROWTH = 1 / 256


class _RankSearch(NamedTuple):
    """Search state: the value at `rank` is at index `offset` among the series' sorted values in [`low`, `high`]."""

    series: Hashable
    rank: int
    low: int
    high: int
    offset: int


def _bucket_index(search: _RankSearch) -> Column:
    """Assign each value to one of about 2^`_BUCKET_BITS` equal-width buckets, or null if outside the search range."""
    shift = max(0, (search.high - search.low).bit_length() - _BUCKET_BITS)
    in_range = (F.col("series") == search.series) & F.col("value").between(
        search.low, search.high
    )
    return F.when(in_range, F.shiftright("value", shift))


def _init_searches(
    df: DataFrame, get_ranks: Callable[[Hashable, int], Iterable[int]]
) -> list[_RankSearch]:
    """Count each series and locate its target ranks in a logarithmic histogram, in one pass."""
    value = F.col("value").cast("double")
    buckets = (
        df.dropna()
        .groupBy(
            "series", F.floor(F.signum(value) * F.log1p(F.abs(value)) / _BUCKET_GROWTH)
        )
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum("weight").alias("size"),
        )
        .collect()
    )
    searches = []
    for series in {bucket.series for bucket in buckets}:
        histogram = sorted(
            (bucket for bucket in buckets if bucket.series == series),
            key=lambda bucket: bucket.low,
        )
        *start_ranks, series_size = accumulate(
            (bucket.size for bucket in histogram), initial=0
        )
        searches += [
            _RankSearch(series, rank, bucket.low, bucket.high, offset=rank - start_rank)
            for rank in set(get_ranks(series, series_size))
            for bucket, start_rank in zip(histogram, start_ranks)
            if start_rank <= rank < start_rank + bucket.size
        ]
    return searches


def _narrow_searches(
    df: DataFrame, searches: Sequence[_RankSearch]
) -> list[_RankSearch]:
    """Narrow every search to the bucket containing its target rank, in one pass."""
    preceding_count = F.sum("size").over(
        Window.partitionBy("search").orderBy("bucket")
    ) - F.col("size")
    matches = (
        df.select(
            "value",
            "weight",
            F.posexplode(F.array(*map(_bucket_index, searches))).alias(
                "search", "bucket"
            ),
        )
        .where(F.col("bucket").isNotNull())
        .groupBy("search", "bucket")
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum("weight").alias("size"),
        )
        .withColumn(
            "place",
            F.lit([search.offset for search in searches])[F.col("search")]
            - preceding_count,
        )
        .where("place >= 0 AND place < size")
        .collect()
    )
    return [
        searches[row.search]._replace(low=row.low, high=row.high, offset=row.place)
        for row in matches
    ]


def find_values_at_ranks(
    df: DataFrame, get_ranks: Callable[[Hashable, int], Iterable[int]]
) -> dict[tuple[Hashable, int], int]:
    """Return the values at given zero-based ranks for a small number of series, keyed by series and rank.

    `df` must have a `series`, a bigint `value` and a frequency `weight` column. `get_ranks` is called with each
    series that has non-null values and their weighted count, and returns the ranks to find.
    """
    searches = _init_searches(df, get_ranks)
    while pending := [search for search in searches if search.low < search.high]:
        searches = [
            search for search in searches if search.low == search.high
        ] + _narrow_searches(df, pending)
    return {(search.series, search.rank): search.low for search in searches}


def compute_exact_quantiles(
    df: DataFrame, quantiles: Mapping[str, float], weight_col: str | None = None
) -> dict[str, Decimal | None]:
    """Return the linearly interpolated quantile of each column's non-null values, or None if it has none.

    Values must have at most two decimal places. `weight_col` is an optional column of frequency weights.
    """
    cents_sql = ", ".join(
        f"'{column}', bigint(cast({column} AS decimal(18,2)) * 100)"
        for column in quantiles
    )
    values = df.selectExpr(
        f"stack({len(quantiles)}, {cents_sql}) AS (series, value)",
        f"{weight_col or 1} AS weight",
    )
    fractional_ranks: dict[str, Decimal] = {}

    def get_bounding_ranks(column: str, size: int) -> tuple[int, int]:
        fractional_ranks[column] = Decimal(str(quantiles[column])) * (size - 1)
        return math.floor(fractional_ranks[column]), math.ceil(fractional_ranks[column])

    values_by_rank = find_values_at_ranks(values, get_bounding_ranks)
    result: dict[str, Decimal | None] = dict.fromkeys(quantiles)
    for column, rank in fractional_ranks.items():
        lower = values_by_rank[column, math.floor(rank)]
        upper = values_by_rank[column, math.ceil(rank)]
        result[column] = (lower + (upper - lower) * (rank % 1)) / 100
    return result

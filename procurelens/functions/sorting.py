"""Sort keys. Reports put nulls last in both directions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def asc_nulls_last(*columns: str) -> list[Column]:
    return [F.asc_nulls_last(column) for column in columns]


def desc_with_tie_breakers(column: str, *tie_breakers: str) -> list[Column]:
    """Return sort keys that order by `column` descending, then by the tie breakers ascending."""
    return [F.desc_nulls_last(column), *asc_nulls_last(*tie_breakers)]


def ntile_from_position(
    position: Column, row_count: Column, num_buckets: int
) -> Column:
    """Compute `ntile(num_buckets)` from a zero-based `position` among `row_count` rows, without a window."""
    size = F.call_function("div", row_count, F.lit(num_buckets))
    remainder = row_count % num_buckets
    bucket = F.when(
        position < remainder * (size + 1), F.call_function("div", position, size + 1)
    ).otherwise(
        F.call_function("div", position - remainder, F.greatest(size, F.lit(1)))
    )
    return (bucket + 1).cast("int")

"""Business predicates shared across reports. String comparisons are exact, with no trimming or case folding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_late() -> Column:
    """An order is late if its on-time flag is N, regardless of status or delay."""
    return F.col("on_time_delivery") == "N"


def has_status(status: str) -> Column:
    return F.col("status") == status


def is_yes(column: str) -> Column:
    return F.col(column) == "Y"


def is_unresolved() -> Column:
    return F.col("is_resolved") == "N"


def is_high_or_critical(column: str) -> Column:
    """Check whether a four-level rating (severity, criticality or risk level) is High or Critical."""
    return F.col(column).isin("High", "Critical")


def is_below_reorder() -> Column:
    return F.col("current_stock") < F.col("reorder_point")


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)

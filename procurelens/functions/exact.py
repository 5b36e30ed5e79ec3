"""Deterministic arithmetic whose rounding is independent of floating-point error and row order.

Monetary amounts and scores use decimal sums and integer division, so rounding ties are always detected exactly.
Results are doubles.
"""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(28,2)"
_OPERAND_TYPE = "decimal(38,2)"
_GUARD_DIGITS = 9


class RoundingMode(Enum):
    """Tie-breaking rule for values exactly halfway between two rounded results."""

    AWAY = "away from zero"
    EVEN = "to even"


def round_ratio(
    numerator: Column,
    denominator: Column,
    digits: int,
    mode: RoundingMode = RoundingMode.AWAY,
) -> Column:
    """Round the exact quotient of two numbers with at most two decimal places; null if the denominator is 0."""
    scale = 10 ** (digits + 1)
    dividend = numerator.cast(_OPERAND_TYPE) * scale
    divisor = F.when(denominator != 0, denominator.cast(_OPERAND_TYPE))
    scaled_quotient = F.call_function("div", dividend, divisor)
    result = F.round(scaled_quotient, -1)
    if mode is RoundingMode.EVEN:
        result = F.when(
            dividend % divisor == 0, F.bround(scaled_quotient, -1)
        ).otherwise(result)
    return result / scale


def percent(
    numerator: Column,
    denominator: Column,
    digits: int = 1,
    mode: RoundingMode = RoundingMode.AWAY,
) -> Column:
    """Return the ratio as a rounded percentage; null if the denominator is 0."""
    return round_ratio(numerator * 100, denominator, digits, mode)


def to_millions(
    amount: Column, digits: int = 2, mode: RoundingMode = RoundingMode.AWAY
) -> Column:
    """Convert a decimal amount to millions, rounded to `digits` decimal places."""
    round_fn = F.bround if mode is RoundingMode.EVEN else F.round
    return round_fn(amount, digits - 6).cast("double") / 1e6


def round_double(
    value: Column, digits: int, mode: RoundingMode = RoundingMode.AWAY
) -> Column:
    """Round a double, first removing floating-point error beyond nine guard digits so that 2.675 counts as a tie."""
    scaled = F.rint(value * 10.0 ** (digits + _GUARD_DIGITS)) / 10.0**_GUARD_DIGITS
    return (
        F.rint(scaled) if mode is RoundingMode.EVEN else F.round(scaled)
    ) / 10.0**digits


def divide_as_double(numerator: Column, denominator: Column) -> Column:
    """Divide a number with two decimal places by a count and return the nearest double; null if the count is 0."""
    return F.try_divide((numerator * 100).cast("double"), denominator * 100)


def total(column: str) -> Column:
    """Return the exact sum, with enough precision for any table size; null if there are no non-null values."""
    return F.sum(F.col(column).cast("decimal(18,2)"))


def sum_or_zero(column: str) -> Column:
    """Return the exact sum of amounts or their partial sums; 0 if there are no non-null values."""
    return zero_if_null(F.sum(column)).cast(MONEY_TOTAL_TYPE)


def count_where(condition: Column, weight_column: str | None = None) -> Column:
    """Count the rows matching `condition`, optionally weighted by `weight_column`."""
    return (
        zero_if_null(F.sum(F.when(condition, F.col(weight_column))))
        if weight_column
        else F.count_if(condition)
    )


def mean(
    column: str, digits: int | None = None, mode: RoundingMode = RoundingMode.AWAY
) -> Column:
    """Return the mean of the non-null values, rounded if `digits` is given; null if there are none."""
    if digits is None:
        return divide_as_double(total(column), F.count(column))
    return round_ratio(total(column), F.count(column), digits, mode)


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def left_join_row_count(match_count: Column | str) -> Column:
    """Return the number of rows a left join produces for a key with `match_count` matches."""
    return F.greatest(match_count, F.lit(1))

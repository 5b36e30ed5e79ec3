"""Shared SQL fragments for the DuckDB reference queries that the tests use to validate the reports.

The queries are deliberately simple: they use flat joins, global windows and recursion, whereas the Spark code
pre-aggregates and partitions the work. Each source table must be registered as a view with the same name.
"""

from __future__ import annotations

CLEAN_TABLES_CTES = """
WITH RECURSIVE
sup AS (SELECT DISTINCT * FROM dim_suppliers),
prod AS (SELECT DISTINCT * FROM dim_products),
plant AS (SELECT DISTINCT * FROM dim_plants),
po AS (SELECT DISTINCT *, (on_time_delivery IS NOT DISTINCT FROM 'N')::INT AS is_late FROM fact_purchase_orders),
card AS (SELECT DISTINCT * FROM fact_supplier_scorecard),
dis AS (SELECT DISTINCT * FROM fact_disruptions),
inv AS (SELECT DISTINCT * FROM fact_inventory_buffer),
net AS (SELECT DISTINCT * FROM fact_supplier_network)"""


def _to_hundredths(value: str | int) -> str:
    return f"(({value})::DECIMAL(34,2) * 100)::HUGEINT"


def _divide_and_round(
    numerator: str, denominator: str | int, digits: int, to_even: bool
) -> str:
    dividend = f"{_to_hundredths(numerator)} * {10**digits}"
    divisor = f"nullif({_to_hundredths(denominator)}, 0)"
    adjusted_dividend = f"(2 * abs({dividend}) + abs({divisor}))"
    tie_correction = (
        f" - ({adjusted_dividend} % (4 * abs({divisor})) = 2 * abs({divisor}))::INT"
        if to_even
        else ""
    )
    return f"((sign({dividend}) * sign({divisor}) * ({adjusted_dividend} // (2 * abs({divisor})){tie_correction}))::DOUBLE / {10**digits})"


def divide_half_up(numerator: str, denominator: str | int, digits: int) -> str:
    """Return a SQL expression for exact division with half-up rounding (ties round away from zero)."""
    return _divide_and_round(numerator, denominator, digits, to_even=False)


def divide_half_even(numerator: str, denominator: str | int, digits: int) -> str:
    """Return a SQL expression for exact division with half-even (banker's) rounding."""
    return _divide_and_round(numerator, denominator, digits, to_even=True)


def mean(column: str, digits: int) -> str:
    return divide_half_up(f"sum({column})", f"count({column})", digits)


def to_millions(amount: str, digits: int = 2) -> str:
    return divide_half_up(amount, 1_000_000, digits)


def count_where(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def sum_or_zero(column: str) -> str:
    """Return a SQL expression for the exact decimal sum, defaulting to 0 when there are no non-null values."""
    return f"coalesce(sum({column}), 0)::DECIMAL(28,2)"

"""DuckDB reference query for the validated load job."""

from procurelens.plans.quality_sql import (
    violates_check_constraint,
    exceeds_max_length,
    has_missing_value,
)
from procurelens.schema import STAR_TABLES, Table


def _validation_cte(table: Table) -> str:
    has_duplicate_key = " OR ".join(
        f"count(*) OVER (PARTITION BY {', '.join(key)}) > 1" for key in table.keys
    )
    orphan_cases = " ".join(
        f"""WHEN {column} NOT IN (SELECT {parent.id_column} FROM judged_{parent.name} WHERE outcome = 'accepted')
            THEN 'orphan'"""
        for column, parent in table.references.items()
    )
    return f"""judged_{table.name} AS (
        SELECT '{table.name}' AS table_name, {table.id_column},
               CASE WHEN {has_missing_value(table)} THEN 'missing' WHEN {exceeds_max_length(table)} THEN 'too_long'
                    WHEN {violates_check_constraint(table)} THEN 'check' WHEN {has_duplicate_key} THEN 'duplicate_key' {orphan_cases}
                    ELSE 'accepted' END AS outcome
        FROM (SELECT DISTINCT * FROM {table.name}))"""


VALIDATED_STAR_LOAD_SQL = f"""
WITH {", ".join(_validation_cte(table) for table in STAR_TABLES)}
SELECT table_name, outcome, count(*) AS row_count
FROM ({" UNION ALL ".join(f"FROM judged_{table.name}" for table in STAR_TABLES)}) GROUP BY ALL"""

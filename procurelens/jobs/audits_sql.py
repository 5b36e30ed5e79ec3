"""DuckDB reference queries for the audit jobs."""

from procurelens.plans.shared_sql import count_where
from procurelens.schema import FACTS, STAR_TABLES

COLUMN_RULE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table.name}' AS table_name, '{column.name}' AS column_name, {column.required} AS is_required,
               count(*) AS rows_checked, count(*) - count({column.name}) AS null_values,
               {count_where(f"length({column.name}) > {column.length}" if column.length else "false")} AS too_long,
               too_long + {int(column.required)} * null_values AS violations
        FROM (SELECT DISTINCT * FROM {table.name})"""
    for table in STAR_TABLES
    for column in table.fields
)

DOMAIN_RULE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table.name}' AS table_name, '{name}' AS rule_name, count(*) AS rows_checked,
               {count_where(f"({check}) IS FALSE")} AS violations
        FROM (SELECT DISTINCT * FROM {table.name})"""
    for table in STAR_TABLES
    for name, check in table.checks.items()
)

DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table.name}' AS table_name, '{"|".join(key)}' AS key_name,
               concat_ws('|', {", ".join(key)}) AS key_value, count(*) AS raw_rows,
               count(DISTINCT whole_row) AS distinct_rows, distinct_rows > 1 AS is_conflict
        FROM {table.name} whole_row WHERE {" AND ".join(f"{column} IS NOT NULL" for column in key)}
        GROUP BY {", ".join(key)} HAVING raw_rows > 1"""
    for table in STAR_TABLES
    for key in table.keys
)

ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table.name}' AS table_name, '{column}' AS column_name, {column} AS missing_value,
               count(*) AS orphan_rows
        FROM (SELECT DISTINCT * FROM {table.name})
        WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {parent.id_column} FROM {parent.name})
        GROUP BY {column}"""
    for table in FACTS
    for column, parent in table.references.items()
)

"""DuckDB reference queries for the read-only data quality reports."""

from procurelens.plans.shared_sql import CLEAN_TABLES_CTES, count_where
from procurelens.schema import DISRUPTIONS, ORDERS, STAR_TABLES, Table

INVALID_DATE_REPORT_SQL = f"""{CLEAN_TABLES_CTES},
tested AS (FROM (
    SELECT 'fact_purchase_orders' AS table_name, po_id AS row_id, order_date AS event_date,
           scheduled_delivery < order_date AS scheduled_before_order,
           actual_delivery < order_date AS delivered_before_order,
           fiscal_year <> year(order_date) OR fiscal_month <> month(order_date) AS wrong_fiscal_period
    FROM po
    UNION ALL BY NAME
    SELECT 'fact_disruptions' AS table_name, disruption_id AS row_id, start_date AS event_date,
           end_date < start_date AS end_before_start,
           fiscal_year <> year(start_date) OR fiscal_month <> month(start_date) AS wrong_fiscal_period
    FROM dis))
SELECT table_name, row_id, event_date, rule_name
FROM tested UNPIVOT (
    broken FOR rule_name IN (scheduled_before_order, delivered_before_order, end_before_start, wrong_fiscal_period))
WHERE broken"""

_INVALID_DATE_CONDITIONS = {
    ORDERS: """least(scheduled_delivery, actual_delivery) < order_date
               OR fiscal_year <> year(order_date) OR fiscal_month <> month(order_date)""",
    DISRUPTIONS: "end_date < start_date OR fiscal_year <> year(start_date) OR fiscal_month <> month(start_date)",
}


def has_missing_value(table: Table) -> str:
    return " OR ".join(
        f"{column.name} IS NULL" for column in table.fields if column.required
    )


def exceeds_max_length(table: Table) -> str:
    return " OR ".join(
        f"length({column.name}) > {column.length}"
        for column in table.fields
        if column.length
    )


def violates_check_constraint(table: Table) -> str:
    return f"NOT ({' AND '.join(['true', *table.checks.values()])})"


QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table.name}' AS table_name, (SELECT count(*) FROM {table.name}) AS raw_rows,
               (SELECT count(*) FROM {table.name}) - count(*) AS repeated_rows,
               {count_where("namesakes > 1")} AS shared_id_rows,
               {count_where(has_missing_value(table))} AS incomplete_rows,
               {count_where(exceeds_max_length(table))} AS overlong_rows,
               {count_where(violates_check_constraint(table))} AS invalid_value_rows,
               {count_where(_INVALID_DATE_CONDITIONS.get(table, "false"))} AS invalid_date_rows
        FROM (SELECT *, count(*) OVER (PARTITION BY {table.id_column}) AS namesakes
              FROM (SELECT DISTINCT * FROM {table.name}))"""
    for table in STAR_TABLES
)

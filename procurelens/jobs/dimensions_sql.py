"""DuckDB reference queries for the dimension jobs."""

DATE_DIMENSION_SQL = """
SELECT calendar_date, year(calendar_date)::INT AS calendar_year, quarter(calendar_date)::INT AS calendar_quarter,
       month(calendar_date)::INT AS calendar_month, week(calendar_date)::INT AS iso_week,
       isoyear(calendar_date)::INT AS iso_year
FROM (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS calendar_date
      FROM fact_purchase_orders)"""

DISRUPTION_TYPE_DIMENSION_SQL = """
SELECT (row_number() OVER (ORDER BY disruption_type))::INT AS disruption_type_id, disruption_type, count(*) AS events
FROM (SELECT DISTINCT * FROM fact_disruptions) WHERE disruption_type IS NOT NULL GROUP BY disruption_type"""

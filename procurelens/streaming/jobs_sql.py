"""DuckDB reference queries for the expected output of each streaming job after all input is processed."""

from procurelens.plans.risk_sql import PROBABILITIES_CTES
from procurelens.plans.shared_sql import CLEAN_TABLES_CTES, count_where, sum_or_zero

STREAM_ORDER_STATE_SQL = """
SELECT * EXCLUDE (update_id, extracted_at), update_id, count(*) OVER (PARTITION BY po_id) AS versions
FROM (SELECT DISTINCT * FROM order_updates)
QUALIFY row_number() OVER (PARTITION BY po_id ORDER BY extracted_at DESC, update_id DESC) = 1"""

STREAM_SUPPLIER_LATE_RATES_SQL = f"""{CLEAN_TABLES_CTES}
SELECT supplier_id, date_trunc('month', order_date)::DATE AS month_start, count(*) AS orders,
       sum(is_late)::BIGINT AS late_orders, 100 * avg(is_late) AS late_pct, {sum_or_zero("total_value_usd")} AS spend_usd
FROM po WHERE supplier_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL"""

STREAM_DISRUPTION_LOSSES_SQL = f"""{CLEAN_TABLES_CTES}
SELECT date_trunc('week', start_date)::DATE AS week_start, disruption_type, continent, count(*) AS events,
       {count_where("severity IN ('High', 'Critical')")} AS severe_events, {sum_or_zero("financial_loss_usd")} AS loss_usd
FROM dis LEFT JOIN sup USING (supplier_id) WHERE start_date IS NOT NULL GROUP BY ALL"""

STREAM_INTERVENTION_ALERTS_SQL = f"""{PROBABILITIES_CTES}
SELECT DISTINCT update_id, po_id, supplier_id, scheduled_delivery, total_value_usd,
       coalesce(missed::DOUBLE / possible, 0.5) AS late_probability
FROM order_updates LEFT JOIN odds USING (supplier_id)
WHERE status = 'In Transit' AND coalesce(missed >= 0.23 * possible, true)"""

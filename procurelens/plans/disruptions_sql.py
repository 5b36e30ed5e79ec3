"""DuckDB SQL equivalents of the disruption reports."""

from procurelens.operators.disruptions import CALENDAR_TYPES
from procurelens.plans.shared_sql import (
    CLEAN_TABLES_CTES,
    count_where,
    divide_half_even,
    divide_half_up,
    mean,
    to_millions,
    sum_or_zero,
)

DISRUPTION_LOSSES_SQL = f"""{CLEAN_TABLES_CTES}
SELECT disruption_type, severity, count(*) AS event_count, {mean("duration_days", 1)} AS avg_duration_days,
       {to_millions("sum(financial_loss_usd)")} AS total_loss_usd_m, {mean("financial_loss_usd", 0)} AS avg_loss_per_event,
       {count_where("is_resolved = 'N'")} AS unresolved,
       {count_where("alternative_supplier_activated = 'Y'")} AS alt_sup_used
FROM dis GROUP BY ALL"""

DISRUPTION_IMPACT_SQL = f"""{CLEAN_TABLES_CTES}
SELECT disruption_type, severity, count(*) AS events, {to_millions("sum(financial_loss_usd)")} AS loss_musd,
       {mean("duration_days", 0)} AS avg_duration_days, {count_where("is_resolved = 'Y'")} AS resolved
FROM dis GROUP BY ALL ORDER BY loss_musd DESC NULLS LAST, disruption_type, severity LIMIT 20"""

CHRONIC_SUPPLIERS_SQL = f"""{CLEAN_TABLES_CTES}
SELECT supplier_id, supplier_name, continent, tier, risk_band, count(*) AS total_disruptions,
       {count_where("severity IN ('High', 'Critical')")} AS critical_events,
       {to_millions("sum(financial_loss_usd)")} AS total_loss_usd_m, {mean("duration_days", 1)} AS avg_disruption_days,
       {count_where("is_resolved = 'N'")} AS open_disruptions,
       min(start_date) AS first_incident, max(start_date) AS latest_incident
FROM dis JOIN sup USING (supplier_id) GROUP BY ALL HAVING total_disruptions >= 3"""


def _build_concentration_sql(from_clause: str) -> str:
    return f"""{CLEAN_TABLES_CTES},
continents AS (
    SELECT continent, count(DISTINCT supplier_id) AS supplier_count, sum(total_value_usd) AS spend,
           count(disruption_id) AS events, sum(financial_loss_usd) AS loss, {mean("lead_time_days", 1)} AS lead_time
    FROM {from_clause} GROUP BY ALL)
SELECT continent, supplier_count, {to_millions("spend")} AS total_spend_usd_m,
       {divide_half_up("100 * spend", "SELECT sum(spend) FROM continents", 1)} AS spend_share_pct,
       events AS disruption_events, {to_millions("loss")} AS disruption_loss_usd_m, lead_time AS avg_lead_time_days
FROM continents"""


GEOGRAPHIC_CONCENTRATION_SQL = _build_concentration_sql(
    "sup LEFT JOIN po USING (supplier_id) LEFT JOIN dis USING (supplier_id)"
)

GEOGRAPHIC_CONCENTRATION_CORRECTED_SQL = _build_concentration_sql("""
    (SELECT supplier_id, lead_time_days FROM sup UNION ALL BY NAME FROM po UNION ALL BY NAME FROM dis)
    JOIN (SELECT supplier_id, continent FROM sup) USING (supplier_id)""")

_CALENDAR_COUNTS = ", ".join(
    f"{count_where(f'disruption_type = {event_type!r}')} AS {column}"
    for event_type, column in CALENDAR_TYPES.items()
)

DISRUPTION_CALENDAR_SQL = f"""{CLEAN_TABLES_CTES}
SELECT fiscal_month, {_CALENDAR_COUNTS}, count(*) AS total FROM dis GROUP BY ALL"""

EXPECTED_ANNUAL_LOSS_SQL = f"""{CLEAN_TABLES_CTES},
exposed AS (
    SELECT supplier_id, supplier_name, continent, risk_band, count(*) AS event_count,
           {mean("financial_loss_usd", 0)} AS avg_loss_per_event, count(*) / 4 AS events_per_year,
           {divide_half_up("count(*) * sum(financial_loss_usd)", "4 * count(financial_loss_usd)", 0)} AS expected_annual_loss
    FROM dis JOIN sup USING (supplier_id) GROUP BY ALL)
SELECT *, (ntile(5) OVER (ORDER BY expected_annual_loss DESC NULLS LAST, supplier_id))::INT AS loss_quintile
FROM exposed"""

LOSS_BY_TYPE_SQL = f"""{CLEAN_TABLES_CTES}
SELECT disruption_type, count(*) AS events, {divide_half_even(sum_or_zero("financial_loss_usd"), 1, 0)}::BIGINT AS loss_usd,
       {divide_half_even(sum_or_zero("financial_loss_usd"), 1_000_000, 1)} AS loss_usd_m
FROM dis WHERE disruption_type IS NOT NULL GROUP BY ALL"""

SEVERITY_CROSSTAB_SQL = f"""{CLEAN_TABLES_CTES}
FROM (SELECT disruption_type, severity FROM dis WHERE disruption_type IS NOT NULL AND severity IS NOT NULL)
PIVOT (count(*) FOR severity IN ('Low' AS low, 'Medium' AS medium, 'High' AS high, 'Critical' AS critical))"""

LOSS_BY_SUPPLIER_CATEGORY_SQL = f"""{CLEAN_TABLES_CTES}
SELECT disruption_type, severity, category, count(*) AS events, sum(financial_loss_usd)::DECIMAL(28,2) AS loss_usd
FROM dis JOIN sup USING (supplier_id) GROUP BY ALL"""

WEEKLY_MONITORING_REPORT_SQL = f"""{CLEAN_TABLES_CTES},
weeks AS (
    SELECT unnest(generate_series(date_trunc('week', min(order_date)), max(order_date), INTERVAL 7 DAYS))::DATE
               AS week_start
    FROM po),
ordered AS (
    SELECT week_start, count(po_id) AS orders, {count_where("is_late = 1")} AS late_orders,
           100 * avg(is_late) AS late_pct, {sum_or_zero("total_value_usd")} AS order_value_usd
    FROM weeks LEFT JOIN po ON order_date BETWEEN week_start AND week_start + 6 GROUP BY ALL),
begun AS (
    SELECT week_start, count(disruption_id) AS disruptions_started, {sum_or_zero("financial_loss_usd")} AS loss_usd
    FROM weeks LEFT JOIN dis ON start_date BETWEEN week_start AND week_start + 6 GROUP BY ALL)
SELECT *, (SELECT count(*) FROM dis WHERE start_date <= week_start + 6
           AND (end_date IS NULL OR end_date >= greatest(week_start, start_date))) AS disruptions_active
FROM ordered JOIN begun USING (week_start)"""

ORDER_DISRUPTION_EXPOSURE_SQL = f"""{CLEAN_TABLES_CTES}
SELECT po_id, po.supplier_id, order_date, scheduled_delivery, met.*,
       (SELECT min(days_of_stock) FROM inv
        WHERE inv.plant_id = po.plant_id AND inv.product_id = po.product_id AND inv.fiscal_year = po.fiscal_year)
           AS min_days_of_stock
FROM po, LATERAL (
    SELECT count(*) AS overlapping_disruptions, {sum_or_zero("financial_loss_usd")} AS overlapping_loss_usd FROM dis
    WHERE dis.supplier_id = po.supplier_id AND order_date <= scheduled_delivery AND start_date <= scheduled_delivery
      AND (end_date IS NULL OR end_date >= greatest(order_date, start_date))) met"""

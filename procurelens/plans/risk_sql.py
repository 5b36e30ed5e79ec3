"""DuckDB reference queries for the order risk reports. Late probability is kept as the fraction `missed / possible`."""

from procurelens.operators.scoring import SCORED_COLUMNS
from procurelens.plans.shared_sql import (
    CLEAN_TABLES_CTES,
    count_where,
    divide_half_even,
    sum_or_zero,
)

PROBABILITIES_CTES = f"""{CLEAN_TABLES_CTES},
odds AS (
    SELECT supplier_id, 100 * count(otd_score) AS possible,
           least(possible, greatest(0, possible - sum(otd_score)))::DECIMAL(18,2) AS missed
    FROM card WHERE otd_score IS NOT NULL GROUP BY supplier_id)"""

SCORED_ORDERS_CTES = f"""{PROBABILITIES_CTES},
signals AS (
    SELECT po.*, coalesce(missed, 1) AS missed, coalesce(possible, 2) AS possible,
           coalesce(defect_rate_pct, 0) AS anomaly, min(anomaly) OVER () AS lowest, max(anomaly) OVER () AS highest
    FROM po LEFT JOIN odds USING (supplier_id)),
normalized AS (
    SELECT *, (100 * missed)::DOUBLE / (100 * possible) AS late_probability,
           coalesce({divide_half_even("100 * (anomaly - lowest)", "highest - lowest", 2)}, 0) AS anomaly_score_norm,
           (2 * missed >= possible)::INT AS predicted_late
    FROM signals),
blended AS (
    SELECT *, {divide_half_even("700 * missed + 3 * anomaly_score_norm::DECIMAL(5,2) * possible", "10 * possible", 2)}
                  AS risk_score
    FROM normalized),
scored AS (
    SELECT *, CASE WHEN risk_score <= 25 THEN 'Low' WHEN risk_score <= 50 THEN 'Medium'
                   WHEN risk_score <= 75 THEN 'High' ELSE 'Critical' END AS risk_level
    FROM blended),
levels (risk_level, risk_order, score_min, score_max, action, sla_hours) AS (
    VALUES ('Low', 1, 0, 25, 'Standard processing', NULL), ('Medium', 2, 25, 50, 'Monitor weekly', 168),
           ('High', 3, 50, 75, 'Expedite review (SLA 24h)', 24),
           ('Critical', 4, 75, 100, 'Escalate + activate backup', 4)),
rolled_up AS (
    SELECT supplier_id, count(*) AS pos, {divide_half_even("sum(risk_score::DECIMAL(5,2))", "count(*)", 2)} AS avg_risk,
           round(100 * {divide_half_even("sum(is_late)", "count(*)", 2)}) AS late_rate,
           {divide_half_even("100 * sum(is_late)", "count(*)", 1)} AS fine_late_rate, {sum_or_zero("total_value_usd")} AS total_value
    FROM scored WHERE supplier_id IS NOT NULL GROUP BY ALL),
outcomes AS (
    SELECT (hundredths * 0.01)::DECIMAL(5,2) AS threshold,
           {count_where("100 * missed >= hundredths * possible AND is_late = 1")} AS tp,
           {count_where("100 * missed >= hundredths * possible AND is_late = 0")} AS fp,
           {count_where("100 * missed < hundredths * possible AND is_late = 1")} AS fn,
           {count_where("100 * missed < hundredths * possible AND is_late = 0")} AS tn
    FROM range(5, 96) cuts (hundredths) LEFT JOIN signals ON true GROUP BY ALL),
sweep AS (
    SELECT *, tp + fp AS interventions, coalesce({divide_half_even("tp", "tp + fp", 4)}, 0) AS "precision",
           coalesce({divide_half_even("tp", "tp + fn", 4)}, 0) AS recall,
           coalesce({divide_half_even("2 * tp", "2 * tp + fp + fn", 4)}, 0) AS f1, 12000 * fn + 600 * fp AS expected_cost
    FROM outcomes),
portfolio AS (
    SELECT count(*) AS total_orders, {count_where("is_late = 1")} AS late_orders,
           {divide_half_even("100 * sum(is_late)", "count(*)", 2)} AS late_rate_pct,
           {count_where("risk_score > 50")} AS high_risk_orders, {count_where("risk_score > 75")} AS critical_orders,
           (SELECT count(*) FROM sup) AS suppliers, (SELECT count(*) FROM dis) AS disruption_events,
           (SELECT {sum_or_zero("financial_loss_usd")} FROM dis) AS disruption_loss_usd
    FROM scored),
rank_sum AS (
    SELECT sum(is_late) AS positives, sum(1 - is_late) AS negatives, sum(is_late * twice_rank) AS twice_sum
    FROM (SELECT is_late, rank() OVER upwards + count(*) OVER upwards AS twice_rank
          FROM scored WINDOW upwards AS (ORDER BY late_probability))),
cards AS (
    SELECT unnest(range(1, 10)) AS place,
           unnest(['Total Purchase Orders', 'Late Deliveries', 'Late Rate %', 'Suppliers Monitored',
                   'Disruption Events', 'Total Disruption Loss USD', 'High+Critical Risk POs', 'Model ROC AUC',
                   'Recommended Threshold']) AS metric,
           unnest([total_orders::DOUBLE, late_orders, late_rate_pct, suppliers, disruption_events, disruption_loss_usd,
                   high_risk_orders,
                   (SELECT {divide_half_even("twice_sum - positives * (positives + 1)", "2 * positives * negatives", 4)}
                    FROM rank_sum),
                   (SELECT threshold FROM sweep ORDER BY expected_cost, threshold LIMIT 1)]) AS value
    FROM portfolio)"""

ORDER_RISK_SCORES_SQL = (
    f"{SCORED_ORDERS_CTES} SELECT {', '.join(SCORED_COLUMNS)} FROM scored"
)

TOP_RISK_ORDERS_SQL = f"{ORDER_RISK_SCORES_SQL} ORDER BY risk_score DESC, {', '.join(SCORED_COLUMNS)} LIMIT 500"


def _build_risk_ranking_sql(late_rate_column: str) -> str:
    return f"""{SCORED_ORDERS_CTES}
SELECT supplier_id, pos, avg_risk, {late_rate_column} AS late_rate, total_value, known.* EXCLUDE (supplier_id)
FROM rolled_up LEFT JOIN (
    SELECT supplier_id, supplier_name, risk_band, tier, category,
           (SELECT avg(composite_score) FROM card WHERE card.supplier_id = sup.supplier_id) AS composite,
           (SELECT count(*) FROM dis WHERE dis.supplier_id = sup.supplier_id) AS n_disruptions
    FROM sup) known USING (supplier_id)"""


SUPPLIER_RISK_RANKING_SQL = _build_risk_ranking_sql("late_rate")

SUPPLIER_RISK_RANKING_CORRECTED_SQL = _build_risk_ranking_sql("fine_late_rate")

RISK_LEVEL_DISTRIBUTION_SQL = f"""{SCORED_ORDERS_CTES}
SELECT levels.*, count(po_id) AS orders FROM levels LEFT JOIN scored USING (risk_level) GROUP BY ALL"""

THRESHOLD_SWEEP_SQL = f"{SCORED_ORDERS_CTES} FROM sweep"

PORTFOLIO_METRICS_SQL = f"{SCORED_ORDERS_CTES} FROM portfolio"

KPI_MEASURES_SQL = f"{SCORED_ORDERS_CTES} SELECT metric, value FROM cards"

SUPPLIER_DIMENSION_SQL = f"{SCORED_ORDERS_CTES} SELECT sup.*, avg_risk, late_rate FROM sup LEFT JOIN rolled_up USING (supplier_id)"

SLICED_MEASURES_SQL = f"""{SCORED_ORDERS_CTES},
members AS (FROM (
    SELECT unnest(['all', 'category', 'country_name', 'criticality', 'plant_name', 'risk_level']) AS slicing,
           unnest(['all', category, sup.country_name, criticality, plant_name, risk_level]) AS member,
           is_late, risk_score, total_value_usd
    FROM scored LEFT JOIN sup USING (supplier_id) LEFT JOIN prod USING (product_id) LEFT JOIN plant USING (plant_id)
    UNION ALL BY NAME
    SELECT unnest(['all', 'category', 'country_name']) AS slicing, unnest(['all', category, country_name]) AS member,
           financial_loss_usd
    FROM dis LEFT JOIN sup USING (supplier_id)
    UNION ALL BY NAME
    SELECT unnest(['all', 'criticality', 'plant_name']) AS slicing, unnest(['all', criticality, plant_name]) AS member,
           is_shortage_risk
    FROM inv LEFT JOIN prod USING (product_id) LEFT JOIN plant USING (plant_id)))
SELECT slicing, member, count(is_late) AS orders, {count_where("is_late = 1")} AS late_orders,
       100 * avg(is_late) AS late_rate_pct, {count_where("risk_score >= 50")} AS score_50_orders,
       {count_where("risk_score > 50")} AS high_critical_orders, {sum_or_zero("total_value_usd")} AS order_value_usd,
       if(slicing IN ('all', 'category', 'country_name'), {sum_or_zero("financial_loss_usd")}, NULL) AS disruption_loss_usd,
       if(slicing IN ('all', 'criticality', 'plant_name'), {count_where("is_shortage_risk = 'Y'")}, NULL)
           AS shortage_lines
FROM members GROUP BY slicing, member"""

MEASURES_BY_SQL = f"""{SCORED_ORDERS_CTES},
described AS (
    SELECT scored.*, category, sup.country_name, risk_band, criticality, product_category, plant_name
    FROM scored LEFT JOIN sup USING (supplier_id) LEFT JOIN prod USING (product_id) LEFT JOIN plant USING (plant_id)),
members AS (FROM (
    SELECT 'suppliers' AS view_name, category AS member_1, country_name AS member_2,
           is_late, risk_score, total_value_usd
    FROM described WHERE risk_band IN ('Medium', 'High') AND criticality IN ('High', 'Critical')
    UNION ALL
    SELECT 'plants', plant_name, product_category, is_late, risk_score, total_value_usd
    FROM described WHERE fiscal_year = 2024 AND criticality IN ('High', 'Critical')
    UNION ALL
    SELECT 'trend', fiscal_year::TEXT, risk_level, is_late, risk_score, total_value_usd FROM described
    UNION ALL BY NAME
    SELECT 'suppliers' AS view_name, category AS member_1, country_name AS member_2, financial_loss_usd
    FROM dis JOIN sup USING (supplier_id) WHERE risk_band IN ('Medium', 'High')
    UNION ALL BY NAME
    SELECT 'plants' AS view_name, plant_name AS member_1, product_category AS member_2, is_shortage_risk
    FROM inv JOIN prod USING (product_id) LEFT JOIN plant USING (plant_id) WHERE criticality IN ('High', 'Critical')))
SELECT view_name, member_1, member_2, count(is_late) AS orders, {count_where("is_late = 1")} AS late_orders,
       100 * avg(is_late) AS late_rate_pct, {count_where("risk_score >= 50")} AS score_50_orders,
       {count_where("risk_score > 50")} AS high_critical_orders, {sum_or_zero("total_value_usd")} AS order_value_usd,
       if(view_name = 'suppliers', {sum_or_zero("financial_loss_usd")}, NULL) AS disruption_loss_usd,
       if(view_name = 'plants', {count_where("is_shortage_risk = 'Y'")}, NULL) AS shortage_lines,
       avg(is_late) AS late_ratio,
       (SELECT threshold::DOUBLE FROM sweep ORDER BY expected_cost, threshold LIMIT 1) AS recommended_threshold
FROM members GROUP BY view_name, member_1, member_2"""

ESCALATION_QUEUE_SQL = f"""{SCORED_ORDERS_CTES}
SELECT po_id, supplier_id, product_id, plant_id, status, total_value_usd, risk_score, risk_level, action, sla_hours,
       supplier_name, is_sole_source, criticality,
       EXISTS (FROM inv WHERE inv.plant_id = scored.plant_id AND inv.product_id = scored.product_id
               AND inv.fiscal_year = scored.fiscal_year AND current_stock < reorder_point) AS below_reorder
FROM scored JOIN levels USING (risk_level) LEFT JOIN sup USING (supplier_id) LEFT JOIN prod USING (product_id)
WHERE risk_order >= 3"""

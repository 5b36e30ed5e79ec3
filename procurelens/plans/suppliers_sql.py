"""DuckDB reference queries for the supplier performance reports."""

from procurelens.plans.shared_sql import (
    CLEAN_TABLES_CTES,
    count_where,
    divide_half_up,
    mean,
    to_millions,
    sum_or_zero,
)

SUPPLIER_LATE_RANKING_SQL = f"""{CLEAN_TABLES_CTES}
SELECT supplier_name, category, tier, count(*) AS total_orders, sum(is_late)::BIGINT AS late_orders,
       {divide_half_up("100 * sum(is_late)", "count(*)", 1)} AS late_pct, {mean("delay_days", 1)} AS avg_delay_days
FROM po JOIN sup USING (supplier_id)
GROUP BY ALL HAVING total_orders >= 10
ORDER BY late_pct DESC, supplier_name, category, tier LIMIT 20"""

SCORECARD_RANKING_SQL = f"""{CLEAN_TABLES_CTES},
rated AS (
    SELECT supplier_id, supplier_name, continent, tier, category,
           {mean("composite_score", 2)} AS avg_composite, {mean("otd_score", 2)} AS avg_otd,
           {mean("quality_score", 2)} AS avg_quality, {mean("cost_score", 2)} AS avg_cost,
           sum(incidents_reported)::BIGINT AS total_incidents, {mean("composite_score", 10)} AS mark
    FROM card JOIN sup USING (supplier_id) WHERE fiscal_year = 2024 GROUP BY ALL)
SELECT * EXCLUDE (mark), rank() OVER (ORDER BY mark DESC NULLS LAST) AS global_rank,
       CASE WHEN mark >= 90 THEN 'Preferred' WHEN mark >= 75 THEN 'Approved'
            WHEN mark >= 60 THEN 'Conditional' ELSE 'At Risk' END AS supplier_status
FROM rated"""

DELIVERY_BY_SUPPLIER_YEAR_SQL = f"""{CLEAN_TABLES_CTES}
SELECT supplier_name, continent, tier, fiscal_year, count(*) AS total_orders,
       {count_where("on_time_delivery = 'Y'")} AS on_time,
       {divide_half_up("100 * " + count_where("on_time_delivery = 'Y'"), "count(*)", 1)} AS otd_pct,
       {mean("defect_rate_pct", 2)} AS avg_defect_pct, {to_millions("sum(total_value_usd)")} AS spend_usd_m,
       {count_where("status = 'Delayed'")} AS delayed_orders
FROM po JOIN sup USING (supplier_id) GROUP BY ALL"""

SCORECARD_TREND_SQL = f"""{CLEAN_TABLES_CTES},
steps AS (
    SELECT supplier_id, fiscal_year, quarter, composite_score, lag(composite_score) OVER history AS prev_qtr
    FROM card WINDOW history AS (PARTITION BY supplier_id ORDER BY fiscal_year, quarter, score_id, composite_score))
SELECT *, (composite_score - prev_qtr)::DOUBLE AS qoq_change,
       CASE WHEN qoq_change < -5 THEN 'Declining Fast' WHEN qoq_change < 0 THEN 'Slight Decline'
            WHEN qoq_change > 5 THEN 'Improving Fast' ELSE 'Stable' END AS trend
FROM steps"""

TOP_SUPPLIERS_BY_CONTINENT_SQL = f"""{CLEAN_TABLES_CTES},
spending AS (
    SELECT supplier_name, continent, tier, category, sum(total_value_usd) AS spend
    FROM po JOIN sup USING (supplier_id) GROUP BY ALL)
SELECT * EXCLUDE (spend), {to_millions("spend")} AS spend_usd_m,
       rank() OVER (PARTITION BY continent ORDER BY spend DESC NULLS LAST) AS rank_in_continent
FROM spending QUALIFY rank_in_continent <= 5"""

ROLLING_ON_TIME_SCORE_SQL = f"""{CLEAN_TABLES_CTES},
recent AS (
    SELECT *, sum(otd_score) OVER last_four AS points, count(otd_score) OVER last_four AS marks
    FROM card
    WINDOW last_four AS (PARTITION BY supplier_id ORDER BY fiscal_year, quarter, score_id, otd_score ROWS 3 PRECEDING))
SELECT supplier_id, fiscal_year, quarter, otd_score, {divide_half_up("points", "marks", 2)} AS rolling_4q_otd,
       {divide_half_up("otd_score * marks - points", "marks", 2)} AS deviation
FROM recent"""

RISK_BAND_OVERVIEW_SQL = f"""{CLEAN_TABLES_CTES},
history AS (
    SELECT risk_band,
           (SELECT avg(composite_score) FROM card WHERE card.supplier_id = sup.supplier_id) AS mark,
           (SELECT nullif(count(*), 0) FROM dis WHERE dis.supplier_id = sup.supplier_id) AS events,
           (SELECT sum(financial_loss_usd) FROM dis WHERE dis.supplier_id = sup.supplier_id) AS loss
    FROM sup)
SELECT risk_band, count(*) AS suppliers, round(avg(mark)::DECIMAL(18,10), 1)::DOUBLE AS avg_scorecard,
       sum(events)::BIGINT AS total_disruptions, {to_millions("sum(loss)", 1)} AS total_loss_musd
FROM history GROUP BY ALL"""


def _quadrants(metrics_sql: str) -> str:
    return f"""{CLEAN_TABLES_CTES},
figures AS ({metrics_sql}),
compared AS (
    SELECT *, median(round(spend_usd_m * 100)) OVER () / 100 AS med_spend,
           median(round(avg_score * 100)) OVER () / 100 AS med_score
    FROM figures)
SELECT *, CASE 2 * (spend_usd_m >= med_spend)::INT + (avg_score >= med_score)::INT
              WHEN 3 THEN 'Strategic Partner   (High Spend, High Score)'
              WHEN 2 THEN 'URGENT FIX          (High Spend, Low Score)'
              WHEN 1 THEN 'Develop Further     (Low Spend, High Score)'
              ELSE 'Monitor / Exit      (Low Spend, Low Score)' END AS quadrant
FROM compared"""


SUPPLIER_QUADRANTS_SQL = _quadrants(f"""
    SELECT supplier_id, supplier_name, continent, tier, risk_band, {to_millions("sum(total_value_usd)")} AS spend_usd_m,
           {mean("composite_score", 2)} AS avg_score, {mean("defect_rate_pct", 2)} AS avg_defect,
           count(disruption_id) AS disruptions
    FROM sup JOIN po USING (supplier_id) JOIN card USING (supplier_id) LEFT JOIN dis USING (supplier_id)
    GROUP BY ALL""")

SUPPLIER_QUADRANTS_CORRECTED_SQL = _quadrants(
    f"""
    SELECT supplier_id, supplier_name, continent, tier, risk_band, spend_usd_m, avg_score, avg_defect,
           (SELECT count(*) FROM dis WHERE dis.supplier_id = sup.supplier_id) AS disruptions
    FROM sup
    JOIN (SELECT supplier_id, {to_millions("sum(total_value_usd)")} AS spend_usd_m,
                 {mean("defect_rate_pct", 2)} AS avg_defect FROM po GROUP BY ALL) USING (supplier_id)
    JOIN (SELECT supplier_id, {mean("composite_score", 2)} AS avg_score FROM card GROUP BY ALL) USING (supplier_id)"""
)

DELAY_OUTLIERS_SQL = f"""{CLEAN_TABLES_CTES},
measured AS (
    SELECT *, avg(delay_days) FILTER (status = 'Delayed') OVER own AS usual,
           stddev_samp(delay_days) FILTER (status = 'Delayed') OVER own AS deviation
    FROM po JOIN sup USING (supplier_id) WINDOW own AS (PARTITION BY supplier_id)),
scored AS (SELECT *, ((delay_days - usual) / deviation)::DECIMAL(30,11) AS z FROM measured WHERE deviation > 1e-9)
SELECT po_id, supplier_id, supplier_name, continent, order_date, delay_days,
       round(usual::DECIMAL(30,11), 1)::DOUBLE AS supplier_avg_delay, round(z, 2)::DOUBLE AS z_score, total_value_usd
FROM scored WHERE abs(z) > 2"""

LEAD_TIME_VOLATILITY_SQL = f"""{CLEAN_TABLES_CTES}
SELECT supplier_id, supplier_name, continent, tier, lead_time_days AS contracted_lead_time,
       {mean("delay_days", 1)} AS avg_actual_delay,
       round(stddev_samp(delay_days)::DECIMAL(30,11), 1)::DOUBLE AS delay_stddev,
       round((100 * stddev_samp(delay_days) / avg(delay_days))::DECIMAL(30,11), 1)::DOUBLE AS delay_cv_pct,
       {mean("delay_days::BIGINT + lead_time_days", 1)} AS effective_lead_time, count(*) AS sample_orders
FROM po JOIN sup USING (supplier_id) WHERE delay_days > 0
GROUP BY ALL HAVING sample_orders >= 5"""

SUPPLIER_REVIEW_PACK_SQL = f"""{CLEAN_TABLES_CTES},
facts AS (FROM (FROM po UNION ALL BY NAME FROM card UNION ALL BY NAME FROM dis))
SELECT supplier_id, fiscal_year, supplier_name, risk_band, count(po_id) AS orders,
       {count_where("is_late = 1")} AS late_orders, {sum_or_zero("total_value_usd")} AS spend_usd,
       avg(defect_rate_pct) AS avg_defect_pct, avg(composite_score) AS avg_composite,
       coalesce(sum(incidents_reported), 0)::BIGINT AS incidents, count(disruption_id) AS disruptions,
       {sum_or_zero("financial_loss_usd")} AS loss_usd
FROM facts JOIN sup USING (supplier_id) WHERE fiscal_year IS NOT NULL GROUP BY ALL"""

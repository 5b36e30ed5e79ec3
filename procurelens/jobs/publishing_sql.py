"""DuckDB SQL equivalents of the publishing jobs' results on the scorecard baseline."""

from procurelens.jobs.dimensions_sql import DATE_DIMENSION_SQL
from procurelens.plans.risk_sql import SCORED_ORDERS_CTES
from procurelens.plans.shared_sql import count_where, divide_half_even, sum_or_zero

_POLICY_CTE = f"""{SCORED_ORDERS_CTES},
policy AS (
    SELECT threshold::DOUBLE AS recommended_threshold, tp AS late_caught, fn AS late_missed, fp AS false_interventions,
           interventions, expected_cost AS expected_cost_usd, "precision", recall, f1,
           (SELECT threshold::DOUBLE FROM sweep ORDER BY f1 DESC, threshold LIMIT 1) AS max_f1_threshold,
           12000 * (tp + fn) AS baseline_cost_usd,
           {divide_half_even("100 * (greatest(baseline_cost_usd, 1) - expected_cost)", "greatest(baseline_cost_usd, 1)", 1)}
               AS saving_pct
    FROM sweep ORDER BY expected_cost, threshold LIMIT 1)"""

TUNE_ALERT_POLICY_SQL = f"{_POLICY_CTE} FROM policy"

PUBLISH_BI_DATASET_SQL = f"""{SCORED_ORDERS_CTES}
SELECT row_number() OVER (
           ORDER BY po_id, supplier_id, product_id, plant_id, order_date, fiscal_year, status, total_value_usd,
                    delay_days, defect_rate_pct) AS po_key,
       po_id, supplier_id, total_value_usd, risk_score, risk_level, sla_hours, avg_risk, late_rate
FROM scored JOIN levels USING (risk_level)
LEFT JOIN (FROM rolled_up SEMI JOIN sup USING (supplier_id)) USING (supplier_id)"""


def _join_coverage_sql(
    fact_name: str, fact_relation: str, measure_expr: str, dimension_name: str
) -> str:
    join_key, dimension_keys_sql = {
        "dim_suppliers": ("supplier_id", "SELECT supplier_id FROM sup"),
        "dim_products": ("product_id", "SELECT product_id FROM prod"),
        "dim_plants": ("plant_id", "SELECT plant_id FROM plant"),
        "dim_date": ("order_date", f"SELECT calendar_date FROM ({DATE_DIMENSION_SQL})"),
        "dim_risk_level": ("risk_level", "SELECT risk_level FROM levels"),
        "dim_disruption_type": (
            "disruption_type",
            "SELECT disruption_type FROM dis EXCEPT SELECT NULL",
        ),
    }[dimension_name]
    return f"""
SELECT '{fact_name}' AS fact_table, '{dimension_name}' AS dimension_table, count(*) AS fact_rows,
       (SELECT count(*) FROM ({dimension_keys_sql})) AS dimension_rows, count(member) AS matched_rows,
       {count_where(f"{join_key} IS NULL")} AS null_key_rows, count({join_key}) - count(member) AS orphan_rows,
       {sum_or_zero(f"if(member IS NULL, 0, {measure_expr})")} AS matched_total
FROM {fact_relation} LEFT JOIN ({dimension_keys_sql}) AS members (member) ON {join_key} = member"""


PUBLISH_FULL_STAR_SQL = SCORED_ORDERS_CTES + "\nUNION ALL".join(
    _join_coverage_sql(fact_name, fact_relation, measure_expr, f"dim_{dimension}")
    for fact_name, fact_relation, measure_expr, dimensions in [
        (
            "fact_purchase_orders_scored",
            "scored",
            "total_value_usd",
            "suppliers products plants date risk_level",
        ),
        ("fact_disruptions", "dis", "financial_loss_usd", "suppliers disruption_type"),
        ("fact_inventory", "inv", "(is_shortage_risk = 'Y')::INT", "products plants"),
    ]
    for dimension in dimensions.split()
)

_LATE_PCT = divide_half_even("100 * sum(is_late)", "count(*)", 1)

PUBLISH_DASHBOARD_DOCUMENT_SQL = f"""{_POLICY_CTE}
SELECT section, place::INT AS "position", label, value FROM (
    SELECT 'kpi' AS section, place, metric AS label, value FROM cards
    UNION ALL
    SELECT 'category', row_number() OVER (ORDER BY category), category, {_LATE_PCT}
    FROM po JOIN sup USING (supplier_id) WHERE category IS NOT NULL GROUP BY category
    UNION ALL
    SELECT 'risk', risk_order, risk_level, count(po_id) FROM levels LEFT JOIN scored USING (risk_level) GROUP BY ALL
    UNION ALL
    SELECT 'loss', row_number() OVER (ORDER BY {sum_or_zero("financial_loss_usd")} DESC, disruption_type), disruption_type,
           {divide_half_even(sum_or_zero("financial_loss_usd"), 1_000_000, 1)}
    FROM dis WHERE disruption_type IS NOT NULL GROUP BY disruption_type
    UNION ALL
    SELECT 'year', row_number() OVER (ORDER BY fiscal_year), fiscal_year::TEXT, {_LATE_PCT}
    FROM po WHERE fiscal_year IS NOT NULL GROUP BY fiscal_year
    UNION ALL
    SELECT 'supplier', row_number() OVER (ORDER BY avg_risk DESC, supplier_id) AS place, supplier_name,
           {divide_half_even("avg_risk", 1, 1)}
    FROM rolled_up LEFT JOIN sup USING (supplier_id) QUALIFY place <= 12
    UNION ALL
    SELECT 'cost', row_number() OVER (ORDER BY threshold), threshold::TEXT, expected_cost
    FROM sweep WHERE 100 * threshold IN (FROM range(5, 96, 2))
    UNION ALL
    SELECT 'optimum', unnest(range(1, 5)), unnest(['recommended_threshold', 'recall', 'interventions', 'saving_pct']),
           unnest([recommended_threshold, recall, interventions, saving_pct])
    FROM policy)"""

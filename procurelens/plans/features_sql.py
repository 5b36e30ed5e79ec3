"""DuckDB SQL equivalents of the feature tables."""

from procurelens.operators.features import FEATURE_TABLE_COLUMNS
from procurelens.plans.shared_sql import CLEAN_TABLES_CTES, count_where, sum_or_zero

_PROFILE_CTES = f"""{CLEAN_TABLES_CTES},
marks AS (
    SELECT supplier_id, avg(otd_score) AS otd, avg(quality_score) AS quality, avg(cost_score) AS cost,
           avg(responsiveness_score) AS respons, avg(sustainability_score) AS sustain,
           avg(composite_score) AS composite, coalesce(sum(incidents_reported), 0)::BIGINT AS incidents
    FROM card WHERE supplier_id IS NOT NULL GROUP BY ALL),
troubles AS (
    SELECT supplier_id, count(*) AS n_disruptions, {sum_or_zero("financial_loss_usd")} AS disruption_loss,
           avg(duration_days) AS avg_dis_duration
    FROM dis WHERE supplier_id IS NOT NULL GROUP BY ALL),
links AS (
    SELECT supplier_id, {count_where("side = 'source_supplier_id'")} AS n_downstream,
           {count_where("side = 'target_supplier_id'")} AS n_upstream,
           {count_where("side = 'source_supplier_id' AND is_critical_path = 'Y'")} AS n_critical_edges
    FROM net UNPIVOT (supplier_id FOR side IN (source_supplier_id, target_supplier_id)) GROUP BY ALL),
profile AS (
    SELECT supplier_id, otd, quality, cost, respons, sustain, composite,
           coalesce(COLUMNS('^(incidents|n_.*|disruption_loss|avg_dis_duration)$'), 0),
           (is_sole_source IS NOT DISTINCT FROM 'Y')::INT AS is_sole_source_b,
           try_cast(regexp_extract(tier, '[0-9]') AS INT) AS tier_num, 2025 - established_year AS supplier_age
    FROM sup LEFT JOIN marks USING (supplier_id) LEFT JOIN troubles USING (supplier_id)
    LEFT JOIN links USING (supplier_id))"""

ORDER_FEATURES_CTES = f"""{_PROFILE_CTES},
features AS (
    SELECT po.*, profile.* EXCLUDE (supplier_id), risk_band, category, sup.continent,
           coalesce(sup.lead_time_days, median(sup.lead_time_days) OVER ())::DOUBLE AS lead_time_days,
           criticality, unit_cost_usd, bom_components, plant.continent AS plant_continent,
           total_value_usd::DOUBLE / nullif(quantity_ordered::BIGINT + 1, 0) AS order_value_per_unit,
           coalesce(criticality IN ('High', 'Critical'), false)::INT AS crit_flag,
           coalesce(total_value_usd > quantile_cont(total_value_usd::DECIMAL(22,4), 0.9) OVER (), false)::INT
               AS high_value_order
    FROM po LEFT JOIN profile USING (supplier_id) LEFT JOIN sup USING (supplier_id)
    LEFT JOIN prod USING (product_id) LEFT JOIN plant USING (plant_id))"""

SCORECARD_FEATURES_SQL = f"{_PROFILE_CTES} FROM marks"

DISRUPTION_FEATURES_SQL = f"{_PROFILE_CTES} FROM troubles"

NETWORK_FEATURES_SQL = f"{_PROFILE_CTES} FROM links"

SUPPLIER_PROFILE_SQL = f"{_PROFILE_CTES} FROM profile"

ORDER_FEATURE_TABLE_SQL = (
    f"{ORDER_FEATURES_CTES} SELECT {', '.join(FEATURE_TABLE_COLUMNS)} FROM features"
)


def _z_score_sql(column: str) -> str:
    value = f"coalesce({column}, 0)::DOUBLE"
    return f"({value} - (SELECT avg({value}) FROM po)) / (SELECT coalesce(nullif(stddev_pop({value}), 0), 1) FROM po)"


STANDARDIZE_ORDER_FEATURES_SQL = f"""{CLEAN_TABLES_CTES}
SELECT update_id, po_id, {_z_score_sql("quantity_ordered")} AS quantity_z,
       {_z_score_sql("unit_price_usd")} AS unit_price_z, {_z_score_sql("total_value_usd")} AS total_value_z,
       {_z_score_sql("defect_rate_pct")} AS defect_rate_z
FROM (SELECT DISTINCT * FROM order_updates)"""

SUPPLIER_HISTORY_AT_ORDER_SQL = f"""{CLEAN_TABLES_CTES}
SELECT po_id, supplier_id, order_date, is_late, deliveries.*, marks.*, troubles.*
FROM po AS placed,
LATERAL (SELECT count(*) AS prior_deliveries, avg(po.is_late) AS prior_late_rate,
                avg(po.actual_delivery - po.order_date) AS prior_lead_days
         FROM po WHERE po.supplier_id = placed.supplier_id AND po.order_date < placed.order_date
                       AND po.actual_delivery < placed.order_date) AS deliveries,
LATERAL (SELECT avg(otd_score) AS prior_otd, avg(quality_score) AS prior_quality
         FROM card WHERE card.supplier_id = placed.supplier_id AND card.quarter BETWEEN 1 AND 4
             AND 4 * card.fiscal_year::BIGINT + card.quarter < 4 * year(placed.order_date) + quarter(placed.order_date)
        ) AS marks,
LATERAL (SELECT count(*) AS prior_disruptions,
                {count_where("(end_date < placed.order_date) IS NOT TRUE")} AS running_disruptions
         FROM dis WHERE dis.supplier_id = placed.supplier_id AND start_date < placed.order_date) AS troubles"""

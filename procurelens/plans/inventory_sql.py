"""DuckDB SQL equivalents of the inventory reports."""

from procurelens.plans.shared_sql import (
    CLEAN_TABLES_CTES,
    count_where,
    divide_half_even,
    divide_half_up,
    mean,
)

_STOCK_LINES_CTES = f"""{CLEAN_TABLES_CTES},
lines AS (FROM inv JOIN plant USING (plant_id) JOIN prod USING (product_id))"""
_SHORTAGE_RISK_COUNT = count_where("is_shortage_risk = 'Y'")
_UNDERSTOCKED_COUNT = count_where("current_stock < reorder_point")

INVENTORY_BOTTLENECKS_SQL = f"""{_STOCK_LINES_CTES}
SELECT plant_name, product_name, criticality, current_stock, reorder_point, safety_stock, days_of_stock,
       is_shortage_risk, current_stock::BIGINT - reorder_point AS stock_vs_reorder
FROM lines WHERE stock_vs_reorder < 0 OR is_shortage_risk = 'Y'
ORDER BY days_of_stock, 1, 2, 3, 4, 5, 6, 8 LIMIT 25"""

PLANT_INVENTORY_HEALTH_SQL = f"""{CLEAN_TABLES_CTES}
SELECT plant_name, country_name, count(*) AS sku_lines, {_SHORTAGE_RISK_COUNT} AS shortage_skus, {_UNDERSTOCKED_COUNT} AS below_reorder,
       {mean("days_of_stock", 1)} AS avg_days_of_stock
FROM inv JOIN plant USING (plant_id) GROUP BY ALL"""

PLANT_BOTTLENECK_COUNTS_SQL = f"""{CLEAN_TABLES_CTES}
SELECT plant_name, {_UNDERSTOCKED_COUNT} AS below_reorder, {_SHORTAGE_RISK_COUNT} AS shortage_risk, count(*) AS total_skus
FROM inv JOIN plant USING (plant_id) GROUP BY ALL"""

SHORTAGE_BY_CRITICALITY_SQL = f"""{_STOCK_LINES_CTES}
SELECT plant_name, continent, product_category, criticality, {_SHORTAGE_RISK_COUNT} AS shortage_items, count(*) AS total_items,
       {divide_half_up(f"100 * {_SHORTAGE_RISK_COUNT}", "count(*)", 1)} AS shortage_pct,
       {mean("days_of_stock", 1)} AS avg_days_of_stock, min(days_of_stock) AS min_days_of_stock
FROM lines GROUP BY ALL"""


def _build_replenishment_sql(leading_columns: str, supplier_query: str) -> str:
    return f"""{_STOCK_LINES_CTES}
SELECT {leading_columns} plant_name, product_name, criticality, current_stock, reorder_point, safety_stock,
       current_stock::BIGINT - safety_stock AS buffer_above_safety, days_of_stock, supplier_name, lead_time_days,
       if(buffer_above_safety < 0, 'CRITICAL — below safety stock', 'WARNING — below reorder point')
           AS replenishment_status
FROM lines LEFT JOIN ({supplier_query} WHERE status = 'Delivered') USING (product_id)
WHERE current_stock < reorder_point"""


REPLENISHMENT_LIST_SQL = _build_replenishment_sql(
    "", "FROM po LEFT JOIN sup USING (supplier_id)"
)

REPLENISHMENT_LIST_CORRECTED_SQL = _build_replenishment_sql(
    "inventory_id, supplier_id,",
    "SELECT DISTINCT product_id, sup.* FROM po JOIN sup USING (supplier_id)",
)

STOCK_QUARTILES_SQL = f"""{CLEAN_TABLES_CTES}
SELECT plant_id, product_id, days_of_stock, (ntile(4) OVER by_line)::INT AS stock_quartile,
       percent_rank() OVER by_cover AS pct_rank
FROM inv
WINDOW by_line AS (PARTITION BY plant_id ORDER BY days_of_stock, product_id),
       by_cover AS (PARTITION BY plant_id ORDER BY days_of_stock)"""

STOCK_POSITION_SQL = f"""{_STOCK_LINES_CTES}
SELECT plant_name, criticality, current_stock, reorder_point, safety_stock, days_of_stock, is_shortage_risk
FROM lines"""

STOCK_COVER_HISTOGRAM_SQL = f"""{_STOCK_LINES_CTES},
bins AS (
    SELECT unnest(range(1, 31))::INT AS bin_no, min(days_of_stock) AS low, max(days_of_stock) AS high,
           median(days_of_stock::DOUBLE) AS median_days
    FROM lines HAVING low IS NOT NULL)
SELECT bin_no, low + (bin_no - 1) * (high - low) / 30 AS bin_start, low + bin_no * (high - low) / 30 AS bin_end,
       (SELECT count(*) FROM lines
        WHERE if(days_of_stock = high, bin_no = if(low = high, 1, 30),
                 30 * (days_of_stock - low) >= (bin_no - 1) * (high - low)
                 AND 30 * (days_of_stock - low) < bin_no * (high - low))) AS line_count,
       median_days
FROM bins"""

INVENTORY_KPIS_SQL = f"""{_STOCK_LINES_CTES}
SELECT count(*) AS total_sku_lines, {_UNDERSTOCKED_COUNT} AS below_reorder, {_SHORTAGE_RISK_COUNT} AS shortage_risk_flagged,
       {divide_half_even("median(days_of_stock::DECIMAL(8,2))", 1, 1)} AS median_days_of_stock,
       min(days_of_stock)::DOUBLE AS min_days_of_stock,
       {count_where("current_stock < reorder_point AND criticality IN ('High', 'Critical')")} AS critical_below_reorder
FROM lines"""

PLANT_SHORTAGE_REVIEW_SQL = f"""{CLEAN_TABLES_CTES},
inbound AS (
    SELECT plant_id, product_id, count(*) AS orders, sum(quantity_ordered) AS units,
           min(scheduled_delivery) AS next_delivery,
           sum(quantity_ordered) FILTER (supplier_id IN (SELECT supplier_id FROM dis WHERE is_resolved = 'N')) AS unsure
    FROM po WHERE status = 'In Transit' AND quantity_ordered > 0 GROUP BY plant_id, product_id),
latest AS (
    FROM inv WHERE plant_id IS NOT NULL AND product_id IS NOT NULL
    QUALIFY fiscal_year = max(fiscal_year) OVER (PARTITION BY plant_id, product_id))
SELECT inventory_id, plant_id, product_id, fiscal_year, days_of_stock, plant_name, criticality,
       reorder_point::BIGINT - current_stock AS shortfall_units, coalesce(orders, 0) AS inbound_orders,
       coalesce(units, 0)::BIGINT AS inbound_units, next_delivery, coalesce(unsure, 0)::BIGINT AS disrupted_units,
       greatest(shortfall_units - inbound_units + disrupted_units, 0) AS uncovered_units
FROM latest LEFT JOIN inbound USING (plant_id, product_id)
LEFT JOIN plant USING (plant_id) LEFT JOIN prod USING (product_id)
WHERE current_stock < reorder_point"""

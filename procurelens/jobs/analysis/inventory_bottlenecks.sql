WITH at_risk AS (
    SELECT *, bigint(current_stock) - reorder_point AS stock_vs_reorder
    FROM fact_inventory_buffer
    WHERE is_shortage_risk = 'Y' OR current_stock < reorder_point
)
SELECT plant_name,
       product_name,
       criticality,
       current_stock,
       reorder_point,
       safety_stock,
       days_of_stock,
       is_shortage_risk,
       stock_vs_reorder
FROM at_risk
/* Rebalancing drops a dimension's own partitioning, which would keep Spark from splitting a hot key. */
JOIN (SELECT /*+ REBALANCE */ plant_id, plant_name FROM dim_plants) USING (plant_id)
JOIN (SELECT /*+ REBALANCE */ product_id, product_name, criticality FROM dim_products) USING (product_id)
ORDER BY days_of_stock NULLS LAST,
         plant_name NULLS LAST,
         product_name NULLS LAST,
         criticality NULLS LAST,
         current_stock NULLS LAST,
         reorder_point NULLS LAST,
         safety_stock NULLS LAST,
         is_shortage_risk NULLS LAST
LIMIT 25

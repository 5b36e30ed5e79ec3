WITH per_plant AS (
    SELECT plant_id,
           count(*) AS lines,
           count_if(is_shortage_risk = 'Y') AS flagged,
           count_if(current_stock < reorder_point) AS understocked,
           sum(cast(days_of_stock AS decimal(10, 1))) AS cover,
           count(days_of_stock) AS covered
    FROM fact_inventory_buffer
    GROUP BY plant_id
)
SELECT plant_name,
       country_name,
       sum(lines) AS sku_lines,
       sum(flagged) AS shortage_skus,
       sum(understocked) AS below_reorder,
       double(round(try_divide(cast(sum(cover) AS decimal(20, 1)), sum(covered)), 1)) AS avg_days_of_stock
FROM per_plant
JOIN dim_plants USING (plant_id)
GROUP BY ALL
ORDER BY below_reorder DESC, avg_days_of_stock NULLS LAST, plant_name NULLS LAST, country_name NULLS LAST

-- Runs on the published reporting star. The late rate is rounded on whole numbers, halves upwards.
SELECT supplier.category AS supplier_category,
       count(*) AS purchase_orders,
       count_if(is_late = 1) AS late_orders,
       (20000 * count_if(is_late = 1) + count(*)) div (2 * count(*)) / 100 AS late_rate_pct,
       sum(total_value_usd) AS total_order_value,
       count_if(risk_level IN ('High', 'Critical')) AS high_critical_orders
FROM fact_purchase_orders_scored
JOIN dim_suppliers AS supplier USING (supplier_id)
GROUP BY supplier.category
ORDER BY late_rate_pct DESC, supplier_category NULLS LAST

WITH per_supplier AS (
    SELECT supplier_id,
           count(*) AS orders,
           count_if(on_time_delivery = 'N') AS late,
           sum(delay_days) AS delay,
           count(delay_days) AS delays
    FROM fact_purchase_orders
    GROUP BY supplier_id
)
SELECT supplier_name,
       category,
       tier,
       sum(orders) AS total_orders,
       sum(late) AS late_orders,
       double(round(cast(100 * sum(late) AS decimal(20, 0)) / sum(orders), 1)) AS late_pct,
       double(round(try_divide(cast(sum(delay) AS decimal(20, 0)), sum(delays)), 1)) AS avg_delay_days
FROM per_supplier
JOIN dim_suppliers USING (supplier_id)
GROUP BY ALL
HAVING total_orders >= 10
ORDER BY late_pct DESC, supplier_name NULLS LAST, category NULLS LAST, tier NULLS LAST
LIMIT 20

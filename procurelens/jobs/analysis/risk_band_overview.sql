WITH marks AS (
    SELECT supplier_id, avg(cast(composite_score AS decimal(18, 14))) AS composite
    FROM fact_supplier_scorecard
    GROUP BY supplier_id
),
incidents AS (
    SELECT supplier_id, count(*) AS events, sum(financial_loss_usd) AS loss
    FROM fact_disruptions
    GROUP BY supplier_id
)
SELECT risk_band,
       count(*) AS suppliers,
       double(round(round(avg(composite), 14), 1)) AS avg_scorecard,
       sum(events) AS total_disruptions,
       double(round(sum(loss), -5)) / 1000000 AS total_loss_musd
FROM dim_suppliers
LEFT JOIN marks USING (supplier_id)
LEFT JOIN incidents USING (supplier_id)
GROUP BY risk_band
ORDER BY risk_band <=> 'High' DESC, risk_band <=> 'Medium' DESC, risk_band NULLS LAST

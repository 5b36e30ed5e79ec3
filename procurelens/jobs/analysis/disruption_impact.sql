SELECT disruption_type,
       severity,
       count(*) AS events,
       double(round(sum(financial_loss_usd), -4)) / 1000000 AS loss_musd,
       round(avg(duration_days)) AS avg_duration_days,
       count_if(is_resolved = 'Y') AS resolved
FROM fact_disruptions
GROUP BY ALL
ORDER BY loss_musd DESC NULLS LAST, disruption_type NULLS LAST, severity NULLS LAST
LIMIT 20

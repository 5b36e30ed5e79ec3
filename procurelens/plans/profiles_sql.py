"""DuckDB reference queries for the exploratory reports."""

from procurelens.operators.profiles import CORRELATION_FEATURES
from procurelens.plans.features_sql import ORDER_FEATURES_CTES
from procurelens.plans.shared_sql import (
    CLEAN_TABLES_CTES,
    count_where,
    divide_half_even,
    sum_or_zero,
)

_LATE_COUNT = count_where("is_late = 1")
_ON_TIME_COUNT = count_where("is_late = 0")

DELIVERY_OUTCOMES_SQL = f"""{CLEAN_TABLES_CTES}
SELECT is_late, outcome, count(po_id) AS orders
FROM (VALUES (0, 'On-Time'), (1, 'Late')) outcomes (is_late, outcome) LEFT JOIN po USING (is_late) GROUP BY ALL"""

LATE_BY_CATEGORY_SQL = f"""{CLEAN_TABLES_CTES}
SELECT category, count(*) AS orders, {_LATE_COUNT} AS late_orders, {divide_half_even(f"100 * {_LATE_COUNT}", "count(*)", 1)} AS late_pct,
       {sum_or_zero("total_value_usd")} AS total_value_usd
FROM po JOIN sup USING (supplier_id) WHERE category IS NOT NULL GROUP BY ALL"""

LATE_BY_YEAR_SQL = f"""{CLEAN_TABLES_CTES}
SELECT fiscal_year, count(*) AS orders, {_LATE_COUNT} AS late_orders, {_ON_TIME_COUNT} AS on_time_orders,
       {divide_half_even(f"100 * {_LATE_COUNT}", "count(*)", 1)} AS late_pct
FROM po WHERE fiscal_year IS NOT NULL GROUP BY ALL"""

RISK_BAND_DISTRIBUTION_SQL = """
SELECT risk_band, count(DISTINCT supplier_id) AS suppliers
FROM (VALUES ('Low'), ('Medium'), ('High')) bands (risk_band) LEFT JOIN dim_suppliers USING (risk_band) GROUP BY ALL"""

_CORRELATION_STRUCTS = ", ".join(
    f"""{{feature_a: '{a}', feature_b: '{b}', pair_rows: count({a}::DOUBLE + {b}),
          correlation: nullif(corr({a}::DOUBLE, {b}::DOUBLE), 'NaN')}}"""
    for a in CORRELATION_FEATURES
    for b in CORRELATION_FEATURES
)

FEATURE_CORRELATIONS_SQL = f"{ORDER_FEATURES_CTES} SELECT unnest([{_CORRELATION_STRUCTS}], recursive := true) FROM features"

_SCORE_THRESHOLDS_CTES = f"""{CLEAN_TABLES_CTES},
scores AS (
    FROM (SELECT is_late, defect_rate_pct::DECIMAL(18,2) AS defect_rate_pct, total_value_usd FROM po)
    UNPIVOT (cut FOR score_name IN (defect_rate_pct, total_value_usd))),
ranked AS (
    SELECT *, (sum(is_late) OVER downwards)::BIGINT AS tp, (sum(1 - is_late) OVER downwards)::BIGINT AS fp,
           sum(is_late) OVER whole AS positives, sum(1 - is_late) OVER whole AS negatives,
           sum(1 - is_late) OVER (PARTITION BY score_name, cut) AS tied
    FROM scores WINDOW whole AS (PARTITION BY score_name), downwards AS (PARTITION BY score_name ORDER BY cut DESC))"""

ROC_POINTS_SQL = f"""{_SCORE_THRESHOLDS_CTES}
SELECT DISTINCT score_name, cut, tp, fp, tp / nullif(positives, 0) AS true_positive_rate,
       fp / nullif(negatives, 0) AS false_positive_rate
FROM ranked"""

PRECISION_RECALL_POINTS_SQL = f"""{_SCORE_THRESHOLDS_CTES}
SELECT DISTINCT score_name, cut, tp + fp AS flagged, tp / (tp + fp) AS "precision", tp / nullif(positives, 0) AS recall
FROM ranked"""

SCORE_RANKING_METRICS_SQL = f"""{_SCORE_THRESHOLDS_CTES}
SELECT score_name, {_LATE_COUNT} AS positives, {_ON_TIME_COUNT} AS negatives,
       {divide_half_even("sum(is_late * (2 * (ranked.negatives - fp) + tied))", f"2 * {_LATE_COUNT} * {_ON_TIME_COUNT}", 4)} AS roc_auc,
       round_even(avg(tp / (tp + fp)) FILTER (is_late = 1), 4) AS average_precision
FROM (VALUES ('defect_rate_pct'), ('total_value_usd')) names (score_name) LEFT JOIN ranked USING (score_name)
GROUP BY ALL"""

LATE_CLASS_REPORT_SQL = f"""{CLEAN_TABLES_CTES},
verdicts AS (
    SELECT is_late, (risk_band IS NOT DISTINCT FROM 'High')::INT AS verdict FROM po LEFT JOIN sup USING (supplier_id)),
classes AS (
    SELECT class_name, {count_where("is_late = code")} AS support,
           {count_where("is_late = code AND verdict = 0")} AS as_on_time,
           {count_where("is_late = code AND verdict = code")} AS hits, {count_where("verdict = code")} AS claimed
    FROM (VALUES ('on_time', 0), ('late', 1)) names (class_name, code) LEFT JOIN verdicts ON true GROUP BY ALL),
weighted AS (
    SELECT * EXCLUDE (class_name), unnest([class_name, 'macro_avg', 'weighted_avg']) AS line,
           unnest([1, 1, support]) AS weight
    FROM classes)
SELECT line AS class_name, sum(support)::BIGINT AS support, sum(as_on_time)::BIGINT AS predicted_on_time,
       sum(support - as_on_time)::BIGINT AS predicted_late,
       round_even(sum(weight * hits / greatest(claimed, 1)) / greatest(sum(weight), 1), 4) AS "precision",
       round_even(sum(weight * hits / greatest(support, 1)) / greatest(sum(weight), 1), 4) AS recall,
       round_even(sum(weight * 2 * hits / greatest(claimed + support, 1)) / greatest(sum(weight), 1), 4) AS f1,
       (SELECT coalesce({divide_half_even("sum(hits)", "sum(support)", 4)}, 0) FROM classes) AS accuracy
FROM weighted GROUP BY line"""

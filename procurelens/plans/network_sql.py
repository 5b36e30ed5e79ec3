"""DuckDB SQL equivalents of the supplier network reports."""

from procurelens.plans.shared_sql import (
    CLEAN_TABLES_CTES,
    count_where,
    mean,
    to_millions,
)

_EDGES_CTES = f"""{CLEAN_TABLES_CTES},
edges AS (
    SELECT source_supplier_id AS source, target_supplier_id AS target, * FROM net
    WHERE source IS NOT NULL AND target IS NOT NULL),
known_edges AS (
    FROM edges WHERE source IN (SELECT supplier_id FROM sup) AND target IN (SELECT supplier_id FROM sup))"""

NETWORK_BOTTLENECKS_SQL = f"""{CLEAN_TABLES_CTES}
SELECT supplier_id, supplier_name, continent, tier, risk_band, count(*) AS times_depended_on,
       {count_where("is_critical_path = 'Y'")} AS critical_path_count,
       {to_millions("sum(annual_flow_usd)")} AS total_inflow_usd_m
FROM net JOIN sup ON supplier_id = target_supplier_id
GROUP BY ALL ORDER BY times_depended_on DESC, supplier_id LIMIT 20"""

NETWORK_HUBS_SQL = f"""{CLEAN_TABLES_CTES},
ends AS (FROM net UNPIVOT (supplier_id FOR side IN (source_supplier_id, target_supplier_id)))
SELECT supplier_id, supplier_name, continent, tier, risk_band,
       {count_where("side = 'source_supplier_id'")} AS outgoing_links,
       {count_where("side = 'target_supplier_id'")} AS incoming_links, count(side) AS total_degree,
       {to_millions("coalesce(sum(annual_flow_usd), 0)")} AS total_flow_usd_m
FROM sup LEFT JOIN ends USING (supplier_id)
GROUP BY ALL ORDER BY total_degree DESC, supplier_id LIMIT 15"""


def _build_failure_points_sql(
    disruptions_relation: str, disruption_count_expr: str
) -> str:
    return f"""{CLEAN_TABLES_CTES}
SELECT supplier_id, supplier_name, continent, country_name, tier, category, risk_band, lead_time_days,
       count(*) AS total_orders, {to_millions("sum(total_value_usd)")} AS spend_usd_m,
       {mean("defect_rate_pct", 2)} AS avg_defect_pct, {disruption_count_expr} AS past_disruptions,
       'SINGLE POINT OF FAILURE' AS risk_label
FROM sup JOIN po USING (supplier_id) LEFT JOIN {disruptions_relation} USING (supplier_id)
WHERE is_sole_source = 'Y' AND risk_band IN ('Medium', 'High') GROUP BY ALL"""


SINGLE_POINTS_OF_FAILURE_SQL = _build_failure_points_sql("dis", "count(disruption_id)")

SINGLE_POINTS_OF_FAILURE_CORRECTED_SQL = _build_failure_points_sql(
    "(SELECT supplier_id, count(*) AS events FROM dis GROUP BY ALL)",
    "coalesce(max(events), 0)",
)


def _build_dependency_chains_sql(
    initial_path: str, anchor_condition: str, cycle_condition: str
) -> str:
    return f"""{_EDGES_CTES},
walks AS (
    SELECT {initial_path} AS trail, 1 AS hop, target AS end_node, dependency_type, annual_flow_usd
    FROM edges WHERE is_critical_path = 'Y' AND {anchor_condition}
    UNION ALL
    SELECT list_append(trail, target), hop + 1, target, edges.dependency_type, edges.annual_flow_usd
    FROM walks JOIN edges ON source = end_node WHERE hop < 4 AND NOT {cycle_condition})
SELECT trail[1] AS root, hop, array_to_string(trail, ' -> ') AS path, end_node, dependency_type,
       {to_millions("annual_flow_usd")} AS flow_usd_m
FROM walks"""


DEPENDENCY_CHAINS_SQL = _build_dependency_chains_sql(
    "[source]", "true", "(array_to_string(trail, ' -> ') LIKE '%' || target || '%')"
)

DEPENDENCY_CHAINS_CORRECTED_SQL = _build_dependency_chains_sql(
    "[source, target]", "source <> target", "list_contains(trail, target)"
)

DISRUPTION_REACH_SQL = f"""{_EDGES_CTES},
reached (supplier_id, hops, nearest_origin) USING KEY (supplier_id) AS (
    SELECT DISTINCT supplier_id, 0, supplier_id FROM dis
    WHERE severity = 'Critical' AND is_resolved = 'N' AND supplier_id IS NOT NULL
    UNION ALL
    SELECT target, min(hops) + 1, min(nearest_origin) FROM reached JOIN edges ON source = supplier_id
    WHERE target NOT IN (SELECT supplier_id FROM recurring.reached) GROUP BY target)
FROM reached"""

SUPPLIER_CLUSTERS_SQL = f"""{_EDGES_CTES},
links AS (FROM (SELECT source, target FROM known_edges UNION SELECT target, source FROM known_edges)),
labelled (supplier_id, cluster_id) USING KEY (supplier_id) AS (
    SELECT supplier_id, supplier_id FROM sup
    UNION ALL
    SELECT target, min(sender.cluster_id)
    FROM labelled sender JOIN links ON source = sender.supplier_id
    JOIN recurring.labelled receiver ON receiver.supplier_id = target
    WHERE sender.cluster_id < receiver.cluster_id GROUP BY target)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM labelled"""

SUPPLIER_FLOW_CENTRALITY_SQL = f"""{_EDGES_CTES},
shares AS (
    SELECT source, target, annual_flow_usd::DOUBLE / sum(annual_flow_usd) OVER (PARTITION BY source) AS share
    FROM known_edges WHERE annual_flow_usd > 0 AND source <> target),
ranks AS (
    SELECT supplier_id, 1 / count(*) OVER () AS centrality, 0 AS step FROM sup
    UNION ALL
    SELECT supplier_id,
           0.85 * coalesce(received, 0)
               + (0.15 + 0.85 * sum(if(source IS NULL, centrality, 0)) OVER ()) / count(*) OVER (),
           step + 1
    FROM ranks
    LEFT JOIN (SELECT DISTINCT source FROM shares) ON source = supplier_id
    LEFT JOIN (SELECT target, sum(share * centrality) AS received
               FROM shares JOIN ranks ON source = supplier_id GROUP BY target) ON target = supplier_id
    WHERE step < 20)
SELECT supplier_id, centrality FROM ranks WHERE step = 20"""

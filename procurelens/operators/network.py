"""Supplier dependency graph analysis: bottlenecks, hubs, chains, reachability, clusters and centrality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelens.functions.exact import (
    left_join_row_count,
    to_millions,
    zero_if_null,
    total,
)
from procurelens.functions.predicates import is_unresolved, is_yes
from procurelens.functions.sorting import desc_with_tie_breakers
from procurelens.operators import graph
from procurelens.operators.joins import salted_many_to_many_join, union_all
from procurelens.operators.suppliers import (
    SUPPLIER_SUMMARY_COLUMNS,
    compute_disruption_totals,
    compute_order_totals,
)
from procurelens.sources.scratch import materialize

PATH_SEPARATOR = " -> "
FAILURE_POINT_LABEL = "SINGLE POINT OF FAILURE"

_SOURCE = "source_supplier_id"
_TARGET = "target_supplier_id"


def compute_degrees(network: DataFrame) -> DataFrame:
    """Compute each supplier's out-degree, in-degree, critical out-degree and total flow in one pass.

    Parallel edges are counted separately, and a self-loop counts in both directions.
    """
    is_outgoing = F.col("side") == 0
    return (
        network.select(
            F.posexplode(F.array(_SOURCE, _TARGET)).alias("side", "supplier_id"), "*"
        )
        .groupBy("supplier_id")
        .agg(
            F.count_if(is_outgoing).alias("outgoing"),
            F.count_if(~is_outgoing).alias("incoming"),
            F.count_if(is_outgoing & is_yes("is_critical_path")).alias(
                "critical_outgoing"
            ),
            total("annual_flow_usd").alias("flow"),
        )
    )


def find_bottlenecks(
    network: DataFrame, suppliers: DataFrame, k: int = 20
) -> DataFrame:
    """Return the top `k` suppliers by in-degree."""
    inbound = network.groupBy(F.col(_TARGET).alias("supplier_id")).agg(
        F.count("*").alias("times_depended_on"),
        F.count_if(is_yes("is_critical_path")).alias("critical_path_count"),
        to_millions(total("annual_flow_usd")).alias("total_inflow_usd_m"),
    )
    return (
        suppliers.select(*SUPPLIER_SUMMARY_COLUMNS)
        .join(inbound, "supplier_id")
        .orderBy(*desc_with_tie_breakers("times_depended_on", "supplier_id"))
        .limit(k)
    )


def find_hubs(network: DataFrame, suppliers: DataFrame, k: int = 15) -> DataFrame:
    """Return the top `k` suppliers by total degree (incoming plus outgoing edges)."""
    return (
        suppliers.join(compute_degrees(network), "supplier_id", "left")
        .select(
            *SUPPLIER_SUMMARY_COLUMNS,
            zero_if_null("outgoing").alias("outgoing_links"),
            zero_if_null("incoming").alias("incoming_links"),
            zero_if_null(F.col("outgoing") + F.col("incoming")).alias("total_degree"),
            to_millions(zero_if_null("flow")).alias("total_flow_usd_m"),
        )
        .orderBy(*desc_with_tie_breakers("total_degree", "supplier_id"))
        .limit(k)
    )


def find_single_points_of_failure(
    suppliers: DataFrame,
    orders: DataFrame,
    disruptions: DataFrame,
    count_once: bool = False,
) -> DataFrame:
    """Return sole-source suppliers of Medium or High risk that have orders, sorted by spend descending.

    By default, order, spend and disruption totals reproduce the fan-out seen in reports that join orders directly to
    disruptions. The fan-out is applied as a multiplier, without performing the row-level join. With `count_once`,
    each order and disruption is counted once.
    """
    order_fanout = F.lit(1) if count_once else left_join_row_count("events")
    disruption_fanout = F.lit(1) if count_once else F.col("orders")
    return (
        suppliers.where(
            is_yes("is_sole_source") & F.col("risk_band").isin("Medium", "High")
        )
        .join(compute_order_totals(orders), "supplier_id")
        .join(compute_disruption_totals(disruptions), "supplier_id", "left")
        .select(
            "supplier_id",
            "supplier_name",
            "continent",
            "country_name",
            "tier",
            "category",
            "risk_band",
            "lead_time_days",
            (F.col("orders") * order_fanout).alias("total_orders"),
            to_millions(F.col("spend") * order_fanout).alias("spend_usd_m"),
            F.col("avg_defect").alias("avg_defect_pct"),
            (zero_if_null("events") * disruption_fanout).alias("past_disruptions"),
            F.lit(FAILURE_POINT_LABEL).alias("risk_label"),
        )
        .orderBy(*desc_with_tie_breakers("spend_usd_m", "supplier_id"))
    )


def _contains_like_pattern(text: Column, pattern: Column) -> Column:
    """Check whether a SQL LIKE pattern, with `_` and `%` wildcards, matches anywhere in `text`."""
    like_pattern = F.concat(
        F.lit("%"), F.replace(pattern, F.lit("!"), F.lit("!!")), F.lit("%")
    )
    has_wildcard = pattern.contains("_") | pattern.contains("%")
    return F.when(has_wildcard, F.like(text, like_pattern, F.lit("!"))).otherwise(
        text.contains(pattern)
    )


def find_dependency_chains(
    network: DataFrame, max_hops: int = 4, whole_ids: bool = False
) -> DataFrame:
    """Return one row per walk of up to `max_hops` edges that starts with a critical edge, including prefixes.

    By default, the path string omits the first edge's target, and cycle detection matches the next supplier's id as
    a LIKE pattern against that string, so SUP10 also excludes SUP1. With `whole_ids`, the path lists every supplier
    and cycle detection uses exact id matches.
    """
    edges = materialize(
        network.dropna(subset=[_SOURCE, _TARGET]).select(
            F.col(_SOURCE).alias("node"),
            F.col(_TARGET).alias("end_node"),
            "dependency_type",
            to_millions(F.col("annual_flow_usd")).alias("flow_usd_m"),
            "is_critical_path",
        )
    )
    end_node = F.col("end_node")
    path = F.array_join("trail", PATH_SEPARATOR)
    is_visited = (
        F.array_contains("trail", end_node)
        if whole_ids
        else _contains_like_pattern(path, end_node)
    )

    def extend_walks(walks: DataFrame) -> DataFrame:
        return walks.where(~is_visited).withColumn(
            "trail", F.concat("trail", F.array(end_node))
        )

    first_hop = edges.where(is_yes("is_critical_path")).withColumn(
        "trail", F.array("node")
    )
    walks_by_hop = [extend_walks(first_hop) if whole_ids else first_hop]
    while len(walks_by_hop) < max_hops:
        frontier = walks_by_hop[-1].select("trail", end_node.alias("node"))
        walks_by_hop.append(
            extend_walks(salted_many_to_many_join(frontier, edges, "node"))
        )
    return union_all(
        walks.select(
            F.col("trail")[0].alias("root"),
            F.lit(hop).alias("hop"),
            path.alias("path"),
            "end_node",
            "dependency_type",
            "flow_usd_m",
        )
        for hop, walks in enumerate(walks_by_hop, start=1)
    )


def _links(network: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select edges as `source` and `target`, dropping self-loops and null endpoints."""
    return network.where(F.col(_SOURCE) != F.col(_TARGET)).select(
        F.col(_SOURCE).alias("source"), F.col(_TARGET).alias("target"), *extra_cols
    )


def _select_nodes(suppliers: DataFrame) -> DataFrame:
    return suppliers.select(F.col("supplier_id").alias("node"))


def compute_disruption_reach(network: DataFrame, disruptions: DataFrame) -> DataFrame:
    """Return suppliers reachable from an unresolved critical disruption, with the hop count from the nearest origin."""
    unresolved_critical = disruptions.where(
        (F.col("severity") == "Critical") & is_unresolved()
    )
    reachable = graph.find_nearest_origins(
        _links(network), _select_nodes(unresolved_critical).dropna()
    )
    return reachable.select(
        F.col("node").alias("supplier_id"),
        "hops",
        F.col("origin").alias("nearest_origin"),
    )


def find_clusters(network: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Find the weakly connected components among known suppliers, each identified by its lowest supplier id."""
    nodes = _select_nodes(suppliers)
    components = graph.connected_components(
        graph.between(_links(network), nodes), nodes
    )
    return components.select(
        F.col("node").alias("supplier_id"),
        F.col("component").alias("cluster_id"),
        F.col("size").alias("cluster_size"),
    )


def compute_flow_centrality(
    network: DataFrame,
    suppliers: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute PageRank over known suppliers, weighting edges by annual flow. The scores sum to 1."""
    nodes = _select_nodes(suppliers)
    flow = F.col("annual_flow_usd")
    weighted_edges = graph.between(
        _links(network.where(flow > 0), flow.alias("weight")), nodes
    )
    ranks = graph.page_rank(weighted_edges, nodes, iterations, damping)
    return ranks.select(
        F.col("node").alias("supplier_id"), F.col("rank").alias("centrality")
    )

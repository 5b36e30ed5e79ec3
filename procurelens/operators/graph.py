"""Iterative graph algorithms as joins and aggregations. Edges have `source` and `target`, nodes have `node`.

Messages to high-degree nodes are combined map-side, and skewed joins are split (see `joins.lookup`). Intermediate
results are materialized to shared storage, so executor loss never restarts an algorithm from scratch, and each pass
releases the output of the previous one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.functions.exact import zero_if_null
from procurelens.operators.joins import (
    add_scalar_columns,
    fits_broadcast,
    lookup,
    union_all,
)
from procurelens.sources.scratch import materialize, materialize_and_release

_MAX_MATERIALIZED_PASSES = 8


def between(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the edges whose source and target are both in `nodes`."""
    for endpoint in ("source", "target"):
        edges = lookup(
            edges, nodes.select(F.col("node").alias(endpoint)), endpoint, "left_semi"
        )
    return edges


def _make_edge_joiner(edges: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Materialize the edges and return a function that joins each `node` of a DataFrame to its outgoing edges.

    A graph within the broadcast threshold is broadcast once, which saves a stage in every iteration.
    """
    out_edges = materialize(edges).withColumnRenamed("source", "node")
    if fits_broadcast(out_edges):
        return lambda nodes: nodes.join(F.broadcast(out_edges), "node")
    return lambda nodes: lookup(out_edges, nodes, "node", "inner")


def find_nearest_origins(
    edges: DataFrame, origins: DataFrame, hops_per_pass: int = 6
) -> DataFrame:
    """Run a multi-source breadth-first search from `origins` until no new nodes are reached.

    Returns `node`, its minimum distance in `hops`, and the lowest `origin` at that distance. Each pass advances
    several hops before its results are anti-joined with the visited nodes and materialized. Within a pass,
    zero-length self-loops retain the nodes found in earlier hops.
    """
    with_self_loops = edges.selectExpr(
        "stack(2, source, target, 1, target, target, 0) AS (source, target, length)"
    )
    join_edges = _make_edge_joiner(with_self_loops.distinct())
    frontier = materialize(
        origins.distinct().selectExpr(
            "node", "struct(0 AS hops, node AS origin) AS best"
        )
    )
    visited, depth = [frontier], 0
    while not frontier.isEmpty():
        for _ in range(hops_per_pass):
            frontier = (
                join_edges(frontier)
                .groupBy(F.col("target").alias("node"))
                .agg(
                    F.expr(
                        "min(struct(best.hops + length AS hops, best.origin AS origin)) AS best"
                    )
                )
            )
        depth += hops_per_pass
        visited.append(
            materialize(frontier.join(union_all(visited), "node", "left_anti"))
        )
        if len(visited) > _MAX_MATERIALIZED_PASSES:
            visited = [materialize_and_release(union_all(visited), *visited)]
        frontier = visited[-1].where(F.col("best.hops") == depth)
    return union_all(visited).select("node", "best.*")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add `lowest`, the minimum id among each edge's source and all targets of that source."""
    min_neighbours = edges.groupBy("source").agg(
        F.least(F.min("target"), "source").alias("lowest")
    )
    return lookup(edges, min_neighbours, "source", "inner", max_salts=1)


def _run_star_steps(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step over edges directed from the higher id to the lower."""
    bidirectional_edges = edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)"
    )
    large_star = (
        _with_min_neighbour(bidirectional_edges)
        .where(F.col("target") > F.col("source"))
        .select(F.col("target").alias("source"), F.col("lowest").alias("target"))
        .distinct()
    )
    member = F.when(F.col("target") == F.col("lowest"), F.col("source")).otherwise(
        F.col("target")
    )
    return (
        _with_min_neighbour(large_star)
        .select(member.alias("source"), F.col("lowest").alias("target"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has no other incident edge."""
    return (
        edges.select(F.posexplode(F.array("source", "target")).alias("side", "node"))
        .groupBy("node")
        .agg(F.min("side").alias("side"), F.count("*").alias("edges"))
        .where("side = 0 AND edges > 1")
        .isEmpty()
    )


def find_component_members(edges: DataFrame) -> DataFrame:
    """Return each `node` connected to a lower id by undirected edges, with the lowest such id as its `component`.

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond",
    2014), which takes O(log^2 n) passes regardless of graph diameter and never increases the edge count.
    """
    edges = edges.where(F.col("source") != F.col("target"))
    stars = materialize(
        edges.select(
            F.greatest("source", "target").alias("source"),
            F.least("source", "target").alias("target"),
        ).distinct()
    )
    while not _is_star_forest(stars):
        stars = materialize_and_release(_run_star_steps(stars), stars)
    return stars.select(
        F.col("source").alias("node"), F.col("target").alias("component")
    )


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Label each `node` with the lowest id in its undirected `component` and the component's `size`."""
    members = find_component_members(edges)
    sizes = members.groupBy("component").agg(F.count("*").alias("others"))
    labelled = nodes.join(members, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    return lookup(labelled, sizes, "component").select(
        "node", "component", (zero_if_null("others") + 1).alias("size")
    )


def _build_transition_matrix(
    edges: DataFrame, nodes: DataFrame, num_nodes: int, damping: float
) -> DataFrame:
    """Compute the `share` of a source's mass sent to each target per iteration, including a virtual teleport node.

    The teleport node's id is null. All ids are wrapped in a struct to make the joins null-safe.
    """
    merged_edges = materialize(
        edges.groupBy("source", "target").agg(
            F.sum("weight").cast("double").alias("weight")
        )
    )
    out_weights = merged_edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    edge_shares = lookup(merged_edges, out_weights, "source", "inner").select(
        "source",
        "target",
        (damping * F.col("weight") / F.col("outflow")).alias("share"),
    )
    teleport_prob = F.when(F.col("outflow").isNull(), 1.0).otherwise(1 - damping)
    teleport_shares = (
        nodes.toDF("source")
        .join(out_weights, "source", "left")
        .select("source", (teleport_prob / num_nodes).alias("share"))
    )
    return (
        union_all([edge_shares, teleport_shares])
        .selectExpr("explode(array(source, NULL)) AS itself_or_pool", "target", "share")
        .groupBy(
            F.expr("struct(itself_or_pool AS id) AS source"),
            F.expr("struct(target AS id) AS target"),
        )
        .agg(F.sum("share").alias("share"))
    )


def page_rank(
    edges: DataFrame,
    nodes: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    steps_per_pass: int = 7,
) -> DataFrame:
    """Compute the PageRank `rank` of each `node` for a fixed number of iterations over edges with a positive `weight`.

    Mass that a node does not send along its edges is distributed uniformly over all nodes. A direct implementation
    needs a global sum in every iteration. Instead, a virtual teleport node (`pool`) collects that mass and holds the
    uniform per-node share; it propagates what all nodes combined would propagate of that share. Each iteration is
    then one join and one aggregation, and a node's rank is its own mass plus the teleport node's.
    """
    nodes = materialize(nodes)
    num_nodes = max(nodes.count(), 1)
    join_edges = _make_edge_joiner(
        _build_transition_matrix(edges, nodes, num_nodes, damping)
    )
    teleport_id = F.struct(F.lit(None).cast(nodes.schema["node"].dataType).alias("id"))
    masses = nodes.sparkSession.range(1, numPartitions=1).select(
        teleport_id.alias("node"), F.lit(1 / num_nodes).alias("mass")
    )
    last_pass = masses
    for step in range(1, iterations + 1):
        masses = (
            join_edges(masses)
            .groupBy(F.col("target").alias("node"))
            .agg(F.expr("sum(mass * share) AS mass"))
        )
        if step % steps_per_pass == 0 or step == iterations:
            masses = last_pass = materialize_and_release(masses, last_pass)
    masses = masses.selectExpr("node.id AS node", "mass")
    teleport_mass = masses.where("node IS NULL").agg(F.sum("mass").alias("pool"))
    rank = zero_if_null("mass") + F.col("pool")
    return add_scalar_columns(nodes.join(masses, "node", "left"), teleport_mass).select(
        "node", rank.alias("rank")
    )

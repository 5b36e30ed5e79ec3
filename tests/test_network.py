"""Test dependency chains on hand-computed cases and graph algorithms against reference implementations."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from procurelens.operators import graph, network
from procurelens.schema import DISRUPTIONS, NETWORK, SUPPLIERS
from tests.support import assert_same_rows, collect_column, make_df, collect_rows

NODES = [f"S{i}" for i in range(120)]


def make_edges_df(spark, edges, critical=()):
    return make_df(
        spark,
        NETWORK,
        [
            {
                "source_supplier_id": source,
                "target_supplier_id": target,
                "annual_flow_usd": flow[0] if flow else None,
                "is_critical_path": "Y" if (source, target) in critical else "N",
            }
            for source, target, *flow in edges
        ],
    )


@pytest.fixture(scope="module")
def tangle():
    """A graph with a long chain of shuffled IDs, a hub, cycles, parallel edges, self-loops and dangling edges."""
    rng = random.Random(3)
    shuffled = rng.sample(NODES, len(NODES))
    chain, others = shuffled[:30], shuffled[30:110]
    edges = list(zip(chain, chain[1:])) + [(node, others[0]) for node in others[:35]]
    edges += [(rng.choice(others), rng.choice(others)) for _ in range(60)]
    edges += edges[-5:] + [
        (None, others[1]),
        (others[2], None),
        (others[0], "stranger"),
        ("stranger", shuffled[-1]),
    ]
    return (
        chain,
        others,
        [(*edge, rng.choice([0, -5, 1, 10, 250.5, None])) for edge in edges],
    )


@pytest.mark.parametrize(
    ("edges", "whole_ids", "paths"),
    [
        ([("A", "B"), ("B", "C"), ("C", "B")], False, ["A", "A -> C", "A -> C -> B"]),
        ([("A", "B"), ("B", "C"), ("C", "B")], True, ["A -> B", "A -> B -> C"]),
        ([("S10", "S2"), ("S2", "S1")], False, ["S10"]),
        ([("S10", "S2"), ("S2", "S1")], True, ["S10 -> S2", "S10 -> S2 -> S1"]),
        ([("AB", "C"), ("C", "A_"), ("C", "%")], False, ["AB"]),
        (
            [("AB", "C"), ("C", "B_"), ("C", "A\\%"), ("C", "A!_")],
            False,
            ["AB", "AB -> A!_", "AB -> A\\%", "AB -> B_"],
        ),
        ([("A\\\n!B", "C"), ("C", "A\\_!%B")], False, ["A\\\n!B"]),
        (
            [("AB", "C"), ("C", "A_"), ("C", "%")],
            True,
            ["AB -> C", "AB -> C -> %", "AB -> C -> A_"],
        ),
    ],
)
def test_cycle_detection(spark, edges, whole_ids, paths):
    chains_df = network.find_dependency_chains(
        make_edges_df(spark, edges, critical=edges[:1]), whole_ids=whole_ids
    )
    assert sorted(collect_column(chains_df, "path")) == paths


def test_disruption_reach_matches_bfs_from_each_origin(spark, tangle):
    chain, others, edges = tangle
    origins = [chain[0], others[5], others[6], others[40], "isolated"]
    expected = {}
    for origin in origins:
        seen, frontier, hops = set(), {origin}, 0
        while frontier:
            expected |= {
                node: min(expected.get(node, (hops, origin)), (hops, origin))
                for node in frontier
            }
            seen |= frontier
            frontier, hops = {
                target for source, target, _ in edges if source in frontier and target
            } - seen, hops + 1
    events = [
        {"supplier_id": origin, "severity": "Critical", "is_resolved": "N"}
        for origin in [*origins, None]
    ]
    events += [{"supplier_id": chain[9], "severity": "Critical", "is_resolved": "Y"}]
    reach_df = network.compute_disruption_reach(
        make_edges_df(spark, edges), make_df(spark, DISRUPTIONS, events * 2)
    )
    assert_same_rows(
        collect_rows(reach_df), [(node, *nearest) for node, nearest in expected.items()]
    )
    assert expected[chain[-1]] == (29, chain[0])


def test_multi_pass_search_reaches_all_nodes(spark, as_if_large):
    cycle_df = spark.range(12).selectExpr("id AS source", "(id + 1) % 12 AS target")
    reached_df = graph.find_nearest_origins(
        cycle_df, spark.range(1).toDF("node"), hops_per_pass=1
    )
    assert_same_rows(collect_rows(reached_df), [(node, node, 0) for node in range(12)])


def test_clusters_match_connected_components(spark, tangle, as_if_large):
    components = {node: {node} for node in NODES}
    for source, target, _ in tangle[2]:
        if source in components and target in components:
            merged = components[source] | components[target]
            components |= dict.fromkeys(merged, merged)
    suppliers_df = make_df(spark, SUPPLIERS, [{"supplier_id": node} for node in NODES])
    clusters_df = network.find_clusters(make_edges_df(spark, tangle[2]), suppliers_df)
    assert_same_rows(
        collect_rows(clusters_df),
        [(node, min(nodes), len(nodes)) for node, nodes in components.items()],
    )


@pytest.mark.parametrize("iterations", [0, 3, 20])
def test_centrality_matches_pagerank_power_iteration(spark, tangle, iterations):
    flows = Counter()
    for source, target, flow in tangle[2]:
        if source in NODES and target in NODES and source != target and (flow or 0) > 0:
            flows[NODES.index(source), NODES.index(target)] += flow
    transition_matrix = np.zeros((len(NODES), len(NODES)))
    transition_matrix[tuple(zip(*flows))] = list(flows.values())
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    ranks = np.full(len(NODES), 1 / len(NODES))
    for _ in range(iterations):
        ranks = 0.15 / len(NODES) + 0.85 * ranks @ transition_matrix
    suppliers_df = make_df(spark, SUPPLIERS, [{"supplier_id": node} for node in NODES])
    centrality_df = network.compute_flow_centrality(
        make_edges_df(spark, tangle[2]), suppliers_df, iterations
    )
    assert_same_rows(collect_rows(centrality_df), zip(NODES, ranks.tolist()))

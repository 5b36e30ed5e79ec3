"""Supplier network reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procurelens.operators import network
from procurelens.sources.star import read_star


def network_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 suppliers by in-degree."""
    star = read_star(spark, data_dir)
    return network.find_bottlenecks(star.network, star.suppliers)


def network_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 suppliers by total degree (incoming plus outgoing edges)."""
    star = read_star(spark, data_dir)
    return network.find_hubs(star.network, star.suppliers)


def single_points_of_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return medium- and high-risk sole-source suppliers.

    Join fan-out inflates the totals: each of a supplier's order-disruption pairs is counted.
    """
    star = read_star(spark, data_dir)
    return network.find_single_points_of_failure(
        star.suppliers, star.orders, star.disruptions
    )


def single_points_of_failure_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return medium- and high-risk sole-source suppliers, counting each order and disruption once."""
    star = read_star(spark, data_dir)
    return network.find_single_points_of_failure(
        star.suppliers, star.orders, star.disruptions, count_once=True
    )


def dependency_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chains of up to four hops that start from a critical edge.

    The path omits the first edge's target, and cycle detection uses substring matching on the path.
    """
    return network.find_dependency_chains(read_star(spark, data_dir).network)


def dependency_chains_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all acyclic chains of up to four hops that start from a critical edge, with their full paths."""
    return network.find_dependency_chains(
        read_star(spark, data_dir).network, whole_ids=True
    )


def disruption_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier reachable from an unresolved critical disruption, with its minimum hop count."""
    star = read_star(spark, data_dir)
    return network.compute_disruption_reach(star.network, star.disruptions)


def supplier_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components of the supplier dependency graph."""
    star = read_star(spark, data_dir)
    return network.find_clusters(star.network, star.suppliers)


def supplier_flow_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each supplier's PageRank centrality, weighting edges by annual flow in USD."""
    star = read_star(spark, data_dir)
    return network.compute_flow_centrality(star.network, star.suppliers)

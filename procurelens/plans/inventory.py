"""Inventory reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procurelens.operators import inventory
from procurelens.sources.star import read_star


def inventory_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 understocked or shortage-risk inventory records with the fewest days of stock."""
    star = read_star(spark, data_dir)
    return inventory.find_bottlenecks(star.inventory, star.plants, star.products)


def plant_inventory_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize shortage flags, records below the reorder point and stock cover by plant."""
    star = read_star(spark, data_dir)
    return inventory.summarize_plant_health(star.inventory, star.plants)


def plant_bottleneck_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count understocked and shortage-risk inventory records by plant name."""
    star = read_star(spark, data_dir)
    return inventory.count_bottlenecks_by_plant(star.inventory, star.plants)


def shortage_by_criticality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate shortage risk by plant, product category and criticality."""
    star = read_star(spark, data_dir)
    return inventory.compute_shortage_by_criticality(
        star.inventory, star.plants, star.products
    )


def replenishment_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inventory records below their reorder point, with one row per delivered order of the product."""
    star = read_star(spark, data_dir)
    return inventory.build_replenishment_list(
        star.inventory, star.plants, star.products, star.orders, star.suppliers
    )


def replenishment_list_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inventory records below their reorder point, with one row per supplier that delivered the product."""
    star = read_star(spark, data_dir)
    return inventory.build_replenishment_list(
        star.inventory,
        star.plants,
        star.products,
        star.orders,
        star.suppliers,
        count_once=True,
    )


def stock_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each inventory record's stock cover quartile and percent rank within its plant."""
    return inventory.compute_stock_quartiles(read_star(spark, data_dir).inventory)


def stock_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inventory record's stock level and reorder point, with plant name and product criticality."""
    star = read_star(spark, data_dir)
    return inventory.build_stock_position(star.inventory, star.plants, star.products)


def stock_cover_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of days of stock with 30 equal-width bins, along with the median."""
    return inventory.compute_stock_cover_histogram(stock_position(spark, data_dir))


def inventory_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six inventory health KPIs."""
    return inventory.compute_kpis(stock_position(spark, data_dir))


def plant_shortage_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plant's current shortages, inbound supply and the inbound units from disrupted suppliers."""
    star = read_star(spark, data_dir)
    return inventory.build_shortage_review(
        star.inventory, star.plants, star.products, star.orders, star.disruptions
    )

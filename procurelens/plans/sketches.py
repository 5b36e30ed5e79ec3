"""Approximate reports with documented error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procurelens.operators import sketches
from procurelens.schema import ORDERS
from procurelens.sources.star import read_raw, read_star


def approx_order_value_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median order value and high-value cutoff, overall and per year, within a rank error of 0.001."""
    return sketches.estimate_order_value_cutoffs(read_star(spark, data_dir).orders)


def approx_stock_cover_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate days-of-stock quartiles per plant, within a rank error of 0.001."""
    return sketches.estimate_stock_cover_quartiles(read_star(spark, data_dir).inventory)


def approx_sourcing_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct supplier and product counts per plant and year, within a relative error of 5%."""
    return sketches.estimate_sourcing_breadth(read_raw(spark, data_dir, ORDERS))

"""Approximate aggregations that use mergeable sketches to avoid a sort or an exact distinct count."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _approx_quantiles(
    column: str, quantiles: Mapping[str, float], rank_error: float
) -> list[Column]:
    """Estimate all `quantiles` from one sketch, built at 10x the requested accuracy to allow for merge error."""
    estimates = F.approx_percentile(
        F.col(column).cast("double"), list(quantiles.values()), round(10 / rank_error)
    )
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def estimate_order_value_cutoffs(
    orders: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median order value and the high-value cutoff (0.9 quantile), overall and per fiscal year."""
    return (
        orders.select(
            "total_value_usd",
            F.explode(F.expr("array('all', string(fiscal_year))")).alias("scope"),
        )
        .dropna()
        .groupBy("scope")
        .agg(
            F.count("*").alias("orders"),
            *_approx_quantiles(
                "total_value_usd",
                {"median_value": 0.5, "high_value_cut": 0.9},
                rank_error,
            ),
        )
    )


def estimate_stock_cover_quartiles(
    inventory: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the quartiles of `days_of_stock` for each plant."""
    quartiles = {"q1_days": 0.25, "median_days": 0.5, "q3_days": 0.75}
    return (
        inventory.where(F.col("days_of_stock").isNotNull())
        .groupBy("plant_id")
        .agg(
            F.count("*").alias("line_count"),
            *_approx_quantiles("days_of_stock", quartiles, rank_error),
        )
    )


def estimate_sourcing_breadth(orders: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct supplier and product counts per plant and fiscal year.

    HyperLogLog with 2^14 registers has a standard error of 0.8%. Duplicates do not affect the result, so the input
    need not be deduplicated.
    """

    def estimate_distinct_count(column: str) -> Column:
        # Hash the IDs first: the sketch ignores empty strings, which count as valid IDs here.
        hashed_ids = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashed_ids, precision_bits))

    return orders.groupBy("plant_id", "fiscal_year").agg(
        estimate_distinct_count("supplier_id").alias("approx_suppliers"),
        estimate_distinct_count("product_id").alias("approx_products"),
    )

"""Summary tables for exploratory analysis and charts of late deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelens.functions.exact import (
    RoundingMode,
    zero_if_null,
    percent,
    total,
    sum_or_zero,
)
from procurelens.operators.joins import lookup
from procurelens.schema import RISK_BANDS
from procurelens.sources.literals import literal_table
from procurelens.sources.scratch import materialize

CORRELATION_FEATURES = (
    "delay_days",
    "defect_rate_pct",
    "total_value_usd",
    "lead_time_days",
    "otd",
    "quality",
    "composite",
    "incidents",
    "n_disruptions",
    "disruption_loss",
    "is_late",
)


def count_delivery_outcomes(labelled_orders: DataFrame) -> DataFrame:
    """Count on-time and late orders. Always returns two rows."""
    return labelled_orders.selectExpr(
        "count_if(is_late = 0) AS on_time", "count_if(is_late = 1) AS late"
    ).selectExpr(
        "stack(2, 0, 'On-Time', on_time, 1, 'Late', late) AS (is_late, outcome, orders)"
    )


def late_by_category(
    labelled_orders: DataFrame, suppliers: DataFrame, digits: int = 1
) -> DataFrame:
    """Aggregate orders, late orders and order value per non-null supplier category."""
    supplier_totals = labelled_orders.groupBy("supplier_id").agg(
        F.count("*").alias("orders"),
        F.sum("is_late").alias("late"),
        total("total_value_usd").alias("value"),
    )
    return (
        supplier_totals.join(
            suppliers.select("supplier_id", "category").dropna(), "supplier_id"
        )
        .groupBy("category")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("late").alias("late_orders"),
            percent(F.sum("late"), F.sum("orders"), digits, RoundingMode.EVEN).alias(
                "late_pct"
            ),
            sum_or_zero("value").alias("total_value_usd"),
        )
        .orderBy("category")
    )


def late_by_year(labelled_orders: DataFrame) -> DataFrame:
    """Count late and on-time orders by the stored `fiscal_year` column, excluding null years."""
    order_count = F.count("*")
    late_count = F.sum("is_late")
    return (
        labelled_orders.dropna(subset="fiscal_year")
        .groupBy("fiscal_year")
        .agg(
            order_count.alias("orders"),
            late_count.alias("late_orders"),
            (order_count - late_count).alias("on_time_orders"),
            percent(late_count, order_count, 1, RoundingMode.EVEN).alias("late_pct"),
        )
        .orderBy("fiscal_year")
    )


def risk_band_distribution(suppliers: DataFrame) -> DataFrame:
    """Count suppliers per risk band. Always returns three rows."""
    counts = [F.count_if(F.col("risk_band") == band).alias(band) for band in RISK_BANDS]
    return suppliers.agg(*counts).unpivot(
        [], list(RISK_BANDS), "risk_band", "suppliers"
    )


def _compute_moments_by_null_pattern(
    df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute the row count `n`, column `means` and ranges, and sums of centred cross `products` per null pattern."""
    aliases = [f"x{index}" for index in range(len(columns))]
    values = df.selectExpr(
        *[f"double({column}) AS {alias}" for column, alias in zip(columns, aliases)],
        " + ".join(
            f"if({column} IS NULL, {2**index}L, 0)"
            for index, column in enumerate(columns)
        )
        + " AS pattern",
    )
    agg_fns = {"means": "avg", "lows": "min", "highs": "max"}
    stats = materialize(
        values.groupBy("pattern").agg(
            F.count("*").alias("n"),
            *[
                F.expr(f"array({', '.join(f'{fn}({x})' for x in aliases)}) AS {name}")
                for name, fn in agg_fns.items()
            ],
        )
    )
    centred = lookup(values, stats, "pattern").selectExpr(
        "pattern",
        *[
            f"coalesce({x} - means[{index}], 0) AS {x}"
            for index, x in enumerate(aliases)
        ],
    )
    rows = [
        f"array({', '.join(f'sum({x} * {y})' for y in aliases[: index + 1])})"
        for index, x in enumerate(aliases)
    ]
    return stats.join(
        centred.groupBy("pattern").agg(F.expr(f"array({', '.join(rows)}) AS products")),
        "pattern",
    )


def compute_correlation_matrix(
    df: DataFrame, columns: Sequence[str] = CORRELATION_FEATURES
) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of up to 63 columns, using pairwise-complete rows.

    The correlation is null if either column is constant on those rows. Rows with the same null pattern contribute to
    the same pairs, so moments are computed per pattern in two passes and then merged for each pair.
    """

    def mean_offset(mean_col: str) -> Column:
        pair_window = Window.partitionBy("i", "j")
        return F.col(mean_col) - F.sum(F.col("n") * F.col(mean_col)).over(
            pair_window
        ) / F.sum("n").over(pair_window)

    pearson_sql = """try_divide(sum(products[i][j] + n * dx * dy),
                            sqrt(sum(products[i][i] + n * dx * dx) * sum(products[j][j] + n * dy * dy)))"""
    has_variance_sql = "min(lows[i]) < max(highs[i]) AND min(lows[j]) < max(highs[j])"
    lower_triangle = (
        _compute_moments_by_null_pattern(df, columns)
        .selectExpr("*", "posexplode(means) AS (i, mean_x)")
        .selectExpr("*", "posexplode(means) AS (j, mean_y)")
        .where("j <= i AND mean_x IS NOT NULL AND mean_y IS NOT NULL")
        .withColumns({"dx": mean_offset("mean_x"), "dy": mean_offset("mean_y")})
        .groupBy("i", "j")
        .agg(
            F.sum("n").alias("pair_rows"),
            F.expr(
                f"if({has_variance_sql}, greatest(-1, least(1, {pearson_sql})), NULL)"
            ).alias("correlation"),
        )
    )
    feature_pairs = literal_table(
        df.sparkSession,
        [
            (a, b, max(i, j), min(i, j))
            for i, a in enumerate(columns)
            for j, b in enumerate(columns)
        ],
        "feature_a string, feature_b string, i int, j int",
    )
    return feature_pairs.join(lower_triangle, ["i", "j"], "left").select(
        "feature_a",
        "feature_b",
        zero_if_null("pair_rows").alias("pair_rows"),
        "correlation",
    )

"""Dimension tables derived from the fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.operators.joins import lookup
from procurelens.operators.ordering import with_row_index


def date_dimension(orders: DataFrame) -> DataFrame:
    """Build one row per day from the first to the last order date, with its calendar and ISO 8601 periods.

    The dates are generated in a single task; the row count is bounded by the date range.
    """
    day = F.col("calendar_date")
    return (
        orders.agg(F.sequence(F.min("order_date"), F.max("order_date")).alias("days"))
        .select(F.explode("days").alias("calendar_date"))
        .select(
            day,
            F.year(day).alias("calendar_year"),
            F.quarter(day).alias("calendar_quarter"),
            F.month(day).alias("calendar_month"),
            F.weekofyear(day).alias("iso_week"),
            F.extract(F.lit("YEAROFWEEK"), day).alias("iso_year"),
        )
    )


def disruption_type_dimension(disruptions: DataFrame) -> DataFrame:
    """Return the distinct non-null disruption types, with surrogate keys assigned from 1 in code point order."""
    types = with_row_index(
        disruptions.select("disruption_type").dropna().distinct(), ["disruption_type"]
    )
    return types.select(
        (F.col("position") + 1).cast("int").alias("disruption_type_id"),
        "disruption_type",
    )


def with_type_id(disruptions: DataFrame, types: DataFrame) -> DataFrame:
    """Add `disruption_type_id` to the disruptions; it is null where the type is null."""
    return lookup(disruptions, types, "disruption_type").select(
        *disruptions.columns, "disruption_type_id"
    )

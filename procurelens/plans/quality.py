"""Read-only data quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procurelens.operators import quality
from procurelens.operators.joins import union_all
from procurelens.schema import STAR_TABLES
from procurelens.sources.star import read_checked_star, read_table


def invalid_date_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders and disruptions whose dates are inconsistent with each other or with their fiscal period."""
    return union_all(
        quality.find_invalid_dates(read_table(spark, data_dir, table), table)
        for table in quality.DATED_TABLES
    )


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates and rows with missing values, overlong strings, invalid values or dates, or duplicate IDs per table."""
    raw_tables = read_checked_star(spark, data_dir)
    return union_all(
        quality.profile_table(raw_tables[table], table) for table in STAR_TABLES
    )

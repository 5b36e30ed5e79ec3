"""Jobs that derive the dimension tables not provided by the sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.operators import dimensions
from procurelens.schema import DISRUPTIONS, ORDERS
from procurelens.sources import files
from procurelens.sources.scratch import new_scratch_path
from procurelens.sources.star import read_raw, read_table


def date_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return `dim_date`, the date dimension covering all order dates."""
    dates_df = dimensions.date_dimension(read_raw(spark, data_dir, ORDERS))
    return files.publish_parquet(
        dates_df, output_dir or new_scratch_path(spark, "dimensions"), "dim_date"
    )


def disruption_type_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `dim_disruption_type` and the disruptions with their type id; return the event count per type."""
    output_dir = output_dir or new_scratch_path(spark, "dimensions")
    types_df = dimensions.disruption_type_dimension(
        read_raw(spark, data_dir, DISRUPTIONS)
    )
    types_df = files.publish_parquet(types_df, output_dir, "dim_disruption_type")
    disruptions_df = dimensions.with_type_id(
        read_table(spark, data_dir, DISRUPTIONS), types_df
    )
    disruptions_df = files.publish_parquet(
        disruptions_df, output_dir, "fact_disruptions_keyed"
    )
    event_counts = disruptions_df.groupBy("disruption_type_id").agg(
        F.count("*").alias("events")
    )
    return types_df.join(event_counts, "disruption_type_id").orderBy(
        "disruption_type_id"
    )

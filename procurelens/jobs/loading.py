"""Load the star schema into persistent, typed tables that can be queried by name.

The output directory can itself be used as a source directory. Reports that read it skip deduplication.

`single_line` lists the CSV tables with no quoted line breaks, whose files can be split across tasks.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from procurelens.errors import OutputConflictError
from procurelens.operators import quality
from procurelens.operators.joins import union_all
from procurelens.schema import DIMENSIONS, FACTS, STAR_TABLES, Table
from procurelens.session import run_concurrently, limit_codegen_method_size
from procurelens.sources import files
from procurelens.sources.catalog import register_tables
from procurelens.sources.layout import conform_to_schema
from procurelens.sources.literals import literal_table
from procurelens.sources.scratch import (
    COMPRESSION_OPTIONS,
    materialize,
    new_scratch_path,
)
from procurelens.sources.star import read_with_source_columns, store_table

QUARANTINE = "quarantine"


def open_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    single_line: Collection[str] = (),
) -> dict[Table, DataFrame]:
    """Open all eight source tables and validate their schemas before any stored table is overwritten."""
    if files.qualify_path(spark, data_dir) == files.qualify_path(spark, output_dir):
        raise OutputConflictError("a load cannot write to the folder that it reads")

    def open_source(table: Table) -> DataFrame:
        return conform_to_schema(
            read_with_source_columns(spark, data_dir, table, table.name in single_line),
            table,
        )

    return dict(
        zip(
            STAR_TABLES,
            run_concurrently(
                spark, *[partial(open_source, table) for table in STAR_TABLES]
            ),
        )
    )


def create_star_schema(
    spark: SparkSession, output_dir: str, database: str | None = None
) -> None:
    """Create or replace the eight tables as empty, typed tables ready for `INSERT INTO`."""
    for table in STAR_TABLES:
        store_table(literal_table(spark, [], table.schema), output_dir, table)
    register_tables(spark, output_dir, database)


def load_star_schema(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    single_line: Collection[str] = (),
) -> DataFrame:
    """Load the eight CSV or Parquet tables with their declared types, dropping only exact duplicate rows.

    Returns one row per table and column: rows read, rows loaded, and the stored column's null and distinct counts.
    """
    output_dir = output_dir or new_scratch_path(spark, "star")
    sources = open_sources(spark, data_dir, output_dir, single_line)

    def load_table(table: Table) -> tuple[DataFrame, int]:
        observation = Observation()
        df = quality.deduplicate_with_counts(sources[table]).observe(
            observation, F.sum("copies").alias("rows_read")
        )
        return (
            store_table(df.drop("copies"), output_dir, table),
            observation.get.get("rows_read") or 0,
        )

    loaded = dict(
        zip(
            STAR_TABLES,
            run_concurrently(
                spark, *[partial(load_table, table) for table in STAR_TABLES]
            ),
        )
    )
    register_tables(spark, output_dir, database)
    rows_read = literal_table(
        spark,
        [(table.name, count) for table, (_, count) in loaded.items()],
        "table_name string, rows_read bigint",
    )
    profile = quality.profile_columns(
        {table: stored_df for table, (stored_df, _) in loaded.items()}
    )
    return profile.join(rows_read, "table_name").selectExpr(
        "table_name",
        "column_name",
        "rows_read",
        "row_count AS rows_loaded",
        "null_values",
        "distinct_values",
    )


def validated_star_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    single_line: Collection[str] = (),
) -> DataFrame:
    """Load rows that pass all declared rules and write the rest, unmodified, to `quarantine/<table>` with a reason.

    Dimensions load first because facts may only reference accepted rows. Returns row counts per table and outcome.
    """
    output_dir = output_dir or new_scratch_path(spark, "validated-star")
    sources = open_sources(spark, data_dir, output_dir, single_line)
    quarantine_dir = files.join_path(output_dir, QUARANTINE)
    accepted: dict[Table, DataFrame] = {}
    rejected: dict[Table, DataFrame] = {}

    def load_table(table: Table) -> None:
        validated_df = quality.with_validation_outcome(
            materialize(sources[table].distinct(), COMPRESSION_OPTIONS), table, accepted
        )
        is_accepted = F.col("outcome") == quality.ACCEPTED
        accepted[table] = store_table(
            validated_df.where(is_accepted).drop("outcome"), output_dir, table
        )
        rejected[table] = files.publish_parquet(
            validated_df.where(~is_accepted), quarantine_dir, table.name
        )

    with limit_codegen_method_size(spark):
        for tables in (DIMENSIONS, FACTS):
            run_concurrently(spark, *[partial(load_table, table) for table in tables])
    register_tables(spark, output_dir, database)
    outcomes = union_all(
        df.select(F.lit(table.name).alias("table_name"), "outcome")
        for table in STAR_TABLES
        for df in (
            accepted[table].withColumn("outcome", F.lit(quality.ACCEPTED)),
            rejected[table],
        )
    )
    return outcomes.groupBy("table_name", "outcome").agg(
        F.count("*").alias("row_count")
    )

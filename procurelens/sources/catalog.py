"""Register the star schema and published datasets in the Spark catalog."""

from __future__ import annotations

from pyspark.sql import SparkSession

from procurelens.errors import MissingInputError, OutputConflictError
from procurelens.schema import STAR_TABLES
from procurelens.sources import files
from procurelens.sources.star import StarSchema, find_table_path


def register_views(star: StarSchema) -> None:
    """Create or replace a temporary view for each star schema table."""
    for table in STAR_TABLES:
        star[table].createOrReplaceTempView(table.name)


def register_published(spark: SparkSession, folder: str) -> list[str]:
    """Create or replace a typed temporary view for each CSV table published in `folder`, and return the view names."""
    dataset_names = files.list_committed_datasets(spark, folder)
    if not dataset_names:
        raise MissingInputError(f"{folder} holds no published table")
    for name in dataset_names:
        files.read_published_csv(
            spark, files.join_path(folder, name)
        ).createOrReplaceTempView(name)
    return dataset_names


def register_tables(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> None:
    """Drop and recreate the star schema tables, with explicit schemas, over the Parquet data in `data_dir`.

    `database` must exist and defaults to the current database. The tables are external, so dropping one preserves
    its files. If any name belongs to a managed table, this raises before dropping anything to prevent data loss.
    """
    qualified_names = {
        table: f"{database or spark.catalog.currentDatabase()}.{table.name}"
        for table in STAR_TABLES
    }
    for name in qualified_names.values():
        if (
            spark.catalog.tableExists(name)
            and spark.catalog.getTable(name).tableType == "MANAGED"
        ):
            raise OutputConflictError(
                f"{name} is a managed table; drop it yourself or name another database"
            )
    for table, name in qualified_names.items():
        if database is None:
            # A temporary view with the same name would shadow the new table.
            spark.catalog.dropTempView(table.name)
        path = files.qualify_path(spark, find_table_path(spark, data_dir, table))
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": name})
        spark.catalog.createTable(name, path, "parquet", table.schema)

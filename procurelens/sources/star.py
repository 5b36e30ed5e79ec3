"""Read and write source tables stored as `<table>.parquet` or `<table>.csv` (a file or a folder of files)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from procurelens import schema
from procurelens.errors import MissingInputError
from procurelens.functions.text import snake_case
from procurelens.schema import Table
from procurelens.sources import files
from procurelens.sources.layout import conform_to_schema, require_schema

# Marker file for tables without duplicate rows. It stores a fingerprint of the files, so any change invalidates it.
_DEDUPLICATED_MARKER = "_DEDUPLICATED"


class StarSchema:
    """The eight star schema tables, each loaded lazily on first access."""

    def __init__(
        self,
        open_table: Callable[[Table], DataFrame],
        open_with_duplicates: Callable[[Table], DataFrame | None] = lambda table: None,
    ) -> None:
        self._open_table = open_table
        self._open_with_repeats = open_with_duplicates
        self._opened: dict[Table, DataFrame] = {}

    def __getitem__(self, table: Table) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._open_table(table)
        return self._opened[table]

    def with_repeats(self, table: Table) -> DataFrame | None:
        """Return the raw table for callers that deduplicate it themselves, or None if it needs no deduplication."""
        return self._open_with_repeats(table)

    @property
    def suppliers(self) -> DataFrame:
        return self[schema.SUPPLIERS]

    @property
    def products(self) -> DataFrame:
        return self[schema.PRODUCTS]

    @property
    def plants(self) -> DataFrame:
        return self[schema.PLANTS]

    @property
    def orders(self) -> DataFrame:
        return self[schema.ORDERS]

    @property
    def scorecards(self) -> DataFrame:
        return self[schema.SCORECARDS]

    @property
    def disruptions(self) -> DataFrame:
        return self[schema.DISRUPTIONS]

    @property
    def inventory(self) -> DataFrame:
        return self[schema.INVENTORY]

    @property
    def network(self) -> DataFrame:
        return self[schema.NETWORK]


def find_table_path(spark: SparkSession, data_dir: str, table: Table) -> str:
    """Return the path of a source table, preferring Parquet over CSV if both exist."""
    for suffix in ("parquet", "csv"):
        path = files.join_path(data_dir, f"{table.name}.{suffix}")
        if files.exists(spark, path):
            return path
    raise MissingInputError(
        f"{data_dir} holds neither {table.name}.parquet nor {table.name}.csv"
    )


def read_with_source_columns(
    spark: SparkSession, data_dir: str, table: Table, single_line: bool = False
) -> DataFrame:
    """Read all rows and columns present in a table's source files, for validation and ingestion jobs.

    CSV columns may be in any order. Their names are normalized to snake_case, and declared columns are parsed as
    their declared type. See `files.read_csv` for `single_line`.
    """
    path = find_table_path(spark, data_dir, table)
    if path.endswith(".parquet"):
        return spark.read.parquet(path)
    declared_types = {column.name: column.data_type for column in table.fields}
    header = files.csv_header(spark, path)
    csv_schema = StructType(
        [
            StructField(name, declared_types.get(snake_case(name), schema.TEXT))
            for name in header
        ]
    )
    return files.read_csv(spark, path, csv_schema, single_line).toDF(
        *map(snake_case, header)
    )


def read_raw(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema, keeping duplicates. Missing columns get their default or raise an error."""
    path = find_table_path(spark, data_dir, table)
    if path.endswith(".parquet"):
        df = spark.read.schema(table.schema).parquet(path)
        if df.columns == table.columns and files.first_file_has_columns(
            df, table.columns
        ):
            return df
    return conform_to_schema(read_with_source_columns(spark, data_dir, table), table)


def _is_marked_deduplicated(spark: SparkSession, path: str) -> bool:
    saved_fingerprint = files.read_marker(
        spark, files.join_path(path, _DEDUPLICATED_MARKER)
    )
    return bool(saved_fingerprint) and saved_fingerprint == files.stamp(spark, path)


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema and drop duplicate rows.

    Deduplicating a fact table shuffles all its columns. Tables written by `store_table` skip this step, so reports
    scan only the columns they use. Dimension rows with the same primary key are exact duplicates, so dimensions are
    deduplicated on that key alone.
    """
    df = read_raw(spark, data_dir, table)
    if _is_marked_deduplicated(
        spark, files.join_path(data_dir, f"{table.name}.parquet")
    ):
        return df
    return (
        df.dropDuplicates([table.id_column])
        if table in schema.DIMENSIONS
        else df.distinct()
    )


def read_star(spark: SparkSession, data_dir: str) -> StarSchema:
    """Read the star schema in `data_dir`, conformed and deduplicated for use by the operators."""

    def read_with_duplicates(table: Table) -> DataFrame | None:
        is_deduplicated = _is_marked_deduplicated(
            spark, files.join_path(data_dir, f"{table.name}.parquet")
        )
        return None if is_deduplicated else read_raw(spark, data_dir, table)

    return StarSchema(
        lambda table: read_table(spark, data_dir, table), read_with_duplicates
    )


def read_checked_star(spark: SparkSession, data_dir: str) -> StarSchema:
    """Read the star schema without deduplication, for audits. Missing columns and type mismatches raise an error."""
    return StarSchema(
        lambda table: require_schema(
            read_with_source_columns(spark, data_dir, table), table
        )
    )


def store_table(distinct_rows: DataFrame, data_dir: str, table: Table) -> DataFrame:
    """Overwrite a table in `data_dir` with already distinct rows, mark it as deduplicated and return it."""
    spark = distinct_rows.sparkSession
    name = f"{table.name}.parquet"
    stored_df = files.publish_parquet(distinct_rows, data_dir, name)
    files.write_marker(
        spark,
        files.join_path(data_dir, name, _DEDUPLICATED_MARKER),
        files.stamp(spark, files.join_path(data_dir, name)),
    )
    return stored_df

"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, LongType

from procurelens.schema import ORDER_UPDATES, STAR_TABLES, UPLOAD_LINES, Field, Table

ALL_TABLES = (*STAR_TABLES, ORDER_UPDATES, UPLOAD_LINES)

# Disable automatic broadcast joins and partition coalescing so Spark plans small tables like large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def _coerce_value(field: Field, value: object) -> object:
    if isinstance(field.data_type, DecimalType) and value is not None:
        return Decimal(str(value))
    if isinstance(field.data_type, DateType) and isinstance(value, str):
        return date.fromisoformat(value)
    return value


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from partial rows. IDs default to sequential values and other columns to null."""
    records = []
    for row_number, row in enumerate(rows, start=1):
        assert set(row) <= set(table.columns), set(row) - set(table.columns)
        values = {
            table.id_column: (
                row_number
                if table.fields[0].data_type == LongType()
                else f"R{row_number:05d}"
            ),
            **row,
        }
        records.append(
            {
                field.name: _coerce_value(field, values.get(field.name))
                for field in table.fields
            }
        )
    return pa.Table.from_pylist(records, schema=to_arrow_schema(table.schema))


def make_df(
    spark: SparkSession, table: Table, rows: Iterable[Mapping] = ()
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_tables(data_dir: Path, tables: Mapping[Table, Iterable[Mapping]]) -> str:
    """Write all source tables as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            make_arrow_table(table, tables.get(table, ())),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_column(df: DataFrame, column: str) -> list:
    return [row[column] for row in df.collect()]


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            path = Path(data_dir, f"{table.name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table.name)
        return connection.sql(query).to_arrow_table()


def _in_order(rows: Iterable[Sequence]) -> list[Sequence]:
    """Sort rows by non-float values first, so floating-point error does not change which rows are compared."""

    def sort_key(row: Sequence) -> tuple:
        floats = tuple(round(value, 7) for value in row if isinstance(value, float))
        return (
            tuple("" if isinstance(value, float) else repr(value) for value in row),
            floats,
        )

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a small tolerance."""
    actual = _in_order(actual)
    expected = _in_order(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            is_close = (
                isinstance(a, float)
                and isinstance(b, float)
                and math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-12)
            )
            assert is_close or a == b, f"{actual_row} differs from {expected_row}"


def arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables have the same column names, column types and rows."""
    schemas = [
        [(field.name, str(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} differs from {schemas[1]}"
    assert_same_rows(arrow_to_tuples(actual), arrow_to_tuples(expected))


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    assert_same_table(df.toArrow(), run_sql(data_dir, query))


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def brute_force_roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC by comparing every positive example with every negative example."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    margins = scores[labels == 1, None] - scores[None, labels == 0]
    return float(np.mean(margins > 0) + np.mean(margins == 0) / 2)

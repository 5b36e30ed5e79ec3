"""Conform input DataFrames to their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.errors import SchemaMismatchError
from procurelens.schema import Table


def apply_defaults(df: DataFrame, table: Table) -> DataFrame:
    """Add missing columns that have a default or are optional. Existing nulls are preserved."""
    return df.withColumns(
        {
            column.name: F.lit(column.default).cast(column.data_type)
            for column in table.fields
            if column.name not in df.columns
            and (column.default is not None or not column.required)
        }
    )


def require_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the declared columns in schema order, or raise an error listing all missing columns and type mismatches."""
    actual_types = {column.name: column.dataType for column in df.schema}
    mismatches = [
        f"{column.name} is {actual_types[column.name].simpleString() if column.name in actual_types else 'absent'}, "
        f"expected {column.data_type.simpleString()}"
        for column in table.fields
        if actual_types.get(column.name) != column.data_type
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table.name}: " + "; ".join(mismatches))
    return df.selectExpr(*table.columns)


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Apply defaults for missing columns, then enforce the declared schema."""
    return require_schema(apply_defaults(df, table), table)

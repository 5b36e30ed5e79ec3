"""Parse uploaded data with inconsistent column names and currency formats into typed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelens.functions.text import (
    unquote_field,
    parse_strict,
    strip_currency_formatting,
    snake_case,
    split_csv_line,
    standard_name,
)
from procurelens.operators.joins import lookup
from procurelens.schema import ORDERS, UPLOAD_LINES, Field, Table
from procurelens.sources.scratch import materialize

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def _parse_column(text: Column, field: Field) -> Column:
    return parse_strict(
        strip_currency_formatting(text) if field.name.endswith("_usd") else text,
        field.data_type,
    )


def standardize_columns(df: DataFrame, table: Table) -> DataFrame:
    """Rename columns to snake case and cast them to their declared types; unparseable values become null."""
    renamed = df.toDF(*map(snake_case, df.columns))
    return renamed.withColumns(
        {
            field.name: _parse_column(F.trim(F.col(field.name).cast("string")), field)
            for field in table.fields
            if field.name in renamed.columns
            and renamed.schema[field.name].dataType != field.data_type
        }
    )


def _parse_headers(lines: DataFrame, table: Table) -> DataFrame:
    """Parse each file's header into `width` and `places`.

    `width` is the field count, or null if the header is malformed. `places` holds the 1-based position of each
    declared column, or 0 if the column is missing.
    """
    header = split_csv_line(F.regexp_replace("line_text", rf"\A{_BYTE_ORDER_MARK}", ""))
    return (
        lines.where(F.col("line_no") == 1)
        .select("file_name", F.transform(header, standard_name).alias("names"))
        .select(
            "file_name",
            F.array_size("names").alias("width"),
            F.transform(
                F.lit(table.columns),
                lambda name: F.array_position("names", name).cast("int"),
            ).alias("places"),
        )
    )


def _parse_records(lines: DataFrame) -> DataFrame:
    """Split each non-header line into a `fields` array."""
    records = lines.where(F.col("line_no") != 1)
    if len(lines.inputFiles()) < lines.sparkSession.sparkContext.defaultParallelism:
        # Parsing costs far more than shuffling, so repartition when the scan has too few tasks.
        records = records.repartition("line_id")
    # Split inside a generator so downstream filters and projections do not re-evaluate the regular expressions.
    return records.withColumn(
        "fields", F.explode(F.array(split_csv_line(F.col("line_text"))))
    )


def _reject_reason(table: Table) -> Column:
    parse_errors = F.array(
        *[
            F.when(
                (F.col("texts")[index] != "") & F.col(name).isNull(),
                f"unreadable {name}",
            )
            for index, name in enumerate(table.columns)
        ]
    )
    return F.coalesce(
        F.when(F.col("width").isNull(), "no readable header"),
        F.when(F.col("fields").isNull(), "broken quoting"),
        F.when(F.size("fields") != F.col("width"), "wrong field count"),
        F.get(F.array_compact(parse_errors), 0),
        F.when(F.col(table.id_column).isNull(), f"no {table.id_column}"),
    )


def parse_lines(lines: DataFrame, table: Table = ORDERS) -> DataFrame:
    """Parse each non-header line using the header of its source file.

    Returns the line, the table's typed columns and `reject_reason`, which is null for a valid record. A column
    missing from a file gets its declared default; an empty field is null. Headers are joined to the lines, so even
    a single large file is parsed in parallel.
    """
    defaults = F.array(*[F.lit(field.default).cast("string") for field in table.fields])

    def extract_field(position: Column, default: Column) -> Column:
        return F.when(position == 0, default).otherwise(
            unquote_field(F.get("fields", position - 1))
        )

    return (
        lookup(
            _parse_records(lines),
            materialize(_parse_headers(lines, table)),
            "file_name",
        )
        .withColumn("texts", F.zip_with("places", defaults, extract_field))
        .withColumns(
            {
                field.name: _parse_column(F.col("texts")[index], field)
                for index, field in enumerate(table.fields)
            }
        )
        .select(
            *UPLOAD_LINES.columns,
            *table.columns,
            _reject_reason(table).alias("reject_reason"),
        )
    )

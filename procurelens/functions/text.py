"""Strict parsing of CSV records, column names and typed values."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegerType

# Matches one field, quoted (inner quotes doubled) or unquoted. Possessive quantifiers keep matching time linear.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_NAME_SEPARATORS = "[^a-z0-9]+"

# Accepted format for each non-string type.
_TYPE_PATTERNS = {
    IntegerType: r"-?[0-9]+",
    DecimalType: r"-?[0-9]+(\.[0-9]{1,2})?",
    DateType: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes; null if the quoting is malformed."""
    terminated = F.concat(line, F.lit(","))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated.rlike(rf"\A(?:{_CSV_FIELD_PATTERN},)*+\z"),
        F.regexp_extract_all(terminated, F.lit(f"({_CSV_FIELD_PATTERN}),")),
    )


def unquote_field(field: Column) -> Column:
    """Unquote a field from `split_csv_line` and trim leading and trailing spaces."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.trim(F.when(field.startswith('"'), unquoted).otherwise(field))


def snake_case(name: str) -> str:
    """Normalize a column name to snake case: `Unit Price (USD)` becomes `unit_price_usd`."""
    return re.sub(_NAME_SEPARATORS, "_", name.lower()).strip("_")


def standard_name(name: Column) -> Column:
    """Apply the `snake_case` normalization to the values of a string column."""
    return F.btrim(F.regexp_replace(F.lower(name), _NAME_SEPARATORS, "_"), F.lit("_"))


def strip_currency_formatting(amount: Column) -> Column:
    """Strip currency markers and thousands separators: `$1,234.50` becomes `1234.50`."""
    return F.regexp_replace(amount, r"USD|[$, ]", "")


def parse_strict(text: Column, data_type: DataType) -> Column:
    """Cast text to `data_type` without rounding; null if it is empty, malformed or out of range."""
    pattern = _TYPE_PATTERNS.get(type(data_type))
    if pattern is None:
        return F.when(text != "", text.try_cast(data_type))
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))

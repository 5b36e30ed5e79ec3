"""Test order upload parsing against hand-written expectations and Python's CSV reader."""

from __future__ import annotations

import csv
import re
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import DateType, DecimalType, IntegerType

from procurelens.jobs.orders import ingest_order_uploads
from procurelens.operators.uploads import parse_lines, standardize_columns
from procurelens.schema import ORDERS, UPLOAD_LINES
from procurelens.sources.literals import literal_table
from tests.support import assert_same_rows, make_df, collect_rows

HEADER = '\N{BYTE ORDER MARK}"PO Id", Order-Date ,Quantity Ordered,Unit Price (USD),Delay Days,Note,po_id'

# Deliberately malformed records, mapped to their expected reject reasons.
MALFORMED_LINES = {
    'A,2024-01-31,1,"$1,2': "broken quoting",
    'A,2024-01-31,1,"1"2,0,,': "broken quoting",
    "A,2024-01-31,1,1,0,": "wrong field count",
    "A,2024-01-31,1,1,0,,,": "wrong field count",
    "": "wrong field count",
    "A,2023-02-29,1,1,0,,": "unreadable order_date",
    "A,2024-1-5,1,1,0,,": "unreadable order_date",
    "A,2024-01-31,many,1,0,,": "unreadable quantity_ordered",
    "A,2024-01-31,+1,1,0,,": "unreadable quantity_ordered",
    "A,2024-01-31,1.0,1,0,,": "unreadable quantity_ordered",
    "A,2024-01-31,2147483648,1,0,,": "unreadable quantity_ordered",
    "A,2024-01-31,1,1.005,0,,": "unreadable unit_price_usd",
    "A,2024-01-31,1,1e3,0,,": "unreadable unit_price_usd",
    "A,2024-01-31,1,10000000000,0,,": "unreadable unit_price_usd",
    "A,2024-01-31,1,$,0,,": "unreadable unit_price_usd",
    "  ,2024-01-31,1,1,0,,second": "no po_id",
}


def parse_upload_lines(spark, **uploads):
    lines = [
        {"file_name": file_name, "line_no": line_no, "line_text": line_text}
        for file_name, file_lines in uploads.items()
        for line_no, line_text in enumerate(file_lines, start=1)
        if line_text is not None
    ]
    return parse_lines(make_df(spark, UPLOAD_LINES, lines)).orderBy("line_id")


def test_fields_are_cleaned_and_only_omitted_columns_get_defaults(spark):
    long_note = '"' + 'say ""when"", ' * 5_000 + '"'
    records = [
        f'" a,""b"" ", 2024-02-29 ,-007,"$1,234.5",,{long_note},second',
        "NA,,,USD -3,4,,",
    ]
    columns = (
        "po_id",
        "order_date",
        "quantity_ordered",
        "unit_price_usd",
        "delay_days",
        "defect_rate_pct",
        "status",
    )
    parsed_df = parse_upload_lines(
        spark,
        first=[HEADER, *records],
        second=["status,po_id", "delayed,B"],
        only_header=[HEADER],
    )
    assert collect_rows(parsed_df, *columns, "on_time_delivery", "reject_reason") == [
        ('a,"b"', date(2024, 2, 29), -7, Decimal("1234.50"), None, 0, None, "Y", None),
        ("NA", None, None, -3, 4, 0, None, "Y", None),
        ("B", None, None, None, 0, 0, "delayed", "Y", None),
    ]


def test_reject_reasons(spark):
    assert (
        dict(
            collect_rows(
                parse_upload_lines(spark, upload=[HEADER, *MALFORMED_LINES]),
                "line_text",
                "reject_reason",
            )
        )
        == MALFORMED_LINES
    )


@pytest.mark.parametrize("header", [None, '"po_id'])
def test_rejects_records_with_missing_or_malformed_header(spark, header):
    assert collect_rows(
        parse_upload_lines(spark, upload=[header, "A"]), "reject_reason"
    ) == [("no readable header",)]


def test_standardizes_column_names_and_currency_strings(spark):
    rows = [("A", " $1,234.50", "7", "x"), ("B", "soon", "", None)]
    df = literal_table(spark, rows, "a string, b string, c string, d string")
    standardized_df = standardize_columns(
        df.toDF("PO. Id", "Total Value (USD)", "DELAY-DAYS", "Buyer Note"), ORDERS
    )
    assert standardized_df.columns == [
        "po_id",
        "total_value_usd",
        "delay_days",
        "buyer_note",
    ]
    assert collect_rows(standardized_df) == [
        ("A", Decimal("1234.50"), 7, "x"),
        ("B", None, None, None),
    ]


def reference_parse_value(column, text):
    if column.name.endswith("_usd"):
        text = text.replace("USD", "").translate(dict.fromkeys(b"$, "))
    data_type = column.data_type
    if isinstance(data_type, DateType):
        value = date.fromisoformat(text)
        is_valid = value.isoformat() == text
    elif isinstance(data_type, IntegerType):
        value = int(text)
        is_valid = text.lstrip("-").isdigit() and -(2**31) <= value < 2**31
    elif isinstance(data_type, DecimalType):
        value = Decimal(text)
        is_valid = re.fullmatch(r"-?\d+(\.\d\d?)?", text) and abs(value) < 10 ** (
            data_type.precision - 2
        )
    else:
        value, is_valid = text, True
    if not is_valid:
        raise ValueError(text)
    return value


def reference_parse_record(header, text):
    column_names = [
        "_".join(re.findall("[a-z0-9]+", name.lower()))
        for name in next(csv.reader([header]))
    ]
    try:
        fields = dict(
            reversed(
                list(
                    zip(
                        column_names, next(csv.reader([text], strict=True)), strict=True
                    )
                )
            )
        )
        record = [
            (
                (
                    reference_parse_value(column, field)
                    if (field := fields[column.name].strip(" "))
                    else None
                )
                if column.name in fields
                else (
                    None
                    if column.default is None
                    else reference_parse_value(column, str(column.default))
                )
            )
            for column in ORDERS.fields
        ]
    except (ValueError, ArithmeticError, csv.Error):
        return None
    return (
        [round(value, 2) if isinstance(value, Decimal) else value for value in record]
        if record[0]
        else None
    )


def test_every_non_header_sample_line_is_accepted_or_quarantined(
    spark, sample_dir, tmp_path
):
    lines = pq.read_table(f"{sample_dir}/{UPLOAD_LINES.name}.parquet").to_pylist()
    headers = {
        line["file_name"]: line["line_text"] for line in lines if line["line_no"] == 1
    }
    parsed_lines = [
        (line, reference_parse_record(headers[line["file_name"]], line["line_text"]))
        for line in lines
        if line["line_no"] > 1
    ]
    accepted_df = ingest_order_uploads(spark, sample_dir, str(tmp_path))
    assert_same_rows(
        collect_rows(accepted_df),
        [(line["line_id"], *record) for line, record in parsed_lines if record],
    )
    rejected_df = spark.read.parquet(str(tmp_path / "rejected_lines")).dropna()
    assert not rejected_df.isEmpty()
    expected_rejects = [
        tuple(line.values()) for line, record in parsed_lines if not record
    ]
    assert_same_rows(collect_rows(rejected_df, *UPLOAD_LINES.columns), expected_rejects)

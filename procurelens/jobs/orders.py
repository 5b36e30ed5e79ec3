"""Ingest orders from uploaded files and weekly update extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.operators import versions
from procurelens.operators.uploads import parse_lines
from procurelens.schema import ORDER_UPDATES, ORDERS, UPLOAD_LINES
from procurelens.sources import files
from procurelens.sources.keyed_table import KeyedTable
from procurelens.sources.scratch import materialize, new_scratch_path
from procurelens.sources.star import read_raw, read_table

UPLOADED_ORDERS = "uploaded_orders"
REJECTED_LINES = "rejected_lines"


def ingest_order_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse uploaded CSV lines into typed orders, write them to `uploaded_orders` and return them.

    Malformed lines are written to `rejected_lines` with their file, line number, text and reject reason.
    """
    output_dir = output_dir or new_scratch_path(spark, "uploads")
    lines = read_raw(spark, data_dir, UPLOAD_LINES)
    is_accepted = F.col("reject_reason").isNull()
    parsed = materialize(
        parse_lines(lines).withColumn(
            "line_text", F.when(~is_accepted, F.col("line_text"))
        )
    )
    rejected = parsed.where(~is_accepted).select(*UPLOAD_LINES.columns, "reject_reason")
    files.publish_parquet(rejected, output_dir, REJECTED_LINES)
    accepted = parsed.where(is_accepted).select("line_id", *ORDERS.columns)
    return files.publish_parquet(accepted, output_dir, UPLOADED_ORDERS)


def get_order_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the order table maintained by `merge_order_updates`."""
    return KeyedTable(
        spark,
        files.join_path(output_dir, "merged_orders"),
        versions.MERGED_SCHEMA,
        ["po_id"],
    )


def merge_order_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the update feed into the order table, initialized from the order history, and return the table.

    An order's latest version replaces all its stored rows. Versions no newer than the stored one are ignored, so
    the merge is idempotent and extracts can be applied in any order.
    """
    order_table = get_order_table(
        spark, output_dir or new_scratch_path(spark, "orders")
    )
    if order_table.version < 0:
        order_table.replace(
            versions.mark_unchanged(read_table(spark, data_dir, ORDERS))
        )
    order_table.upsert(
        versions.get_pending_changes(
            order_table.read(), read_raw(spark, data_dir, ORDER_UPDATES)
        )
    )
    return order_table.read().select(*ORDERS.columns, "update_id", "change_kind")

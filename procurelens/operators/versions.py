"""Deduplicate and merge order updates, which may be duplicated, late or out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from procurelens.operators.joins import bloom_filter_lookup
from procurelens.schema import ORDER_UPDATES, ORDERS
from procurelens.sources.scratch import materialize

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"
MERGED_SCHEMA = ORDER_UPDATES.schema.add("change_kind", StringType())

_VERSION_SORT_KEY = "struct(extracted_at, update_id)"


def get_latest_versions(updates: DataFrame) -> DataFrame:
    """Return the latest record and the `versions` count for each `po_id`, breaking ties by highest `update_id`.

    Uses an aggregation rather than a window, so it combines map-side and also works on streaming DataFrames.
    """
    return (
        updates.groupBy("po_id")
        .agg(
            F.max_by(F.struct(*ORDER_UPDATES.columns), F.expr(_VERSION_SORT_KEY)).alias(
                "latest"
            ),
            F.count("*").alias("versions"),
        )
        .select("latest.*", "versions")
    )


def mark_unchanged(orders: DataFrame) -> DataFrame:
    """Convert orders to `MERGED_SCHEMA`, marking them as unchanged with null update metadata."""
    return orders.selectExpr(
        "bigint(NULL) AS update_id",
        "cast(NULL AS timestamp_ntz) AS extracted_at",
        "*",
        f"'{KEPT}' AS change_kind",
    )


def get_pending_changes(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest versions that are newer than `stored`; `change_kind` is relative to the initial load."""
    latest = materialize(get_latest_versions(updates))
    stored_versions = (
        bloom_filter_lookup(stored, latest.select("po_id"), "po_id", "left_semi")
        .groupBy("po_id")
        .agg(
            F.max(F.expr(_VERSION_SORT_KEY)).alias("stored_version"),
            F.bool_or(F.col("change_kind") != INSERTED).alias("original"),
        )
    )
    return (
        latest.join(stored_versions, "po_id", "left")
        .where(
            f"stored_version.update_id IS NULL OR {_VERSION_SORT_KEY} > stored_version"
        )
        .select(
            *ORDER_UPDATES.columns,
            F.when(F.col("original"), UPDATED).otherwise(INSERTED).alias("change_kind"),
        )
    )


def current_orders(
    stored: DataFrame, uploaded: DataFrame, updates: DataFrame
) -> DataFrame:
    """Union stored and uploaded orders, drop exact duplicates and upsert the latest version of each updated order.

    `origin` is `update` for upserted rows, `stored` for other rows present in `stored`, and `upload` otherwise.
    """
    latest = materialize(
        get_latest_versions(updates).select(
            *ORDERS.columns, F.lit("update").alias("origin")
        )
    )
    base_orders = stored.select(*ORDERS.columns, F.lit(True).alias("is_stored"))
    base_orders = base_orders.union(uploaded.select(*ORDERS.columns, F.lit(False)))
    unchanged = (
        bloom_filter_lookup(base_orders, latest.select("po_id"), "po_id", "left_anti")
        .groupBy(*ORDERS.columns)
        .agg(
            F.when(F.bool_or("is_stored"), "stored").otherwise("upload").alias("origin")
        )
    )
    return latest.unionByName(unchanged)

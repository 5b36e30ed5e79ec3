"""Stock cover and shortage risk. Inventory lines from all years are combined; filter the input for a single year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelens.functions.exact import mean, zero_if_null, percent
from procurelens.functions.predicates import (
    has_status,
    is_below_reorder,
    is_high_or_critical,
    is_unresolved,
    is_yes,
)
from procurelens.functions.sorting import (
    asc_nulls_last,
    desc_with_tie_breakers,
    ntile_from_position,
)
from procurelens.operators.joins import (
    add_scalar_columns,
    salted_many_to_many_join,
    lookup,
    materialize_for_size_estimate,
    union_all,
)
from procurelens.operators.ordering import with_row_index, with_peer_group
from procurelens.sources.scratch import materialize

# Replenishment status labels shown to buyers.
BELOW_SAFETY_STOCK = "CRITICAL — below safety stock"
BELOW_REORDER_POINT = "WARNING — below reorder point"

_STOCK_LEVEL_COLUMNS = ("current_stock", "reorder_point", "safety_stock")
_DAYS_OF_STOCK_COLUMN = "days_of_stock"
_PLANT_PRODUCT_KEYS = ("plant_id", "product_id")


def _join_plants(inventory: DataFrame, plants: DataFrame) -> DataFrame:
    return lookup(
        inventory,
        plants.select("plant_id", "plant_name", "country_name", "continent"),
        "plant_id",
        "inner",
    )


def _join_plants_and_products(
    inventory: DataFrame, plants: DataFrame, products: DataFrame
) -> DataFrame:
    """Add plant and product attributes to inventory lines, dropping lines with an unknown plant or product."""
    product_attrs = products.select(
        "product_id", "product_name", "product_category", "criticality"
    )
    return lookup(_join_plants(inventory, plants), product_attrs, "product_id", "inner")


def find_bottlenecks(
    inventory: DataFrame, plants: DataFrame, products: DataFrame, k: int = 25
) -> DataFrame:
    """Return the `k` understocked or shortage-flagged lines with the fewest days of stock."""
    at_risk = inventory.where(is_below_reorder() | is_yes("is_shortage_risk"))
    output_cols = (
        "plant_name",
        "product_name",
        "criticality",
        *_STOCK_LEVEL_COLUMNS,
        _DAYS_OF_STOCK_COLUMN,
        "is_shortage_risk",
    )
    stock_vs_reorder = F.col("current_stock").cast("long") - F.col("reorder_point")
    return (
        _join_plants_and_products(at_risk, plants, products)
        .select(*output_cols, stock_vs_reorder.alias("stock_vs_reorder"))
        .orderBy(*asc_nulls_last(_DAYS_OF_STOCK_COLUMN, *output_cols))
        .limit(k)
    )


def summarize_plant_health(inventory: DataFrame, plants: DataFrame) -> DataFrame:
    """Summarize shortage flags, understocked lines and mean cover by plant name and country (not id), worst first."""
    return (
        _join_plants(inventory, plants)
        .groupBy("plant_name", "country_name")
        .agg(
            F.count("*").alias("sku_lines"),
            F.count_if(is_yes("is_shortage_risk")).alias("shortage_skus"),
            F.count_if(is_below_reorder()).alias("below_reorder"),
            mean(_DAYS_OF_STOCK_COLUMN, 1).alias("avg_days_of_stock"),
        )
        .orderBy(
            *desc_with_tie_breakers(
                "below_reorder", "avg_days_of_stock", "plant_name", "country_name"
            )
        )
    )


def count_bottlenecks_by_plant(inventory: DataFrame, plants: DataFrame) -> DataFrame:
    """Count understocked and flagged lines per plant, most understocked first. Plants sharing a name are combined."""
    return (
        _join_plants(inventory, plants)
        .groupBy("plant_name")
        .agg(
            F.count_if(is_below_reorder()).alias("below_reorder"),
            F.count_if(is_yes("is_shortage_risk")).alias("shortage_risk"),
            F.count("*").alias("total_skus"),
        )
        .orderBy(*desc_with_tie_breakers("below_reorder", "plant_name"))
    )


def compute_shortage_by_criticality(
    inventory: DataFrame, plants: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the percentage of shortage-flagged lines per plant, product category and criticality, highest first."""
    group_cols = ("plant_name", "continent", "product_category", "criticality")
    shortage_count = F.count_if(is_yes("is_shortage_risk"))
    return (
        _join_plants_and_products(inventory, plants, products)
        .groupBy(*group_cols)
        .agg(
            shortage_count.alias("shortage_items"),
            F.count("*").alias("total_items"),
            percent(shortage_count, F.count("*")).alias("shortage_pct"),
            mean(_DAYS_OF_STOCK_COLUMN, 1).alias("avg_days_of_stock"),
            F.min(_DAYS_OF_STOCK_COLUMN).alias("min_days_of_stock"),
        )
        .orderBy(*desc_with_tie_breakers("shortage_pct", *group_cols))
    )


def build_replenishment_list(
    inventory: DataFrame,
    plants: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    suppliers: DataFrame,
    count_once: bool = False,
) -> DataFrame:
    """Return lines below their reorder point, with the suppliers that have delivered the product to any plant.

    By default, each line yields one row per delivered order. With `count_once`, it yields one row per known supplier,
    with `inventory_id` and `supplier_id` as leading columns. Unmatched lines yield one row with null supplier columns.
    """
    supplier_attrs = suppliers.select("supplier_id", "supplier_name", "lead_time_days")
    lines = materialize(
        _join_plants_and_products(inventory.where(is_below_reorder()), plants, products)
    )
    delivered = orders.where(has_status("Delivered")).select(
        "product_id", "supplier_id"
    )
    delivered = lookup(
        delivered, lines.select("product_id").distinct(), "product_id", "left_semi"
    )
    if count_once:
        product_suppliers = materialize(
            lookup(delivered.distinct(), supplier_attrs, "supplier_id", "inner")
        )
    else:
        product_suppliers = materialize(
            lookup(delivered, supplier_attrs, "supplier_id")
        )
    unmatched_lines = lookup(
        lines,
        product_suppliers.select("product_id").distinct(),
        "product_id",
        "left_anti",
    )
    current_stock = F.col("current_stock")
    safety_stock = F.col("safety_stock")
    return union_all(
        [
            salted_many_to_many_join(lines, product_suppliers, "product_id"),
            unmatched_lines,
        ]
    ).select(
        *(("inventory_id", "supplier_id") if count_once else ()),
        "plant_name",
        "product_name",
        "criticality",
        *_STOCK_LEVEL_COLUMNS,
        (current_stock.cast("long") - safety_stock).alias("buffer_above_safety"),
        _DAYS_OF_STOCK_COLUMN,
        "supplier_name",
        "lead_time_days",
        F.when(current_stock < safety_stock, BELOW_SAFETY_STOCK)
        .otherwise(BELOW_REORDER_POINT)
        .alias("replenishment_status"),
    )


def compute_stock_quartiles(inventory: DataFrame, num_tiles: int = 4) -> DataFrame:
    """Compute each line's quartile and percent rank of stock cover within its plant.

    Plants are few and large, so both are derived from a distributed row number instead of a window per plant.
    """
    output_cols = ("plant_id", "product_id", _DAYS_OF_STOCK_COLUMN)
    lines = inventory.select(
        *output_cols, F.xxhash64(*inventory.columns).alias("line_hash")
    )
    indexed = with_row_index(
        lines,
        asc_nulls_last("plant_id", _DAYS_OF_STOCK_COLUMN, "product_id", "line_hash"),
    )
    with_groups = with_peer_group(
        with_peer_group(indexed, ["plant_id"], "plant"),
        ["plant_id", _DAYS_OF_STOCK_COLUMN],
        "tie",
    )
    plant_start = F.col("plant_start")
    plant_size = F.col("plant_size")
    return with_groups.select(
        *output_cols,
        ntile_from_position(
            F.col("position") - plant_start, plant_size, num_tiles
        ).alias("stock_quartile"),
        zero_if_null(
            F.try_divide(F.col("tie_start") - plant_start, plant_size - 1)
        ).alias("pct_rank"),
    )


def build_stock_position(
    inventory: DataFrame, plants: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the stock, thresholds, cover and shortage flag of every line with a known plant and product."""
    return _join_plants_and_products(inventory, plants, products).select(
        "plant_name",
        "criticality",
        *_STOCK_LEVEL_COLUMNS,
        _DAYS_OF_STOCK_COLUMN,
        "is_shortage_risk",
    )


def _count_by_stock_cover(stock_position: DataFrame) -> DataFrame:
    """Count lines per distinct stock cover value, in integer `tenths` of a day.

    The column's six-digit precision bounds its cardinality regardless of table size, so an exact median over
    these counts fits in one task.
    """
    return stock_position.groupBy(
        (F.col(_DAYS_OF_STOCK_COLUMN) * 10).cast("long").alias("tenths")
    ).agg(
        F.count("*").alias("lines"),
        F.count_if(is_below_reorder()).alias("below"),
        F.count_if(is_yes("is_shortage_risk")).alias("flagged"),
        F.count_if(is_below_reorder() & is_high_or_critical("criticality")).alias(
            "critical_below"
        ),
    )


def _median_tenths() -> Column:
    return F.percentile("tenths", 0.5, F.col("lines"))


def compute_stock_cover_histogram(
    stock_position: DataFrame, bins: int = 30
) -> DataFrame:
    """Compute an equal-width histogram of days of stock from min to max, plus the median. The last bin is inclusive."""
    counts = materialize(
        _count_by_stock_cover(stock_position).select("tenths", "lines").dropna()
    )
    stats = counts.agg(
        F.min("tenths").alias("lowest"),
        (F.max("tenths") - F.min("tenths")).alias("width"),
        (_median_tenths() / 10).alias("median_days"),
    )
    bin_no = F.expr(
        f"least((tenths - lowest) * {bins} div greatest(width, 1) + 1, {bins})"
    ).cast("int")
    bin_counts = (
        add_scalar_columns(counts, stats)
        .withColumn("bin_no", bin_no)
        .groupBy("bin_no")
        .agg(F.sum("lines").alias("lines"))
    )

    def bin_edge(index: Column) -> Column:
        return (F.col("lowest") * bins + index * F.col("width")) / (10 * bins)

    return (
        stats.dropna()
        .withColumn("bin_no", F.explode(F.sequence(F.lit(1), F.lit(bins))))
        .join(bin_counts, "bin_no", "left")
        .select(
            "bin_no",
            bin_edge(F.col("bin_no") - 1).alias("bin_start"),
            bin_edge(F.col("bin_no")).alias("bin_end"),
            zero_if_null("lines").alias("line_count"),
            "median_days",
        )
        .orderBy("bin_no")
    )


def compute_kpis(stock_position: DataFrame) -> DataFrame:
    """Compute the inventory health KPIs as a single row."""
    return _count_by_stock_cover(stock_position).agg(
        zero_if_null(F.sum("lines")).alias("total_sku_lines"),
        zero_if_null(F.sum("below")).alias("below_reorder"),
        zero_if_null(F.sum("flagged")).alias("shortage_risk_flagged"),
        (F.rint(_median_tenths()) / 10).alias("median_days_of_stock"),
        (F.min("tenths") / 10).alias("min_days_of_stock"),
        zero_if_null(F.sum("critical_below")).alias("critical_below_reorder"),
    )


def _aggregate_inbound_supply(orders: DataFrame, disruptions: DataFrame) -> DataFrame:
    """Aggregate in-transit supply per plant and product, with the units from suppliers that have an open disruption."""
    disrupted_suppliers = (
        disruptions.where(is_unresolved())
        .select("supplier_id", F.lit(True).alias("is_disrupted"))
        .distinct()
    )
    in_transit = orders.where(
        has_status("In Transit") & (F.col("quantity_ordered") > 0)
    )
    return (
        lookup(
            in_transit,
            materialize_for_size_estimate(disrupted_suppliers),
            "supplier_id",
        )
        .groupBy(*_PLANT_PRODUCT_KEYS)
        .agg(
            F.count("*").alias("inbound_orders"),
            F.sum("quantity_ordered").alias("inbound_units"),
            F.min("scheduled_delivery").alias("next_delivery"),
            F.sum(F.when(F.col("is_disrupted"), F.col("quantity_ordered"))).alias(
                "disrupted_units"
            ),
        )
    )


def build_shortage_review(
    inventory: DataFrame,
    plants: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    disruptions: DataFrame,
) -> DataFrame:
    """Return lines below their reorder point in the latest fiscal year per plant and product, with in-transit supply.

    `uncovered_units` is the shortfall that remains if nothing arrives from suppliers with an unresolved disruption.
    """
    latest_years = inventory.groupBy(*_PLANT_PRODUCT_KEYS).agg(
        F.max("fiscal_year").alias("fiscal_year")
    )
    inbound = _aggregate_inbound_supply(orders, disruptions)
    supply = latest_years.join(inbound, list(_PLANT_PRODUCT_KEYS), "left")
    lines = lookup(
        inventory.where(is_below_reorder()),
        supply,
        latest_years.columns,
        "inner",
        max_salts=1,
    )
    lines = lookup(lines, plants.select("plant_id", "plant_name"), "plant_id")
    lines = lookup(lines, products.select("product_id", "criticality"), "product_id")
    shortfall = F.col("reorder_point").cast("long") - F.col("current_stock")
    return lines.fillna(
        0, subset=["inbound_orders", "inbound_units", "disrupted_units"]
    ).select(
        "inventory_id",
        *latest_years.columns,
        _DAYS_OF_STOCK_COLUMN,
        "plant_name",
        "criticality",
        shortfall.alias("shortfall_units"),
        *inbound.drop(*_PLANT_PRODUCT_KEYS).columns,
        F.greatest(
            shortfall - F.col("inbound_units") + F.col("disrupted_units"), F.lit(0)
        ).alias("uncovered_units"),
    )

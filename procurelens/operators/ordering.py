"""Skew-resistant row numbers, running sums and trailing windows.

A standard window sends each partition key to one task, so a global ordering or a heavily skewed key stalls the job.
These operators range-partition on the full sort key instead, which splits large groups across partitions. Each
partition is processed locally and only per-partition summaries are exchanged. Range boundaries are sampled and
change between evaluations, so the partitioned data is materialized before use.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from procurelens.operators.joins import lookup, materialize_for_size_estimate
from procurelens.sources.scratch import materialize

SortKeys = Sequence[Column | str]


def _range_partition_and_sort(
    df: DataFrame, order: SortKeys, group: Sequence[str] = ()
) -> DataFrame:
    """Range-partition, sort and materialize `df`, adding `_group`, `_slice` (the partition id) and `_sequence`.

    `_sequence` increases with the sort order and is consecutive within a partition.
    """
    keys = [*group, *order]
    return materialize(
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumns(
            {
                "_group": F.struct(*group) if group else F.lit(0),
                "_slice": F.spark_partition_id(),
                "_sequence": F.monotonically_increasing_id(),
            }
        )
    )


def _preceding_partitions_window() -> WindowSpec:
    """Return a window over a group's preceding partitions. Expects one summary row per group and partition."""
    return (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_row_index(
    df: DataFrame, order: SortKeys, index_col: str = "position"
) -> DataFrame:
    """Add a consecutive, zero-based row index in the given order.

    Rows that tie on every sort key land in the same partition, so end `order` with tie-breakers to avoid skew.
    """
    partitioned = _range_partition_and_sort(df, order)
    rows_before = F.coalesce(
        F.sum("_rows").over(_preceding_partitions_window()), F.lit(0)
    )
    partition_offsets = (
        partitioned.groupBy("_group", "_slice")
        .agg(F.count("*").alias("_rows"), F.min("_sequence").alias("_first"))
        .select("_slice", (rows_before - F.col("_first")).alias("_shift"))
    )
    return partitioned.join(F.broadcast(partition_offsets), "_slice").select(
        *df.columns, (F.col("_sequence") + F.col("_shift")).alias(index_col)
    )


def with_peer_group(
    indexed_df: DataFrame, keys: Sequence[str], prefix: str, index_col: str = "position"
) -> DataFrame:
    """Add `<prefix>_start` and `<prefix>_size` for each peer group: the rows that tie on `keys`, including nulls.

    `keys` must be leading sort keys of `with_row_index`. A peer group's start is the zero-based rank of its rows.
    """
    keyed = indexed_df.withColumn("_run", F.struct(*keys))
    peers = keyed.groupBy("_run").agg(
        F.min(index_col).alias(f"{prefix}_start"), F.count("*").alias(f"{prefix}_size")
    )
    return lookup(keyed, materialize_for_size_estimate(peers), "_run", "inner").drop(
        "_run"
    )


def with_running_sums(
    df: DataFrame, order: SortKeys, columns: Sequence[str], group: Sequence[str] = ()
) -> DataFrame:
    """Add `running_<column>`, the group's sum through the current row, and `total_<column>`, the group total.

    Nulls count as 0. Pre-aggregate rows that tie on the sort keys, otherwise their order is non-deterministic.
    """
    partitioned = _range_partition_and_sort(df, order, group)
    zero = F.lit(0)
    group_window = Window.partitionBy("_group")
    # A partition boundary splits at most one group, so this averages fewer than two rows per partition.
    split_groups = (
        partitioned.groupBy("_group", "_slice")
        .agg(*[F.sum(column).alias(column) for column in columns])
        .select(
            "_group",
            "_slice",
            F.count("*").over(group_window).alias("_parts"),
            *[
                F.sum(column)
                .over(_preceding_partitions_window())
                .alias(f"_before_{column}")
                for column in columns
            ],
            *[
                F.sum(column).over(group_window).alias(f"_all_{column}")
                for column in columns
            ],
        )
        .where(F.col("_parts") > 1)
    )
    local_window = Window.partitionBy("_group", "_slice").orderBy("_sequence")
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    unbounded_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running = [
        (
            F.coalesce(f"_before_{column}", zero)
            + F.coalesce(F.sum(column).over(running_window), zero)
        ).alias(f"running_{column}")
        for column in columns
    ]
    totals = [
        F.coalesce(f"_all_{column}", F.sum(column).over(unbounded_window), zero).alias(
            f"total_{column}"
        )
        for column in columns
    ]
    return partitioned.join(
        F.broadcast(split_groups), ["_group", "_slice"], "left"
    ).select(*df.columns, *running, *totals)


def with_trailing_window(
    df: DataFrame,
    group: Sequence[str],
    order: SortKeys,
    preceding: int,
    columns: Callable[[WindowSpec], Mapping[str, Column]],
    block_rows: int = 10_000,
) -> DataFrame:
    """Add window columns that look back at most `preceding` rows within their group.

    `columns` is called with the ordered window spec. The sorted data is split into blocks of `block_rows` rows. The
    last rows of each block are replicated into the next as lookback context and dropped afterwards.
    """
    own_block = F.expr(f"_position div {block_rows}")
    last_dependent_block = F.expr(f"(_position + {preceding}) div {block_rows}")
    return (
        with_row_index(df, [*group, *order], "_position")
        .withColumn("_block", F.explode(F.sequence(own_block, last_dependent_block)))
        .withColumns(
            dict(columns(Window.partitionBy("_block", *group).orderBy("_position")))
        )
        .where(F.col("_block") == own_block)
        .drop("_block", "_position")
    )

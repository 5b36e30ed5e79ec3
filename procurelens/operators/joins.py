"""Skew-resistant joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelens.sources.scratch import materialize, ensure_materialized

_MAX_SALTS = 65_536
_SALTED_COPIES_BYTES = 512 * 2**20
_ROW_BYTES_PER_COPIED_BYTE = 16
_ROWS_PER_PART = 100_000
_KEYS_PER_WORD, _MAX_WORDS = 8, 2**20
_TILES_FOR_ONE_TASK = 50


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate: the file size for a materialized table, but a large overestimate for a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _estimate_largest_source_bytes(df: DataFrame) -> int:
    """Return the size of the largest source table of `df`. Unlike the estimate for `df`, joins do not inflate it."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )


def _get_broadcast_threshold(df: DataFrame) -> int:
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return df.sparkSession._jconf.numShufflePartitions()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the session's broadcast threshold."""
    return _estimate_size_bytes(df) <= _get_broadcast_threshold(df)


def materialize_for_size_estimate(df: DataFrame) -> DataFrame:
    """Materialize an aggregate whose estimate exceeds the broadcast threshold, so that `lookup` sees its actual size.

    An aggregate's size is estimated from its input, but it is often small enough to avoid shuffling the other side.
    """
    return df if fits_broadcast(df) else materialize(df)


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    min_salts: int = 1,
    max_salts: int = _MAX_SALTS,
) -> DataFrame:
    """Join `df`, which may have hot keys, to `lookup_df`, which has one row per key, choosing the strategy by size.

    A lookup table within the broadcast threshold is broadcast, so `df` is not shuffled.

    A larger one is replicated per salt, and each key's rows are spread across the salts. Replication is capped at
    512 MiB and 1/16 of the size of the largest source of `df`, so it never costs more than `df` itself.

    Adaptive query execution (AQE) splits keys that are still skewed, but only when both sides come directly from a
    shuffle and no downstream step relies on the join's partitioning. Neither holds next to an aggregation on the same
    key, so the `_route` hash is added as an extra join key to give the join its own partitioning. Streaming queries
    have no AQE and set `min_salts` instead. A lookup table with about as many rows as `df` is not worth replicating:
    pass `max_salts=1`.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_types = [
        [dict(side.dtypes)[key] for key in join_keys] for side in (df, lookup_df)
    ]
    if key_types[0] != key_types[1]:
        raise TypeError(
            f"the keys {join_keys} must have the same types on both sides to hash alike, not {key_types}"
        )
    lookup_bytes = max(_estimate_size_bytes(lookup_df), 1)
    if lookup_bytes <= _get_broadcast_threshold(lookup_df):
        return df.join(F.broadcast(lookup_df), join_keys, how)
    salt_limit = min(
        max_salts,
        get_shuffle_partitions(lookup_df),
        _SALTED_COPIES_BYTES // lookup_bytes,
    )
    num_salts = max(
        min_salts,
        min(
            salt_limit,
            _estimate_largest_source_bytes(df)
            // (_ROW_BYTES_PER_COPIED_BYTE * lookup_bytes),
        ),
    )
    salt = F.lit(0)
    replicated = lookup_df.withColumn("_route", salt)
    if num_salts > 1:
        # Salt by partition id because, unlike a random number, it is stable across task retries.
        salt = F.spark_partition_id() % num_salts
        replicated = lookup_df.withColumn(
            "_route", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        )
    if max(num_salts, salt_limit) > 1:
        replicated = replicated.hint("shuffle_hash")
    return (
        df.withColumn("_route", F.xxhash64(salt, *join_keys))
        .join(
            replicated.withColumn("_route", F.xxhash64("_route", *join_keys)),
            [*join_keys, "_route"],
            how,
        )
        .drop("_route")
    )


def bloom_filter_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str, how: str = "left"
) -> DataFrame:
    """Run `lookup` with a Bloom pre-filter to reduce the shuffle when few rows match. Pass materialized inputs.

    Each lookup key sets three bits in a broadcast Bloom filter of at most 2**20 words. Rows whose bits are all set
    go through the exact join; the rest cannot match and are not shuffled.
    """
    if fits_broadcast(lookup_df):
        return lookup(df, lookup_df, on, how)
    key_hash = F.xxhash64(on)
    num_words = min(_MAX_WORDS, lookup_df.count() // _KEYS_PER_WORD + 1)
    word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(num_words))
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bitmask = reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("long"), pos)
            for pos in bit_positions
        ),
    )
    bloom_filter = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    probed = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    may_match = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    joined = lookup(
        probed.where(may_match).select(*df.columns), lookup_df, on, how, max_salts=1
    )
    if how in ("inner", "left_semi"):
        return joined
    return union_all([joined, probed.where(~may_match).select(*df.columns)])


@dataclass(frozen=True)
class KeySalter:
    """Splits the rows of each hot key, including null, into salt buckets of bounded size. Other keys get one bucket.

    Partitioning by key and salt (`_part`) keeps windows and aggregations balanced, which AQE skew handling does not
    cover. Only the rows of hot keys are replicated.
    """

    on: str
    hot_keys: DataFrame

    @classmethod
    def count(cls, df: DataFrame, on: str, weight: str | None = None) -> KeySalter:
        """Find the hot keys in one scan of the key column. Each has more rows than a bucket holds, so there are few.

        `weight` optionally names a column of row weights to sum instead of counting rows.
        """
        num_salts = F.ceil(
            (F.sum(weight) if weight else F.count("*")) / _ROWS_PER_PART
        ).alias("_parts")
        return cls(on, materialize(df.groupBy(on).agg(num_salts).where("_parts > 1")))

    def deal(self, df: DataFrame) -> DataFrame:
        """Add the salt column `_part`. Identical rows get the same salt."""
        num_salts = F.col("_parts")
        return self._with_part(
            df,
            F.when(num_salts > 1, F.pmod(F.xxhash64(*df.columns), num_salts)).otherwise(
                0
            ),
        )

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt (`_part`) of its key."""
        return self._with_part(df, F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))

    def thin(self, df: DataFrame) -> DataFrame:
        """Deduplicate the rows of hot keys. Identical rows share a salt, so salting cannot fix the skew they cause."""
        with_salt_counts = self._sized(df)
        return (
            with_salt_counts.where("_parts = 1")
            .union(with_salt_counts.where("_parts > 1").distinct())
            .drop("_parts")
        )

    def lookup(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        drop_repeats: bool = False,
        thinned: bool = False,
    ) -> DataFrame:
        """Left-join `lookup_df`, which has one row per key. `drop_repeats` deduplicates `df` in the same shuffle.

        Each task's output is sorted by key, so the lookup columns compress well when written.
        Deduplication evaluates `df` twice, unless `thinned` indicates that hot keys were deduplicated upstream.
        """
        if drop_repeats and not thinned:
            df = self.thin(df)
        join_keys = [self.on, "_part"]
        salted = self.deal(df).repartition(get_shuffle_partitions(df), *join_keys)
        salted = salted.distinct() if drop_repeats else salted
        return salted.join(self.copy(lookup_df).hint("merge"), join_keys, "left").drop(
            "_part"
        )

    def _sized(self, df: DataFrame) -> DataFrame:
        null_safe_key = F.struct(self.on).alias("_key")
        with_salt_counts = df.select("*", null_safe_key).join(
            F.broadcast(self.hot_keys.select(null_safe_key, "_parts")), "_key", "left"
        )
        return with_salt_counts.drop("_key").fillna(1, "_parts")

    def _with_part(self, df: DataFrame, salt: Column) -> DataFrame:
        return self._sized(df).select(*df.columns, salt.alias("_part"))


def _salt_and_replicate(
    df: DataFrame, grids: DataFrame, on: str, salt_axis: str, replica_axis: str
) -> DataFrame:
    """Assign each row one salt along `salt_axis` of its key's grid, and replicate it along `replica_axis`."""
    # Row ids distinguish duplicate rows. Materializing first keeps the ids stable across task retries.
    with_row_ids = ensure_materialized(df).withColumn(
        "_number", F.monotonically_increasing_id()
    )
    num_salts, num_replicas = (
        F.coalesce(axis, F.lit(1)) for axis in (salt_axis, replica_axis)
    )
    return (
        lookup(with_row_ids.dropna(subset=on), grids, on)
        .withColumn(salt_axis, F.pmod(F.xxhash64("_number"), num_salts))
        .withColumn(replica_axis, F.explode(F.sequence(F.lit(0), num_replicas - 1)))
        .drop("_number")
        # An explicit partition count stops AQE from coalescing these small partitions.
        .repartition(get_shuffle_partitions(df), on, "_across", "_down")
    )


def salted_many_to_many_join(
    left: DataFrame, right: DataFrame, on: str, pairs_per_tile: int = 20_000
) -> DataFrame:
    """Run an inner many-to-many join with evenly distributed output, regardless of any one key's fan-out.

    AQE detects skew from input size and misses small inputs that produce large outputs, so both sides are counted
    first. The row pairs of a hot key are split into a grid of near-square tiles of about `pairs_per_tile`, and each
    pair is produced in exactly one tile.
    """
    tagged_keys = union_all(
        [
            left.select(on, F.lit(1).alias("lefts")),
            right.select(on, F.lit(1).alias("rights")),
        ]
    )
    counts = (
        tagged_keys.dropna(subset=on)
        .groupBy(on)
        .agg(*[F.count(side).alias(side) for side in ("lefts", "rights")])
    )
    num_tiles = F.col("lefts") / pairs_per_tile * F.col("rights")
    if (counts.agg(F.sum(num_tiles)).collect()[0][0] or 0) <= _TILES_FOR_ONE_TASK:
        return left.join(right, on)
    num_left_salts = F.ceil(F.least(num_tiles, F.col("lefts") / pairs_per_tile**0.5))
    grids = counts.where(num_tiles > 1).select(
        on,
        num_left_salts.alias("_across"),
        F.ceil(num_tiles / num_left_salts).alias("_down"),
    )
    grids = materialize(grids)
    # Spark's size estimate ignores replication, so hint a sort-merge join to prevent a broadcast.
    salted_left = _salt_and_replicate(left, grids, on, "_across", "_down").hint("merge")
    joined = salted_left.join(
        _salt_and_replicate(right, grids, on, "_down", "_across"),
        [on, "_across", "_down"],
    )
    return joined.drop("_across", "_down")


def add_scalar_columns(df: DataFrame, *single_row_dfs: DataFrame) -> DataFrame:
    """Add the columns of single-row DataFrames to every row of `df`, using scalar subqueries instead of a join."""
    for single_row_df in single_row_dfs:
        subquery = single_row_df.select(F.struct("*")).scalar()
        df = df.withColumn("_attached", subquery).select(*df.columns, "_attached.*")
    return df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

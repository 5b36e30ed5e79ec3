"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame functions.

Each partition sorts its text digests into runs. In round r, partitions whose id is not a multiple of fan_in^r send
their runs to the nearest lower multiple, as in a binomial tree. The target partition merges them and keeps one entry
per text, with the smallest id and the row count. A heavily duplicated text therefore takes only one entry per run.

A single tree would collect all digests in one task, so digests are hashed into buckets of bounded size (the `lane`
column). Each bucket has its own tree, and every round processes all buckets in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelens.errors import ProcurelensError
from procurelens.llm.frames import (
    join_summary,
    select_key_and_text,
    filter_kept_rows,
    split_by_candidate_keys,
    collapse_whitespace,
    materialize_with_cleanup,
)
from procurelens.operators.joins import get_shuffle_partitions

Fingerprint = Callable[[Column], Column]


class DigestCollisionError(ProcurelensError):
    """Two different texts have the same fingerprint."""


def strong_fingerprint(text: Column) -> Column:
    """Return the SHA-256 `digest`, plus the byte length and a second hash that merges compare as a collision guard."""
    digest = F.unhex(F.sha2(text, 256))
    return F.struct(
        digest.alias("digest"),
        F.octet_length(text).alias("bytes"),
        F.xxhash64(text).alias("witness"),
    )


def _merge(runs: DataFrame, target_partition: Column) -> DataFrame:
    """Merge the runs sent to each target partition. The first entry for each fingerprint has the smallest id."""
    entries = F.col("entries")
    group_starts = F.col("heads")
    positions = F.sequence(F.lit(0), F.size(entries) - 1)

    def is_group_start(position: Column) -> Column:
        return ~entries[position]["fingerprint"].eqNullSafe(
            F.get(entries, position - 1)["fingerprint"]
        )

    def merge_group(start: Column, next_start: Column) -> Column:
        group_entries = F.slice(
            entries, start + 1, F.coalesce(next_start, F.size(entries)) - start
        )
        copy_count = F.aggregate(
            group_entries,
            F.lit(0).cast("long"),
            lambda acc, entry: acc + entry["copies"],
        )
        return entries[start].withField("copies", copy_count)

    return (
        runs.groupBy("lane", target_partition.alias("holder"))
        .agg(F.sort_array(F.flatten(F.collect_list("run"))).alias("entries"))
        .withColumn("heads", F.filter(positions, is_group_start))
        .select(
            "lane",
            "holder",
            F.zip_with(
                group_starts,
                F.slice(group_starts, 2, F.size(group_starts)),
                merge_group,
            ).alias("run"),
        )
    )


def _tree_merge(rows: DataFrame, fan_in: int, run_entries: int) -> DataFrame:
    """Return one row per `fingerprint`, with the row to keep (`keeper`) and the row count (`copies`)."""
    row_count, max_partition_id = rows.agg(F.count("*"), F.max("holder")).first()
    num_buckets = max(get_shuffle_partitions(rows), math.ceil(row_count / run_entries))
    runs = (
        rows.groupBy("holder", "fingerprint")
        .agg(F.min("claim").alias("keeper"), F.count("*").alias("copies"))
        .groupBy(
            F.pmod(F.xxhash64("fingerprint.digest"), F.lit(num_buckets)).alias("lane"),
            "holder",
        )
        .agg(
            F.sort_array(
                F.collect_list(F.struct("fingerprint", "keeper", "copies"))
            ).alias("run")
        )
    )
    stride = 1
    while stride <= (max_partition_id or 0):
        stride *= fan_in
        runs = _merge(runs, F.col("holder") - F.col("holder") % stride)
    return runs.select(F.inline_outer("run"))


def _check_digest_collisions(docs: DataFrame, duplicates: DataFrame) -> None:
    """Raise unless each group's normalised texts are byte-identical. Texts are deduplicated before grouping."""
    candidates, _ = split_by_candidate_keys(docs, duplicates)
    text = collapse_whitespace(F.coalesce("whole.text", F.lit("")))
    distinct_texts = (
        candidates.join(duplicates, "row").select("fingerprint", text).distinct()
    )
    if (
        collisions := distinct_texts.groupBy("fingerprint")
        .count()
        .where("count > 1")
        .count()
    ):
        raise DigestCollisionError(
            f"{collisions} fingerprints stand for more than one text"
        )


def find_exact_duplicates(
    docs: DataFrame,
    fan_in: int = 8,
    run_entries: int = 10_000,
    compare_texts: bool = True,
    fingerprint: Fingerprint = strong_fingerprint,
) -> DataFrame:
    """Group documents whose texts are equal after collapsing each run of ASCII whitespace to one space.

    For every input row, returns `doc_id`, `keep_id` (the group's smallest id), `group_size`, `kept`, `text_sha256` of
    the normalised text, and the `row` key. Each merge combines up to `fan_in` runs of at most about `run_entries`
    entries. With `compare_texts`, groups are also verified byte for byte, which takes a second pass over the texts.

    Null text equals empty text; leading and trailing whitespace is significant. Exactly one row per group is `kept`,
    even when rows are duplicated or share an id, and all rows count towards `group_size`. Null ids sort last. Empty
    input gives an empty result, and extra columns are ignored.
    """
    if fan_in < 2:
        raise ValueError("a merge needs a fan_in of at least 2")
    doc_id = F.col("row.doc_id")
    # The serial number only breaks ties between identical rows, and is materialized before anything depends on it.
    sort_key = F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id,
        F.monotonically_increasing_id().alias("serial"),
    )
    rows = materialize_with_cleanup(
        select_key_and_text(docs).select(
            "row",
            fingerprint(collapse_whitespace("text")).alias("fingerprint"),
            sort_key.alias("claim"),
            F.spark_partition_id().alias("holder"),
        )
    )
    duplicate_groups = materialize_with_cleanup(
        _tree_merge(rows, fan_in, run_entries).where("copies > 1")
    )
    if compare_texts:
        duplicates = join_summary(
            rows, duplicate_groups, "fingerprint", "left_semi"
        ).select("row", "fingerprint")
        _check_digest_collisions(docs, materialize_with_cleanup(duplicates.distinct()))
    kept_sort_key = F.coalesce("keeper", "claim")
    return join_summary(rows, duplicate_groups, "fingerprint").select(
        doc_id,
        kept_sort_key["doc_id"].alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        (kept_sort_key["serial"] == F.col("claim.serial")).alias("kept"),
        F.lower(F.hex("fingerprint.digest")).alias("text_sha256"),
        "row",
    )


def drop_exact_duplicates(docs: DataFrame, compare_texts: bool = True) -> DataFrame:
    """Return one copy of each row that `find_exact_duplicates` keeps, with all columns unchanged."""
    return filter_kept_rows(
        docs, find_exact_duplicates(docs, compare_texts=compare_texts)
    )

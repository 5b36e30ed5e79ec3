"""DataFrame helpers shared by the corpus operators.

Documents are rows with an integer `doc_id` and a `text`. Operators read only these two columns, so extra columns
may have any name.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelens.operators.joins import lookup
from procurelens.sources.scratch import materialize

# Parquet options for rows of up to several megabytes. They keep row groups, and therefore read batches, small.
WIDE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}

ROW_KEY_TYPE = "struct<doc_id: long, text_hash: long>"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_UNIFORM_RESOLUTION = 2**52
_BITMAP_WORDS = 2**21


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text`, replacing null text with an empty string."""
    return docs.select(F.col("doc_id").cast("long"), _text_or_empty(docs).alias("text"))


def _text_or_empty(docs: DataFrame) -> Column:
    return F.coalesce(docs["text"].cast("string"), F.lit(""))


def row_key(docs: DataFrame) -> Column:
    """Build a non-null composite key of id and text hash that identifies a row even if ids are null or duplicated."""
    return F.struct(
        docs["doc_id"].cast("long").alias("doc_id"),
        F.xxhash64(_text_or_empty(docs)).alias("text_hash"),
    )


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select the `row_key` as `row` and `text`, replacing null text with an empty string."""
    return docs.select(row_key(docs).alias("row"), _text_or_empty(docs).alias("text"))


def split_by_candidate_keys(
    docs: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `docs` into rows that may match a `row` key in the materialized `keys` and rows that definitely do not.

    Both results hold the key as `row` and the original row as `whole`. Only the candidates need to be shuffled for a
    join with `keys`. The split uses a bitmap of id hashes, which is broadcast because it never exceeds
    `_BITMAP_WORDS` rows. With hundreds of millions of keys the bitmap saturates, and more rows are shuffled.
    """
    id_hash = F.xxhash64("row.doc_id")
    word_index = F.pmod(F.shiftright(id_hash, 6), F.lit(_BITMAP_WORDS)).alias("word")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), id_hash.bitwiseAND(63).cast("int")
    )
    bitmap = materialize_with_cleanup(
        keys.groupBy(word_index).agg(F.bit_or(bit_mask).alias("bits"))
    )
    rows = docs.select(row_key(docs).alias("row"), F.struct("*").alias("whole"))
    probed = rows.select("*", word_index).join(F.broadcast(bitmap), "word", "left")
    is_set = F.coalesce("bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return probed.where(is_set).select(*rows.columns), probed.where(~is_set).select(
        *rows.columns
    )


def drop_rows_by_key(docs: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    """Drop the rows of `docs` whose `row_key` is in the `row` column of `keys_to_drop`, preserving all columns."""
    keys = materialize_with_cleanup(keys_to_drop.select("row").distinct())
    candidates, unmatched = split_by_candidate_keys(docs, keys)
    return unmatched.union(candidates.join(keys, "row", "left_anti")).select("whole.*")


def filter_kept_rows(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return one full row of `docs` for each `row` key flagged as `kept`. `keep_flags` must cover every input row."""
    flags_by_key = keep_flags.groupBy("row").agg(
        F.max("kept").alias("kept"), F.count("*").alias("repeats")
    )
    affected_keys = materialize_with_cleanup(
        flags_by_key.where("NOT kept OR repeats > 1")
    )
    candidates, unmatched = split_by_candidate_keys(docs, affected_keys)
    retained = candidates.dropDuplicates(["row"]).join(
        affected_keys.where("NOT kept"), "row", "left_anti"
    )
    return unmatched.union(retained).select("whole.*")


def count_text_bytes(texts: DataFrame) -> int:
    """Return the total size of the `text` column in bytes."""
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


class DistinctTexts:
    """The deduplicated output of `select_key_and_text` as `texts`, and its text size as `total_bytes`.

    Hash partitioning sends identical rows to the same task, so operators that partition by hash use these distinct
    rows. Only the materialized `keys` are shuffled to find duplicates, and each task deduplicates locally first.
    """

    def __init__(self, docs: DataFrame) -> None:
        self.texts = select_key_and_text(docs)
        self.keys = materialize_with_cleanup(
            self.texts.select("row", F.octet_length("text").alias("bytes"))
        )
        key_counts = self.keys.groupBy("row", "bytes").count()
        is_duplicate = F.col("count") > 1
        total_bytes, self._repeated = key_counts.agg(
            F.sum("bytes"), F.count_if(is_duplicate)
        ).first()
        self.total_bytes = total_bytes or 0
        if self._repeated:
            candidates, unmatched = split_by_candidate_keys(
                select_id_and_text(docs), key_counts.where(is_duplicate)
            )
            self.texts = unmatched.union(candidates.dropDuplicates(["row"])).select(
                "row", "whole.text"
            )

    def for_every_row(self, results: DataFrame) -> DataFrame:
        """Expand one result per `row` key to one result per input row, restoring duplicates."""
        return (
            join_summary(self.keys.select("row"), results, "row", "inner")
            if self._repeated
            else results
        )


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of ASCII whitespace with one space. The pattern skips single spaces for speed."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def materialize_with_cleanup(
    df: DataFrame, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Call `materialize` and delete the upstream shuffle files as soon as the table is written.

    Shuffle files can be as large as the corpus, and Spark otherwise keeps them until its next garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, options)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def join_summary(
    df: DataFrame, summary: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a summary with one row per key. Broadcast it if it is small, otherwise split skewed keys adaptively."""
    return lookup(df, summary, on, how, max_salts=1)


def deterministic_uniform(seed: int, *columns: Column | str) -> Column:
    """Return a number in [0, 1) that depends only on the seed and column values, so task retries reproduce it."""
    return (
        F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(_UNIFORM_RESOLUTION))
        / _UNIFORM_RESOLUTION
    )


def bounded_sample(df: DataFrame, limit: int, seed: int) -> DataFrame:
    """Return the `limit` rows with the lowest seeded hash, in hash order, or all rows if there are fewer.

    Only about twice `limit` rows pass the scan filter, regardless of the number of partitions.
    """
    sample_key = deterministic_uniform(seed, *df.columns)
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return df.where(sample_key < fraction).orderBy(sample_key).limit(limit)

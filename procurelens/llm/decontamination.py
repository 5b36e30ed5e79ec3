"""Detect and remove benchmark passages in training documents, using only built-in DataFrame functions.

The benchmark's word windows (n-grams) are broadcast as a hash table. Each document window probes it by 64-bit hash,
and matches are then verified word by word. The scan emits only the matches and one row per document.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelens.llm.frames import (
    row_key,
    split_by_candidate_keys,
    materialize_with_cleanup,
    drop_rows_by_key,
)

WINDOW_WORDS = 13
MAX_BROADCAST_BYTES = 256 * 2**20

# Non-alphanumeric ASCII characters. Every other character is part of a word.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_BYTES_PER_ELEMENT = 24


def normalised_words(text: Column) -> Column:
    """Split text into words, lowercasing A-Z. Null gives an empty array."""
    lowercased = F.translate(
        F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(f"[^{_SEPARATORS}]+"), 0)


def _explode_windows(texts: DataFrame, lengths: Column, window_words: int) -> DataFrame:
    """Explode `words` into sliding windows of the given `lengths`, with `start`, `length`, hash `key` and `window`.

    A length of 0 produces one empty window per text. Spark's generated code evaluates `window` only for rows that
    reach an operator that reads it.
    """
    start = F.col("start")
    length = F.col("length")
    count = F.size("words")
    starts = F.when(length == 0, F.array(F.lit(0))).when(
        length <= count, F.sequence(F.lit(0), count - length)
    )
    key = F.xxhash64(
        *[
            F.when(length > offset, F.col("hashes")[start + offset])
            for offset in range(window_words)
        ]
    )
    return (
        texts.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
        .withColumn("length", F.explode(lengths))
        .withColumn("start", F.explode(starts))
        .withColumns(
            {
                "key": key,
                "window": F.slice("words", start + 1, length),
                "n_words": count.cast("long"),
            }
        )
        .drop("words", "hashes")
    )


def _build_benchmark_index(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct benchmark `passage` with its hash `key` and the `items` that contain it."""
    items = benchmark.select(
        F.col("item_id").cast("string"), normalised_words(F.col("text")).alias("words")
    )
    length = F.least(F.size("words"), F.lit(window_words))
    return materialize_with_cleanup(
        _explode_windows(items, F.array(length), window_words)
        .where("length > 0")
        .groupBy("key", F.col("window").alias("passage"))
        .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = 5,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Find the words in each document that are covered by a window from a `benchmark` item (`item_id`, `text`).

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. Returns one row per
    input row with `doc_id`, `n_words`, `n_hit`, `hit_words` (zero-based positions), `item_ids` (sorted strings), the
    `row` key and `contaminated`, which is true if at least one word and at least `min_hit_percent` of the words match.
    If the benchmark windows exceed `max_broadcast_bytes`, a sort-merge join is used instead, with the same result.

    Null and empty texts have no words and never match. Items with a null id can match but are not listed, and
    duplicate item ids are listed once. Duplicate rows and documents with null or duplicate ids are evaluated
    independently. An empty benchmark produces no matches. Extra columns are ignored.
    """
    passages = _build_benchmark_index(benchmark, window_words)
    elements = F.concat("passage", "items")
    estimated_bytes = F.octet_length(F.concat_ws("", elements)) + _BYTES_PER_ELEMENT * (
        F.size(elements) + 2
    )
    total_bytes, lengths = passages.agg(
        F.sum(estimated_bytes), F.collect_set(F.size("passage"))
    ).first()
    passages = passages.hint(
        "broadcast" if (total_bytes or 0) <= max_broadcast_bytes else "merge"
    )

    # Group duplicate rows only within their source partition to bound the group size.
    partition_id = F.spark_partition_id().alias("origin")
    texts = docs.select(
        row_key(docs).alias("row"),
        partition_id,
        normalised_words(docs["text"]).alias("words"),
    )
    # The empty window is a sentinel for the document, so the same scan also reports documents with no matches.
    is_document = F.col("length") == 0
    is_exact_match = F.col("window") == F.col("passage")
    hit_positions = F.transform(
        "spans",
        lambda span: F.sequence(span["start"], span["start"] + span["length"] - 1),
    )
    n_hit = F.size("hit_words").cast("long")
    return (
        _explode_windows(texts, F.lit([0, *sorted(lengths)]), window_words)
        .join(passages, "key", "left")
        .where(is_document | F.col("passage").isNotNull())
        .select(
            "row",
            "origin",
            "n_words",
            is_document.alias("is_document"),
            F.when(is_exact_match, F.struct("start", "length")).alias("span"),
            F.when(is_exact_match, F.col("items")).alias("items"),
        )
        .groupBy("row", "origin", "n_words")
        .agg(
            F.count_if("is_document").alias("repeats"),
            F.collect_set("span").alias("spans"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias(
                "item_ids"
            ),
        )
        .withColumn(
            "hit_words", F.sort_array(F.array_distinct(F.flatten(hit_positions)))
        )
        .withColumn("repeat", F.explode(F.sequence(F.lit(1), "repeats")))
        .select(
            "row.doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            "hit_words",
            "item_ids",
            "row",
            ((n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def drop_contaminated(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Drop the rows of `docs` that `find_contamination` flagged as contaminated, preserving all columns."""
    return drop_rows_by_key(docs, findings.where("contaminated"))


def remove_contaminated_words(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Remove matched words and their trailing separators from `text`, preserving all rows and other content."""
    hits = materialize_with_cleanup(
        findings.where("n_hit > 0").select("row", "hit_words").distinct()
    )
    text, words = F.col("whole.text"), F.col("pieces")
    words_with_separators = F.regexp_extract_all(
        text, F.lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0
    )
    keep_idx = F.array_except(F.sequence(F.lit(0), F.size(words) - 1), "hit_words")
    cleaned = F.concat_ws(
        "",
        F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0),
        F.transform(keep_idx, lambda i: words[i]),
    )
    candidates, non_candidates = split_by_candidate_keys(docs, hits)
    return (
        candidates.join(hits, "row", "left")
        .withColumn(
            "pieces", F.when(F.col("hit_words").isNotNull(), words_with_separators)
        )
        .select(
            F.col("whole")
            .withField("text", F.when(words.isNull(), text).otherwise(cleaned))
            .alias("whole")
        )
        .union(non_candidates.select("whole"))
        .select("whole.*")
    )

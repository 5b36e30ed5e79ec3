"""Small synthetic corpora and pure-Python reference implementations for the operator tests."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.sources.literals import literal_table

Row = tuple[int | None, str | None]

# Column names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "row",
    "whole",
    "block",
    "word",
    "bits",
    "key",
    "words",
    "spans",
    "score",
    "ids",
    "kept",
    "statistics",
    "part",
    "window",
    "address",
    "host",
    "fingerprint",
    "conversation",
    "a.b",
)

# Synthetic edge cases: nulls, blank and very long texts, unusual whitespace and characters, duplicate IDs and rows.
EDGE_CASE_ROWS: list[Row] = [
    (9000, None),
    (9001, ""),
    (9002, " \t\r\n\x0b\x0c "),
    (9003, "one"),
    (9004, "ONE"),
    (9005, "two  words"),
    (9006, "two\nwords"),
    (9007, "É é \u00a0 \u2003x\u0085 中文 😀 \x00 a\x00 \x1c"),
    (9008, "x" * 70_000),
    (9009, " ".join(f"long{number}" for number in range(40_000))),
    (9010, " ".join(f"long{number}" for number in range(5, 40_000))),
    (
        9011,
        "the same row comes twice, and it is long enough for a window of thirteen words to fit",
    ),
    (
        9011,
        "the same row comes twice, and it is long enough for a window of thirteen words to fit",
    ),
    (9011, "another text under that id"),
    (
        None,
        "the same row comes twice, and it is long enough for a window of thirteen words to fit",
    ),
    (None, "a text without an id"),
    (None, None),
    (-5, "echo " * 40),
    (2**62, "echo " * 30),
]


def documents(
    spark: SparkSession, rows: Iterable[Row], partitions: int = 5
) -> DataFrame:
    return with_clashing_columns(
        literal_table(spark, rows, "doc_id long, text string").repartition(partitions)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit("mine").alias(name) for name in CLASHING_COLUMNS])


def random_text(rng: random.Random, n_words: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_near_duplicate_corpus(seed: int, n_originals: int = 40) -> list[Row]:
    """Generate a corpus of original texts, exact duplicates, near-duplicates and quoted passages.

    Edits are chained, so near-duplicates fall on both sides of the usual similarity thresholds.
    """
    rng = random.Random(seed)
    texts = [random_text(rng, rng.randrange(4, 220)) for _ in range(n_originals)]
    for _ in range(4 * n_originals):
        texts.append(
            apply_random_edits(rng, rng.choice(texts), rng.choice([0, 1, 1, 2, 3, 8]))
        )
    for _ in range(n_originals):
        words = rng.choice(texts).split()
        start = rng.randrange(len(words))
        texts.append(
            f"{random_text(rng, 9)}\n{' '.join(words[start : start + rng.randrange(10, 40)])}\t{random_text(rng, 6)} "
        )
    return list(zip(rng.sample(range(len(texts)), len(texts)), texts))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def word_ngrams(words: Sequence[str], length: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns as a multiset of rows for order-independent comparison."""
    return Counter(tuple(row) for row in df.select(*columns).collect())


def assert_columns_preserved(result: DataFrame, docs: DataFrame) -> None:
    assert result.columns == docs.columns
    assert {value for row in result.collect() for value in row[2:]} <= {"mine"}


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    component_ids, edges = {node: node for node in nodes}, list(edges)
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids

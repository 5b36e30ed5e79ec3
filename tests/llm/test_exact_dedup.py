from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from procurelens.llm.exact_dedup import (
    DigestCollisionError,
    drop_exact_duplicates,
    find_exact_duplicates,
    strong_fingerprint,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    Row,
    assert_columns_preserved,
    row_multiset,
    documents,
    make_near_duplicate_corpus,
    sha256,
)

COLUMNS = "doc_id", "keep_id", "group_size", "kept", "text_sha256"


def brute_force_exact_dedup(rows: list[Row]) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return Counter(
        (doc_id, ids[0], len(ids), rank == 0, sha256(text))
        for text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    )


@pytest.mark.parametrize(("partitions", "fan_in"), [(1, 8), (11, 2), (11, 3)])
def test_groups_are_independent_of_partitioning_and_fan_in(
    spark, as_if_large, partitions, fan_in
):
    rows = [
        *make_near_duplicate_corpus(seed=1),
        *EDGE_CASE_ROWS,
        *[(1000 + number, "hot\t text") for number in range(150)],
    ]
    duplicates = find_exact_duplicates(
        documents(spark, rows, partitions), fan_in, run_entries=20
    )
    assert row_multiset(duplicates, *COLUMNS) == brute_force_exact_dedup(rows)


def test_fingerprint_distinguishes_texts_with_colliding_digests(spark):
    def weak_digest(text: Column) -> Column:
        return strong_fingerprint(text).withField("digest", F.lit(b"x"))

    rows = make_near_duplicate_corpus(seed=2)
    duplicates = find_exact_duplicates(documents(spark, rows), fingerprint=weak_digest)
    assert row_multiset(duplicates, *COLUMNS[:-1]) == Counter(
        row[:-1] for row in brute_force_exact_dedup(rows)
    )


def test_text_comparison_detects_full_fingerprint_collision(spark):
    docs = documents(spark, [(1, "a"), (2, "b")])
    with pytest.raises(DigestCollisionError):
        find_exact_duplicates(
            docs, fingerprint=lambda text: strong_fingerprint(F.lit(""))
        )


def test_keeps_exactly_one_unchanged_row_per_group(spark):
    expected = [
        (1, "a \n b"),
        (3, " a b"),
        (4, None),
        (7, "twice"),
        (7, "shared id"),
        (None, "no id"),
    ]
    docs = documents(
        spark,
        [
            *expected,
            (2, "a b"),
            (5, ""),
            (7, "twice"),
            (None, "twice"),
            (None, "no id"),
        ],
    )
    deduped_df = drop_exact_duplicates(docs)
    assert row_multiset(deduped_df, "doc_id", "text") == Counter(expected)
    assert_columns_preserved(deduped_df, docs)


def test_empty_input_returns_no_duplicates(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []

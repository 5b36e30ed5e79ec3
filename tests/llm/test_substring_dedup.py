from __future__ import annotations

import math
from collections import Counter

import pytest

from procurelens.llm.substring_dedup import (
    find_longest_duplicates,
    remove_duplicate_substrings,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    Row,
    row_multiset,
    documents,
    make_near_duplicate_corpus,
    word_ngrams,
    split_words,
)


def brute_force_substring_dedup(rows: list[Row], window: int) -> Counter:
    ranked_docs = [
        (math.inf if doc_id is None else doc_id, doc_id, split_words(text))
        for doc_id, text in rows
    ]
    first_rank_by_ngram, result = {}, Counter()
    for rank, doc_id, words in sorted(ranked_docs, key=lambda row: row[0]):
        duplicate_starts = [
            pos
            for pos, ngram in enumerate(word_ngrams(words, window))
            if first_rank_by_ngram.setdefault(ngram, rank) < rank
        ]
        removed_positions = {
            pos + offset for pos in duplicate_starts for offset in range(window)
        }
        result[
            doc_id,
            len(words),
            len(removed_positions),
            tuple(w for pos, w in enumerate(words) if pos not in removed_positions),
        ] += 1
    return result


@pytest.mark.parametrize(("window", "first_level"), [(13, 4), (8, 1), (3, 4)])
def test_substring_dedup_matches_brute_force(spark, as_if_large, window, first_level):
    rows = [*make_near_duplicate_corpus(seed=window), *EDGE_CASE_ROWS]
    deduped_rows = remove_duplicate_substrings(
        documents(spark, rows), window, first_level, block_bytes=30_000
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(split_words(row.text)))
        for row in deduped_rows
    )
    assert actual == brute_force_substring_dedup(rows, window)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            *make_near_duplicate_corpus(seed=5),
            *(row for row in EDGE_CASE_ROWS if row[0] != 9010),
        ],
    ],
)
def test_window_doubling_finds_longest_shared_window_per_document(spark, rows):
    longest_by_doc_id = {}
    for length in (13 * 2**level for level in range(6)):
        doc_ids_by_ngram = {}
        for doc_id, text in rows:
            for ngram in word_ngrams(split_words(text), length):
                doc_ids_by_ngram.setdefault(ngram, set()).add(doc_id)
        longest_by_doc_id |= {
            doc_id: length
            for ids in doc_ids_by_ngram.values()
            if len(ids) > 1
            for doc_id in ids
        }
    duplicates_df = find_longest_duplicates(documents(spark, rows), block_bytes=30_000)
    assert row_multiset(duplicates_df, "doc_id", "n_words") == Counter(
        longest_by_doc_id.items()
    )


def test_keeps_first_occurrence_and_preserves_remaining_whitespace(spark):
    rows = [(1, "a b c, a b c"), (2, " x\n\na  b\tc y\nz"), (3, "b c y"), (4, "A b c")]
    assert row_multiset(
        remove_duplicate_substrings(documents(spark, rows), window=3, first_level=2),
        "doc_id",
        "text",
    ) == Counter([rows[0], (2, " x\n\ny\nz"), (3, ""), rows[3]])


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "a " * 30), (2, "b " * 30)]])
def test_removes_nothing_without_cross_document_duplicates(spark, rows):
    deduped_df = remove_duplicate_substrings(documents(spark, rows))
    assert row_multiset(deduped_df, "doc_id", "n_removed", "text") == Counter(
        (doc_id, 0, text or "") for doc_id, text in rows
    )

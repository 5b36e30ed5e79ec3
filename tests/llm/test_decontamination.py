from __future__ import annotations

import re
from collections import Counter

import pytest

from procurelens.llm.decontamination import (
    MAX_BROADCAST_BYTES,
    remove_contaminated_words,
    drop_contaminated,
    find_contamination,
)
from procurelens.sources.literals import literal_table
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_ROWS, Row, row_multiset, documents, word_ngrams
from tests.support import get_executed_plan


def make_benchmark_df(spark, items: list[Row]):
    return corpora.with_clashing_columns(
        literal_table(spark, items, "item_id long, text string")
    )


def normalise_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpora.ascii_lower(text))


def brute_force_contamination(rows: list[Row], items: list[Row]) -> Counter:
    ngram_index, result = {}, Counter()
    for item_id, words in ((item_id, normalise_words(text)) for item_id, text in items):
        for ngram in filter(None, word_ngrams(words, min(13, len(words)))):
            ngram_index.setdefault(ngram, set()).add(item_id)
    for doc_id, words in ((doc_id, normalise_words(text)) for doc_id, text in rows):
        matches = [
            (start, ngram)
            for n in set(map(len, ngram_index))
            for start, ngram in enumerate(word_ngrams(words, n))
            if ngram in ngram_index
        ]
        hits = {
            start + offset for start, ngram in matches for offset in range(len(ngram))
        }
        item_ids = sorted(
            {
                str(item_id)
                for _, ngram in matches
                for item_id in ngram_index[ngram] - {None}
            }
        )
        result[
            doc_id,
            len(words),
            len(hits),
            tuple(item_ids),
            bool(hits) and 20 * len(hits) >= len(words),
        ] += 1
    return result


@pytest.mark.parametrize(
    ("limit", "join"),
    [(MAX_BROADCAST_BYTES, "BroadcastHashJoin"), (0, "SortMergeJoin")],
)
def test_matches_brute_force_with_and_without_broadcast(spark, limit, join):
    rows = [*corpora.make_near_duplicate_corpus(seed=3), *EDGE_CASE_ROWS]
    items = [
        (item_id, ", ".join(text.upper().split()[2:30]))
        for item_id, (_, text) in enumerate(rows[:12])
    ]
    items += [
        (20, "Two-words!"),
        (20, "two words"),
        (None, "one"),
        (21, None),
        (22, "?!"),
    ]
    items += [(23, "é"), (24, "echo " * 14)]

    findings = find_contamination(
        documents(spark, rows),
        make_benchmark_df(spark, items),
        max_broadcast_bytes=limit,
    )

    actual = Counter(
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids), r.contaminated)
        for r in findings.collect()
    )
    assert actual == brute_force_contamination(rows, items)
    assert join in get_executed_plan(findings)


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    rows = [
        (1, "secret " + "x " * 19),
        (2, "secret " + "x " * 20),
        (1, "same id"),
        (3, None),
        (3, None),
    ]
    docs = documents(spark, [*rows, (None, "SECRET")])
    clean_df = drop_contaminated(
        docs, find_contamination(docs, make_benchmark_df(spark, [(1, "Secret")]))
    )
    assert row_multiset(clean_df, "doc_id", "text") == Counter(rows[1:])
    corpora.assert_columns_preserved(clean_df, docs)


def test_removes_only_contaminated_words(spark):
    unchanged = [(2, "The answer?"), (3, None), (4, "")]
    docs = documents(
        spark,
        [
            (1, "- Well: THE answer, is 42.\nSo Été"),
            (None, "the answer is 42"),
            *unchanged,
        ],
    )
    clean_df = remove_contaminated_words(
        docs,
        find_contamination(docs, make_benchmark_df(spark, [(1, "the answer is 42")])),
    )
    assert row_multiset(clean_df, "doc_id", "text") == Counter(
        [(1, "- Well: So Été"), (None, ""), *unchanged]
    )
    corpora.assert_columns_preserved(clean_df, docs)


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            documents(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    findings = find_contamination(
        documents(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert row_multiset(
        findings, "doc_id", "n_words", "n_hit", "contaminated"
    ) == Counter([(1, 2, 0, False)])

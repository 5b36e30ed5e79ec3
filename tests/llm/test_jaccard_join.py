from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from procurelens.llm import jaccard_join, voronoi
from procurelens.llm.voronoi import JoinSettings
from procurelens.sources.literals import literal_table
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_ROWS, row_multiset, documents


def shingles(text: str | None, length: int) -> frozenset:
    words = corpora.split_words(corpora.ascii_lower(text))
    return frozenset(
        corpora.word_ngrams(words, min(length, len(words))) if words else ()
    )


def brute_force_similar_pairs(
    sets: list[tuple[int | None, frozenset]], percent: int
) -> set[tuple[int, int]]:
    valid_sets = [
        (doc_id, elements)
        for doc_id, elements in sets
        if doc_id is not None and elements
    ]
    return {
        (min(i, j), max(i, j))
        for (i, a), (j, b) in itertools.combinations(valid_sets, 2)
        if i != j and 100 * len(a & b) >= percent * (len(a) + len(b) - len(a & b))
    }


def make_overlapping_sets(seed: int) -> list[frozenset]:
    """Generate sliding ranges whose edges cross every Voronoi cell boundary, plus a dense cluster with outliers."""
    rng = random.Random(seed)
    sliding = [
        frozenset(range(start, start + 60)) for start in rng.sample(range(500), 130)
    ]
    cluster = [
        frozenset(range(1000, 1060)) - {rng.randrange(1000, 1060)} | {2000 + number}
        for number in range(90)
    ]
    outliers = [
        frozenset(range(1000 + shift, 1060 + shift)) for shift in (5, 7, 12, 30)
    ]
    return rng.sample([*sliding, *cluster, *outliers], 224)


def make_single_region_df(spark, sets: list[frozenset]):
    rows = [
        (0, node, np.array(sorted(elements), np.uint64).tobytes())
        for node, elements in enumerate(sets)
    ]
    return literal_table(
        spark, rows, "region long, node long, shingles binary"
    ).selectExpr("*", "0F AS typicality")


@pytest.mark.parametrize(("length", "percent"), [(3, 90), (5, 80)])
def test_groups_match_brute_force(spark, as_if_large, length, percent):
    rows = [*corpora.make_near_duplicate_corpus(seed=length), *EDGE_CASE_ROWS]
    sets = [(doc_id, shingles(text, length)) for doc_id, text in rows]
    component_ids = corpora.reference_connected_components(
        [doc_id for doc_id, _ in rows], brute_force_similar_pairs(sets, percent)
    )

    groups = jaccard_join.find_similarity_groups(
        documents(spark, rows), length, JoinSettings(percent)
    )

    expected = Counter(
        (doc_id, len(elements), component_ids[doc_id]) for doc_id, elements in sets
    )
    assert row_multiset(groups, "doc_id", "n_shingles", "component_id") == expected
    assert 50 < len(set(component_ids.values())) < len(rows) - 50


def test_classes_and_edges_cover_all_similar_pairs(spark):
    rows = corpora.make_near_duplicate_corpus(seed=8)
    documents_by_class, edges = jaccard_join.find_similar_pairs(
        documents(spark, rows), 2, JoinSettings(60)
    )
    class_ids = dict(row_multiset(documents_by_class, "doc_id", "class_id").keys())
    class_pairs = row_multiset(edges, "source", "target")

    actual = {
        (a, b)
        for a, b in itertools.combinations(sorted(class_ids), 2)
        if class_ids[a] == class_ids[b]
        or tuple(sorted((class_ids[a], class_ids[b]))) in class_pairs
    }
    assert actual == brute_force_similar_pairs(
        [(doc_id, shingles(text, 2)) for doc_id, text in rows], 60
    )


def test_keeps_one_document_per_group_with_inclusive_threshold(spark):
    words = [f"w{number}" for number in range(14)]
    rows = [
        (3, " ".join(words)),
        (2, " ".join(words[:12])),
        (1, " ".join(words[:10])),
        (4, None),
        (5, ""),
        (None, "x"),
    ]
    docs = documents(spark, [*rows, rows[1]])
    joined_df = docs.join(spark.range(3).toDF("doc_id"), "doc_id", "left")

    deduped_df = jaccard_join.drop_near_duplicates(joined_df)

    assert row_multiset(deduped_df, "doc_id", "text") == Counter(rows[1:])
    corpora.assert_columns_preserved(deduped_df, docs)


def test_large_near_duplicate_group_avoids_pairwise_comparison(spark, monkeypatch):
    rng = random.Random(4)
    compared_counts = []
    join_tiles = voronoi._join_tiles
    original = corpora.random_text(rng, 150)
    rows = list(
        enumerate(
            [
                original,
                *(
                    corpora.apply_random_edits(rng, original, rng.randint(1, 4))
                    for _ in range(500)
                ),
            ]
        )
    )
    sets = [(doc_id, shingles(text, 3)) for doc_id, text in rows]

    def spy_join_tiles(members, *settings):
        compared_counts.append(members.where("loose > 0").count())
        return join_tiles(members, *settings)

    monkeypatch.setattr(voronoi, "_join_tiles", spy_join_tiles)
    groups = jaccard_join.find_similarity_groups(
        documents(spark, rows), 3, JoinSettings(90, task_weight=10_000)
    )

    component_ids = corpora.reference_connected_components(
        range(len(rows)), brute_force_similar_pairs(sets, 90)
    )
    assert row_multiset(groups, "doc_id", "component_id") == Counter(
        component_ids.items()
    )
    assert compared_counts[0] < len(rows) / 10


def test_empty_input_returns_no_groups(spark):
    assert jaccard_join.find_similarity_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize("seed", range(5))
def test_in_task_recursion_finds_all_pairs_across_cell_boundaries(seed):
    sets = make_overlapping_sets(seed)
    arrays = [np.array(sorted(elements), np.uint64) for elements in sets]
    leaves = list(voronoi._iter_linked_pairs(arrays, JoinSettings(85, direct_sets=4)))

    assert len(leaves) > 10
    assert {
        tuple(pair) for pair in np.hstack(leaves).T.tolist()
    } == brute_force_similar_pairs(list(enumerate(sets)), 85)


def test_oversized_regions_return_all_edges(spark):
    sets = make_overlapping_sets(seed=1)
    edges = voronoi.join_regions(
        make_single_region_df(spark, sets),
        JoinSettings(85, task_weight=12_000),
        spanning=False,
    )
    assert {
        tuple(sorted(pair)) for pair in edges.collect()
    } == brute_force_similar_pairs(list(enumerate(sets)), 85)


def test_spanning_join_preserves_connected_components_with_fewer_edges(spark):
    sets = make_overlapping_sets(seed=2)
    edges = voronoi.join_regions(
        make_single_region_df(spark, sets),
        JoinSettings(85, task_weight=12_000),
        spanning=True,
    ).collect()

    nodes = range(len(sets))
    expected = brute_force_similar_pairs(list(enumerate(sets)), 85)
    assert corpora.reference_connected_components(
        nodes, edges
    ) == corpora.reference_connected_components(nodes, expected)
    assert len(edges) < len(expected) / 5

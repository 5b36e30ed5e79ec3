from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from procurelens.llm import boosting, quality
from procurelens.sources.literals import literal_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    row_multiset,
    documents,
    random_text,
)


def make_labelled_corpus(count: int = 300) -> list[tuple[int, str, int]]:
    """Generate synthetic (doc_id, text, quality) rows, corrupting every third text in one of three ways."""
    rng = random.Random(0)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: text[:12] * 40,
    ]
    texts = [
        random_text(rng, rng.randrange(30, 300), vocabulary=5000) for _ in range(count)
    ]
    return [
        (n, text, 1) if n % 3 else (n, rng.choice(corruptions)(text), 0)
        for n, text in enumerate(texts)
    ]


def make_labels_df(spark, rows):
    return literal_table(spark, rows, "doc_id long, quality int")


def test_text_statistics_match_hand_computed_values():
    text_stats, empty_stats, null_stats = quality.compute_text_statistics(
        pa.array(["Go go go, go!\nend end 42", "", None])
    )
    stats_by_name = dict(zip(quality.STATISTICS, text_stats, strict=True))
    expected = {
        "bytes": 24,
        "words": 7,
        "upper_case": 1 / 24,
        "digits": 2 / 24,
        "mean_word_length": 18 / 7,
        "capitalised_words": 1 / 7,
        "stuttered_words": 1 / 7,
        "repeated_1_word_phrases": 1 / 7,
        "repeated_2_word_phrases": 0,
    }
    assert {name: stats_by_name[name] for name in expected} == pytest.approx(expected)
    assert not empty_stats.any() and not null_stats.any()


def test_boosted_trees_learn_xor_and_match_reference_traversal():
    features = np.random.default_rng(0).normal(size=(3000, 4)).astype(np.float32)
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > -0.2)).astype(float)
    model = boosting.fit(features[:2000], labels[:2000])

    def reference_probability(row: np.ndarray) -> float:
        margin = model.prior
        for feature, threshold, leaf in zip(model.feature, model.threshold, model.leaf):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            margin += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-margin))

    assert np.mean((model.probability(features[2000:]) >= 0.5) == labels[2000:]) > 0.97
    assert model.probability(features[-20:]) == pytest.approx(
        [reference_probability(row) for row in features[-20:]]
    )


def test_filter_drops_unseen_low_quality_texts_despite_invalid_labels(spark):
    corpus = make_labelled_corpus()
    docs_df = documents(spark, [row[:2] for row in corpus])
    invalid_labels = [(None, 0), (1, None), (2, 7), (4, 0), (4, 1), (10**6, 1)]
    model = quality.train(
        quality.materialize_text_statistics(docs_df),
        make_labels_df(spark, [*(row[::2] for row in corpus[:200]), *invalid_labels]),
    )

    filtered_df = quality.filter_by_quality(docs_df, model)

    assert row_multiset(filtered_df, "doc_id", "text") == Counter(
        row[:2] for row in corpus if row[2]
    )
    assert_columns_preserved(filtered_df, docs_df)


def test_training_sample_is_capped_and_all_rows_are_scored(spark, monkeypatch):
    corpus = make_labelled_corpus()
    sample_sizes = []
    original_fit = boosting.fit
    monkeypatch.setattr(
        boosting,
        "fit",
        lambda rows, *args: sample_sizes.append(len(rows)) or original_fit(rows, *args),
    )
    rows = [*(row[:2] for row in corpus), *EDGE_CASE_ROWS]
    stats_df = quality.materialize_text_statistics(documents(spark, rows))

    scores_df = quality.score(
        stats_df,
        quality.train(
            stats_df, make_labels_df(spark, [row[::2] for row in corpus]), 50
        ),
    )

    assert sample_sizes == [50]
    assert row_multiset(scores_df.where("score BETWEEN 0 AND 1"), "doc_id") == Counter(
        row[:1] for row in rows
    )


@pytest.mark.parametrize("rows", [[], [(1, "text"), (2, None)]])
def test_scores_default_to_half_without_labels(spark, rows):
    stats_df = quality.materialize_text_statistics(documents(spark, rows))
    scores_df = quality.score(
        stats_df, quality.train(stats_df, make_labels_df(spark, []))
    )
    assert [row.score for row in scores_df.collect()] == [0.5] * len(rows)

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from procurelens.llm import gru, language_id
from procurelens.llm.gru import GruSettings
from procurelens.sources.literals import literal_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    with_clashing_columns,
)

# Synthetic languages. The first two have the same letter frequencies, so only letter order distinguishes them.
SYLLABLES = {"up": ["abc", "def"], "down": ["cba", "fed"], "wide": ["жук", "中"]}


def random_language_text(rng: random.Random, lang: str, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def make_labelled_df(spark, rows):
    return with_clashing_columns(literal_table(spark, rows, "text string, lang string"))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (random_language_text(rng, lang, 40), lang)
        for lang in [*SYLLABLES, "up", "up"] * 20
    ]
    edge_case_rows = [
        (None, "up"),
        ("", "none"),
        ("123", "none"),
        ("abc", None),
        rows[0],
    ]
    return language_id.train(
        make_labelled_df(spark, [*rows, *edge_case_rows]),
        300,
        32,
        GruSettings(steps=80, batch=32),
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    settings = GruSettings(units=3, embedding=2)
    weights = gru.Weights(
        *(values.astype(np.float64) for values in gru.init_weights(3, settings, rng))
    )
    windows = rng.integers(0, 4, size=(6, 5))
    classes = np.array([0, 1, 2, 1, 0])
    windows[4:, 0] = gru.PADDING
    _, gradient = gru.loss_and_gradient(weights, windows, classes)

    for name, values in weights._asdict().items():
        delta = 1e-6 * rng.normal(size=values.shape) * (values != 0)
        loss_plus, loss_minus = (
            gru.loss_and_gradient(
                weights._replace(**{name: values + sign * delta}), windows, classes
            )[0]
            for sign in (1, -1)
        )
        assert (getattr(gradient, name) * delta).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-5, abs=0
        )


def test_predicts_language_of_unseen_texts(spark, model):
    rng = random.Random(1)
    labels = dict(enumerate([*SYLLABLES] * 15))
    docs = documents(
        spark,
        [
            (doc_id, random_language_text(rng, lang, rng.randint(3, 200)))
            for doc_id, lang in labels.items()
        ],
    )
    assert model.languages == sorted(SYLLABLES)
    assert row_multiset(
        language_id.identify_languages(docs, model), "doc_id", "lang_pred"
    ) == Counter(labels.items())


def test_predictions_are_pooled_over_full_text(spark, model):
    rng = random.Random(2)
    text = random_language_text(rng, "up", 10_000) + random_language_text(
        rng, "down", 30_000
    )
    (row,) = language_id.identify_languages(
        documents(spark, [(1, text)]), model
    ).collect()
    assert (row.lang_pred, row.score) == ("down", pytest.approx(0.75, abs=0.05))


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, "12 + 3 😀")]
    predictions = language_id.identify_languages(
        documents(spark, rows), model
    ).collect()
    assert Counter(
        (row.doc_id, row.lang_pred == "und") for row in predictions
    ) == Counter(
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    )
    assert all(
        row.score == 0 if row.lang_pred == "und" else 1 / 3 <= row.score <= 1
        for row in predictions
    )


def test_training_and_prediction_handle_empty_input(spark, model):
    assert language_id.identify_languages(documents(spark, []), model).collect() == []
    empty_model = language_id.train(make_labelled_df(spark, []))
    assert language_id.identify_languages(
        documents(spark, [(1, "abc")]), empty_model
    ).collect() == [(1, "und", 0.0)]

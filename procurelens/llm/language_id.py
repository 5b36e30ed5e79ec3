"""Language identification with a byte-level bidirectional recurrent network (see `gru`).

Each text is split into consecutive windows, the network classifies every byte of every window, and the document's
probabilities are the mean over all its bytes. Fixed-length windows let long and short texts share one batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.llm import arrays, gru
from procurelens.llm.frames import (
    bounded_sample,
    select_id_and_text,
    join_summary,
    materialize_with_cleanup,
    deterministic_uniform,
)
from procurelens.llm.gru import GruSettings

UNDETERMINED = "und"

# Windows per forward pass, sized so that their hidden states fit in the CPU cache.
_WINDOW_BATCH_SIZE = 1024


class LanguageModel(NamedTuple):
    """A trained language classifier. `languages` is in class index order; if it is empty, `weights` is None."""

    languages: list[str]
    window_bytes: int
    weights: gru.Weights | None


def _to_byte_windows(
    texts: pa.Array | pa.ChunkedArray, window_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text bytes as a padded (position, window) matrix, and the index of each window's text."""
    data, offsets = arrays.get_text_buffers(texts)
    window_offsets = arrays.sizes_to_offsets(-(-np.diff(offsets) // window_bytes))
    symbols = np.full(window_offsets[-1] * window_bytes, gru.PADDING, np.int16)
    for target_start, start, end in zip(
        window_offsets * window_bytes, offsets, offsets[1:]
    ):
        symbols[target_start : target_start + end - start] = data[start:end]
    return symbols.reshape(-1, window_bytes).T, arrays.parent_indices(window_offsets)


def _sample_training_windows(
    docs: DataFrame, window_bytes: int, limit: int, seed: int
) -> pa.Table:
    """Sample at most `limit` windows with their `lang` from anywhere in the texts, roughly balanced by language."""
    texts = docs.where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select(
        F.col("lang").cast("string"),
        F.col("text").cast("binary"),
        F.ceil(F.octet_length("text") / window_bytes).alias("windows"),
        F.xxhash64("text").alias("text_hash"),
    )
    window_counts = materialize_with_cleanup(
        texts.groupBy("lang").agg(F.sum("windows").alias("supply"))
    )
    quota_per_language = limit / max(window_counts.count(), 1)
    sampled_windows = (
        join_summary(texts, window_counts, "lang", "inner")
        .withColumn(
            "window", F.explode(F.sequence(F.lit(0), F.col("windows").cast("int") - 1))
        )
        .where(
            deterministic_uniform(seed, "text_hash", "window") * F.col("supply")
            < quota_per_language
        )
        .select(
            "lang",
            F.substring("text", F.col("window") * window_bytes + 1, window_bytes).alias(
                "bytes"
            ),
        )
    )
    return bounded_sample(
        materialize_with_cleanup(sampled_windows), limit, seed
    ).toArrow()


def train(
    docs: DataFrame,
    max_training_windows: int = 30_000,
    window_bytes: int = 64,
    settings: GruSettings = GruSettings(),
    seed: int = 42,
) -> LanguageModel:
    """Train a model to predict `lang` from `text`, on at most `max_training_windows` windows sampled by a seeded hash.

    Rows with a null language or no letters are ignored, and no other column is read. If no rows remain, the model
    has no languages.
    """
    sample = _sample_training_windows(docs, window_bytes, max_training_windows, seed)
    if not len(sample):
        return LanguageModel([], window_bytes, None)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows, _ = _to_byte_windows(sample["bytes"], window_bytes)
    return LanguageModel(
        languages.tolist(), window_bytes, gru.fit(windows, labels, settings, seed)
    )


def _pooled_probabilities(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return each text's language probabilities, mean-pooled over its bytes. Texts must be non-empty."""
    windows, text_indices = _to_byte_windows(texts, model.window_bytes)
    sums = np.zeros((len(texts), len(model.languages)))
    for start in range(0, len(text_indices), _WINDOW_BATCH_SIZE):
        batch = slice(start, start + _WINDOW_BATCH_SIZE)
        np.add.at(
            sums,
            text_indices[batch],
            gru.predict_position_probabilities(model.weights, windows[:, batch].copy())
            .sum(axis=0)
            .T,
        )
    return sums / sums.sum(axis=1, keepdims=True)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, the most likely language of its full text (`lang_pred`) and its probability (`score`).

    A text that is null or has no letters gets `und` with a score of 0, as does every text if the model has no
    languages. Ties are broken alphabetically. Duplicate rows and rows with null or shared ids are each classified.
    Empty input gives an empty result, and extra columns are ignored.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        language_codes = np.array([*model.languages, UNDETERMINED], object)
        letter_pattern = regex.compile(r"\p{L}")
        for batch in arrays.split_batches(batches):
            predictions = np.full(len(batch), len(model.languages))
            scores = np.zeros(len(batch))
            if model.languages:
                has_letter = np.array(
                    [
                        letter_pattern.search(text) is not None
                        for text in batch["text"].to_pylist()
                    ]
                )
                probabilities = _pooled_probabilities(
                    batch["text"].filter(has_letter), model
                )
                predictions[has_letter], scores[has_letter] = probabilities.argmax(
                    axis=1
                ), probabilities.max(axis=1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": language_codes[predictions],
                    "score": scores,
                }
            )

    return select_id_and_text(docs).mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )

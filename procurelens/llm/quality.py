"""A document quality classifier: gradient-boosted trees over statistics of the whole text.

The statistics describe form (length, character classes, word lengths and repetition) rather than vocabulary, so
one model works for all languages. Scores depend only on the text.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.llm import arrays, boosting
from procurelens.llm.boosting import BoostedTrees, BoostingSettings
from procurelens.llm.frames import (
    bounded_sample,
    select_id_and_text,
    join_summary,
    materialize_with_cleanup,
)

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n\r",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "quotes_and_dashes": b"\"'()-",
    "markup": b"<>[]{}|/\\=_",
    "symbols": b"#$%&*+@^`~",
    "non_ascii": bytes(range(0x80, 0x100)),
}
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for members in _BYTE_CLASSES.values()] for byte in range(256)],
    np.float64,
)
_NGRAM_LENGTHS = (1, 2, 5)

STATISTICS = (
    "bytes",
    "words",
    *_BYTE_CLASSES,
    "mean_word_length",
    "short_words",
    "long_words",
    "capitalised_words",
    "stuttered_words",
    *(
        f"{name}_{length}_word_phrases"
        for length in _NGRAM_LENGTHS
        for name in ("repeated", "commonest")
    ),
)


def _ngram_repetition_statistics(
    words: arrays.WordBatch, word_hashes: np.ndarray, length: int
) -> list[np.ndarray]:
    """Count, per text, the n-grams of this length that repeat an earlier one, and the repeats of the most frequent."""
    ngram_starts, text_indices = words.windows(length)
    ngram_keys = np.sort(
        text_indices << 40
        | (
            arrays.window_hashes(word_hashes, length)[ngram_starts] >> np.uint64(24)
        ).view(np.int64)
    )
    run_starts = np.flatnonzero(arrays.mark_run_starts(ngram_keys))
    repeat_counts = np.diff(run_starts, append=len(ngram_keys)) - 1
    text_indices = ngram_keys[run_starts] >> 40
    max_repeats = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_repeats, text_indices, repeat_counts)
    return [np.bincount(text_indices, repeat_counts, len(words.counts)), max_repeats]


def _compute_slice_statistics(texts: pa.Array) -> np.ndarray:
    data, offsets = arrays.get_text_buffers(texts)
    words = arrays.WordBatch(data, offsets)
    word_lengths = words.ends - words.starts
    word_hashes = words.hashes()
    text_indices = arrays.parent_indices(words.offsets)
    byte_counts = np.array(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in zip(offsets, offsets[1:])
        ]
    )
    first_bytes = data[words.starts]
    word_features = (
        word_lengths,
        word_lengths <= 3,
        word_lengths >= 15,
        arrays.ascii_lower(first_bytes) != first_bytes,
        ~arrays.mark_run_starts(text_indices, word_hashes),
    )
    word_counts = [
        np.bincount(text_indices, feature, len(texts)) for feature in word_features
    ]
    for length in _NGRAM_LENGTHS:
        word_counts += _ngram_repetition_statistics(words, word_hashes, length)
    total_bytes = np.diff(offsets)
    byte_ratios = byte_counts @ _BYTE_CLASS_MATRIX / np.maximum(total_bytes, 1)[:, None]
    word_ratios = np.column_stack(word_counts) / np.maximum(words.counts, 1)[:, None]
    return np.column_stack([total_bytes, words.counts, byte_ratios, word_ratios])


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of `STATISTICS` per text. The first two are totals; the rest are means per byte or per word."""
    matrix = np.empty((len(texts), len(STATISTICS)), np.float32)
    for row_slice in arrays.iter_text_slices(texts):
        matrix[row_slice] = _compute_slice_statistics(texts[row_slice])
    return matrix


def _as_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


def materialize_text_statistics(docs: DataFrame) -> DataFrame:
    """Materialize `doc_id` and `statistics` for every row, so that training and scoring share one pass over the texts.

    All statistics are 0 for null and empty texts. Extra columns are ignored.
    """

    def compute_statistics(texts: pa.Array) -> pa.Array:
        return arrays.list_array(
            compute_text_statistics(texts).ravel(),
            np.arange(len(texts) + 1) * len(STATISTICS),
        )

    statistics_col = F.arrow_udf(compute_statistics, "array<float>")("text")
    return materialize_with_cleanup(
        select_id_and_text(docs).select("doc_id", statistics_col.alias("statistics"))
    )


def train(
    features: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 100_000,
    settings: BoostingSettings = BoostingSettings(),
    seed: int = 42,
) -> BoostedTrees:
    """Fit the trees to `labels` (`doc_id`, `quality`), on at most `max_training_rows` rows sampled by a seeded hash.

    Labels other than 0 and 1, and those with a null or unknown id, are ignored. Multiple labels for one document are
    averaged, and duplicate rows count once. With no labels, the model scores every text 0.5.
    """
    targets = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.avg("quality").alias("target"))
    )
    labelled = materialize_with_cleanup(
        join_summary(features, targets, "doc_id", "inner").distinct()
    )
    sample = bounded_sample(labelled, max_training_rows, seed).toArrow()
    return boosting.fit(
        _as_matrix(sample["statistics"].combine_chunks()),
        sample["target"].to_numpy(),
        settings,
    )


def score(features: DataFrame, model: BoostedTrees) -> DataFrame:
    """Return `doc_id` and `score` (the probability of good quality) for every row, including duplicates and null ids."""

    def predict_probability(statistics: pa.Array) -> pa.Array:
        return pa.array(model.probability(_as_matrix(statistics)))

    return features.select(
        "doc_id",
        F.arrow_udf(predict_probability, "double")("statistics").alias("score"),
    )


def filter_by_quality(
    docs: DataFrame, model: BoostedTrees, min_score: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` that score at least `min_score`, with all columns. Requires no shuffle."""

    def meets_min_score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(compute_text_statistics(texts)) >= min_score)

    return docs.where(
        F.arrow_udf(meets_min_score, "boolean")(docs["text"].cast("string"))
    )

"""Tests for the corpus report queries, run against the sample tables."""

from __future__ import annotations

import itertools
import re
import struct
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from procurelens.llm import queries, queries_sql
from procurelens.llm.vocabulary import load_vocabulary
from tests.llm.corpora import sha256
from tests.support import (
    assert_same_rows,
    assert_same_table,
    get_executed_plan,
    collect_rows,
)


@pytest.fixture(scope="module")
def texts(sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="module")
def token_ids(texts):
    encodings = Tokenizer.from_str(load_vocabulary().source).encode_batch(
        [*texts.values()], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def expected_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize(
    "name",
    [
        "near_duplicate_groups",
        "repeated_passages",
        "exact_duplicates",
        "benchmark_contamination",
        "url_verdicts",
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(
            getattr(queries_sql, f"{name.upper()}_SQL")
        ).to_arrow_table()
    assert_same_table(getattr(queries, name)(spark, sample_dir).toArrow(), expected)


def test_formatting_preserves_all_turns_without_python_workers(spark, sample_dir):
    turns = (
        pq.read_table(f"{sample_dir}/conversations.parquet")
        .to_pandas()
        .sort_values("turn")
    )
    expected = (
        (turns.role + "\n" + turns.text + "\n").groupby(turns.conv_id).sum().map(sha256)
    )
    audit_df = queries.audit_formatting(
        queries.read_corpus_table(spark, sample_dir, "conversations")
    )
    assert dict(collect_rows(audit_df, "conv_id", "turns_sha256")) == expected.to_dict()
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(audit_df))


def test_token_round_trip_matches_reference_tokenizer(
    spark, sample_dir, texts, token_ids
):
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for (doc_id, text), ids in zip(texts.items(), token_ids)
    ]
    assert_same_rows(
        collect_rows(queries.token_round_trip(spark, sample_dir)), expected
    )


def test_token_file_index_matches_reference_tokenizer(
    spark, sample_dir, texts, token_ids
):
    token_counts = [len(ids) + 1 for ids in token_ids]
    checksums = [
        zlib.crc32(struct.pack(f"<{len(ids) + 1}I", *ids, 2)) for ids in token_ids
    ]
    expected = zip(
        texts, itertools.accumulate(token_counts, initial=0), token_counts, checksums
    )
    assert_same_rows(
        collect_rows(queries.token_file_index(spark, sample_dir)), expected
    )


def test_quality_prediction_does_not_leak_held_out_labels(spark, sample_dir, tmp_path):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    is_held_out = labels.doc_id.map(lambda doc_id: expected_fold(doc_id, 3) == 1)
    # Write only the held-out labels, deliberately flipped, so any leakage into training shows up in the scores.
    labels[is_held_out].assign(quality=1 - labels.quality).to_parquet(
        tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")

    held_out_scores = (
        queries.quality_scores(spark, sample_dir)
        .toPandas()
        .merge(labels)
        .query("held_out")
    )

    assert set(held_out_scores.doc_id) == set(labels[is_held_out].doc_id)
    assert (held_out_scores.predicted == held_out_scores.quality).mean() > 0.98
    assert set(collect_rows(queries.quality_scores(spark, str(tmp_path)), "score")) == {
        (0.5,)
    }


def test_language_prediction_does_not_leak_held_out_labels(spark, sample_dir, tmp_path):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pandas()
    is_held_out = docs.doc_id.map(lambda doc_id: expected_fold(doc_id, 5) == 0)
    docs.assign(lang=docs.lang.mask(is_held_out, "leaked")).to_parquet(
        tmp_path / "documents.parquet"
    )

    predictions = (
        queries.document_languages(spark, str(tmp_path)).toPandas().merge(docs)
    )

    assert set(predictions[predictions.held_out].doc_id) == set(
        docs[is_held_out].doc_id
    )
    assert "leaked" not in set(predictions.lang_pred)
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.97

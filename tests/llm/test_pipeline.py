from __future__ import annotations

import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from procurelens.llm.frames import materialize_with_cleanup
from procurelens.llm.vocabulary import load_vocabulary
from procurelens.sources.literals import literal_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    row_multiset,
    documents,
    apply_random_edits,
    random_text,
    sha256,
)


def write_corpus(spark, data_dir, rows=(), labels=(), items=()) -> str:
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    literal_table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    literal_table(spark, items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_drops_only_low_quality_duplicate_and_contaminated_documents(spark, tmp_path):
    rng = random.Random(0)
    clean = {doc_id: random_text(rng, 200, vocabulary=5000) for doc_id in range(60)}
    # Synthetic spam, an exact duplicate, a near-duplicate, and a document that quotes a benchmark item.
    spam = {doc_id: f"BUY{doc_id}!!! " * 200 for doc_id in range(100, 130)}
    item = random_text(rng, 30, vocabulary=5000)
    injected = {
        200: clean[1].replace(" ", "  ", 1),
        201: apply_random_edits(rng, clean[2], 2),
        202: f"{random_text(rng, 170)} {item}",
    }
    labels = [(doc_id, int(doc_id in clean)) for doc_id in clean | spam if doc_id % 3]
    data_dir = write_corpus(
        spark, tmp_path, (clean | spam | injected).items(), labels, [(1, item)]
    )

    encoded = corpus_pipeline.run(spark, data_dir).collect()

    reference_tokenizer = Tokenizer.from_str(load_vocabulary().source)
    assert sorted((row.doc_id, row.ids, row.decoded_sha256) for row in encoded) == [
        (doc_id, reference_tokenizer.encode(text).ids, sha256(text))
        for doc_id, text in clean.items()
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def test_each_stage_handles_edge_cases_in_isolation(spark, tmp_path, rows):
    data_dir = write_corpus(spark, tmp_path, items=[(1, "two words")])
    docs = materialize_with_cleanup(documents(spark, rows))
    dropped_ids = {
        "quality_classifier": [],
        "exact_dedup": [9001, 9006, 9011, None, None],
        "jaccard_join": [9004, 9006, 9010, 9011, 2**62],
        "decontamination": [9005, 9006],
        "bpe_encoding": [],
    }
    for name, stage in corpus_pipeline.STAGES:
        result = materialize_with_cleanup(stage(spark, docs, data_dir))
        assert row_multiset(result, "doc_id") == Counter(
            row[:1] for row in rows
        ) - Counter(zip(dropped_ids[name])), name
        if name != "bpe_encoding":
            assert_columns_preserved(result, docs)

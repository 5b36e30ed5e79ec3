"""Corpus pipeline: quality filtering, exact and near deduplication, benchmark decontamination and tokenization.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `documents`, `labels` and
`benchmark` tables. All stages but the last only filter `docs`, preserving all its columns regardless of their names.
Null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.llm import bpe, decontamination, exact_dedup, jaccard_join, quality
from procurelens.llm.frames import materialize_with_cleanup
from procurelens.llm.queries import read_corpus_table
from procurelens.llm.vocabulary import load_vocabulary
from procurelens.sources.scratch import release


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels and drop documents scoring below 0.5. Without labels, keep all rows."""
    model = quality.train(
        quality.materialize_text_statistics(docs),
        read_corpus_table(spark, sf_dir, "labels"),
    )
    return quality.filter_by_quality(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the smallest id (nulls last)."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles).

    Duplicate rows are kept once. Rows with no words or no id never match and are retained.
    """
    return jaccard_join.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows in which at least 5% of the words overlap with benchmark passages."""
    contamination = decontamination.find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, contamination)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each row and return `doc_id`, token `ids`, `n_tokens` and the SHA-256 of the decoded text."""
    return bpe.encode(docs, load_vocabulary(), decode_again=True).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", drop_poor_quality),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result = materialize_with_cleanup(stage(spark, docs, sf_dir))
        release(docs)
        docs = result
    return docs

"""Reports that run each corpus operator on the tables in a data directory, with one row per document or page.

Reports contain hashes instead of full texts and token lists, so two runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.llm import (
    bpe,
    chat,
    decontamination,
    exact_dedup,
    jaccard_join,
    language_id,
    quality,
    substring_dedup,
    token_files,
    url_filter,
)
from procurelens.llm.frames import collapse_whitespace
from procurelens.llm.vocabulary import load_vocabulary
from procurelens.llm.voronoi import JoinSettings
from procurelens.sources.files import join_path
from procurelens.sources.literals import literal_table
from procurelens.sources.scratch import write_intermediate

END_OF_DOCUMENT_ID = 2

URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def _in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the `doc_id` string modulo `num_folds` equals `fold`. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components at 90% Jaccard similarity of their three-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return jaccard_join.find_similarity_groups(
        docs, shingle_words=3, settings=JoinSettings(percent=90)
    ).drop("row")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing passages of 13 or more words that occur in an earlier document."""
    deduplicated = substring_dedup.remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents"), window=13
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(collapse_whitespace("text")), 256).alias("kept_sha256"),
    )


def audit_formatting(conversations: DataFrame) -> DataFrame:
    """Format conversations and report what can be parsed back from each formatted result."""
    return chat.audit(chat.assemble_conversations(chat.format_chats(conversations)))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained from that group."""
    return exact_dedup.find_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    ).drop("row")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained without the labels of the held-out third."""
    is_held_out = _in_fold(3, 1)
    text_stats = quality.materialize_text_statistics(
        read_corpus_table(spark, data_dir, "documents")
    )
    model = quality.train(
        text_stats, read_corpus_table(spark, data_dir, "labels").where(~is_held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return quality.score(text_stats, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap with benchmark items, and which items match."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Write all documents as token files, then read them back and return each document's offset and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    vocabulary = load_vocabulary(tokenizer_file)
    dataset_dir = write_intermediate(
        spark,
        lambda path: token_files.write_token_files(
            docs, path, vocabulary, END_OF_DOCUMENT_ID
        ),
    )
    tokenized_docs = token_files.read_token_files(spark, dataset_dir, packed=True)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return hashes of each document's token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return bpe.encode(docs, load_vocabulary(tokenizer_file), decode_again=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether `URL_RULES` allow or block each page, directly or through an alias."""
    rules = literal_table(spark, URL_RULES, url_filter.RULE_SCHEMA)
    return url_filter.apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), rules
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the held-out fifth."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _in_fold(5, 0)
    predictions = language_id.identify_languages(
        docs, language_id.train(docs.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )

"""Data skew tests: a heavily duplicated row must not change results or be concentrated in a single task."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.llm import census
from procurelens.llm.decontamination import find_contamination
from procurelens.llm.frames import DistinctTexts
from procurelens.llm.jaccard_join import find_similarity_groups
from procurelens.llm.substring_dedup import remove_duplicate_substrings
from procurelens.llm.token_files import read_token_files, write_token_files
from procurelens.llm.vocabulary import load_vocabulary
from procurelens.sources.literals import literal_table
from tests.llm.corpora import EDGE_CASE_ROWS, row_multiset, documents, random_text

REPEATS, WORDS = 3000, 40
HOT_TEXT = random_text(random.Random(1), WORDS)
ROWS = [(1, HOT_TEXT), (2, "something else"), *[(7, HOT_TEXT)] * REPEATS]


@pytest.fixture
def docs(spark, as_if_large) -> DataFrame:
    return documents(spark, ROWS, partitions=24)


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return list(
        row_multiset(df.withColumn("task", F.spark_partition_id()), "task").values()
    )


@pytest.mark.parametrize(
    "rows", [[], ROWS[:3], [*ROWS, *EDGE_CASE_ROWS, *EDGE_CASE_ROWS]]
)
def test_distinct_texts_deduplicates_and_restores_all_rows(spark, as_if_large, rows):
    expected = Counter((doc_id, text or "") for doc_id, text in rows)
    distinct = DistinctTexts(documents(spark, rows))
    assert row_multiset(distinct.texts, "row.doc_id", "text") == Counter(set(expected))
    assert distinct.total_bytes == sum(len(text.encode()) for _, text in expected)
    assert (
        row_multiset(distinct.for_every_row(distinct.texts), "row.doc_id", "text")
        == expected
    )


def test_every_duplicate_is_assigned_a_similarity_group(docs):
    assert row_multiset(find_similarity_groups(docs), "doc_id", "component_id") == {
        (1, 1): 1,
        (2, 2): 1,
        (7, 1): REPEATS,
    }


def test_substring_dedup_applies_to_every_duplicate(docs):
    assert row_multiset(remove_duplicate_substrings(docs), "doc_id", "n_removed") == {
        (1, 0): 1,
        (2, 0): 1,
        (7, WORDS): REPEATS,
    }


def test_contaminated_duplicates_are_spread_across_partitions(spark, docs):
    findings = find_contamination(
        docs, literal_table(spark, [(1, HOT_TEXT)], "item_id long, text string")
    )
    assert row_multiset(findings, "doc_id", "n_hit") == {
        (1, WORDS): 1,
        (2, 0): 1,
        (7, WORDS): REPEATS,
    }
    assert max(count_rows_per_partition(findings)) < REPEATS / 2


def test_duplicates_are_tokenized_across_shards(spark, docs, tmp_path):
    write_token_files(
        docs,
        str(tmp_path),
        load_vocabulary(),
        end_id=2,
        shard_bytes=len(HOT_TEXT) * REPEATS // 8,
    )
    rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in ROWS]
    assert all(
        row.start + row.n_tokens == next_row.start
        for row, next_row in zip(rows, rows[1:])
    )
    assert (
        spark.read.parquet(str(tmp_path / "blocks"))
        .agg(F.max(F.size("doc_ids")))
        .first()[0]
        < REPEATS / 2
    )


def test_block_aggregation_parallelism_scales_with_corpus_size(spark):
    def build_request(block: pa.Table) -> census.BlockRequest:
        keys, inverse, counts = np.unique(
            block["id"].to_numpy() % 3, return_inverse=True, return_counts=True
        )
        keys = keys.astype(np.uint64) << np.uint64(62)
        return census.BlockRequest(
            keys, [keys, counts], lambda totals: pa.table({"total": totals[inverse]})
        )

    spec = census.AggregationSpec(
        {"key": np.uint64, "count": np.int64},
        lambda key, count: census.reduce_per_key(np.add, count, key),
        np.int64,
    )
    n_tasks = 20
    totals = census.aggregate_across_blocks(
        spark.range(3000),
        n_tasks * census.GROUPS_PER_TASK,
        build_request,
        spec,
        "total long",
        1,
    )
    actual = row_multiset(
        totals.withColumn("task", F.spark_partition_id()), "task", "total"
    )
    assert (
        set(actual) == {(task, 1000) for task in range(n_tasks)}
        and actual.total() == 3000
    )

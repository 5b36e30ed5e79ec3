"""Tests for BPE, Huffman coding and token files. `TOKENIZER_DIR` must point to the directory of tokenizer files."""

from __future__ import annotations

import heapq
import itertools
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from procurelens.errors import ConfigurationError, MissingInputError
from procurelens.llm import bpe, vocabulary
from procurelens.llm.huffman import HuffmanCode, compute_code_lengths
from procurelens.llm.token_files import read_token_files, write_token_files
from procurelens.sources.literals import literal_table
from tests.llm.corpora import EDGE_CASE_ROWS, documents

# Text fragments that tokenizers often handle differently, including a letter from a very recent Unicode version.
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u2028\u3000\u200b",
    *"aZ'7².!|<é中😀\u0301\u088f\x00",
    *(
        "  ",
        "'s",
        "'ll",
        "'S",
        "the",
        " the",
        "aaa",
        "ing",
        "000",
        "---",
        "<|endoftext|>",
        "<|endof",
    ),
]


@pytest.fixture(scope="module")
def gpt():
    return vocabulary.load_vocabulary()


@pytest.fixture(scope="module")
def library(gpt):
    return Tokenizer.from_str(gpt.source)


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> tuple[int, ...]:
    return tuple(tokenizer.encode(text or "", add_special_tokens=False).ids)


def make_edge_case_rows(count: int) -> list[tuple[int, str]]:
    rng = random.Random(0)
    return [
        (n, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(25))))
        for n in rng.sample(range(count), count)
    ]


def test_encode_matches_reference_tokenizer_and_round_trips(spark, gpt, library):
    long_word = "".join(random.Random(1).choices("etaoinshrqz", k=50_000))
    rows = [
        *make_edge_case_rows(6000),
        *EDGE_CASE_ROWS,
        (-1, long_word),
        (-2, " " * 5000 + "=" * 5001),
    ]
    encoded = bpe.encode(documents(spark, rows), gpt, decode_again=True).collect()
    assert Counter(
        (row.doc_id, tuple(row.ids), row.decoded) for row in encoded
    ) == Counter(
        (doc_id, reference_token_ids(library, text), text or "")
        for doc_id, text in rows
    )


def test_encode_matches_reference_tokenizer_on_arbitrary_text_with_cache_overflow(
    gpt, library
):
    cache = vocabulary.WordCache(gpt, bpe._Encoder(gpt), max_bytes=2000)

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(st.text(), max_size=4))
    def assert_matches_reference(texts: list[str]) -> None:
        ids, offsets = cache.encode(pa.array(texts, pa.string()))
        assert [
            tuple(ids[start:end]) for start, end in itertools.pairwise(offsets)
        ] == [reference_token_ids(library, text) for text in texts]

    assert_matches_reference()


def test_decode_matches_reference_tokenizer_on_arbitrary_ids(spark, gpt, library):
    rng = random.Random(2)
    id_sequences = [
        rng.choices([*range(90, 260), 50256, 50255, 60000], k=rng.randrange(12))
        for _ in range(500)
    ]
    rows = [*enumerate(id_sequences), (500, None), (501, [64, None, -3, 65])]
    decoded = dict(
        bpe.decode(
            literal_table(spark, rows, "doc_id long, ids array<int>"), gpt
        ).collect()
    )
    assert decoded == dict(
        enumerate(
            [
                *(
                    library.decode(ids, skip_special_tokens=False)
                    for ids in id_sequences
                ),
                "",
                "ab",
            ]
        )
    )


def test_empty_dataframe_round_trips(spark, gpt):
    assert bpe.decode(bpe.encode(documents(spark, []), gpt), gpt).collect() == []


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ConfigurationError):
        vocabulary.load_vocabulary(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.integers(1, 200), min_size=2, max_size=7), st.integers(3, 4))
def test_length_limited_prefix_code_is_optimal(counts, max_bits):
    candidate_lengths = itertools.combinations_with_replacement(
        range(1, max_bits + 1), len(counts)
    )
    min_cost = min(
        np.dot(candidate, sorted(counts, reverse=True))
        for candidate in candidate_lengths
        if sum(0.5**bits for bits in candidate) <= 1
    )
    lengths = compute_code_lengths(np.array(counts), max_bits)
    assert (
        np.dot(lengths, counts) == min_cost
        and lengths.max() <= max_bits
        and (0.5**lengths).sum() == 1
    )


def test_high_length_limit_matches_unconstrained_huffman_cost():
    counts = np.random.default_rng(0).integers(0, 1000, 3000)
    heap = sorted(counts[counts > 0].tolist())
    cost = 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        cost += merged
    assert np.dot(compute_code_lengths(counts, 24), counts) == cost


def test_huffman_codes_are_canonical():
    bits, checkpoints = HuffmanCode(np.array([3, 1, 0, 3, 2])).encode(
        np.array([1, 4, 0, 3]), interval=2
    )
    assert (bits, checkpoints.tolist()) == (
        bytes([0b0_10_110_11, 0b1_0000000, 0, 0]),
        [0, 3],
    )


@pytest.mark.parametrize(("kinds", "count"), [(1, 1), (1, 100), (2, 64), (40, 1001)])
def test_huffman_decodes_from_any_checkpoint(kinds, count):
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(kinds), 24))
    ids = np.random.default_rng(count).integers(0, kinds, count)
    bits, checkpoints = code.encode(ids, interval=16)
    for start in range(len(checkpoints)):
        assert (
            code.decode(bits, checkpoints[start:], 16, count - 16 * start).tolist()
            == ids[16 * start :].tolist()
        )


def test_token_files_contain_all_documents_sorted_by_doc_id(
    spark, gpt, library, tmp_path
):
    rows = [*make_edge_case_rows(3000), *EDGE_CASE_ROWS]
    write_token_files(
        documents(spark, rows),
        str(tmp_path),
        gpt,
        end_id=2,
        max_bits=12,
        block_bytes=4000,
    )

    actual_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()

    assert Counter((row.doc_id, tuple(row.ids)) for row in actual_rows) == Counter(
        (doc_id, (*reference_token_ids(library, text), 2)) for doc_id, text in rows
    )
    assert [row.doc_id for row in actual_rows] == sorted(
        (doc_id for doc_id, _ in rows), key=lambda n: (n is None, n or 0)
    )
    assert [row.start for row in actual_rows] == [
        0,
        *itertools.accumulate(len(row.ids) for row in actual_rows[:-1]),
    ]
    part_files = sorted(tmp_path.glob("blocks/*/*.parquet"))
    block_starts = [
        start
        for path in part_files
        for start in pq.ParquetFile(path).read()["start"].to_pylist()
    ]
    assert len(block_starts) > len(part_files) > 1 and block_starts == sorted(
        block_starts
    )


def test_token_files_detect_corruption_and_reject_overwrite(spark, gpt, tmp_path):
    docs_df = documents(spark, [(1, "some words to store")])
    valid_dir = tmp_path / "sound"
    corrupt_dir = tmp_path / "damaged"
    write_token_files(docs_df, str(valid_dir), gpt, end_id=2)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs_df, str(valid_dir), gpt, end_id=2)

    # Copy the dataset with a deliberately corrupted `bits` column, initially omitting the Huffman code table.
    blocks_df = spark.read.parquet(str(valid_dir / "blocks")).drop(
        "first_token", "bits"
    )
    blocks_df.selectExpr("*", "X'00000000' AS bits").write.parquet(
        str(corrupt_dir / "blocks")
    )
    with pytest.raises(MissingInputError):
        read_token_files(spark, str(corrupt_dir))
    spark.read.parquet(str(valid_dir / "code")).write.parquet(str(corrupt_dir / "code"))
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(corrupt_dir)).collect()


def test_empty_dataframe_writes_empty_dataset(spark, gpt, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), gpt, end_id=2)
    assert read_token_files(spark, str(tmp_path)).collect() == []

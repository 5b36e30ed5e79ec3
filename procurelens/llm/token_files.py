"""Read and write a tokenized corpus as Huffman-coded files, sorted by ascending `doc_id`.

A dataset is a directory with two Parquet tables. Parquet is only the container format: it lets Spark commit the files
on any file system and recover from task failures.

    code/                        each `token` and its code length in `bits`, which fully define a canonical code
    blocks/first_token=<n>/...   consecutive blocks; partition directory names sort in token order

A block contains whole documents and can be decoded independently. Its columns are `start` (its global token offset),
`n_tokens`, `doc_ids`, `doc_tokens`, the encoded `bits` (see `huffman`), their `checkpoints` after every `interval`
tokens, and the `crc32` of its token ids as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import itertools
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from procurelens.llm import arrays
from procurelens.llm.frames import (
    WIDE_ROW_PARQUET_OPTIONS,
    select_id_and_text,
    materialize_with_cleanup,
    count_text_bytes,
)
from procurelens.llm.huffman import HuffmanCode, compute_code_lengths
from procurelens.llm.vocabulary import Vocabulary, WordCache
from procurelens.sources import files
from procurelens.sources.scratch import release

_RAW_BLOCK_SCHEMA = "shard int, offset long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, ids binary"
_COMPRESSED_BLOCK_SCHEMA = (
    "start long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, bits binary, checkpoints array<long>, "
    "interval int, crc32 long, first_token string"
)
_PIECES_PER_CALL = 200
_CACHE_BYTES = 96 * 2**20


def _single_row_batch(schema: pa.Schema, *values: object) -> pa.RecordBatch:
    return pa.record_batch([[value] for value in values], schema=schema)


def _encode_with_tokenizer(tokenizer: Tokenizer, pieces: list[str]) -> np.ndarray:
    """Return the concatenated token ids of all pieces.

    To reduce tokenizer calls, a piece with a leading space is joined to a preceding piece without trailing whitespace.
    """
    texts, start = [], 0
    for end, (piece, next_piece) in enumerate(zip(pieces, [*pieces[1:], ""]), start=1):
        if (
            end - start == _PIECES_PER_CALL
            or next_piece[:1] != " "
            or piece[-1].isspace()
        ):
            texts.append("".join(pieces[start:end]))
            start = end
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        for text in texts
    )
    return np.fromiter(
        itertools.chain.from_iterable(encoding.ids for encoding in encodings), np.int32
    )


def _tokenize_shards(
    shards: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    id_dtype: type,
    block_bytes: int,
) -> DataFrame:
    """Tokenize each sorted shard into blocks, recording each block's token `offset` within the shard."""
    schema = to_arrow_schema(StructType.fromDDL(_RAW_BLOCK_SCHEMA))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(vocabulary.source)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        cache = WordCache(
            vocabulary,
            lambda pieces: _encode_with_tokenizer(tokenizer, pieces),
            _CACHE_BYTES,
        )
        shard, offset = TaskContext.get().partitionId(), 0
        for batch in arrays.split_batches(batches, block_bytes):
            ids, offsets = cache.encode(batch["text"])
            ids = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
            doc_ids = batch["doc_id"].to_pylist()
            yield _single_row_batch(
                schema,
                shard,
                offset,
                len(ids),
                doc_ids,
                np.diff(offsets) + 1,
                ids.tobytes(),
            )
            offset += len(ids)

    return shards.mapInArrow(tokenize, _RAW_BLOCK_SCHEMA)


def _count_token_ids(
    raw_blocks: DataFrame, vocab_size: int, id_dtype: type
) -> np.ndarray:
    """Count the occurrences of each token id in the corpus. Each task pre-aggregates to one row per id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for block in itertools.chain.from_iterable(batch["ids"] for batch in batches):
            counts += np.bincount(
                np.frombuffer(block.as_buffer(), id_dtype), minlength=vocab_size
            )
        yield pa.record_batch(
            {"token": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        raw_blocks.select("ids")
        .mapInArrow(count_partition, "token long, count long")
        .groupBy("token")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _compress_blocks(
    raw_blocks: DataFrame, code: HuffmanCode, id_dtype: type, interval: int
) -> DataFrame:
    shard_sizes = sorted(raw_blocks.groupBy("shard").agg(F.sum("n_tokens")).collect())
    shard_offsets = dict(
        zip(
            [shard for shard, _ in shard_sizes],
            itertools.accumulate((n for _, n in shard_sizes), initial=0),
        )
    )
    schema = to_arrow_schema(StructType.fromDDL(_COMPRESSED_BLOCK_SCHEMA))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_start = partition_value = None
        for block in (
            batch[row : row + 1].to_pylist()[0]
            for batch in batches
            for row in range(len(batch))
        ):
            ids = np.frombuffer(block["ids"], id_dtype)
            start = shard_offsets[block["shard"]] + block["offset"]
            partition_value = (
                partition_value if start == next_start else f"{start:019d}"
            )
            next_start = start + len(ids)
            encoded_fields = (
                *code.encode(ids, interval),
                interval,
                zlib.crc32(ids.astype("<u4")),
            )
            yield _single_row_batch(
                schema,
                start,
                len(ids),
                block["doc_ids"],
                block["doc_tokens"],
                *encoded_fields,
                partition_value,
            )

    return raw_blocks.mapInArrow(compress, _COMPRESSED_BLOCK_SCHEMA)


def write_token_files(
    docs: DataFrame,
    dataset_dir: str,
    vocabulary: Vocabulary,
    end_id: int,
    max_bits: int = 18,
    checkpoint_interval: int = 256,
    block_bytes: int = 2 * 2**20,
    shard_bytes: int = 64 * 2**20,
) -> None:
    """Tokenize each full text with the `tokenizers` library, append `end_id`, and write a dataset to `dataset_dir`.

    The Huffman code is built from corpus-wide token frequencies, with code lengths capped at `max_bits`. Each block
    covers about `block_bytes` of text and each task about `shard_bytes`. The write fails if the dataset already exists.

    Null or empty text is encoded as just `end_id`, and a very long text gets its own block. Rows that share an id,
    including duplicate rows, are all written, ordered by text hash. Null ids sort last. Empty input produces a
    dataset with no blocks, and extra columns are ignored.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    vocab_size = max(len(vocabulary.tokens), end_id + 1)
    id_dtype = np.uint16 if vocab_size <= 2**16 else np.uint32
    # Use the source partition id as a tiebreaker so that identical rows can be split across shards.
    sort_keys = F.col("doc_id").asc_nulls_last(), F.xxhash64("text"), "origin"
    shard_count = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(count_text_bytes(texts) / shard_bytes),
    )
    shards = texts.withColumn("origin", F.spark_partition_id()).repartitionByRange(
        shard_count, *sort_keys
    )
    shards = shards.sortWithinPartitions(*sort_keys).drop("origin")
    raw_blocks = materialize_with_cleanup(
        _tokenize_shards(shards, vocabulary, end_id, id_dtype, block_bytes),
        {**WIDE_ROW_PARQUET_OPTIONS, "compression": "zstd"},
    )
    code_lengths = compute_code_lengths(
        _count_token_ids(raw_blocks, vocab_size, id_dtype), max_bits
    )
    blocks = _compress_blocks(
        raw_blocks, HuffmanCode(code_lengths), id_dtype, checkpoint_interval
    )
    writer = blocks.sortWithinPartitions("first_token", "start").write.options(
        **WIDE_ROW_PARQUET_OPTIONS, compression="none"
    )
    writer.partitionBy("first_token").parquet(files.join_path(dataset_dir, "blocks"))
    code_table = pa.table(
        {
            "token": np.flatnonzero(code_lengths),
            "bits": code_lengths[code_lengths > 0].astype(np.int8),
        }
    )
    spark.createDataFrame(code_table).coalesce(1).write.parquet(
        files.join_path(dataset_dir, "code")
    )
    release(raw_blocks)


def _read_huffman_code(spark: SparkSession, dataset_dir: str) -> HuffmanCode:
    path = files.require_committed(
        spark, files.join_path(dataset_dir, "code"), "write_token_files"
    )
    code_table = spark.read.parquet(path).toArrow()
    return HuffmanCode(
        np.bincount(
            code_table["token"].to_numpy(), code_table["bits"].to_numpy()
        ).astype(np.uint8)
    )


def read_token_files(
    spark: SparkSession, dataset_dir: str, packed: bool = False
) -> DataFrame:
    """Read a dataset as one row per document: `doc_id`, `start` (its global token offset), `n_tokens` and `ids`.

    `ids` includes the end-of-document id. It is an array, or the bytes of little-endian unsigned 32-bit integers if
    `packed` is set. The read fails if a block's token ids do not match its checksum.
    """
    code = _read_huffman_code(spark, dataset_dir)

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in itertools.chain.from_iterable(
            batch.to_struct_array() for batch in batches
        ):
            start, n_tokens, interval, crc32 = (
                block[name].as_py()
                for name in ("start", "n_tokens", "interval", "crc32")
            )
            ids = code.decode(
                block["bits"].as_py(),
                block["checkpoints"].values.to_numpy(),
                interval,
                n_tokens,
            )
            if zlib.crc32(ids.astype("<u4", copy=False)) != crc32:
                raise ValueError(f"the block at token {start} is damaged")
            offsets = arrays.sizes_to_offsets(block["doc_tokens"].values.to_numpy())
            ids_per_doc = (arrays.binary_array if packed else arrays.list_array)(
                ids.view("<i4"), offsets
            )
            columns = (
                block["doc_ids"].values,
                start + offsets[:-1],
                np.diff(offsets),
                ids_per_doc,
            )
            yield pa.record_batch(
                list(columns), names=["doc_id", "start", "n_tokens", "ids"]
            )

    blocks = spark.read.schema(_COMPRESSED_BLOCK_SCHEMA).parquet(
        files.join_path(dataset_dir, "blocks")
    )
    ids_sql_type = "binary" if packed else "array<int>"
    return blocks.mapInArrow(
        decompress, f"doc_id long, start long, n_tokens long, ids {ids_sql_type}"
    )

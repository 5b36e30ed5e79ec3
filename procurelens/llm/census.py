"""Aggregate values by key across all blocks of a corpus and return the results to each block.

A corpus has about as many shingles or windows as words, so one row per key would produce a shuffle several times
the size of the text. Instead, a block sends each distinct key once, packed in arrays, to the bucket that owns the
key, and the bucket responds in the same order. No ids are shuffled, and a hot key that makes up a third of the corpus
is still one entry per block. A block's request depends only on its rows, so task retries are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from procurelens.llm import arrays
from procurelens.operators.joins import get_shuffle_partitions

BLOCK_BYTES = 3 * 2**20
GROUPS_PER_TASK = 32


class BlockRequest(NamedTuple):
    """One block's aggregation request.

    `keys` holds 64-bit keys in ascending order, `facts` holds the values sent for each key, and `conclude` builds the
    block's output from the aggregated results.
    """

    keys: np.ndarray
    facts: Sequence[np.ndarray]
    conclude: Callable[[np.ndarray], pa.Table]


class AggregationSpec(NamedTuple):
    """The aggregation that each bucket runs.

    `facts` maps input names to types, and `answer` computes one result per entry from the inputs of all blocks.
    """

    facts: Mapping[str, type]
    answer: Callable[..., np.ndarray]
    answer_type: type


def _group_by_key(df: DataFrame, key: str, n_groups: int) -> GroupedData:
    """Group by `key`, repartitioning first if the session's shuffle partitions would each exceed `GROUPS_PER_TASK`."""
    n_partitions = math.ceil(n_groups / GROUPS_PER_TASK)
    return (
        df.repartition(n_partitions, key)
        if n_partitions > get_shuffle_partitions(df)
        else df
    ).groupBy(key)


def aggregate_across_blocks(
    texts: DataFrame,
    total_bytes: int,
    build_request: Callable[[pa.Table], BlockRequest],
    spec: AggregationSpec,
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Hash-partition distinct `texts` into blocks, aggregate their requests and return each block's output.

    Each block holds about `block_bytes` of text.
    """
    n_blocks = max(get_shuffle_partitions(texts), math.ceil(total_bytes / block_bytes))
    n_buckets = max(get_shuffle_partitions(texts), n_blocks // 2)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def pack_request(block: pa.Table) -> pa.Table:
        request = build_request(block)
        bucket = (request.keys >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
        run_starts = np.flatnonzero(arrays.mark_run_starts(bucket))
        offsets = np.append(run_starts, len(bucket))
        packed = {
            name: arrays.binary_array(values.astype(dtype), offsets)
            for (name, dtype), values in zip(
                spec.facts.items(), request.facts, strict=True
            )
        }
        block_ids = pa.repeat(block["block"][0], len(run_starts))
        return pa.table(
            {
                "block": block_ids,
                "bucket": bucket[run_starts].astype(np.int64),
                **packed,
            }
        )

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        inputs = {}
        for name, dtype in spec.facts.items():
            data, byte_offsets = arrays.get_text_buffers(bucket[name])
            inputs[name], offsets = (
                data.view(dtype),
                byte_offsets // np.dtype(dtype).itemsize,
            )
        results = spec.answer(**inputs).astype(spec.answer_type)
        return bucket.select(["block", "bucket"]).append_column(
            "answers", arrays.binary_array(results, offsets)
        )

    def finalize_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        results, _ = arrays.get_text_buffers(responses.sort_by("bucket")["answers"])
        return (
            build_request(block)
            .conclude(results.view(spec.answer_type))
            .cast(arrow_schema)
        )

    def assign_blocks() -> DataFrame:
        return texts.withColumn(
            "block", F.pmod(F.xxhash64(*texts.columns), F.lit(n_blocks))
        )

    packed_ddl = ", ".join(f"{name} binary" for name in spec.facts)
    requests = _group_by_key(assign_blocks(), "block", n_blocks).applyInArrow(
        pack_request, f"block long, bucket long, {packed_ddl}"
    )
    responses = _group_by_key(requests, "bucket", n_buckets).applyInArrow(
        aggregate_bucket, "block long, bucket long, answers binary"
    )
    cogrouped = _group_by_key(assign_blocks(), "block", n_blocks).cogroup(
        _group_by_key(responses, "block", n_blocks)
    )
    return cogrouped.applyInArrow(finalize_block, schema)


def reduce_per_key(
    reducer: np.ufunc, values: np.ndarray, *keys: np.ndarray
) -> np.ndarray:
    """Reduce `values` by `keys` and return each entry's group result, in input order."""
    order = np.argsort(keys[0]) if len(keys) == 1 else np.lexsort(keys)
    run_starts = np.flatnonzero(arrays.mark_run_starts(*[key[order] for key in keys]))
    reduced = np.empty_like(values)
    reduced[order] = np.repeat(
        reducer.reduceat(values[order], run_starts),
        np.diff(run_starts, append=len(order)),
    )
    return reduced

"""Substring deduplication: remove passages that occur in an earlier document, found by level-wise window doubling.

A window of words can occur in two documents only if all its sub-windows do. The first level therefore scans short
windows across the whole corpus and keeps the spans in which every window is duplicated. Each subsequent level doubles
the window length and scans only those spans. `find_longest_duplicates` continues until no candidates remain. Removal
can stop at the target length, since every longer duplicate is covered by its windows of that length.

Early levels shuffle 4 bytes per window; a hash collision there only retains a span for one more level. Verification
levels use 128-bit fingerprints. Every level is materialized, so losing an executor recomputes only part of one level.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.llm import arrays
from procurelens.llm.census import (
    BLOCK_BYTES,
    BlockRequest,
    AggregationSpec,
    aggregate_across_blocks,
    reduce_per_key,
)
from procurelens.llm.frames import (
    ROW_KEY_TYPE,
    DistinctTexts,
    select_id_and_text,
    split_by_candidate_keys,
    materialize_with_cleanup,
    count_text_bytes,
)
from procurelens.operators.joins import union_all
from procurelens.sources.scratch import release

_SPAN_SCHEMA = f"row {ROW_KEY_TYPE}, first_word long, n_words long, text string"
_MAX_DOC_ID = np.iinfo(np.int64).max

_IS_IN_ANOTHER_BLOCK = AggregationSpec(
    {"code": np.uint32},
    lambda code: reduce_per_key(np.add, np.ones(len(code), np.int32), code) > 1,
    np.bool_,
)
_HAS_SMALLER_ID_ELSEWHERE = AggregationSpec(
    {"high": np.uint64, "low": np.uint64, "doc_id": np.int64},
    lambda high, low, doc_id: reduce_per_key(np.minimum, doc_id, high, low) < doc_id,
    np.bool_,
)
_HAS_MULTIPLE_IDS = AggregationSpec(
    {"high": np.uint64, "low": np.uint64, "first": np.int64, "last": np.int64},
    lambda high, low, first, last: reduce_per_key(np.minimum, first, high, low)
    < reduce_per_key(np.maximum, last, high, low),
    np.bool_,
)


class _WindowGroups:
    """Fixed-length word windows in a block of spans, grouped by `hash_count` independent hashes."""

    def __init__(self, spans: pa.Table, length: int, hash_count: int) -> None:
        self.stretches, self.length = spans, length
        self.words = arrays.WordBatch(*arrays.get_text_buffers(spans["text"]))
        self.first_word, self.stretch = self.words.windows(length)
        hashes = [
            arrays.window_hashes(self.words.hashes(seed), length)[self.first_word]
            for seed in range(hash_count)
        ]
        self.order = np.argsort(hashes[0])
        hashes = [values[self.order] for values in hashes]
        self.firsts = np.flatnonzero(arrays.mark_run_starts(*hashes))
        self.distinct = [values[self.firsts] for values in hashes]
        doc_ids = (
            spans["row"]
            .combine_chunks()
            .field("doc_id")
            .fill_null(_MAX_DOC_ID)
            .to_numpy()
        )
        self.doc_ids = doc_ids[self.stretch[self.order]]
        self.smallest_id = np.minimum.reduceat(self.doc_ids, self.firsts)
        self.largest_id = np.maximum.reduceat(self.doc_ids, self.firsts)

    def per_occurrence(self, values: np.ndarray) -> np.ndarray:
        """Expand one value per distinct window to one value per occurrence, aligned with `doc_ids`."""
        return np.repeat(values, np.diff(self.firsts, append=len(self.order)))

    def covered_by(self, mask: np.ndarray, min_words: int) -> pa.Table:
        """Merge consecutive windows selected by `mask` into spans, keeping those of at least `min_words` words."""
        windows = np.sort(self.order[mask])
        first_word = self.first_word[windows]
        span_indices = self.stretch[windows]
        run_starts = np.flatnonzero(
            arrays.mark_run_starts(span_indices, first_word - np.arange(len(windows)))
        )
        n_words = np.diff(run_starts, append=len(windows)) + self.length - 1
        run_starts = run_starts[n_words >= min_words]
        n_words = n_words[n_words >= min_words]
        first_word = first_word[run_starts]
        span_indices = span_indices[run_starts]
        starts = self.words.starts[first_word]
        sizes = self.words.ends[first_word + n_words - 1] - starts
        text = arrays.binary_array(
            self.words.data[arrays.concat_ranges(starts, sizes)],
            arrays.sizes_to_offsets(sizes),
        )
        batch_to_doc_offsets = (
            self.stretches["first_word"].to_numpy() - self.words.offsets[:-1]
        )
        return pa.table(
            {
                "row": self.stretches["row"].take(span_indices),
                "first_word": first_word + batch_to_doc_offsets[span_indices],
                "n_words": n_words,
                "text": text.cast(pa.string()),
            }
        )


def _request_candidate_spans(
    block: pa.Table, length: int, min_words: int
) -> BlockRequest:
    """Build a request for the spans in which every window may also occur in another document."""
    windows = _WindowGroups(block, length, hash_count=1)

    def finalize(in_another_block: np.ndarray) -> pa.Table:
        in_this_block = windows.largest_id > windows.smallest_id
        return windows.covered_by(
            windows.per_occurrence(in_another_block | in_this_block), min_words
        )

    return BlockRequest(windows.distinct[0], windows.distinct, finalize)


def _request_duplicate_spans(block: pa.Table, length: int) -> BlockRequest:
    """Build a request for the spans in which every window also occurs under a smaller `doc_id`."""
    windows = _WindowGroups(block, length, hash_count=2)

    def finalize(in_another_block: np.ndarray) -> pa.Table:
        in_this_block = windows.doc_ids > windows.per_occurrence(windows.smallest_id)
        return windows.covered_by(
            windows.per_occurrence(in_another_block) | in_this_block, length
        )

    return BlockRequest(
        windows.distinct[0], [*windows.distinct, windows.smallest_id], finalize
    )


def _request_verified_shared_spans(block: pa.Table, length: int) -> BlockRequest:
    """Build a request for the spans in which every window also occurs under a different `doc_id`."""
    windows = _WindowGroups(block, length, hash_count=2)

    def finalize(is_shared: np.ndarray) -> pa.Table:
        return windows.covered_by(windows.per_occurrence(is_shared), length)

    return BlockRequest(
        windows.distinct[0],
        [*windows.distinct, windows.smallest_id, windows.largest_id],
        finalize,
    )


def _find_candidate_spans(
    docs: DataFrame, window: int, first_level: int, block_bytes: int
) -> tuple[DataFrame, int]:
    """Return the candidate spans that pass every level shorter than `window`, and their total size in bytes."""
    if min(window, first_level) < 1:
        raise ValueError("windows hold at least one word")
    distinct = DistinctTexts(docs)
    release(distinct.keys)
    candidates = distinct.texts.withColumns(
        {name: F.lit(0).cast("long") for name in ("first_word", "n_words")}
    )
    length = first_level
    total_bytes = distinct.total_bytes
    while total_bytes and length < window:
        build_request = partial(
            _request_candidate_spans, length=length, min_words=window
        )
        next_candidates = materialize_with_cleanup(
            aggregate_across_blocks(
                candidates,
                total_bytes,
                build_request,
                _IS_IN_ANOTHER_BLOCK,
                _SPAN_SCHEMA,
                block_bytes,
            )
        )
        release(candidates)
        candidates = next_candidates
        length = 2 * length
        total_bytes = count_text_bytes(next_candidates)
    return candidates, total_bytes


def find_duplicate_spans(
    docs: DataFrame,
    window: int = 13,
    first_level: int = 4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the `row` key and `spans` (`first_word`, `n_words`) of each document with duplicate passages.

    Word positions are zero-based and spans may overlap. `first_level` and `block_bytes` only affect performance.
    """
    candidates, total_bytes = _find_candidate_spans(
        docs, window, first_level, block_bytes
    )
    build_request = partial(_request_duplicate_spans, length=window)
    duplicate_spans = materialize_with_cleanup(
        aggregate_across_blocks(
            candidates,
            total_bytes,
            build_request,
            _HAS_SMALLER_ID_ELSEWHERE,
            _SPAN_SCHEMA,
            block_bytes,
        ).drop("text")
    )
    release(candidates)
    return duplicate_spans.groupBy("row").agg(
        F.sort_array(F.collect_set(F.struct("first_word", "n_words"))).alias("spans")
    )


def find_longest_duplicates(
    docs: DataFrame,
    window: int = 13,
    first_level: int = 4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Measure the length of passages shared between documents, to show what a larger `window` would retain.

    Returns each `doc_id` that shares `window` consecutive words with another id. `n_words` is the longest shared
    length among `window`, `2 * window`, `4 * window` and so on. Null ids count as a single id. Word splitting and
    other edge cases are handled as in `remove_duplicate_substrings`.
    """
    candidates, total_bytes = _find_candidate_spans(
        docs, window, first_level, block_bytes
    )
    previous_spans = candidates
    length = window
    levels = []
    while total_bytes or not levels:
        build_request = partial(_request_verified_shared_spans, length=length)
        shared_spans = materialize_with_cleanup(
            aggregate_across_blocks(
                candidates,
                total_bytes,
                build_request,
                _HAS_MULTIPLE_IDS,
                _SPAN_SCHEMA,
                block_bytes,
            )
        )
        release(previous_spans)
        levels.append(
            materialize_with_cleanup(
                shared_spans.select(
                    "row.doc_id", F.lit(length).cast("long").alias("n_words")
                )
            )
        )
        previous_spans, length = shared_spans, 2 * length
        candidates = shared_spans.where(F.col("n_words") >= length)
        total_bytes = count_text_bytes(candidates)
    release(previous_spans)
    return union_all(levels).groupBy("doc_id").agg(F.max("n_words").alias("n_words"))


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        data, offsets = arrays.get_text_buffers(batch["text"])
        words = arrays.WordBatch(data, offsets)
        spans = batch["spans"].flatten()
        span_starts = spans.field("first_word").to_numpy() + np.repeat(
            words.offsets[:-1], batch["spans"].value_lengths()
        )
        is_removed = np.zeros(len(words.starts), bool)
        is_removed[
            arrays.concat_ranges(span_starts, spans.field("n_words").to_numpy())
        ] = True
        removed_indices = np.flatnonzero(is_removed)
        doc_indices = np.searchsorted(words.offsets, removed_indices, "right") - 1
        starts = words.starts[removed_indices]
        sizes = (
            np.minimum(
                np.append(words.starts, len(data))[removed_indices + 1],
                offsets[doc_indices + 1],
            )
            - starts
        )
        cumulative_removed_bytes = arrays.sizes_to_offsets(
            np.bincount(doc_indices, sizes, len(batch)).astype(np.int64)
        )
        remaining_text = arrays.binary_array(
            np.delete(data, arrays.concat_ranges(starts, sizes)),
            offsets - cumulative_removed_bytes,
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": np.bincount(doc_indices, minlength=len(batch)),
                "spans": batch["spans"],
                "text": remaining_text.cast(pa.string()),
            }
        )


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 13,
    first_level: int = 4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the original input, so the
    first document containing a passage keeps all its occurrences. Returns one row per input row with `doc_id`,
    `n_words`, `n_removed`, the removed `spans` and the remaining `text`. Words are removed along with their trailing
    whitespace.

    Null text is treated as empty, and texts shorter than `window` are unchanged. Rows that share an id, including
    duplicate rows, are not deduplicated against each other. Null ids sort last. Empty input produces an empty result,
    and extra columns are ignored.
    """
    spans = materialize_with_cleanup(
        find_duplicate_spans(docs, window, first_level, block_bytes)
    )
    span_type = spans.schema["spans"].dataType.simpleString()
    candidates, non_candidates = split_by_candidate_keys(
        select_id_and_text(docs), spans
    )
    return (
        candidates.join(spans, "row", "left")
        .unionByName(non_candidates, allowMissingColumns=True)
        .select(
            "row.doc_id", "whole.text", F.coalesce("spans", F.array()).alias("spans")
        )
        .mapInArrow(
            _remove_spans,
            f"doc_id long, n_words long, n_removed long, spans {span_type}, text string",
        )
    )

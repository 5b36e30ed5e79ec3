"""An exact Jaccard similarity join on word shingles, and the near-duplicate groups formed by its matching pairs.

Pairs come from the recursive Voronoi join in `voronoi`. Pivots can separate documents only where distances differ,
and unrelated documents are all at a distance of about 1 from each other. The recursion therefore starts from regions
of related documents instead of one region with the whole corpus. These regions preserve every matching pair:

1. Shingles are ranked by document frequency. Two sets with a similarity of t share one of the rarest (1 - t) n + 1
   shingles of each, its *anchors* (prefix filtering). A document whose anchors are all unique to it has no match.
2. Identical sets are deduplicated into one point.
3. Among the points with a given anchor, the one with the highest `typicality` (mean log document frequency) defines
   a region. The others join it, unless too few of their shingles follow the anchor to match a set of any size found
   there (positional filtering).

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.llm import arrays
from procurelens.llm.census import (
    BlockRequest,
    AggregationSpec,
    aggregate_across_blocks,
    reduce_per_key,
)
from procurelens.llm.frames import (
    ROW_KEY_TYPE,
    DistinctTexts,
    join_summary,
    filter_kept_rows,
    materialize_with_cleanup,
)
from procurelens.llm.voronoi import JoinSettings, join_regions
from procurelens.operators.graph import find_component_members
from procurelens.sources.scratch import release

NEAR_DUPLICATE_SETTINGS = JoinSettings(percent=80)

_SHINGLE_SET_SCHEMA = (
    f"row {ROW_KEY_TYPE}, n_shingles long, n_own long, typicality float, "
    "digest binary, anchors array<long>, shingles binary"
)

# Frequencies are only used to rank shingles, so it is safe to merge shingles with equal codes and to cap the counts.
_DOCUMENT_FREQUENCY = AggregationSpec(
    {"code": np.uint32, "documents": np.uint16},
    lambda code, documents: np.minimum(
        reduce_per_key(np.add, documents.astype(np.int64), code), 2**16 - 1
    ),
    np.uint16,
)


def build_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_words: int
) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A text with too few words gives one shingle; none if blank."""
    data, offsets = arrays.get_text_buffers(texts)
    words = arrays.WordBatch(arrays.ascii_lower(data), offsets)
    word_hashes = words.hashes()
    shingle_hashes = arrays.window_hashes(word_hashes, shingle_words)
    shingle_sets = []
    for start, count in zip(words.offsets.tolist(), words.counts.tolist()):
        if count < shingle_words:
            shingle_sets.append(
                arrays.combine_hashes(
                    arrays.window_hashes(word_hashes[start : start + count], count),
                    np.uint64(count),
                )
            )
        else:
            shingles = np.sort(
                shingle_hashes[start : start + count - shingle_words + 1]
            )
            shingle_sets.append(shingles[arrays.mark_run_starts(shingles)])
    return shingle_sets


def _request_anchored_sets(
    block: pa.Table, shingle_words: int, percent: int
) -> BlockRequest:
    """Build a request that gives each document's set size and, if it shares any anchors, those anchors and its set."""
    shingle_sets = build_shingle_sets(block["text"], shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    occurrences = np.concatenate(shingle_sets)
    keys, block_frequencies = np.unique(occurrences, return_counts=True)

    def build_result(corpus_frequencies: np.ndarray) -> pa.Table:
        frequencies = np.empty(len(occurrences), corpus_frequencies.dtype)
        offsets = arrays.sizes_to_offsets(sizes)
        frequencies[np.argsort(occurrences)] = np.repeat(
            corpus_frequencies, block_frequencies
        )
        singleton_counts = np.diff(arrays.sizes_to_offsets(frequencies == 1)[offsets])
        anchor_counts = np.minimum(sizes, sizes * (100 - percent) // 100 + 1)
        has_id = np.asarray(block["row"].combine_chunks().field("doc_id").is_valid())
        typicality, digests, anchors, packed_sets = (
            [None] * len(shingle_sets) for _ in range(4)
        )
        for doc in np.flatnonzero(has_id & (singleton_counts < anchor_counts)):
            doc_frequencies = frequencies[offsets[doc] : offsets[doc + 1]]
            frequency_order, typicality[doc] = (
                np.argsort(doc_frequencies, kind="stable"),
                np.log(doc_frequencies).mean(),
            )
            anchors[doc] = shingle_sets[doc][
                frequency_order[singleton_counts[doc] : anchor_counts[doc]]
            ].view(np.int64)
            packed_sets[doc] = shingle_sets[doc].tobytes()
            digests[doc] = hashlib.blake2b(packed_sets[doc], digest_size=16).digest()
        return pa.table(
            {
                "row": block["row"],
                "n_shingles": sizes,
                "n_own": singleton_counts,
                "typicality": pa.array(typicality, pa.float32()),
                "digest": pa.array(digests, pa.binary()),
                "anchors": pa.array(anchors, pa.list_(pa.int64())),
                "shingles": pa.array(packed_sets, pa.binary()),
            }
        )

    return BlockRequest(
        keys, [keys, np.minimum(block_frequencies, 2**16 - 1)], build_result
    )


def _assign_initial_regions(points: DataFrame, percent: int) -> DataFrame:
    """Return one row per point and assigned `region`. Matching points share the region of their rarest common shingle."""
    points = points.withColumn("point", F.xxhash64("digest"))
    set_size = F.col("n_shingles")
    # If an anchor is the rarest common shingle, only it and later shingles can overlap. This bounds a match's size.
    max_match_size = (
        F.expr(f"(n_shingles - n_own - place) * {100 + percent} div {percent}")
        - set_size
    )
    anchors = points.select(
        "*", F.posexplode("anchors").alias("place", "anchor")
    ).select(
        "point",
        "anchor",
        set_size,
        "typicality",
        max_match_size.alias("largest_partner"),
    )
    anchor_regions = (
        anchors.groupBy("anchor")
        .agg(
            F.max(F.struct("typicality", "point"))["point"].alias("region"),
            F.min(set_size).alias("smallest"),
            F.count("*").alias("points"),
        )
        .where("points > 1")
    )
    assignments = join_summary(anchors, anchor_regions, "anchor", "inner").where(
        "largest_partner >= smallest"
    )
    assignments = assignments.select("point", "region").distinct()
    return points.join(assignments, "point")


class JaccardJoinResult(NamedTuple):
    """`documents` has `doc_id`, `n_shingles`, `class_id` and the `row` key; `links` has pairs of matching class ids.

    A class is a group of documents with identical shingle sets, identified by its smallest `doc_id`.
    """

    documents: DataFrame
    links: DataFrame


def _run_jaccard_join(
    docs: DataFrame, shingle_words: int, settings: JoinSettings, spanning: bool
) -> JaccardJoinResult:
    if shingle_words < 1 or not 0 < settings.percent <= 100:
        raise ValueError(
            "shingles hold at least one word, and the similarity is a percentage above 0"
        )
    distinct = DistinctTexts(docs)
    build_request = partial(
        _request_anchored_sets, shingle_words=shingle_words, percent=settings.percent
    )
    shingle_sets = materialize_with_cleanup(
        aggregate_across_blocks(
            distinct.texts,
            distinct.total_bytes,
            build_request,
            _DOCUMENT_FREQUENCY,
            _SHINGLE_SET_SCHEMA,
        )
    )
    class_attributes = [
        F.first(name).alias(name) for name in shingle_sets.drop("row", "digest").columns
    ]
    points = materialize_with_cleanup(
        shingle_sets.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("row.doc_id").alias("node"), *class_attributes)
    )
    documents = shingle_sets.select("row.doc_id", "n_shingles", "row", "digest")
    class_members = join_summary(
        documents, points.selectExpr("digest", "node AS class_id"), "digest", "inner"
    )
    singletons = documents.where("digest IS NULL").withColumn(
        "class_id", F.col("doc_id")
    )
    documents = materialize_with_cleanup(
        distinct.for_every_row(class_members.unionByName(singletons).drop("digest"))
    )
    release(shingle_sets, distinct.keys)
    links = join_regions(
        _assign_initial_regions(points, settings.percent), settings, spanning
    )
    release(points)
    return JaccardJoinResult(documents, links)


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    settings: JoinSettings = NEAR_DUPLICATE_SETTINGS,
) -> JaccardJoinResult:
    """Return all class pairs (`source` < `target`) with a similarity of at least `settings.percent`, and their members.

    Tokenisation and edge cases follow `find_similarity_groups`, which is cheaper when only the groups are needed.
    """
    documents, links = _run_jaccard_join(docs, shingle_words, settings, spanning=False)
    ordered_pairs = links.selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    )
    return JaccardJoinResult(documents, ordered_pairs.distinct())


def find_similarity_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    settings: JoinSettings = NEAR_DUPLICATE_SETTINGS,
) -> DataFrame:
    """Group near-duplicate documents into the connected components of their similarity graph.

    For every input row, returns `doc_id`, `n_shingles`, the `row` key and `component_id` (the component's smallest id).
    Texts are split on ASCII whitespace, with A-Z lowercased. Two documents match when the Jaccard similarity of their
    shingle sets is at least `settings.percent` / 100.

    A text shorter than a shingle counts as one shingle. Null, empty and blank texts match nothing. A row with a null
    id also matches nothing and has a null component. Rows that share an id, including duplicate rows, are treated as
    one document with all their matches. Empty input gives an empty result, and extra columns are ignored.
    """
    documents, links = _run_jaccard_join(docs, shingle_words, settings, spanning=True)
    members = find_component_members(
        links.unionByName(
            documents.selectExpr("doc_id AS source", "class_id AS target")
        )
    )
    return join_summary(
        documents, members.withColumnRenamed("node", "doc_id"), "doc_id"
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        "row",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    settings: JoinSettings = NEAR_DUPLICATE_SETTINGS,
) -> DataFrame:
    """Keep one copy of the document with the smallest id in each `find_similarity_groups` group, with all columns."""
    groups = find_similarity_groups(docs, shingle_words, settings)
    return filter_kept_rows(
        docs, groups.selectExpr("row", "doc_id <=> component_id AS kept")
    )

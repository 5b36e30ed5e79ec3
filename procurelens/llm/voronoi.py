"""An exact similarity self-join of sets in the metric space of Jaccard distance.

Pivots partition a region into Voronoi cells. If two sets within the radius r fall into different cells, the triangle
inequality puts each at most 2r further from the other's pivot than from its own. Sets in that boundary window are
replicated to the lower-numbered cell, so every cell can be joined independently. Spark iteratively splits regions
that are too large for one task; each task then keeps splitting until few enough sets remain to compare pairwise.

A split is accepted only if it reduces the estimated cost. If the windows replicate too many sets, the region is joined
in tiles of bounded size instead. When only connectivity is needed, sets already known to connect to their cell's pivot
(their `hub`) are not compared with each other, so the cost of a tight cluster of near-duplicates is linear in its size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelens.llm import arrays
from procurelens.llm.frames import join_summary, materialize_with_cleanup
from procurelens.operators.joins import union_all
from procurelens.sources.scratch import release

_MEMBERS = "region long, node long, shingles binary, typicality float, hub long"
_WORTHWHILE_SHARE = 0.75
# Fixed overhead added to each set's element count, so the weight limit also bounds the number of small sets per task.
_WEIGHT_PER_SET = 512
_MATRIX_CELLS = 2**22
_ROUNDING_SLACK = 1e-9


class JoinSettings(NamedTuple):
    """Sets match when their similarity is at least `percent`. The other settings only affect performance."""

    percent: int
    pivots: int = 16
    task_weight: int = 500_000
    direct_sets: int = 32


def _compute_distances(
    sets: Sequence[np.ndarray], num_probes: int, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return Jaccard distances from the first `num_probes` sets to every set, and a mask of matching pairs.

    The mask uses integer arithmetic to avoid rounding errors.
    """
    sizes = np.array([len(elements) for elements in sets])
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    set_ids = arrays.parent_indices(arrays.sizes_to_offsets(sizes))[order]
    element_ids = np.cumsum(arrays.mark_run_starts(elements[order])) - 1
    is_shared = (np.bincount(element_ids) > 1) & (
        np.bincount(element_ids, set_ids < num_probes) > 0
    )
    set_ids = set_ids[is_shared[element_ids]]
    col_ids = (np.cumsum(is_shared) - 1)[element_ids[is_shared[element_ids]]]
    num_columns = int(is_shared.sum())
    block_width = max(1, _MATRIX_CELLS // len(sets))
    intersection = np.zeros((num_probes, len(sets)), np.int64)
    for start in range(0, num_columns, block_width):
        block = slice(*np.searchsorted(col_ids, [start, start + block_width]))
        incidence = np.zeros(
            (len(sets), min(block_width, num_columns - start)), np.float32
        )
        incidence[set_ids[block], col_ids[block] - start] = 1
        intersection += (incidence[:num_probes] @ incidence.T).astype(np.int32)
    np.fill_diagonal(intersection, sizes[:num_probes])
    union = sizes[:num_probes, None] + sizes - intersection
    return 1 - intersection / union, 100 * intersection >= percent * union


class _Cell(NamedTuple):
    pivot: int
    members: np.ndarray
    reaches_pivot: np.ndarray


def _partition_into_cells(
    sets: Sequence[np.ndarray], candidates: Sequence[np.ndarray], percent: int
) -> list[_Cell]:
    """Partition sets into Voronoi cells, including boundary windows.

    The pivots are the most central candidates that are more than one window apart.
    """
    distances, matches = _compute_distances(
        [*candidates, *sets], len(candidates), percent
    )
    candidate_distances, distances = np.hsplit(distances, [len(candidates)])
    window = 2 * (1 - percent / 100) + _ROUNDING_SLACK
    pivots: list[int] = []
    for candidate in np.argsort(candidate_distances.sum(axis=1), kind="stable"):
        if (candidate_distances[candidate, pivots] > window).all():
            pivots.append(candidate)
    nearest_cell = distances[pivots].argmin(axis=0)
    min_distance = distances[pivots].min(axis=0)
    cells = []
    for cell_index, pivot in enumerate(pivots):
        members = np.flatnonzero(
            (cell_index <= nearest_cell) & (distances[pivot] <= min_distance + window)
        )
        reaches_pivot = matches[matches[:, pivot]].any(axis=0)
        cells.append(_Cell(pivot, members, reaches_pivot[len(candidates) + members]))
    return cells


def _iter_linked_pairs(
    sets: Sequence[np.ndarray], settings: JoinSettings
) -> Iterator[np.ndarray]:
    """Yield the indices of all matching pairs as (2, n) arrays. Pairs in a boundary window may be duplicated."""
    regions = [np.arange(len(sets))]
    while regions:
        region = regions.pop()
        members = [sets[index] for index in region]
        if len(region) > settings.direct_sets:
            cells = _partition_into_cells(
                members,
                members[:: -(-len(region) // settings.pivots)],
                settings.percent,
            )
            if (
                sum(len(cell.members) ** 2 for cell in cells)
                <= _WORTHWHILE_SHARE * len(region) ** 2
            ):
                regions += [region[cell.members] for cell in cells]
                continue
        _, matches = _compute_distances(members, len(members), settings.percent)
        yield region[np.array(np.nonzero(np.triu(matches, 1)))]


def _build_spanning_forest(pairs: np.ndarray, count: int) -> np.ndarray:
    """Return a spanning forest over `count` nodes with the same connected components as `pairs`."""
    root = np.arange(count)
    while not np.array_equal(*(endpoint_roots := root[pairs])):
        np.minimum.at(root, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    non_roots = np.flatnonzero(root != np.arange(count))
    return np.array([non_roots, root[non_roots]])


def _unpack_shingle_sets(table: pa.Table) -> list[np.ndarray]:
    data, offsets = arrays.get_text_buffers(table["shingles"])
    return np.split(data.view(np.uint64), offsets[1:-1] // 8)


def _estimate_region_loads(members: DataFrame, *keys: str) -> DataFrame:
    """Sum each region's member weights with a hub (`tied`) and without (`loose`), and estimate join cost (`work`)."""
    weight = F.octet_length("shingles") / 8 + _WEIGHT_PER_SET
    weight_without_hub = F.col("loose")
    weight_with_hub = F.col("tied")
    return (
        members.groupBy(*keys)
        .agg(
            F.sum(F.when(F.col("hub").isNull(), weight).otherwise(0)).alias("loose"),
            F.sum(F.when(F.col("hub").isNull(), 0).otherwise(weight)).alias("tied"),
        )
        .withColumn(
            "work", weight_without_hub * (weight_without_hub + 2 * weight_with_hub)
        )
    )


def _salt_bucket(num_buckets: Column) -> Column:
    return F.pmod(F.xxhash64("shingles"), num_buckets)


def _split_large_regions(
    members: DataFrame, oversized: DataFrame, settings: JoinSettings, spanning: bool
) -> DataFrame:
    """Split the `oversized` regions into cells and return the cell members with their `parent` region.

    Each region is salted across tasks that all use the same pivots. Pivot candidates are randomly sampled members,
    plus the member with the highest `typicality` among those with a hub and among those without.
    """

    def assign_cells(bucket: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(bucket):
            return bucket.append_column("cell", pa.array([], pa.int64())).drop_columns(
                "share"
            )
        candidates = candidates.sort_by("slot")
        cell_tables = []
        for cell in _partition_into_cells(
            _unpack_shingle_sets(bucket),
            _unpack_shingle_sets(candidates),
            settings.percent,
        ):
            pivot_node = np.full(
                len(cell.members), candidates["node"][cell.pivot].as_py()
            )
            rows = bucket.drop_columns(["hub", "share"]).take(cell.members)
            rows = rows.append_column(
                "hub", pa.array(pivot_node, mask=~(cell.reaches_pivot & spanning))
            )
            cell_tables.append(
                rows.append_column("cell", pa.array(np.full(len(rows), cell.pivot)))
            )
        return pa.concat_tables(cell_tables)

    num_buckets = F.ceil((F.col("loose") + F.col("tied")) / settings.task_weight)
    to_split = join_summary(
        members,
        oversized.select("region", num_buckets.alias("shares")),
        "region",
        "inner",
    )
    sample_hash = F.xxhash64("region", "shingles")
    slots = F.array(
        F.pmod(sample_hash, F.lit(settings.pivots)),
        F.when(F.col("hub").isNull(), -1).otherwise(-2),
    )
    priority = F.struct(F.when(F.col("slot") < 0, F.col("typicality")), sample_hash)
    candidates = (
        to_split.withColumn("slot", F.explode(slots))
        .groupBy("region", "shares", "slot")
        .agg(F.max_by(F.struct("node", "shingles"), priority).alias("drawn"))
        .select(
            "region",
            "slot",
            "drawn.*",
            F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"),
        )
        .withColumnRenamed("region", "for_region")
    )
    return (
        to_split.select(
            "region",
            "node",
            "shingles",
            "typicality",
            "hub",
            _salt_bucket(F.col("shares")).alias("share"),
        )
        .groupBy("region", "share")
        .cogroup(candidates.groupBy("for_region", "share"))
        .applyInArrow(assign_cells, f"{_MEMBERS}, cell long")
        .withColumns(
            {"parent": F.col("region"), "region": F.xxhash64("region", "cell")}
        )
        .drop("cell")
    )


def _join_tiles(
    members: DataFrame, settings: JoinSettings, spanning: bool
) -> DataFrame:
    """Self-join each region in tiles, one per pair of chunks. A small region is a single tile.

    `members` must include the columns from `_estimate_region_loads`.
    """

    def join_tile(tile: pa.Table) -> pa.Table:
        pairs = np.hstack(
            list(_iter_linked_pairs(_unpack_shingle_sets(tile), settings))
        )
        source, target = tile["node"].to_numpy()[
            _build_spanning_forest(pairs, len(tile)) if spanning else pairs
        ]
        return pa.table({"source": source, "target": target})

    no_hub_chunks, hub_chunks = (
        F.ceil(F.col(name) / settings.task_weight) for name in ("loose", "tied")
    )
    has_no_hub = F.col("hub").isNull()
    chunk = F.when(has_no_hub, _salt_bucket(no_hub_chunks)).otherwise(
        no_hub_chunks + _salt_bucket(hub_chunks)
    )
    num_partners = F.when(has_no_hub, no_hub_chunks + hub_chunks).otherwise(
        no_hub_chunks
    )
    return (
        members.where("loose > 0")
        .withColumn("chunk", chunk)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
        .selectExpr(
            "region",
            "least(chunk, partner) AS low",
            "greatest(chunk, partner) AS high",
            "node",
            "shingles",
        )
        .groupBy("region", "low", "high")
        .applyInArrow(join_tile, "source long, target long")
    )


def join_regions(
    points: DataFrame, settings: JoinSettings, spanning: bool
) -> DataFrame:
    """Return edges (`source`, `target`) between similar `node`s within each `region`.

    `shingles` holds packed 64-bit integers. Without `spanning`, all matching pairs are returned. With it, the result is
    a reduced edge set with the same connected components. Points with high `typicality` are preferred as pivots, which
    only affects performance.
    """
    members = materialize_with_cleanup(
        points.select(
            "region",
            "node",
            "shingles",
            "typicality",
            F.lit(None).cast("long").alias("hub"),
        )
    )
    loads = materialize_with_cleanup(_estimate_region_loads(members, "region"))
    leaf_regions = []
    hub_edges = []
    materialized = [members, loads]
    while not (
        oversized := loads.where(F.col("work") > float(settings.task_weight) ** 2)
    ).isEmpty():
        cells = materialize_with_cleanup(
            _split_large_regions(members, oversized, settings, spanning)
        )
        cell_loads = materialize_with_cleanup(
            _estimate_region_loads(cells, "parent", "region")
        )
        split_cost = cell_loads.groupBy(F.col("parent").alias("region")).agg(
            F.sum("work").alias("after")
        )
        split_regions = materialize_with_cleanup(
            oversized.join(split_cost, "region")
            .where(F.col("after") <= _WORTHWHILE_SHARE * F.col("work"))
            .select("region")
        )
        materialized += [cells, cell_loads, split_regions]
        leaf_regions.append(
            join_summary(
                members,
                loads.join(split_regions, "region", "left_anti"),
                "region",
                "inner",
            )
        )
        hub_edges.append(
            cells.where("hub IS NOT NULL").selectExpr("node AS source", "hub AS target")
        )
        members = cells.drop("parent")
        loads = cell_loads.join(
            split_regions.toDF("parent"), "parent", "left_semi"
        ).drop("parent")
    leaf_regions.append(join_summary(members, loads, "region", "inner"))
    edges = materialize_with_cleanup(
        union_all(
            [_join_tiles(union_all(leaf_regions), settings, spanning), *hub_edges]
        ).where("source != target")
    )
    release(*materialized)
    return edges

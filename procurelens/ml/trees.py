"""NumPy kernels that Spark tasks run for decision tree training and inference.

A tree is a set of parallel arrays with one entry per node, the root first. A row goes `right` if its `feature` is
above the `threshold`, else `left`; a leaf points to itself. `value` is the node's prediction and `gain` the decrease
in impurity of its split. This module is pickled by value for the executors, so it imports nothing from the library.

A row's feature vector consists of its numeric features (`numbers`) followed by sparse binary features, for which
`indicators` lists the indices that are 1.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa

NODE_FIELDS = {
    "feature": np.int32,
    "threshold": np.float64,
    "left": np.int32,
    "right": np.int32,
    "value": np.float64,
    "gain": np.float64,
}

Tree = dict[str, np.ndarray]

# A sort key packs three fields: the row's node, the rank of its value, and its tag (2 * bootstrap count + label).
_RANK_BITS, _TAG_BITS = 32, 8
# Each tag's on-time and late counts packed into one int64, so that a single cumulative sum counts both classes.
_CLASS_COUNTS_BY_TAG = (
    np.kron(np.arange(2**_TAG_BITS // 2)[:, None], np.eye(2))
    .astype(np.int32)
    .view(np.int64)
)
# Batch sizes that keep the working set in the CPU cache.
_SORT_ROWS = 16_000
_BLOCK_ROWS = 2048
_BLOCK_TREES = 6
# Down to this depth, levels have so few nodes that one row bitset per node is faster than per-row traversal.
_CROWN_DEPTH, _CROWN_TREES = 8, 12
# Up to this many thresholds per feature, a linear scan is faster than a binary search.
_SMALL_THRESHOLD_COUNT = 32


class Examples(NamedTuple):
    numbers: np.ndarray
    indicators: np.ndarray
    labels: np.ndarray


class RankedFeatures(NamedTuple):
    """Rank-encoded features.

    `cells` holds each numeric value as an index into `values`, followed by the indicators. `layout` maps each feature
    to its column in `cells` and its indicator index (-1 for numeric features).
    """

    cells: np.ndarray
    values: np.ndarray
    layout: np.ndarray


class TopLevels(NamedTuple):
    """The top levels of all trees, padded to complete binary trees, with one column per tree.

    `cuts` holds the sorted distinct thresholds of each of the `features`. `tests` holds, per level, each node's index
    into the concatenated thresholds, and `exits` the nodes below the last level. A level lists all left children,
    then all right children.
    """

    features: np.ndarray
    cuts: list[np.ndarray]
    tests: list[np.ndarray]
    exits: np.ndarray


def to_matrix(features: pa.ListArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a matrix with one row per vector."""
    return features.flatten().to_numpy().reshape(len(features), -1)


def to_dense(
    numeric: np.ndarray, indicators: np.ndarray, n_features: int
) -> np.ndarray:
    """Build a dense matrix of the numeric features and the binary features with an index below `n_features`."""
    dense = np.hstack(
        [numeric, np.zeros((len(numeric), max(n_features - numeric.shape[1], 0)))]
    )
    is_set = (indicators >= 0) & (indicators < n_features)
    dense[np.nonzero(is_set)[0], indicators[is_set]] = 1
    return dense


def to_table(forest: Mapping[int, Tree]) -> pa.Table:
    """Convert trees keyed by id to an Arrow table with one row per tree."""
    nodes = {
        name: [tree[name].astype(dtype) for tree in forest.values()]
        for name, dtype in NODE_FIELDS.items()
    }
    return pa.table({"tree": pa.array(list(forest), pa.int32()), **nodes})


def _take_flat(array: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Index the flattened array. Indices are always in range, and wrap mode is twice as fast as bounds checking."""
    return array.take(indices, mode="wrap")


def rank_values(
    numeric: np.ndarray, indicators: np.ndarray, n_features: int
) -> RankedFeatures:
    """Encode each numeric value as its index in a list of 0, 1 and every numeric feature's sorted distinct values."""
    cells = np.hstack([np.empty(numeric.shape, np.int32), indicators])
    values = [np.array([0.0, 1.0])]
    for column in range(numeric.shape[1]):
        distinct, index = np.unique(numeric[:, column], return_inverse=True)
        cells[:, column] = index + sum(map(len, values))
        values.append(distinct)
    column = np.minimum(np.arange(n_features), numeric.shape[1])
    position = np.arange(n_features)
    column[indicators[indicators >= 0]] = (
        numeric.shape[1] + np.nonzero(indicators >= 0)[1]
    )
    position[: numeric.shape[1]] = -1
    return RankedFeatures(
        cells, np.concatenate(values), np.array([column, position], np.int32)
    )


def _ranks(
    ranked: RankedFeatures,
    row_offsets: np.ndarray,
    features: np.ndarray,
    node: np.ndarray,
) -> np.ndarray:
    """Return each row's index into `ranked.values` for the feature tested at its node."""
    column, position = (
        per_node.take(node, axis=-1, mode="wrap")
        for per_node in ranked.layout[:, features]
    )
    encoded = _take_flat(ranked.cells, row_offsets + column)
    return encoded * (position < 0) + (encoded == position)


def _weighted_gini(on_time: np.ndarray, late: np.ndarray) -> np.ndarray:
    """Compute the Gini impurity of two weighted class counts, scaled by their sum."""
    return 2 * on_time * late / (on_time + late)


def _find_best_thresholds(
    ranks: np.ndarray,
    node: np.ndarray,
    tags: np.ndarray,
    counts: np.ndarray,
    class_weights: Sequence[float],
) -> np.ndarray:
    """Find the best threshold per candidate feature for all nodes of one level, using a single sort.

    `ranks` holds, per candidate, each row's rank in its node's candidate feature, and `counts` each node's bootstrap
    counts per class. Returns three rows per candidate, with one column per node: the impurity after the split
    (infinite if the feature is constant at that node) and the ranks on either side of the threshold.
    """
    n_candidates = len(ranks)
    n_nodes = counts.shape[1]
    group_ids = node + n_nodes * np.arange(n_candidates)[:, None]
    counts = np.tile(counts, n_candidates)
    keys = ((((group_ids << _RANK_BITS) + ranks) << _TAG_BITS) + tags).ravel()
    keys.sort()
    cum_counts = np.cumsum(_take_flat(_CLASS_COUNTS_BY_TAG, keys & (2**_TAG_BITS - 1)))
    keys = keys >> _TAG_BITS
    splits = np.flatnonzero(keys[1:] != keys[:-1])
    # Impurity is concave over a single-class run, so a split between two values without late rows is never optimal.
    cum_late = np.concatenate([[0], cum_counts[splits], cum_counts[-1:]]).view(
        np.int32
    )[1::2]
    splits = splits.compress(cum_late[2:] != cum_late[:-2])
    splits = splits.compress((keys[splits] ^ keys[splits + 1]) < 2**_RANK_BITS)
    group = keys[splits] >> _RANK_BITS
    weights = np.array(class_weights)[:, None]
    right = (
        np.cumsum(counts, axis=1).take(group, axis=1)
        - cum_counts[splits].view(np.int32).reshape(-1, 2).T
    )
    impurity = _weighted_gini(
        *(counts.take(group, axis=1) - right) * weights
    ) + _weighted_gini(*right * weights)

    best = np.full((3, counts.shape[1]), np.inf)
    np.minimum.at(best[0], group, impurity)
    minima = np.flatnonzero(impurity == best[0][group])
    for side in (0, 1):
        np.minimum.at(
            best[1 + side],
            group[minima],
            keys[splits[minima] + side].astype(np.uint32).astype(np.float64),
        )
    return best.reshape(3, n_candidates, n_nodes).swapaxes(0, 1)


def _select_best_splits(
    splits: np.ndarray, counts: np.ndarray, class_weights: Sequence[float]
) -> tuple[np.ndarray, ...]:
    """Select each node's best split from the `_find_best_thresholds` results of all candidate features.

    Returns the splittable nodes and, for each, the best candidate, the ranks on either side of its threshold and the
    decrease in impurity.
    """
    nodes = np.flatnonzero(np.isfinite(splits[:, 0]).any(axis=0))
    best_idx = splits[:, 0, nodes].argmin(axis=0)
    child_impurity, low, high = splits[best_idx, :, nodes].T
    parent_impurity = _weighted_gini(
        counts[0, nodes] * class_weights[0], counts[1, nodes] * class_weights[1]
    )
    return (
        nodes,
        best_idx,
        low.astype(int),
        high.astype(int),
        np.maximum(parent_impurity - child_impurity, 0),
    )


def _select_node_rows(
    selected: np.ndarray, n_nodes: int, rows: np.ndarray, node: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the rows of the selected nodes and renumber those nodes from 0."""
    renumbered = np.full(n_nodes, -1)
    renumbered[selected] = np.arange(len(selected))
    node = renumbered[node]
    return rows[node >= 0], node[node >= 0]


def _build_leaves(
    first_id: int, counts: np.ndarray, class_weights: Sequence[float]
) -> Tree:
    """Build a level of leaves, numbered from `first_id`, that predict their weighted fraction of late rows."""
    level = {
        name: np.zeros(counts.shape[1], dtype=dtype)
        for name, dtype in NODE_FIELDS.items()
    }
    level["left"][:] = level["right"][:] = first_id + np.arange(counts.shape[1])
    level["value"] = (
        counts[1]
        * class_weights[1]
        / (counts[0] * class_weights[0] + counts[1] * class_weights[1])
    )
    return level


def grow_classification_tree(
    ranked: RankedFeatures,
    labels: np.ndarray,
    class_weights: Sequence[float],
    max_depth: int,
    rng: np.random.Generator,
) -> Tree:
    """Grow one tree, level by level, on a bootstrap sample; each split considers sqrt(n_features) random features."""
    (n_rows, n_columns), values, n_features = (
        ranked.cells.shape,
        ranked.values,
        ranked.layout.shape[1],
    )
    sample_counts = np.bincount(rng.integers(n_rows, size=n_rows), minlength=n_rows)
    rows = np.flatnonzero(sample_counts)
    node = np.zeros(len(rows), dtype=np.int64)
    levels, first_id, n_nodes = [], 0, 1
    while n_nodes:
        counts = np.bincount(
            labels[rows] * n_nodes + node, sample_counts[rows], 2 * n_nodes
        ).reshape(2, n_nodes)
        level = _build_leaves(first_id, counts, class_weights)
        levels.append(level)
        impure = np.flatnonzero(counts.all(axis=0))
        if len(levels) > max_depth or not len(impure):
            break

        rows, node = _select_node_rows(impure, n_nodes, rows, node)
        candidates = rng.random((len(impure), n_features)).argsort(axis=1)[
            :, : max(1, int(n_features**0.5))
        ]
        tags, counts, offsets = (
            2 * sample_counts[rows] + labels[rows],
            counts[:, impure],
            rows * n_columns,
        )
        step = max(1, _SORT_ROWS // len(rows))
        ranks = (
            _ranks(ranked, offsets, candidates.T[i : i + step], node)
            for i in range(0, len(candidates.T), step)
        )
        splits = np.concatenate(
            [
                _find_best_thresholds(batch, node, tags, counts, class_weights)
                for batch in ranks
            ]
        )
        to_split, best_idx, low, high, gain = _select_best_splits(
            splits, counts, class_weights
        )

        first_id = first_id + n_nodes
        n_nodes = 2 * len(to_split)
        parents = impure[to_split]
        feature = candidates[to_split, best_idx]
        midpoint = (values[low] + values[high]) / 2
        level["feature"][parents] = feature
        level["threshold"][parents] = np.where(
            midpoint < values[high], midpoint, values[low]
        )
        level["left"][parents] = first_id + np.arange(0, n_nodes, 2)
        level["right"][parents] = first_id + np.arange(1, n_nodes, 2)
        level["gain"][parents] = gain

        rows, node = _select_node_rows(to_split, len(impure), rows, node)
        node = 2 * node + (_ranks(ranked, rows * n_columns, feature, node) > low[node])
    return {
        name: np.concatenate([level[name] for level in levels]) for name in NODE_FIELDS
    }


def expected_path_length(n_rows: int) -> float:
    """Return the average path length of an unsuccessful search in a binary search tree of `n_rows` rows."""
    if n_rows <= 2:
        return float(n_rows == 2)
    return float(2 * (np.log(n_rows - 1) + np.euler_gamma) - 2 * (n_rows - 1) / n_rows)


def grow_isolation_tree(sample: np.ndarray, rng: np.random.Generator) -> Tree:
    """Grow an isolation tree with random splits; a leaf's value is its path length divided by the expected length."""
    max_depth = np.ceil(np.log2(max(len(sample), 2)))
    expected_length = expected_path_length(len(sample))
    queue, nodes = [(sample, 0)], []
    while len(nodes) < len(queue):
        rows, depth = queue[len(nodes)]
        candidates = ()
        if depth < max_depth and len(rows) > 1:
            low, high = rows.min(axis=0), rows.max(axis=0)
            candidates = np.flatnonzero(low < high)
        if len(candidates):
            feature = candidates[rng.integers(len(candidates))]
            threshold = rng.uniform(low[feature], high[feature])
            is_above = rows[:, feature] > threshold
            nodes.append((feature, threshold, len(queue), len(queue) + 1, 0.0, 0.0))
            queue += [(rows[~is_above], depth + 1), (rows[is_above], depth + 1)]
        else:
            path_length = (
                (depth + expected_path_length(len(rows))) / expected_length
                if expected_length
                else 1.0
            )
            nodes.append((0, 0.0, len(nodes), len(nodes), path_length, 0.0))
    return {name: np.array(column) for name, column in zip(NODE_FIELDS, zip(*nodes))}


def _rank_thresholds(
    feature: np.ndarray, threshold: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Return the distinct features tested, the sorted distinct thresholds of each, and every node's threshold rank."""
    order = np.argsort(feature, kind="stable")
    ranks = np.empty(len(feature), np.int64)
    features, starts = np.unique(feature[order], return_index=True)
    thresholds = []
    for nodes in np.split(order, starts[1:]):
        distinct, ranks[nodes] = np.unique(threshold[nodes], return_inverse=True)
        thresholds.append(distinct)
    return features, thresholds, ranks


def build_top_levels(forest: Mapping[str, np.ndarray | int]) -> TopLevels:
    """Extract the top levels of a forest in the `pack_forest` input layout. Leaves are repeated as padding."""
    levels = [forest["roots"][None]]
    for _ in range(min(max(forest["depth"], 1), _CROWN_DEPTH)):
        left = forest["left"][levels[-1]]
        levels.append(np.concatenate([left, left + (left != levels[-1])]))
    nodes = np.concatenate(levels[:-1])
    feature = forest["feature"][nodes].ravel()
    features, thresholds, ranks = _rank_thresholds(
        feature, forest["threshold"][nodes].ravel()
    )
    offsets = np.cumsum([0, *map(len, thresholds)])[features.searchsorted(feature)]
    threshold_ids = np.split(
        (offsets + ranks).reshape(nodes.shape), 2 ** np.arange(1, len(levels) - 1) - 1
    )
    return TopLevels(features, thresholds, threshold_ids, levels[-1])


def pack_forest(forest: Mapping[str, np.ndarray | int]) -> dict[str, Any]:
    """Bit-pack each node into one int64 in `words`, so that descending one level takes two lookups.

    `forest` holds the nodes of all trees: `roots`, `depth`, and per node `feature`, `threshold`, `value` and `left`.
    The right child follows the left one, and leaves have an infinite threshold so that rows stay in them.

    From high to low bits, a word holds the left child, the complement of the threshold's rank among its feature's
    `cuts`, and the feature's index in `features`. Adding a value's rank carries into the child field if the value is
    above the threshold.
    """
    features, thresholds, ranks = _rank_thresholds(
        forest["feature"], forest["threshold"]
    )
    feature_bits = len(features).bit_length()
    rank_bits = max(map(len, thresholds)).bit_length()
    if len(ranks).bit_length() + rank_bits + feature_bits > 63:
        raise OverflowError(
            f"a forest of {len(ranks)} nodes over {len(features)} features is too large to apply"
        )
    words = (forest["left"].astype(np.int64) << rank_bits) + (2**rank_bits - 1 - ranks)
    return {
        "depth": forest["depth"],
        "value": forest["value"],
        "words": (words << feature_bits) + features.searchsorted(forest["feature"]),
        "bits": (rank_bits, feature_bits),
        "features": features,
        "cuts": thresholds,
    }


def _count_thresholds_below(thresholds: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Count the sorted thresholds below each value. A run of equal values is searched once."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    (boundaries,) = is_boundary.nonzero()
    return thresholds.searchsorted(values[boundaries[:-1]]).repeat(
        boundaries[1:] - boundaries[:-1]
    )


def _build_threshold_bitsets(
    columns: np.ndarray, top_levels: TopLevels
) -> tuple[np.ndarray, np.ndarray]:
    """Return bitsets of the rows above the thresholds, and the index of each threshold's bitset."""
    rows = np.arange(columns.shape[1])
    word_idx = rows >> 6
    bit_mask = np.uint64(1) << (rows & 63).astype(np.uint64)
    n_words = len(rows) >> 6
    bitsets, bitset_ids, offset = [], [], 0
    for feature, thresholds in zip(top_levels.features, top_levels.cuts):
        column = columns[feature]
        if len(thresholds) <= _SMALL_THRESHOLD_COUNT:
            bitsets.append(
                np.packbits(column > thresholds[:, None], 1, "little").view(np.uint64)
            )
            bitset_ids.append(np.arange(offset, offset + len(thresholds)))
        else:
            ranks = _count_thresholds_below(thresholds, column)
            dense_ranks = np.zeros(len(thresholds) + 1, np.int64)
            dense_ranks[ranks] = 1
            dense_ranks = dense_ranks.cumsum()
            # Each bitset is the previous one minus the rows of one rank.
            deltas = np.zeros((dense_ranks[-1] + 1, n_words), np.uint64)
            np.add.at(
                deltas.ravel(),
                _take_flat(dense_ranks, ranks) * n_words + word_idx,
                bit_mask,
            )
            deltas[0] = ~np.uint64(0)
            bitsets.append(np.bitwise_xor.accumulate(deltas))
            bitset_ids.append(offset + dense_ranks[:-1])
        offset += len(bitsets[-1])
    return np.concatenate(bitsets), np.concatenate(bitset_ids)


def _traverse_top_levels(columns: np.ndarray, top_levels: TopLevels) -> np.ndarray:
    """Return the index of the exit node reached per tree and row. Each bitwise operation routes 64 rows."""
    bitsets, bitset_ids = _build_threshold_bitsets(columns, top_levels)
    paths = np.zeros((top_levels.exits.shape[1], 8 * bitsets.shape[1]), np.uint64)
    for first_tree in range(0, len(paths), _CROWN_TREES):
        batch = slice(first_tree, first_tree + _CROWN_TREES)
        node_masks = np.empty(
            (*top_levels.exits[:, batch].shape, bitsets.shape[1]), bitsets.dtype
        )
        node_masks[0] = ~np.uint64(0)
        for level, split_ids in enumerate(top_levels.tests):
            left = node_masks[: len(split_ids)]
            right = node_masks[len(split_ids) : 2 * len(split_ids)]
            bitsets.take(
                _take_flat(bitset_ids, split_ids[:, batch]),
                axis=0,
                out=right,
                mode="wrap",
            )
            right &= left
            if level + 1 < len(top_levels.tests):
                left ^= right
            # A path is one byte, so each uint64 stores the branch decisions of eight rows.
            went_right = np.unpackbits(
                np.bitwise_or.reduce(right).view(np.uint8), 1, bitorder="little"
            )
            paths[batch] |= went_right.view(np.uint64) << np.uint64(level)
    return paths.view(np.uint8)


def _sum_leaf_values(
    columns: np.ndarray, forest: Mapping[str, Any], top_levels: TopLevels
) -> np.ndarray:
    """Sum the leaf values over all trees for one block of rows. `columns` has shape (n_features, n_rows)."""
    paths = _traverse_top_levels(columns, top_levels)
    total = np.zeros(columns.shape[1])
    (rank_bits, feature_bits), steps = forest["bits"], forest["depth"] - len(
        top_levels.tests
    )
    if steps > 0:
        ranks = np.array(
            [
                _count_thresholds_below(thresholds, columns[i])
                for i, thresholds in zip(forest["features"], forest["cuts"])
            ]
        )
        shifted_ranks = ranks.T.ravel() << feature_bits
        offsets = np.arange(len(total)) * len(ranks)
    exits = _take_flat(forest["words" if steps > 0 else "value"], top_levels.exits.T)
    exit_offsets = np.arange(0, exits.size, exits.shape[1])[:, None]
    for first_tree in range(0, len(paths), _BLOCK_TREES):
        batch = slice(first_tree, first_tree + _BLOCK_TREES)
        node_data = _take_flat(exits, paths[batch] + exit_offsets[batch])
        for remaining in reversed(range(steps)):
            rank_idx = node_data & (2**feature_bits - 1)
            rank_idx += offsets
            node_data += _take_flat(shifted_ranks, rank_idx)
            node_data >>= rank_bits + feature_bits
            node_data = _take_flat(forest["words" if remaining else "value"], node_data)
        # Accumulate tree by tree so that a row's floating-point sum does not depend on the block size.
        for values in node_data:
            total += values
    return total


def mean_leaf_value(
    features: np.ndarray, forest: Mapping[str, Any], top_levels: TopLevels
) -> np.ndarray:
    """Average each row's leaf values over all trees, processing rows in blocks that fit the CPU cache.

    The `top_levels` are traversed with bitsets, and the deeper levels per row using the output of `pack_forest`.
    """
    totals = np.zeros(len(features))
    for start in range(0, len(features), _BLOCK_ROWS):
        block = features[start : start + _BLOCK_ROWS]
        # Pad to a multiple of 64 rows for the bitsets. NaN becomes -inf, so it never exceeds a threshold.
        columns = np.zeros((block.shape[1], -(-len(block) // 64) * 64))
        columns[:, : len(block)] = np.fmax(block, -np.inf).T
        totals[start : start + len(block)] = _sum_leaf_values(
            columns, forest, top_levels
        )[: len(block)]
    return totals / top_levels.exits.shape[1]

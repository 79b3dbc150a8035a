"""Grow boosted trees level by level from histograms aggregated over all rows on the executors.

Residuals are summed as fixed-point integers. These sums are exact, so a tree doesn't depend on how
the rows are partitioned, and a node's histogram is exactly its parent's minus its sibling's.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row

# Rows above bin ``cut`` of ``feature`` go to node ``left + 1``. A leaf's ``left`` points to itself.
# ``rows``, ``total`` and ``squares`` are the count, sum and sum of squares of a node's residuals.
NODE_DTYPE = np.dtype(
    [(name, np.int64) for name in ("feature", "cut", "left", "rows")]
    + [(name, np.float64) for name in ("total", "squares", "gain")]
)

_BLOCK_ROWS = 1 << 16
# Residuals are in [-4, 4], so a double holds a block's sum exactly with this many fractional bits.
_FIXED_POINT_BITS = 34
_MAX_DIRECT_TASKS = 32
_ROUNDS_PER_CHECKPOINT = 32

# Pickle the task functions by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A block of rows: ``bins`` (features x rows), ``signs`` (+1 for fraud) and, after the first tree,
# ``margins``.
_Block = dict[str, np.ndarray]
# Indices are always in range here, and "wrap" mode is twice as fast as the bounds-checked default.
_take = partial(np.take, mode="wrap")


class _RoutingTable(NamedTuple):
    """The tree fields that tasks need to route rows to their leaves."""

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    depth: int


def fit_boosted_trees(
    train_df: DataFrame,
    count: int,
    edges: Sequence[np.ndarray],
    weights: Sequence[float],
    max_depth: int,
    num_tasks: int,
) -> list[np.ndarray]:
    """Fit one regression tree per weight, each a :data:`NODE_DTYPE` array with parents first.

    The first tree fits the labels encoded as -1 and +1. Each later tree fits the negative gradient
    of the log loss.

    Args:
        train_df: ``count`` rows, each with a feature array and a 0/1 label.
    """
    scale = 2.0 ** -min(_FIXED_POINT_BITS, 60 - count.bit_length())
    shape = len(edges), max(map(len, edges)) + 1
    blocks = prev_blocks = (
        train_df.mapInArrow(
            partial(_bin_batches, edges=edges), "rows int, bins binary, signs binary"
        )
        .repartition(num_tasks)
        .rdd.map(partial(_init_block, kind=_get_bin_dtype(edges)))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    trees = []
    try:
        for weight in weights:
            tree, routes = _grow_tree(
                blocks, shape, scale, max_depth, _gains if trees else _label_gains
            )
            margin_deltas = tree["total"] / tree["rows"] * weight
            updated_blocks = blocks.map(
                partial(_update_block, routes, margin_deltas, scale)
            )
            prev_blocks, blocks = blocks, updated_blocks.persist(
                StorageLevel.MEMORY_AND_DISK
            )
            trees.append(tree)
            if (
                len(trees) % _ROUNDS_PER_CHECKPOINT == 0
                and blocks.context.getCheckpointDir()
            ):
                blocks.checkpoint()
            tree["squares"] = _sum_arrays(
                blocks.map(lambda block: block["leaf_squares"])
            ) * (4 * scale)
            for node_id in np.flatnonzero(tree["gain"])[::-1]:
                tree["squares"][node_id] = tree["squares"][tree["left"][node_id] :][
                    :2
                ].sum()
            prev_blocks.unpersist()
    finally:
        prev_blocks.unpersist()
        blocks.unpersist()
    return trees


def _grow_tree(
    blocks: RDD, shape: tuple[int, int], scale: float, max_depth: int, gain_fn: Callable
) -> tuple[np.ndarray, _RoutingTable]:
    """Fit a tree to the blocks' residuals and return it with its routing table.

    Only the smaller of two siblings is aggregated. The other is derived by histogram subtraction.
    """
    tree = np.zeros(1, NODE_DTYPE)
    tree["cut"] = shape[1] - 1
    level_nodes = nodes_to_scan = np.arange(1)
    parent_hists = None
    for depth in range(max(max_depth, 1)):
        hist_fn = partial(
            _compute_histograms,
            _build_routing_table(tree, depth),
            nodes_to_scan,
            shape,
            scale,
        )
        hists = _sum_arrays(blocks.mapPartitions(hist_fn))
        if parent_hists is None:
            tree["rows"], tree["total"] = (
                hists[0, 0, 0].sum(),
                hists[1, 0, 0].sum() * scale,
            )
        else:
            hists = np.concatenate([hists, parent_hists - hists], axis=1)
        gain, feature, split_bin, child_stats = _best_splits(hists, scale, gain_fn)
        is_split = (gain > sys.float_info.epsilon) & (depth < max_depth)
        if not is_split.any():
            return tree, _build_routing_table(tree, depth)
        split_nodes, parent_hists, (counts, totals) = (
            level_nodes[is_split],
            hists[:, is_split],
            child_stats[:, is_split],
        )
        left = len(tree) + 2 * np.arange(len(split_nodes))
        tree["gain"][split_nodes], tree["feature"][split_nodes] = (
            gain[is_split],
            feature[is_split],
        )
        tree["cut"][split_nodes], tree["left"][split_nodes] = split_bin[is_split], left
        children = np.zeros(counts.size, NODE_DTYPE)
        children["cut"], children["left"] = shape[1] - 1, len(tree) + np.arange(
            counts.size
        )
        children["rows"], children["total"] = counts.ravel(), totals.ravel() * scale
        tree = np.concatenate([tree, children])
        smaller_child = counts.argmin(axis=1)
        nodes_to_scan = left + smaller_child
        level_nodes = np.r_[nodes_to_scan, left + 1 - smaller_child]
    return tree, _build_routing_table(tree, max_depth)


def _best_splits(
    histograms: np.ndarray, scale: float, gain_fn: Callable
) -> tuple[np.ndarray, ...]:
    """Find the split with the largest variance reduction for each node.

    Ties go to the first feature and the lowest bin.

    Returns:
        Each split's gain, feature and bin, and both children's row counts and residual sums.
    """
    below = histograms.cumsum(axis=3)
    above = below[..., -1:] - below
    below, above = (
        stats.reshape(*histograms.shape[:2], -1) for stats in (below, above)
    )
    gains = gain_fn(below, above, scale)
    nodes = np.arange(len(gains))
    best_idx = gains.argmax(axis=1)
    child_stats = np.stack(
        [below[:, nodes, best_idx], above[:, nodes, best_idx]], axis=2
    )
    return (
        gains[nodes, best_idx],
        *np.divmod(best_idx, histograms.shape[3]),
        child_stats,
    )


def _gains(below: np.ndarray, above: np.ndarray, scale: float) -> np.ndarray:
    """Compute each split's variance reduction from both sides' row counts and residual sums."""
    mean_diff = below[1] / np.maximum(below[0], 1) - above[1] / np.maximum(above[0], 1)
    return (
        below[0].astype(float)
        * above[0]
        * (mean_diff * scale / (below[0] + above[0])) ** 2
    )


def _label_gains(below: np.ndarray, above: np.ndarray, scale: float) -> np.ndarray:
    """Compute :func:`_gains` for -1/+1 residuals, rounding like Spark ML to match tie-breaking."""

    def variance(stats: np.ndarray) -> np.ndarray:
        counts = np.maximum(stats[0], 1)
        return (counts - (stats[1] * scale) ** 2 / counts) / counts

    parent = below + above
    left_term, right_term = (
        stats[0] / parent[0] * variance(stats) for stats in (below, above)
    )
    return np.where(
        np.minimum(below[0], above[0]), variance(parent) - left_term - right_term, 0
    )


def _build_routing_table(tree: np.ndarray, depth: int) -> _RoutingTable:
    split_bins = tree["cut"].astype(np.min_scalar_type(tree["cut"].max()))
    return _RoutingTable(tree["feature"].copy(), split_bins, tree["left"].copy(), depth)


def _sum_arrays(arrays: RDD) -> np.ndarray:
    return arrays.treeReduce(
        np.add, 1 if arrays.getNumPartitions() <= _MAX_DIRECT_TASKS else 2
    )


def _get_bin_dtype(edges: Sequence[np.ndarray]) -> np.dtype:
    return np.min_scalar_type(max(map(len, edges)))


def _bin_batches(
    batches: Iterator[pa.RecordBatch], edges: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    for table in _rebatch_rows(batches):
        features = (
            table.column(0).combine_chunks().flatten().to_numpy(zero_copy_only=False)
        )
        labels = table.column(1).to_numpy()
        if not (np.isfinite(features).all() and np.isin(labels, (0, 1)).all()):
            raise ValueError(
                "every example needs finite features and a label of 0 or 1"
            )
        bins_by_feature = map(
            np.searchsorted, edges, features.reshape(len(table), len(edges)).T
        )
        bins = np.stack(
            [indices.astype(_get_bin_dtype(edges)) for indices in bins_by_feature]
        )
        signs = (2 * labels - 1).astype(np.int8)
        columns = [np.int32([len(table)]), [bins.tobytes()], [signs.tobytes()]]
        yield pa.record_batch(columns, ["rows", "bins", "signs"])


def _rebatch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``_BLOCK_ROWS`` rows. The last table may be smaller."""
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while len(table) >= _BLOCK_ROWS:
            yield table.slice(0, _BLOCK_ROWS)
            table = table.slice(_BLOCK_ROWS)
        buffered = table.to_batches()
    if any(map(len, buffered)):
        yield pa.Table.from_batches(buffered)


def _init_block(row: Row, kind: np.dtype) -> _Block:
    bins = np.frombuffer(row["bins"], kind).reshape(-1, row["rows"])
    return {"bins": bins, "signs": np.frombuffer(row["signs"], np.int8)}


def _residuals(block: _Block, row_idx: np.ndarray | slice) -> np.ndarray:
    signs = block["signs"][row_idx].astype(float)
    if "margins" not in block:
        return signs
    return 4 * signs / (1 + np.exp(2 * signs * block["margins"][row_idx]))


def _assign_leaves(bins: np.ndarray, routes: _RoutingTable) -> np.ndarray:
    row_idx = np.arange(bins.shape[1])
    feature_offsets = routes.feature * len(row_idx)
    nodes = routes.left[0] + (bins[routes.feature[0]] > routes.cut[0])
    for _ in range(1, routes.depth):
        flat_idx = _take(feature_offsets, nodes)
        flat_idx += row_idx
        is_above = _take(bins, flat_idx) > _take(routes.cut, nodes)
        nodes = _take(routes.left, nodes)
        nodes += is_above
    return nodes


def _compute_histograms(
    routes: _RoutingTable,
    nodes: np.ndarray,
    shape: tuple[int, int],
    scale: float,
    blocks: Iterable[_Block],
) -> Iterator[np.ndarray]:
    """Aggregate a partition's row counts and residual sums by node, feature and bin."""
    num_features, num_bins = shape
    node_offsets = np.full(len(routes.left), -1)
    num_cells = len(nodes) * num_bins
    node_offsets[nodes] = np.arange(0, num_cells, num_bins)
    hists = np.zeros((2, num_features, num_cells), np.int64)
    for block in blocks:
        offsets = _take(node_offsets, _assign_leaves(block["bins"], routes))
        row_idx = np.flatnonzero(offsets >= 0)
        offsets = _take(offsets, row_idx)
        residuals = np.rint(_residuals(block, row_idx) / scale)
        for feature, bins in enumerate(block["bins"]):
            cell_idx = offsets + _take(bins, row_idx)
            hists[0, feature] += np.bincount(cell_idx, minlength=num_cells)
            hists[1, feature] += np.bincount(cell_idx, residuals, num_cells).astype(
                np.int64
            )
    yield hists.reshape(2, num_features, len(nodes), num_bins).swapaxes(1, 2).copy()


def _update_block(
    routes: _RoutingTable, margin_deltas: np.ndarray, scale: float, block: _Block
) -> _Block:
    """Return the block with a new tree's output added to its margins.

    ``leaf_squares`` holds each leaf's sum of squared residuals from before the update.
    """
    leaves = _assign_leaves(block["bins"], routes)
    squares = np.rint(_residuals(block, slice(None)) ** 2 / (4 * scale))
    leaf_squares = np.bincount(leaves, squares, len(margin_deltas)).astype(np.int64)
    margins = block.get("margins", 0) + margin_deltas.take(leaves)
    return block | {"margins": margins, "leaf_squares": leaf_squares}

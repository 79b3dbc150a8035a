"""A small k-d tree on NumPy arrays, for use inside the tasks of the neighbour search."""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

_LEAF_ROWS = 128
# Queries compared with a leaf at once. It keeps the block of distances within the CPU's cache.
_QUERY_BLOCK_SIZE = 512


def squared_distance(a: np.ndarray, b: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted squared distances along the last axis, broadcast over the others.

    Differences are taken first. Expanding the square into dot products would be faster but loses
    every digit next to a 16-digit card number.
    """
    total = 0.0
    for axis, weight in enumerate(weights):
        step = a[..., axis] - b[..., axis]
        step *= weight
        step *= step
        total += step
    return total


class KdTree(NamedTuple):
    """Nodes as parallel arrays. A node's children are ``left`` and ``left + 1``; a leaf has 0.

    Points with ``point[axis] <= cut`` belong to the left child. ``low`` and ``high`` are the
    corners of a box around everything that the node holds.
    """

    left: np.ndarray
    axis: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray
    weights: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, weights: np.ndarray, leaf_rows: int, *, tight: bool
    ) -> Self:
        """Halve ``points`` along their widest axis until the leaves are small or hold one value.

        Args:
            tight: shrink each box to its points. Otherwise the leaves tile all of space, which they
                must when ``points`` is only a sample.
        """
        everywhere = np.full(len(weights), np.inf)
        pending = [(points, -everywhere, everywhere)]
        nodes = []
        while len(nodes) < len(pending):
            inside, low, high = pending[len(nodes)]
            pending[len(nodes)] = None
            if tight:
                low, high = inside.min(axis=0), inside.max(axis=0)
            split = (
                _find_median_split(inside, weights) if len(inside) > leaf_rows else None
            )
            if split is None:
                nodes.append((0, 0, 0.0, low, high))
                continue
            axis, cut = split
            nodes.append((len(pending), axis, cut, low, high))
            on_axis = np.arange(len(weights)) == axis
            goes_left = inside[:, axis] <= cut
            pending.append((inside[goes_left], low, np.where(on_axis, cut, high)))
            pending.append((inside[~goes_left], np.where(on_axis, cut, low), high))
        return cls(*map(np.array, zip(*nodes)), weights)

    def locate(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point."""
        nodes = np.zeros(len(points), dtype=np.int32)
        while len(rows := np.flatnonzero(self.left[nodes])):
            at = nodes[rows]
            nodes[rows] = self.left[at] + (points[rows, self.axis[at]] > self.cut[at])
        return nodes

    def within(
        self, points: np.ndarray, reach: np.ndarray, slack: float = 0.0
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the rows of ``points`` whose squared ``reach`` extends to its box.

        The caller may lower ``reach`` in place while iterating. ``slack`` passes over boxes that
        could only hold something less than ``1 + slack`` times closer.
        """
        pending = [(0, np.arange(len(points)))]
        while pending:
            node, rows = pending.pop()
            here = points[rows]
            closest = np.clip(here, self.low[node], self.high[node])
            to_box = squared_distance(here, closest, self.weights)
            rows = rows[to_box * (1 + slack) ** 2 <= reach[rows]]
            if len(rows) and self.left[node]:
                pending += [(self.left[node], rows), (self.left[node] + 1, rows)]
            elif len(rows):
                yield node, rows


def find_k_nearest(
    queries: np.ndarray,
    members: np.ndarray,
    weights: np.ndarray,
    k: int,
    reach: np.ndarray | float = np.inf,
    slack: float = 0.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Each query's ``k`` nearest members within its squared ``reach``, ties to the earlier member.

    Returns:
        Positions in ``members`` and squared distances, nearest first. An unfilled place holds
        ``len(members)`` and the query's reach.
    """
    positions = np.full((len(queries), k), len(members))
    distances = np.full((len(queries), k), np.reshape(reach, (-1, 1)))
    if not len(queries) or not len(members):
        return positions, distances
    tree = KdTree.build(members, weights, _LEAF_ROWS, tight=True)
    leaves = dict(_group_indices_by_value(tree.locate(members)))

    def compare(leaf: int, rows: np.ndarray) -> None:
        candidates = np.asfortranarray(members[leaves[leaf]])
        for start in range(0, len(rows), _QUERY_BLOCK_SIZE):
            block = rows[start : start + _QUERY_BLOCK_SIZE]
            found = squared_distance(queries[block, None], candidates, weights)
            query, candidate = np.nonzero(found <= distances[block, -1:])
            owner = np.concatenate([np.arange(len(block)).repeat(k), query])
            position = np.concatenate(
                [positions[block].ravel(), leaves[leaf][candidate]]
            )
            distance = np.concatenate(
                [distances[block].ravel(), found[query, candidate]]
            )
            order = np.lexsort((position, distance, owner))
            first = np.searchsorted(owner[order], np.arange(len(block)))
            best = order[first[:, None] + np.arange(k)]
            positions[block], distances[block] = position[best], distance[best]

    # A query's own leaf comes first, because it shortens the reach for all the others.
    home = tree.locate(queries)
    for leaf, rows in _group_indices_by_value(home):
        compare(leaf, rows)
    for leaf, rows in tree.within(queries, distances[:, -1], slack):
        compare(leaf, rows[home[rows] != leaf])
    return positions, distances


def _find_median_split(
    points: np.ndarray, weights: np.ndarray
) -> tuple[int, float] | None:
    """The widest axis and a cut near its median that lies between two values, if any differ."""
    axis = int(np.argmax(np.ptp(points, axis=0) * weights))
    values = np.sort(points[:, axis])
    steps = np.flatnonzero(values[:-1] < values[1:])
    if not len(steps):
        return None
    step = steps[np.argmin(np.abs(steps + 1 - len(values) / 2))]
    middle = values[step] / 2 + values[step + 1] / 2
    return axis, middle if values[step] <= middle < values[step + 1] else values[step]


def _group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return zip(distinct, np.split(order, starts[1:]))

"""A KD-tree for maximum inner product search over one shard of integer vectors."""

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

# Sentinel score and id for an empty result slot. Every real candidate ranks higher.
NO_SCORE = np.iinfo(np.int64).min + 1
NO_ID = np.iinfo(np.int64).max
LEAF_SIZE = 256


@dataclass(frozen=True)
class Vectors:
    """Ids and their integer vectors, stored as the rows of a matrix."""

    ids: np.ndarray
    values: np.ndarray

    def __getitem__(self, rows: np.ndarray) -> "Vectors":
        return Vectors(self.ids[rows], self.values[rows])


class KDTreeNode:
    """Points with their tight bounding box, split at the median of its widest dimension."""

    def __init__(self, points: Vectors, leaf_rows: int = LEAF_SIZE):
        values = points.values.astype(float)
        self.low = values.min(axis=0)
        self.high = values.max(axis=0)
        self.max_square = np.einsum("ij,ij->i", values, values).max()
        self.min_id = points.ids.min()
        self.points, self.children = points, []
        if len(values) > leaf_rows:
            # Break ties by id so that duplicate vectors can be split and pruned by id.
            order = np.lexsort((points.ids, values[:, np.argmax(self.high - self.low)]))
            self.points = None
            self.children = [
                KDTreeNode(points[half], leaf_rows) for half in np.array_split(order, 2)
            ]

    def bound(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's upper bound on the score of any point in the bounding box.

        This is the minimum of two bounds: the score of the best corner, and the result of
        substituting the distance to the box into 2 q.x = |q|^2 + |x|^2 - |q - x|^2.
        """
        corner_bound = queries @ self.low + queries.clip(0) @ (self.high - self.low)
        delta = queries - queries.clip(self.low, self.high)
        squared_norms = np.einsum("ij,ij->i", queries, queries) + self.max_square
        distance_bound = (squared_norms - np.einsum("ij,ij->i", delta, delta)) / 2
        tolerance = 1e-11 * squared_norms
        return np.floor(np.minimum(corner_bound, distance_bound) + tolerance).astype(
            np.int64
        )


class TopKSearch:
    """The top ``k`` points for a batch of queries, as ``scores`` and ``ids``, best first.

    Queries share one best-first traversal. Each node is evaluated only for the queries whose kth
    result it could still improve. A query's own id is excluded from its results.
    """

    def __init__(
        self, queries: Vectors, k: int, kth_scores: np.ndarray, kth_ids: np.ndarray
    ):
        """Fill every slot with the query's current kth result, which stays unless outranked."""
        self._queries = queries
        self._floats = queries.values.astype(float)
        self._max_square = np.einsum("ij,ij->i", self._floats, self._floats).max()
        self.scores, self.ids = (
            np.repeat(x[:, None], k, 1) for x in (kth_scores, kth_ids)
        )

    def visit(self, root: KDTreeNode) -> None:
        """Search one tree and update the top-k results."""
        tiebreaker, heap = count(), []

        def push_node(node: KDTreeNode, rows: np.ndarray) -> None:
            bounds = node.bound(self._floats[rows])
            heapq.heappush(heap, (-bounds.mean(), next(tiebreaker), node, rows, bounds))

        push_node(root, np.arange(len(self.scores), dtype=np.int32))
        while heap:
            *_, node, rows, bounds = heapq.heappop(heap)
            rows = rows[self._beats_kth(rows, bounds[:, None], node.min_id)[:, 0]]
            if not len(rows):
                continue
            for child in node.children:
                push_node(child, rows)
            if not node.children:
                self._score_leaf(node, rows)

    def _beats_kth(
        self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        kth_score = self.scores[rows, -1:]
        kth_id = self.ids[rows, -1:]
        return (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))

    def _score_leaf(self, leaf: KDTreeNode, rows: np.ndarray) -> None:
        points, k = leaf.points, self.scores.shape[1]
        # Doubles are much faster, and exact while every partial sum stays below 2^53.
        if self._max_square * leaf.max_square < 2.0**104:
            scores = (self._floats[rows] @ points.values.T.astype(float)).astype(
                np.int64
            )
        else:
            scores = self._queries.values[rows] @ points.values.T
        is_candidate = self._beats_kth(rows, scores, points.ids)
        row, point = np.nonzero(
            is_candidate & (points.ids != self._queries.ids[rows, None])
        )
        if not len(row):
            return
        # Append each query's few new candidates to its current top k, and sort only those.
        updated_rows, starts, merge_row = np.unique(
            row, return_index=True, return_inverse=True
        )
        merge_col = k + np.arange(len(row)) - starts[merge_row]
        updated_rows = rows[updated_rows]
        all_scores = np.full((len(updated_rows), merge_col.max() + 1), NO_SCORE)
        all_ids = np.full(all_scores.shape, NO_ID)
        all_scores[:, :k], all_ids[:, :k] = (
            self.scores[updated_rows],
            self.ids[updated_rows],
        )
        all_scores[merge_row, merge_col], all_ids[merge_row, merge_col] = (
            scores[row, point],
            points.ids[point],
        )
        top_k = np.lexsort((all_ids, -all_scores))[:, :k]
        self.scores[updated_rows] = np.take_along_axis(all_scores, top_k, axis=1)
        self.ids[updated_rows] = np.take_along_axis(all_ids, top_k, axis=1)

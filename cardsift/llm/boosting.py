"""Histogram gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

_BINS = 64
_L2 = 1.0
_MIN_LEAF_ROWS = 3


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per row. Node ``n`` has the children ``2n + 1`` and ``2n + 2``.

    A sample goes right if its ``feature`` exceeds ``threshold``. A node with no useful split
    has an infinite threshold.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray

    def probability(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1, vectorised over samples and trees at each level."""
        num_trees, num_inner_nodes = self.feature.shape
        tree = np.arange(num_trees)
        node = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_inner_nodes.bit_length()):
            values = np.take_along_axis(samples, self.feature[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.threshold[tree, node])
        return sigmoid(
            self.base + self.leaf_value[tree, node - num_inner_nodes].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    learning_rate: float,
) -> Forest:
    """Fit by Newton steps on the logistic loss. With no samples, every probability is 0.5.

    Each tree subsamples about half of the features to avoid relying on any single one.
    """
    base_margin = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    inner_shape = (trees, 2**depth - 1)
    leaf_values = np.zeros((trees, 2**depth))
    forest = Forest(
        base_margin,
        np.zeros(inner_shape, np.int64),
        np.full(inner_shape, np.inf),
        leaf_values,
    )
    if not len(labels):
        return forest
    edges = np.array([_bin_edges(values) for values in samples.T])
    binned = np.array(list(map(np.searchsorted, edges, samples.T)))
    margin = np.full(len(labels), base_margin)
    rng = np.random.default_rng(0)
    for tree in range(trees):
        predicted = sigmoid(margin)
        gradient, hessian = labels - predicted, predicted * (1 - predicted)
        feature_subset = rng.permutation(len(edges))[: (len(edges) + 1) // 2 + 1]
        node = np.zeros(len(labels), np.int64)
        for level in range(depth):
            subset_index, split_bin = _best_splits(
                binned[feature_subset], node, 2**level, gradient, hessian
            )
            feature = feature_subset[subset_index]
            level_nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
            forest.feature[tree, level_nodes] = feature
            forest.threshold[tree, level_nodes] = edges[feature, split_bin]
            node = 2 * node + (
                binned[feature[node], np.arange(len(node))] > split_bin[node]
            )
        gradient_sum, hessian_sum = (
            np.bincount(node, weights, 2**depth) for weights in (gradient, hessian)
        )
        leaf_values[tree] = learning_rate * gradient_sum / (hessian_sum + _L2)
        margin += leaf_values[tree, node]
    return forest


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges: half quantiles, half evenly spaced to cover gaps, then infinity."""
    quantiles = np.quantile(values, np.arange(1, _BINS // 2 + 1) / (_BINS // 2 + 1))
    uniform_edges = np.linspace(*np.quantile(values, [0.005, 0.995]), _BINS // 2 - 1)
    return np.sort(np.concatenate([quantiles, uniform_edges, [np.inf]]))


def _best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's highest-gain split, as the feature and the last bin of the left child."""
    flat_bins = binned + node * _BINS

    def compute_split_sums(weights: np.ndarray | None) -> np.ndarray:
        histograms = np.array(
            [np.bincount(row, weights, num_nodes * _BINS) for row in flat_bins]
        )
        left = (
            histograms.reshape(-1, num_nodes, _BINS).transpose(1, 0, 2).cumsum(axis=2)
        )
        return np.array([left, left[:, :, -1:] - left])

    score = (
        compute_split_sums(gradient) ** 2 / (compute_split_sums(hessian) + _L2)
    ).sum(axis=0)
    gain = np.where(
        compute_split_sums(None).min(axis=0) >= _MIN_LEAF_ROWS,
        score - score[:, :, -1:],
        0,
    )
    feature = gain.max(axis=2).argmax(axis=1)
    gain = gain[np.arange(num_nodes), feature]
    # Splits separated only by empty bins tie. Pick the middle one to leave a margin on both sides.
    cumulative_ties = (gain == gain.max(axis=1, keepdims=True)).cumsum(axis=1)
    middle_bin = (2 * cumulative_ties > cumulative_ties[:, -1:]).argmax(axis=1)
    return feature, np.where(gain.max(axis=1) > 1e-9, middle_bin, _BINS - 1)

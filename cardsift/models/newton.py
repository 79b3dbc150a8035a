"""Logistic regression by Newton's method, with all fits sharing one packed copy of the examples.

For each fit, Spark ML deserialises and validates every example twice and caches a separate copy,
which costs more than the optimisation itself. A regularisation grid only needs that work once. The
objective matches Spark ML's ``LogisticRegression``, so both converge to the same minimum.
"""

import math
import sys
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml import Estimator
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame, Row

from cardsift.models.examples import feature_values

_MAX_PASSES = 100
_MAX_SWEEPS = 1_000
# Convergence is quadratic, so a Newton step this small ends within about 1e-10 of the minimum.
_STEP_TOLERANCE = 1e-5

# Pickle the task functions by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class _LossRequest:
    weights: np.ndarray
    sums: np.ndarray | None = None


class PackedExamples:
    """Examples packed into matrix blocks, with the ``mean`` and ``scale`` to standardise them."""

    def __init__(self, blocks: RDD) -> None:
        self.blocks = blocks
        self.n, self.mean, m2 = blocks.map(_compute_moments).reduce(_merge_moments)
        if not np.isfinite(self.mean).all():
            raise ValueError("every example needs finite features and a label")
        self.scale = np.sqrt((self.n - 1) / np.where(m2, m2, np.inf))
        self._requests: list[_LossRequest] = []
        self._passing = Lock()

    def derivatives(self, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Compute the mean log loss, its gradient and its Hessian at ``weights``.

        Pending requests from concurrent threads are batched into a single pass over the data.
        """
        request = _LossRequest(weights)
        mean = self.mean
        scale = self.scale
        self._requests.append(request)
        with self._passing:
            if request.sums is None:
                pending = [req for req in self._requests if req.sums is None]
                weight_vectors = [req.weights for req in pending]
                block_sums = self.blocks.map(
                    lambda block: _compute_loss_and_derivatives(
                        block, mean, scale, weight_vectors
                    )
                )
                for req, sums in zip(pending, block_sums.reduce(np.add)):
                    req.sums = sums
        [loss], gradient, hessian = np.split(
            request.sums / self.n, [1, 1 + len(weights)]
        )
        return loss, gradient, hessian.reshape(len(weights), -1)


class LogisticModel(NamedTuple):
    """A fitted logistic model, in the original feature units."""

    coefficients: DenseVector
    intercept: float


@contextmanager
def packed(train_df: DataFrame, num_features: int) -> Iterator[PackedExamples]:
    """Pack the examples in one pass and cache them on the executors until the context exits.

    Raises:
        ValueError: if a feature or label is null or not finite.
    """
    blocks = (
        train_df.withColumn("unpacked", feature_values())
        .selectExpr(*(f"unpacked[{i}] AS x_{i}" for i in range(num_features)), "label")
        .mapInArrow(_pack_blocks, "rows int, values binary")
        .rdd.persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        yield PackedExamples(blocks)
    finally:
        blocks.unpersist()


class NewtonLogistic(Estimator):
    """Elastic-net logistic regression on packed examples, which must contain both classes.

    The penalty is on standardised coefficients. Each pass sums the loss and its derivatives on the
    executors, for one proximal Newton step (Friedman, Hastie and Tibshirani, JSS 33, 2010).
    """

    def __init__(self, reg_param: float, elastic_net: float) -> None:
        super().__init__()
        self._l1 = reg_param * elastic_net
        self._l2 = reg_param * (1 - elastic_net)
        if min(self._l1, self._l2) < 0:
            raise ValueError(
                "reg_param can't be negative, and elastic_net must be from 0 to 1"
            )

    def _fit(self, dataset: PackedExamples) -> LogisticModel:
        mean = dataset.mean
        # The intercept is the last weight and is not regularised.
        l1, l2 = np.outer([self._l1, self._l2], np.arange(len(mean)) < len(mean) - 1)
        weights = np.zeros_like(mean)
        step = np.zeros_like(mean)
        best_objective = math.inf
        weights[-1] = math.log(mean[-1] / (1 - mean[-1]))
        for _ in range(_MAX_PASSES):
            trial_weights = weights + step
            loss, gradient, hessian = dataset.derivatives(trial_weights)
            objective = loss + l1 @ abs(trial_weights) + l2 @ trial_weights**2 / 2
            if objective > best_objective:
                step /= 2
            else:
                weights, best_objective = trial_weights, objective
                step = _newton_step(
                    weights, gradient + l2 * weights, hessian + np.diag(l2), l1
                )
            if abs(step).max() < _STEP_TOLERANCE:
                weights = weights + step
                break
        coefficients = (weights * dataset.scale)[:-1]
        return LogisticModel(
            DenseVector(coefficients), float(weights[-1] - coefficients @ mean[:-1])
        )


def _newton_step(
    weights: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Find the step that minimises the L1-penalised quadratic model, using coordinate descent."""
    step = np.zeros_like(weights)
    for _ in range(_MAX_SWEEPS):
        prev_step = step.copy()
        for i in np.flatnonzero(hessian.diagonal()):
            h_ii = hessian[i, i]
            rho = h_ii * (weights[i] + step[i]) - gradient[i] - hessian[i] @ step
            step[i] = math.copysign(max(abs(rho) - l1[i], 0), rho) / h_ii - weights[i]
        if abs(step - prev_step).max() < _STEP_TOLERANCE**2:
            break
    return step


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        matrix = np.stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        yield pa.record_batch(
            [np.int32([len(batch)]), [matrix.tobytes()]], ["rows", "values"]
        )


def _unpack_matrix(block: Row) -> np.ndarray:
    """Decode a block into a (features + 1) x examples matrix, with the labels in the last row."""
    return np.frombuffer(block["values"]).reshape(-1, block["rows"])


def _compute_moments(block: Row) -> tuple[int, np.ndarray, np.ndarray]:
    """Return a block's example count, means and sums of squared deviations (M2)."""
    matrix = _unpack_matrix(block)
    # Shift by the first example so a constant feature has exactly zero variance at any magnitude.
    shifted, n = matrix - matrix[:, :1], block["rows"]
    return n, matrix[:, 0] + shifted.mean(axis=1), n * shifted.var(axis=1)


def _merge_moments(first: tuple, second: tuple) -> tuple[int, np.ndarray, np.ndarray]:
    (n_a, mean_a, m2_a), (n_b, mean_b, m2_b) = first, second
    delta = mean_b - mean_a
    fraction_b = n_b / (n_a + n_b)
    return (
        n_a + n_b,
        mean_a + delta * fraction_b,
        m2_a + m2_b + delta**2 * n_a * fraction_b,
    )


def _compute_loss_and_derivatives(
    block: Row, mean: np.ndarray, scale: np.ndarray, weight_vectors: list[np.ndarray]
) -> np.ndarray:
    """Return a block's log loss, gradient and flattened Hessian per standardised weight vector."""
    matrix = _unpack_matrix(block)
    design = matrix - mean[:, None]
    labels = matrix[-1]
    results = []
    design *= scale[:, None]
    design[-1] = 1
    for weights in weight_vectors:
        margin = weights @ design
        softplus = np.maximum(margin, 0) + np.log1p(np.exp(-abs(margin)))
        probability = np.exp(margin - softplus)
        loss = softplus.sum() - labels @ margin
        gradient = design @ (probability - labels)
        hessian = (design * (probability * (1 - probability))) @ design.T
        results.append(np.r_[loss, gradient, hessian.ravel()])
    return np.stack(results)

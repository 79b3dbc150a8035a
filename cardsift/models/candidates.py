"""Candidate classifiers and hyperparameter grids for fraud model selection."""

from dataclasses import dataclass
from itertools import product

from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame

from cardsift.models.boosting import BinnedBoosting
from cardsift.operators.smote import SEED

# Each concurrent fit caches its own copy of the examples, so fewer run when executor memory is low.
PARALLEL_FITS = 6
# From this row count on, the speedup from binned boosting outweighs its Python task overhead.
MIN_ROWS_FOR_BINNING = 250_000

# Logistic regression grid: regularisation strength and elastic-net mixing ratio (0 = L2, 1 = L1).
REG_PARAMS = (0.01, 0.5, 1.5)
ELASTIC_NETS = (0.0, 0.09, 1.0)


@dataclass(frozen=True)
class Candidate:
    """A model family and its hyperparameters.

    Logistic regression uses the regularisation fields, and the other families use the tree fields.
    """

    family: str
    reg_param: float | None = None
    elastic_net: float | None = None
    trees: int | None = None
    max_depth: int | None = None
    max_bins: int | None = None

    def cached_bytes(self, count: int) -> int:
        """Estimate the executor memory, in bytes, needed to fit on ``count`` examples."""
        if self.family == "logistic":
            return count * 120
        if self._is_binned(count):
            return count * 46
        # With each binned row, a forest caches a bootstrap count per tree and boosting caches its
        # latest errors.
        return count * (150 + 4 * self.trees if self.family == "forest" else 185)

    def fit(
        self, train_df: DataFrame, count: int | None = None, seed: int = SEED
    ) -> Transformer:
        """Fit a Spark ML model on materialised examples. ``count`` is their row count, if known."""
        count = count or train_df.count()
        if self._is_binned(count):
            estimator = BinnedBoosting(
                self.trees, self.max_depth, self.max_bins, seed, count
            )
            return estimator.fit(train_df)
        return self.estimator(seed).fit(train_df)

    def estimator(self, seed: int = SEED) -> Estimator:
        """Create an unfitted Spark ML estimator."""
        if self.family == "logistic":
            return LogisticRegression(
                regParam=self.reg_param, elasticNetParam=self.elastic_net
            )
        tree_params = {
            "maxDepth": self.max_depth,
            "maxBins": self.max_bins,
            "seed": seed,
        }
        if self.family == "forest":
            return RandomForestClassifier(numTrees=self.trees, **tree_params)
        if self.family == "boosting":
            # Checkpoint often: trees grown since the last checkpoint are serialised with each task.
            return GBTClassifier(
                maxIter=self.trees, checkpointInterval=2, **tree_params
            )
        raise ValueError(f"unknown model family {self.family!r}")

    def _is_binned(self, count: int) -> bool:
        return self.family == "boosting" and count >= MIN_ROWS_FOR_BINNING


def forest(trees: int = 50, max_depth: int = 5, max_bins: int = 32) -> Candidate:
    """Create a random forest candidate."""
    return Candidate("forest", trees=trees, max_depth=max_depth, max_bins=max_bins)


def boosting(trees: int = 15, max_depth: int = 10, max_bins: int = 32) -> Candidate:
    """Create a gradient boosting candidate that fits one tree per round."""
    return Candidate("boosting", trees=trees, max_depth=max_depth, max_bins=max_bins)


LOGISTIC_GRID = tuple(
    Candidate("logistic", *params) for params in product(REG_PARAMS, ELASTIC_NETS)
)
RIDGE = LOGISTIC_GRID[0]
FOREST = forest()
BOOSTING = boosting()
# A candidate's id is its index in this tuple.
CANDIDATES = (*LOGISTIC_GRID, FOREST, BOOSTING)
# The default tree candidates, plus variants with different depths, tree counts and bin counts.
TREE_GRID = (
    FOREST,
    forest(25, 10, 64),
    BOOSTING,
    boosting(15, 5, 32),
    boosting(30, 5, 32),
    boosting(30, 5, 64),
)

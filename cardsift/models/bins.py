"""Compute the bin edges that serve as candidate split thresholds for tree models.

Edges are quantiles of a bounded sample. Sampling and split finding match Spark ML's trees, so the
same examples and seed produce the same bins regardless of which implementation fits the model.
"""

import sys

import numpy as np
from pyspark.sql import DataFrame

_SAMPLE_ROWS = 10_000


def bin_edges(
    features_df: DataFrame, count: int, max_bins: int, seed: int
) -> list[np.ndarray]:
    """Return ascending bin edges for each feature. A value on an edge falls in the lower bin.

    Args:
        features_df: ``count`` rows with a single array column of feature values.
    """
    num_bins = min(max_bins, count)
    fraction = min(max(num_bins**2, _SAMPLE_ROWS) / count, 1.0)
    sample = np.array(
        [row for (row,) in _sample_rows(features_df, fraction, seed).collect()]
    )
    return [
        _compute_quantile_edges(feature, fraction * count, num_bins)
        for feature in sample.T
    ]


def _sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    # Sample the JVM RDD to match Spark ML. DataFrame.sample and Python's RDD.sample would both
    # select different rows.
    spark = df.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_rdd = df._jdf.javaRDD().sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
    )


def _compute_quantile_edges(
    sample: np.ndarray, expected_size: float, num_bins: int
) -> np.ndarray:
    """Return the midpoints that split a sample into equal-frequency bins.

    A sample smaller than ``expected_size`` is treated as if padded with zeros.
    """
    nonzero = sample[sample != 0]
    values, counts = np.unique(nonzero, return_counts=True)
    if (num_zeros := expected_size - len(nonzero)) > 100 * len(
        nonzero
    ) * sys.float_info.epsilon:
        idx = np.searchsorted(values, 0)
        values = np.insert(values, idx, 0)
        counts = np.insert(counts.astype(float), idx, num_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= num_bins:
        return midpoints
    cum_counts, edges = np.cumsum(counts), []
    target = stride = expected_size / num_bins
    for midpoint, current_count, next_count in zip(
        midpoints, cum_counts, cum_counts[1:]
    ):
        if abs(current_count - target) < abs(next_count - target):
            edges.append(midpoint)
            target += stride
    return np.array(edges)

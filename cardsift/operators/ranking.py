"""Exact ROC AUC for multiple score columns, computed without building the ROC curves.

AUC depends only on the number of concordant (fraud, legitimate) pairs, so scores are shuffled as
sorted runs, one per value range, instead of one row per score. Pairs within a range are counted
by a single task, and cross-range pairs are derived from each range's class counts.
"""

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, rand

from cardsift.functions.numeric import finite_or_null_sql, is_binary
from cardsift.functions.sql_text import quoted

ROWS_PER_RANGE = 500_000

_SAMPLE_PER_RANGE = 200
_VALUES_PER_SORT = 2_000_000
_ARRAY_COLUMNS = ("scores", "frauds", "honest")
_SORTED_RUNS_SCHEMA = (
    "at int, part int, scores array<double>, frauds array<int>, honest array<int>"
)
_PAIR_COUNTS_SCHEMA = "at int, part int, frauds bigint, honest bigint, in_order double"

# Pickle the UDFs by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def roc_areas(
    df: DataFrame,
    scores: Sequence[str],
    count: int,
    label: str = "label",
    range_rows: int = ROWS_PER_RANGE,
) -> list[float | None]:
    """Compute the ROC AUC of each score column, or None if either class is absent.

    Each AUC uses the rows where that score is finite and the label is 0 or 1. Ties count as half.

    Args:
        count: approximate row count. It affects partitioning only, not the result.
        range_rows: approximate number of distinct scores a task holds in memory at a time.
    """
    score_cols = [f"score_{i}" for i in range(len(scores))]
    score_exprs = [
        f"double({finite_or_null_sql(score)}) AS {name}"
        for score, name in zip(scores, score_cols)
    ]
    labelled_df = df.filter(is_binary(label)).selectExpr(
        *score_exprs, f"{quoted(label)} = 1 AS is_fraud"
    )
    num_ranges, bounds = max(math.ceil(count / range_rows), 1), [[] for _ in scores]
    if num_ranges > 1:
        # Spark pushes a filter below the score computation, whereas DataFrame.sample runs after it.
        sample_df = labelled_df.filter(
            rand(seed=0) < num_ranges * _SAMPLE_PER_RANGE / count
        )
        probabilities = [i / num_ranges for i in range(1, num_ranges)]
        bounds = sample_df.approxQuantile(score_cols, probabilities, 0.1 / num_ranges)

    # An explicit partition count stops AQE from coalescing these small but CPU-heavy partitions.
    num_partitions = max(math.ceil(count * len(scores) / range_rows), 1)
    cumulative_window = Window.partitionBy("at").orderBy("part")
    auc_by_index = dict(
        labelled_df.mapInArrow(
            lambda batches: _build_sorted_runs(batches, bounds), _SORTED_RUNS_SCHEMA
        )
        .repartition(num_partitions, "at", "part")
        .groupBy("at", "part")
        .applyInArrow(_count_concordant_pairs, _PAIR_COUNTS_SCHEMA)
        .withColumn("below", F.sum("honest").over(cumulative_window) - col("honest"))
        .groupBy("at")
        .agg(
            expr(
                "try_divide(sum(in_order + double(frauds) * below), "
                "double(sum(frauds)) * sum(honest))"
            )
        )
        .collect()
    )
    return [auc_by_index.get(i) for i in range(len(scores))]


def _build_sorted_runs(
    batches: Iterator[pa.RecordBatch], bounds: Sequence[Sequence[float]]
) -> Iterator[pa.RecordBatch]:
    """Yield each input chunk's sorted distinct scores and class counts, per score column and range.

    Ties are pre-aggregated here so that a frequent value doesn't skew its range.
    """
    for table in _coalesce_batches(batches, _VALUES_PER_SORT // len(bounds)):
        is_fraud = table["is_fraud"].to_numpy()
        for score_index, score_bounds in enumerate(bounds):
            scores = table.column(score_index).to_numpy()
            is_valid = ~np.isnan(scores)
            scores, *class_counts = _merge_ties(
                scores[is_valid], is_fraud[is_valid], ~is_fraud[is_valid]
            )
            offsets = np.r_[
                0, np.searchsorted(scores, score_bounds), len(scores)
            ].astype(np.int32)
            range_ids = np.arange(len(offsets) - 1, dtype=np.int32)
            columns = (scores, *(counts.astype(np.int32) for counts in class_counts))
            list_arrays = (
                pa.ListArray.from_arrays(offsets, column) for column in columns
            )
            yield pa.record_batch(
                [np.full_like(range_ids, score_index), range_ids, *list_arrays],
                ["at", "part", *_ARRAY_COLUMNS],
            )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine record batches into tables of about ``target_rows`` rows."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def _count_concordant_pairs(runs: pa.Table) -> pa.Table:
    """Count one range's rows per class and the pairs in which the fraud scores higher."""
    _, fraud_counts, legit_counts = _merge_ties(
        *(pc.list_flatten(runs[name]).to_numpy() for name in _ARRAY_COLUMNS)
    )
    concordant_pairs = np.sum(
        fraud_counts * (np.cumsum(legit_counts) - legit_counts / 2)
    )
    totals = {
        "frauds": [int(fraud_counts.sum())],
        "honest": [int(legit_counts.sum())],
        "in_order": [concordant_pairs],
    }
    return pa.table({"at": runs["at"][:1], "part": runs["part"][:1], **totals})


def _merge_ties(scores: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct scores in ascending order, and each ``counts`` array summed per score."""
    distinct_scores, inverse_indices = np.unique(scores, return_inverse=True)
    return distinct_scores, *(
        np.bincount(inverse_indices, weights) for weights in counts
    )

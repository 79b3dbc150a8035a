"""Tests for model quality and monetary reports against hand-computed and reference results."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from cardsift.operators import decisions
from cardsift.plans import evaluation
from cardsift.plans.tables import SCORE_LOG, load
from cardsift.sources.tables import create_small_dataframe
from tests.comparing import connect_duckdb, to_sorted_rows


@pytest.fixture(scope="module")
def ten_rows(spark):
    scores = [0.9, 0.8, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1]
    labels = [1, 1, 0, 1, 0, 0, 1, 0, 0, 0]
    rows = zip(scores, labels, [1] * 5 + [0] * 5, range(100, 0, -10))
    return create_small_dataframe(
        spark, rows, "score double, label double, prediction double, amt double"
    )


def test_monetary_reports_match_expected_totals(ten_rows):
    assert to_sorted_rows(decisions.reconcile(ten_rows)) == [
        (0, 150, 250, 6, 5),
        (1, 400, 300, 4, 5),
    ]
    assert to_sorted_rows(decisions.summarize_detection(ten_rows)) == [
        (40, 260, 400, 0.4, 0.5, 0.1)
    ]
    assert to_sorted_rows(decisions.summarize_holdout(ten_rows)) == [
        (10, 4, 300, 4, 2, 1, 3, 260, 40, 0.8125)
    ]


def test_reports_handle_no_positive_predictions(ten_rows):
    unflagged_df = ten_rows.withColumn("prediction", lit(0.0))

    assert to_sorted_rows(decisions.reconcile(unflagged_df)) == [(0, 550, 250, 6, 10)]
    assert to_sorted_rows(decisions.reconcile(unflagged_df, keep_one_sided=True))[
        1
    ] == (1, None, 300, 4, 0)
    assert to_sorted_rows(decisions.decision_quality(unflagged_df)) == [
        (6, 0, 4, 0, 0.5, 0.4)
    ]
    confusion_df = decisions.fill_confusion_counts(
        decisions.confusion_counts(unflagged_df)
    )
    assert to_sorted_rows(confusion_df) == [
        (0, 0, 6, 6),
        (0, 1, 0, 6),
        (1, 0, 4, 4),
        (1, 1, 0, 4),
    ]


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_downsampled_roc_curve_is_subset_of_full_curve_within_tolerance(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    full_curve = connect_duckdb(folder).sql(
        f"SELECT threshold, fpr, tpr FROM ({evaluation.ROC_CURVE_SQL})"
    )
    full_curve = full_curve.fetchall()

    sampled_curve = to_sorted_rows(evaluation.roc_curve_thinned(spark, folder))

    assert len(set(sampled_curve)) == len(sampled_curve) <= 1_002
    assert set(sampled_curve) <= set(full_curve)
    assert sampled_curve[0] == (None, 0, 0) and sampled_curve[1][1:] == (1, 1)
    full_rates, sampled_rates = (
        np.array([point[1:] for point in points])
        for points in (full_curve, sampled_curve)
    )
    assert (
        np.abs(full_rates[:, None] - sampled_rates).max(axis=2).min(axis=1).max()
        <= 0.002
    )

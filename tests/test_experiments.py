"""Tests for feature comparison, tuning, backtests and calibration, with small models on synthetic data."""

from collections import defaultdict
from math import isfinite, nextafter

import numpy as np
import pytest
from cardsift.models.candidates import boosting
from cardsift.plans import evaluation, tables
from tests.comparing import to_sorted_rows
from tests.samples import (
    to_dataframe,
    make_learnable_payments,
    make_edge_case_scores,
    payment,
    write_data_folder,
)

SMALL_BOOSTING_CONFIG = boosting(trees=2, max_depth=2)


@pytest.fixture(scope="module")
def train(spark):
    return to_dataframe(spark, make_learnable_payments(300, seed=1))


@pytest.fixture(scope="module")
def held_out(spark):
    invalid_rows = [payment(900, amt=None), payment(901, is_fraud=None)]
    return to_dataframe(spark, make_learnable_payments(200, seed=2) + invalid_rows)


def move_to_month(month, rows, **overrides):
    timestamps = (
        row["trans_date_trans_time"].replace("2019-03", month) for row in rows
    )
    return [
        row | overrides | {"trans_date_trans_time": timestamp}
        for row, timestamp in zip(rows, timestamps)
    ]


def reference_isotonic_regression(pairs):
    """Return distinct scores and their fitted values using pool adjacent violators (PAVA)."""
    labels_by_score, blocks = defaultdict(list), []
    for score, label in sorted(pairs):
        labels_by_score[score].append(label)
    for labels in labels_by_score.values():
        blocks.append((labels, 1))
        while len(blocks) > 1 and np.mean(blocks[-2][0]) > np.mean(blocks[-1][0]):
            (right_labels, right_width), (left_labels, left_width) = (
                blocks.pop(),
                blocks.pop(),
            )
            blocks.append((left_labels + right_labels, right_width + left_width))
    return list(labels_by_score), [
        np.mean(labels) for labels, width in blocks for _ in range(width)
    ]


def test_calibration_matches_reference_isotonic_regression(
    spark, tmp_path, many_partitions
):
    near_ties = [(0.0, 1 - 1e-9), (1.0, nextafter(1 - 1e-9, 1))] * 90
    score_log = make_edge_case_scores(600) + [
        {"row_id": -1, "label": y, "score": x, "amt": 1.0} for y, x in near_ties
    ]
    input_dir = write_data_folder(tmp_path, {tables.SCORE_LOG: score_log})

    rows = evaluation.recalibrate_scores(spark, input_dir).collect()

    valid_rows = [row for row in rows if row.score is not None and 0 <= row.score <= 1]
    scores, fitted_values = reference_isotonic_regression(
        (row.score, row.label) for row in valid_rows if row.label in (0, 1)
    )
    assert len(rows) == len(score_log)
    assert sum(row.probability is not None for row in rows) == len(valid_rows)
    for row in valid_rows:
        assert row.probability == pytest.approx(
            np.interp(row.score, scores, fitted_values)
        )
        has_amount = row.amt is not None and isfinite(row.amt)
        assert row.expected_loss == (row.probability * row.amt if has_amount else None)


def test_calibration_without_labels_returns_null_probabilities(spark, tmp_path):
    input_dir = write_data_folder(
        tmp_path, {tables.SCORE_LOG: [{"row_id": 1, "score": 0.5}]}
    )

    calibrated_df = evaluation.recalibrate_scores(spark, input_dir)

    assert to_sorted_rows(calibrated_df) == [(1, None, None, 0.5, None, None)]

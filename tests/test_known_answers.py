"""Test reports on small inputs against hand-calculated or published expected values."""

from datetime import date, datetime, timedelta
from math import nan

import pytest

from cardsift.plans import cards, evaluation, features, profiling, segments
from cardsift.plans.tables import SCORE_LOG, TEST, TRAIN
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.samples import payment, write_data_folder

NOON = datetime(2019, 3, 9, 12)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on payments (given as field overrides) or scored rows."""

    def run_query(query, train=(), test=(), scores=()):
        tables = {
            TRAIN: [payment(n, **overrides) for n, overrides in enumerate(train)],
            TEST: [payment(n, **overrides) for n, overrides in enumerate(test)],
            SCORE_LOG: [{"row_id": n} | row for n, row in enumerate(scores)],
        }
        return query(spark, write_data_folder(tmp_path, tables))

    return run_query


def make_labelled_rows(frauds, row_count, **overrides):
    return [{"is_fraud": int(n < frauds), **overrides} for n in range(row_count)]


def make_row_at(timestamp, **overrides):
    return {"trans_date_trans_time": str(timestamp), **overrides}


def rows_to_dicts(column_names, *rows):
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


def test_timing_report_wilson_intervals_match_published_values(run):
    # The first three examples of Newcombe, Statistics in Medicine 17, 1998.
    train = [
        *make_labelled_rows(81, 263, **make_row_at("2019-03-04 06:00:00")),
        *make_labelled_rows(15, 148, **make_row_at("2019-03-04 11:59:59")),
        *make_labelled_rows(0, 20, **make_row_at("2019-03-09 12:00:00")),
    ]

    report = run(segments.fraud_timing_report, train).filter(
        "dimension = 'time_period'"
    )

    assert to_sorted_rows(
        report.selectExpr("bucket", "share", "round(ci_lo, 4)", "round(ci_hi, 4)")
    ) == [
        (0, 81 / 96, 0.2553, 0.3662),
        (1, 15 / 96, 0.0624, 0.1605),
        (4, 0, 0, 0.1611),
    ]


def test_city_segments_are_grouped_by_state(run):
    train = make_labelled_rows(1, 29, state="AA") + make_labelled_rows(2, 2, state=None)

    cities = run(segments.fraud_by_holder_segment, train).filter("dimension = 'city'")

    assert to_sorted_rows(
        cities.selectExpr("state", "n", "round(ci_lo, 4)", "round(ci_hi, 4)")
    ) == [
        (None, 2, 0.3424, 1),
        ("AA", 29, 0.0061, 0.1718),
    ]


def test_merchants_are_ranked_by_lower_confidence_bound(run):
    counts = {"b": (1, 1), "B": (1, 1), "proven": (81, 263), "honest": (0, 9)}
    train = [
        row
        for name, pair in counts.items()
        for row in make_labelled_rows(*pair, merchant=name)
    ]

    ranking = run(segments.riskiest_merchants, train)

    assert to_sorted_rows(
        ranking.selectExpr("risk_rank", "merchant", "round(ci_lo, 4)")
    ) == [
        (1, "proven", 0.2553),
        (2, "B", 0.2065),
        (3, "b", 0.2065),
    ]


def test_lift_by_hour(run):
    train = (
        make_labelled_rows(1, 2, **make_row_at("2019-03-10 02:30:00"))
        + make_labelled_rows(1, 8)
        + make_labelled_rows(5, 5, **make_row_at(""))
    )

    hourly_df = run(segments.fraud_by_hour, train)

    assert hourly_df.count() == 48
    assert_same_rows(
        hourly_df.filter("n > 0"), [(0, 10, 8, 1, 0.125, 0.625), (1, 2, 2, 1, 0.5, 2.5)]
    )


def test_null_category_is_distinct_from_subtotal(run):
    train = make_labelled_rows(1, 2, category=None, amt=-3.0) + make_labelled_rows(
        1, 2, amt=nan
    )

    assert to_sorted_rows(run(segments.fraud_by_category_and_period, train)) == [
        ("category", None, None, 2, 1, 0.5, -3),
        ("category", "food", None, 2, 1, 0.5, 0),
        ("cell", None, 1, 2, 1, 0.5, -3),
        ("cell", "food", 1, 2, 1, 0.5, 0),
        ("period", None, 1, 4, 2, 0.5, -3),
        ("total", None, None, 4, 2, 0.5, -3),
    ]


def test_tied_amounts_are_not_split_across_deciles(run):
    amounts = [-1.0, *[2.0] * 4, 3.0, *[4.0] * 13, 9.0]
    train = [{"amt": amount, "is_fraud": int(amount > 8)} for amount in amounts]

    deciles = run(segments.fraud_by_amount_decile, train)

    assert to_sorted_rows(deciles) == [
        (1, -1, 2, 5, 0, 0),
        (3, 3, 3, 1, 0, 0),
        (4, 4, 4, 13, 0, 0),
        (10, 9, 9, 1, 1, 1),
    ]


def test_previous_rate_is_null_after_missing_month(run):
    train = [
        *make_labelled_rows(1, 4, **make_row_at("2018-12-31 23:59:59")),
        *make_labelled_rows(1, 2, **make_row_at("2019-01-01 00:00:00")),
        *make_labelled_rows(0, 1, **make_row_at("2019-03-01 00:00:00")),
    ]

    trend = run(
        segments.monthly_fraud_trend, train, [make_row_at("2019-02-01 00:00:00")]
    )

    assert to_sorted_rows(
        trend.select("dataset", "month_start", "rate", "previous_rate")
    ) == [
        ("test", date(2019, 2, 1), 0, None),
        ("train", date(2018, 12, 1), 0.25, None),
        ("train", date(2019, 1, 1), 0.5, 0.25),
        ("train", date(2019, 3, 1), 0, None),
    ]


def test_ks_statistic_with_ties(run):
    train, test = (
        [{"amt": x} for x in xs] for xs in ([1.0, 2, 2, 5], [2.0, 3, 4, 4, 6, nan])
    )

    drift = run(profiling.feature_drift, train, test).filter(
        "col_name IN ('amt', 'zip')"
    )

    # At 2, the empirical CDF is 3/4 for the training set and 1/5 for the test set.
    assert_same_rows(
        drift, [("amt", 4, 5, 2.5, 3.8, 0.55), ("zip", 4, 6, 12345, 12345, 0)]
    )


def test_dictionary_drift_detects_changed_added_and_removed_codes(run):
    train, test = ([{"job": job} for job in jobs] for jobs in ("aaabbc", "aaaddb"))

    drift = (
        run(features.dictionary_drift, train, test)
        .filter("col_name = 'job'")
        .drop("col_name")
    )

    assert to_sorted_rows(drift) == [
        ("a", 3, 3, 0, 0, "same"),
        ("b", 2, 1, 1, 2, "moved"),
        ("c", 1, 0, 2, None, "gone"),
        ("d", 0, 2, None, 1, "new"),
    ]


def test_median_with_even_row_count(run):
    train = [{"amt": x} for x in (-4.0, 1.0, 2.0, 10.0, nan)] + [{"category": None}]

    assert to_sorted_rows(run(profiling.amount_by_category, train)) == [
        (None, 1, 12.5, 12.5, 12.5, 12.5),
        ("food", 4, -4, 1.5, 10, 9),
    ]


def test_pair_histograms_use_per_column_ranges(run):
    train = rows_to_dicts(
        "amt zip", (0.0, None), (4.99, 0), (5.0, 0), (95.0, 20), (100.0, 20)
    )

    cells = run(profiling.pair_histograms, train).filter(
        "col_a = 'amt' AND col_b = 'zip'"
    )

    assert to_sorted_rows(cells.select("bin_a", "bin_b", "n")) == [
        (0, 0, 1),
        (1, 0, 1),
        (19, 19, 2),
    ]


def test_threshold_selection_breaks_ties_by_highest_threshold(run):
    # F1 is 2/3 at both 0.9 and 0.6, and 2 false positives in 40 negatives give an FPR of exactly 5%.
    scores = rows_to_dicts(
        "label score", (1, 0.9), (0, 0.8), (0, 0.7), (1, 0.6), *[(0, 0.1)] * 38
    )

    thresholds = run(evaluation.choose_thresholds, scores=scores)

    assert to_sorted_rows(thresholds.select("goal", "threshold", "tp", "fp")) == [
        ("fpr_0.001", 0.9, 1, 0),
        ("fpr_0.01", 0.9, 1, 0),
        ("fpr_0.05", 0.6, 2, 2),
        ("max_f1", 0.9, 1, 0),
    ]


def test_score_equal_to_threshold_is_not_flagged(run):
    scores = rows_to_dicts("label score amt", (1, 0.07, 10.0), (0, 0.29, 4.0))

    savings = run(evaluation.savings_by_threshold, scores=scores)

    assert to_sorted_rows(savings.filter("threshold_pct IN (6, 7, 28, 29)")) == [
        (6, 1, 1, 10, 4, 0),
        (7, 0, 1, 0, 4, 10),
        (28, 0, 1, 0, 4, 10),
        (29, 0, 0, 0, 0, 10),
    ]


def test_calibration_bins_and_brier_scores(run):
    scores = rows_to_dicts("label score", (0, 0.1), (1, 1.0), (0, 0.9), (1, 1.5))

    bins = run(evaluation.score_calibration, scores=scores)

    assert_same_rows(bins, [(1, 1, 0, 0.1, 0, 0.01), (9, 2, 1, 0.95, 0.5, 0.405)])


def test_merchant_auc_counts_tied_pairs_as_half(run):
    scores = rows_to_dicts(
        "merchant label score prediction amt",
        ("a", 1, 0.9, 1, 1.0),
        ("a", 1, 0.3, 0, 7.0),
        ("a", 0, 0.3, 0, 1.0),
        ("a", 0, 0.6, 1, 1.0),
        (None, 1, 0.2, 0, nan),
    )

    assert to_sorted_rows(run(evaluation.quality_by_merchant, scores=scores)) == [
        (None, 0, 0, 1, 0, None, 0),
        ("a", 1, 1, 1, 1, 2.5 / 4, 7),
    ]


def test_review_queue_keeps_daily_top_twenty_by_score_and_id(run):
    day_end = datetime(2019, 3, 9, 23, 59, 59)
    rows = [
        *[(day_end, 0.6, 1)] * 22,
        (day_end, 0.7, 1),
        (day_end, 0.9, 0),
        (datetime(2019, 3, 10), 0.6, 1),
    ]

    queue = run(
        evaluation.daily_review_queue,
        scores=rows_to_dicts("newtime score prediction", *rows),
    )

    assert [row[2] for row in to_sorted_rows(queue)] == [22, *range(19), 24]


def test_missed_frauds_include_negative_zero_predictions(run):
    scores = rows_to_dicts(
        "label prediction", (1, -0.0), (1, -0.0), (1, 1.0), (0, -0.0)
    )

    false_negatives = run(evaluation.missed_fraud_rows, scores=scores)

    assert to_sorted_rows(false_negatives.select("row_id")) == [(0,), (1,)]


def test_card_history_lookback_is_exactly_one_day_across_dst_change(run):
    day = timedelta(days=1)
    second = timedelta(seconds=1)
    train = [
        make_row_at(NOON, amt=1e30),
        make_row_at(NOON + second, amt=2.0),
        make_row_at(NOON + second, amt=nan),
    ]
    test = [
        make_row_at(NOON + day + second, amt=4.0),
        make_row_at(NOON + day + 2 * second),
        make_row_at(NOON, cc_num=None),
    ]

    history = run(cards.card_activity_history, train, test).drop(
        "cc_num", "newtime", "amt"
    )

    assert to_sorted_rows(history) == [
        ("test", 0, 3, 5e29, 86_400, 2, 2),
        ("test", 1, 4, 1e30 / 3, 1, 1, 4),
        ("test", 2, None, None, None, None, None),
        ("train", 0, 0, None, None, 0, 0),
        ("train", 1, 1, 1e30, 1, 1, 1e30),
        ("train", 2, 1, 1e30, 1, 1, 1e30),
    ]


def test_gap_of_exactly_two_days_does_not_split_fraud_episode(run):
    def make_fraud(hours, prediction, amt):
        return (1, 1, NOON + timedelta(hours=hours), prediction, amt)

    frauds = [
        make_fraud(0, 0, 1.0),
        make_fraud(48, 0, 2.0),
        make_fraud(49, 1, 4.0),
        make_fraud(49, 0, 8.0),
    ]
    frauds += [
        make_fraud(70, 0, 16.0),
        make_fraud(71, 1, nan),
        make_fraud(119.001, 0, 32.0),
    ]

    episodes = run(
        cards.fraud_episodes,
        scores=rows_to_dicts("cc_num label newtime prediction amt", *frauds),
    )

    assert to_sorted_rows(episodes) == [
        (1, NOON, frauds[5][2], 6, 2, frauds[2][2], 28, 3),
        (1, frauds[6][2], frauds[6][2], 1, 0, None, 0, 32),
    ]

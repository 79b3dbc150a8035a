"""Test every query with a SQL equivalent against DuckDB on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cardsift.plans import (
    balancing,
    cards,
    evaluation,
    features,
    loading,
    profiling,
    segments,
    streams,
)
from tests.comparing import assert_matches_sql

QUERY_SQL_PAIRS = [
    (loading.csv_load_audit, loading.CSV_LOAD_AUDIT_SQL),
    (loading.infer_csv_schema, loading.INFER_CSV_SCHEMA_SQL),
    (loading.merge_feed_into_history, loading.MERGE_FEED_INTO_HISTORY_SQL),
    (loading.parquet_sink, loading.PARQUET_SINK_SQL),
    (loading.preview_rows, loading.PREVIEW_ROWS_SQL),
    (loading.repeated_transactions, loading.REPEATED_TRANSACTIONS_SQL),
    (profiling.amount_by_category, profiling.AMOUNT_BY_CATEGORY_SQL),
    (profiling.class_counts, profiling.CLASS_COUNTS_SQL),
    (profiling.class_imbalance, profiling.CLASS_IMBALANCE_SQL),
    (profiling.correlation_matrix, profiling.CORRELATION_MATRIX_SQL),
    (profiling.describe_exact, profiling.DESCRIBE_EXACT_SQL),
    (profiling.feature_drift, profiling.FEATURE_DRIFT_SQL),
    (profiling.null_counts, profiling.NULL_COUNTS_SQL),
    (profiling.numeric_histograms, profiling.NUMERIC_HISTOGRAMS_SQL),
    (profiling.pair_histograms, profiling.PAIR_HISTOGRAMS_SQL),
    (profiling.single_feature_auc, profiling.SINGLE_FEATURE_AUC_SQL),
    (profiling.summary_text_columns, profiling.SUMMARY_TEXT_COLUMNS_SQL),
    (segments.fraud_by_amount_decile, segments.FRAUD_BY_AMOUNT_DECILE_SQL),
    (segments.fraud_by_category_and_period, segments.FRAUD_BY_CATEGORY_AND_PERIOD_SQL),
    (segments.fraud_by_holder_segment, segments.FRAUD_BY_HOLDER_SEGMENT_SQL),
    (segments.fraud_by_hour, segments.FRAUD_BY_HOUR_SQL),
    (segments.fraud_timing_report, segments.FRAUD_TIMING_REPORT_SQL),
    (segments.fraud_volume_by_period, segments.FRAUD_VOLUME_BY_PERIOD_SQL),
    (segments.monthly_fraud_trend, segments.MONTHLY_FRAUD_TREND_SQL),
    (segments.riskiest_merchants, segments.RISKIEST_MERCHANTS_SQL),
    (cards.card_activity_history, cards.CARD_ACTIVITY_HISTORY_SQL),
    (cards.fraud_episodes, cards.FRAUD_EPISODES_SQL),
    (features.dictionary_drift, features.DICTIONARY_DRIFT_SQL),
    (features.formula_features, features.FORMULA_FEATURES_SQL),
    (features.prepare_test_features, features.PREPARE_TEST_FEATURES_SQL),
    (features.prepare_training_features, features.PREPARE_TRAINING_FEATURES_SQL),
    (features.rejected_rows_by_reason, features.REJECTED_ROWS_BY_REASON_SQL),
    (features.string_index, features.STRING_INDEX_SQL),
    (features.time_features, features.TIME_FEATURES_SQL),
    (balancing.smote_neighbors, balancing.SMOTE_NEIGHBORS_SQL),
    (balancing.smote_neighbors_scaled, balancing.SMOTE_NEIGHBORS_SCALED_SQL),
    (evaluation.choose_thresholds, evaluation.CHOOSE_THRESHOLDS_SQL),
    (evaluation.classifier_quality_report, evaluation.CLASSIFIER_QUALITY_REPORT_SQL),
    (evaluation.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL),
    (evaluation.daily_review_queue, evaluation.DAILY_REVIEW_QUEUE_SQL),
    (evaluation.detection_summary, evaluation.DETECTION_SUMMARY_SQL),
    (evaluation.missed_fraud_rows, evaluation.MISSED_FRAUD_ROWS_SQL),
    (
        evaluation.money_reconciliation_report,
        evaluation.MONEY_RECONCILIATION_REPORT_SQL,
    ),
    (evaluation.quality_by_merchant, evaluation.QUALITY_BY_MERCHANT_SQL),
    (evaluation.roc_curve, evaluation.ROC_CURVE_SQL),
    (evaluation.savings_by_threshold, evaluation.SAVINGS_BY_THRESHOLD_SQL),
    (evaluation.score_areas, evaluation.SCORE_AREAS_SQL),
    (evaluation.score_calibration, evaluation.SCORE_CALIBRATION_SQL),
    (evaluation.threshold_curves, evaluation.THRESHOLD_CURVES_SQL),
    (streams.stream_card_alerts, streams.STREAM_CARD_ALERTS_SQL),
    (streams.stream_confusion, streams.STREAM_CONFUSION_SQL),
    (streams.stream_daily_detection, streams.STREAM_DAILY_DETECTION_SQL),
    (streams.stream_features, streams.STREAM_FEATURES_SQL),
    (streams.stream_fraud_by_period, streams.STREAM_FRAUD_BY_PERIOD_SQL),
    (streams.stream_latest_transactions, streams.STREAM_LATEST_TRANSACTIONS_SQL),
]


@pytest.fixture(
    scope="module", params=["data_dir", "odd_dir", "one_sided_dir", "empty_dir"]
)
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, folder, odd_dir):
    """Run all queries concurrently, which is several times faster than running them sequentially."""
    session = spark.newSession()
    # Disable partition coalescing for the edge-case tables so they span many tasks, as on a cluster.
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", folder != odd_dir)

    def run_query(query):
        return query(session, folder).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {query: pool.submit(run_query, query) for query, _ in QUERY_SQL_PAIRS}


@pytest.mark.parametrize(
    ("query", "sql"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_reference_sql(results, folder, query, sql):
    assert_matches_sql(results[query].result(), sql, folder)

"""Test physical plan properties that matter at scale but are not visible in query results."""

import re

import pytest

from cardsift.models.candidates import RIDGE
from cardsift.models.examples import predict, training_examples
from cardsift.operators.csv_lines import get_accepted_transactions, parse_lines
from cardsift.operators.decisions import confusion_counts
from cardsift.operators.history import RECENCY_COLUMNS, get_latest_per_key
from cardsift.plans import evaluation, features, loading, profiling, segments
from cardsift.plans.tables import CSV_LINES, FEED, load
from cardsift.schemas import FEATURE_TABLE
from cardsift.sources.workspace import materialize
from tests.comparing import get_physical_plan
from tests.samples import to_dataframe, make_learnable_features


def count_operators(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [
        loading.csv_load_audit,
        profiling.null_counts,
        profiling.correlation_matrix,
        segments.fraud_by_holder_segment,
        evaluation.classifier_quality_report,
        evaluation.money_reconciliation_report,
    ],
)
def test_reports_use_one_scan_and_one_shuffle_with_partial_aggregation(
    spark, data_dir, query
):
    plan = get_physical_plan(query(spark, data_dir))

    assert (
        count_operators(plan, "Scan parquet"),
        count_operators(plan, "Exchange"),
    ) == (1, 1)
    assert "partial_" in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_physical_plan(segments.fraud_volume_by_period(spark, data_dir))

    assert "EqualTo(is_fraud,1)" in plan
    assert "ReadSchema: struct<trans_date_trans_time:string,is_fraud:int>" in plan


def test_features_avoid_shuffle_and_parse_timestamps_once(spark, data_dir):
    plan = get_physical_plan(features.formula_features(spark, data_dir))

    assert count_operators(plan, "Exchange") == 0
    assert plan.count("regexp_extract(") == 1


def test_each_csv_line_is_split_once(spark, data_dir):
    plan = get_physical_plan(
        get_accepted_transactions(load(spark, data_dir, CSV_LINES))
    )

    assert plan.count("regexp_extract_all(") == 1


def test_csv_parser_codegen_stays_below_jit_method_size_limit(spark, data_dir):
    code = get_physical_plan(parse_lines(load(spark, data_dir, CSV_LINES)), "codegen")

    assert 0 < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8_000


def test_window_group_limit_is_applied_before_shuffle(spark, data_dir):
    for df in (
        evaluation.daily_review_queue(spark, data_dir),
        segments.riskiest_merchants(spark, data_dir),
        get_latest_per_key(load(spark, data_dir, FEED), ["trans_num"], RECENCY_COLUMNS),
    ):
        assert re.search(r"row_number\(\), \d+, Partial", get_physical_plan(df))


def test_confusion_counts_scores_each_row_once(spark):
    features_df = materialize(
        to_dataframe(spark, make_learnable_features(100, seed=1), FEATURE_TABLE),
        "features",
    )
    scored_df = predict(
        RIDGE.estimator().fit(training_examples(features_df)), features_df
    )

    udf_calls = get_physical_plan(confusion_counts(scored_df)).count("UDF(")

    assert 0 < udf_calls == get_physical_plan(scored_df.select("score")).count("UDF(")

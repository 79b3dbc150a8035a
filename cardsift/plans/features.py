"""Feature engineering queries that turn raw payments into model inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cardsift.jobs.prepare import (
    fit_dictionaries,
    prepare_with_training_dictionaries,
    prepare_training,
)
from cardsift.operators.drift import compute_encoding_drift, union_train_test
from cardsift.operators.encoding import fit_frequency_codes
from cardsift.operators.features import (
    add_time_features,
    feature_array,
    add_rejection_reason,
)
from cardsift.operators.profile import summarize
from cardsift.plans import sql_parts as sql
from cardsift.plans.steps import build_train_test_features, build_training_features
from cardsift.plans.tables import TEST, TRAIN, load
from cardsift.schemas import FEATURES, LABEL, MODEL_FEATURES, RAW_FEATURES
from cardsift.sources.workspace import new_scratch_path


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each training payment's timestamp, weekend flag, hour and period of the day."""
    time_features_df = add_time_features(load(spark, data_dir, TRAIN))
    return time_features_df.select(
        "row_id", "newtime", "is_weekend", "hours", "time_period"
    )


TIME_FEATURES_SQL = f"""
SELECT row_id, newtime, is_weekend, hours, time_period FROM {sql.with_time_features(TRAIN)}"""


def string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a numeric code to each merchant, category, gender and job, by descending frequency."""
    return fit_frequency_codes(load(spark, data_dir, TRAIN))


STRING_INDEX_SQL = f"SELECT * FROM {sql.category_codes(TRAIN)}"


def dictionary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which categorical values are new, missing or ranked differently in the test set."""
    return compute_encoding_drift(
        load(spark, data_dir, TRAIN), load(spark, data_dir, TEST)
    )


DICTIONARY_DRIFT_SQL = f"""
SELECT col_name, value, coalesce(a.n, 0) AS n_train, coalesce(b.n, 0) AS n_test,
       a.code AS train_code, b.code AS test_code,
       CASE WHEN a.code = b.code THEN 'same' WHEN a.code != b.code THEN 'moved'
            WHEN a.code IS NULL THEN 'new' ELSE 'gone' END AS status
FROM {sql.category_codes(TRAIN)} a FULL JOIN {sql.category_codes(TEST)} b USING (col_name, value)"""


def prepare_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the numeric training features, with their dictionaries and quarantined rows."""
    return prepare_training(
        load(spark, data_dir, TRAIN), new_scratch_path(spark, "train")
    ).accepted()


PREPARE_TRAINING_FEATURES_SQL = (
    f"SELECT * FROM {sql.features(TRAIN)} WHERE is_fraud IS NOT NULL"
)


def prepare_test_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the test set as numeric features, using dictionaries fitted on the training set."""
    training_path = new_scratch_path(spark, "train")
    output_path = new_scratch_path(spark, "test")
    fit_dictionaries(load(spark, data_dir, TRAIN), training_path)
    return prepare_with_training_dictionaries(
        load(spark, data_dir, TEST), training_path, output_path
    ).accepted()


PREPARE_TEST_FEATURES_SQL = f"SELECT * FROM {sql.features(TEST)}"


def formula_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the model's feature vector and label for each valid training row."""
    return build_training_features(spark, data_dir).select(
        "row_id", feature_array().alias("features"), expr("double(is_fraud) AS label")
    )


FORMULA_FEATURES_SQL = f"""
SELECT row_id, [{", ".join(f"{name}::DOUBLE" for name in MODEL_FEATURES)}] AS features,
       is_fraud::DOUBLE AS label
FROM ({PREPARE_TRAINING_FEATURES_SQL})"""


def rejected_rows_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected payments, and the frauds among them, by dataset and rejection reason."""
    train_df = add_rejection_reason(load(spark, data_dir, TRAIN), require_label=True)
    payments_df = union_train_test(
        train_df, add_rejection_reason(load(spark, data_dir, TEST))
    )
    return (
        payments_df.filter("reason IS NOT NULL")
        .groupBy("dataset", "reason")
        .agg(expr("count(*) AS n"), expr("count_if(is_fraud = 1) AS frauds"))
    )


_NON_FINITE_CHECKS_SQL = " ".join(
    f"WHEN isfinite({name}::DOUBLE) IS NOT TRUE THEN 'missing or non-finite {name}'"
    for name in RAW_FEATURES
)
REJECTED_ROWS_BY_REASON_SQL = f"""
SELECT dataset,
       CASE WHEN newtime IS NULL THEN 'unreadable time' {_NON_FINITE_CHECKS_SQL}
            WHEN dataset = 'train' AND (is_fraud IN (0, 1)) IS NOT TRUE
            THEN 'missing or invalid label' END AS reason,
       count(*) AS n, count(*) FILTER (is_fraud = 1) AS frauds
FROM {sql.with_time_features(sql.ALL_TRANSACTIONS)} GROUP BY dataset, reason HAVING reason IS NOT NULL"""


def feature_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the prepared training and test features to check for distribution drift."""
    feature_dfs = build_train_test_features(spark, data_dir)
    return union_train_test(*(summarize(df, (*FEATURES, LABEL)) for df in feature_dfs))

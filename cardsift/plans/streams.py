"""Queries that run the streaming jobs until all of a table's available files are processed.

Each query starts from a new output directory and returns its job's latest published output. To run
a job continuously, or to resume one, use its class in :mod:`cardsift.streaming`.
"""

from pyspark.sql import DataFrame, SparkSession

from cardsift.jobs.prepare import fit_dictionaries
from cardsift.plans import sql_parts as sql
from cardsift.plans.steps import train_and_register_model
from cardsift.plans.tables import FEED, SCORE_LOG, TRAIN, load, get_table_path
from cardsift.sources.versions import VersionedOutput
from cardsift.sources.workspace import new_scratch_path
from cardsift.streaming import monitors
from cardsift.streaming.rows import FeatureFeed, Scorer
from cardsift.streaming.upserts import CardAlerts, LatestPayments


def stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature rows from incoming payments, encoded with the saved training dictionaries."""
    training_path = new_scratch_path(spark, "train")
    fit_dictionaries(load(spark, data_dir, TRAIN), training_path)
    job = FeatureFeed(spark, new_scratch_path(spark, "feature-feed"), training_path)
    return job.catch_up(get_table_path(data_dir, FEED))


STREAM_FEATURES_SQL = f"SELECT * FROM {sql.features(FEED)}"


def stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every incoming payment, labelled or not, with the saved best model."""
    job = Scorer(
        spark,
        new_scratch_path(spark, "scorer"),
        train_and_register_model(spark, data_dir),
    )
    scored_df = job.catch_up(get_table_path(data_dir, FEED))
    return scored_df.select(
        "row_id", "trans_num", "amt", "label", "score", "prediction"
    )


def stream_fraud_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running confusion matrix for the saved best model on incoming payments."""
    registry_path = train_and_register_model(spark, data_dir)
    job = monitors.FraudMonitor(
        spark, new_scratch_path(spark, "fraud-monitor"), registry_path
    )
    return job.catch_up(get_table_path(data_dir, FEED))


def stream_feature_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running confusion matrix by chaining a feature stream and a scoring stream."""
    # Encode the feature rows with the model's own dictionaries.
    model_path = VersionedOutput(
        spark, train_and_register_model(spark, data_dir)
    ).latest_folder()
    feature_job = FeatureFeed(
        spark, new_scratch_path(spark, "feature-feed"), model_path
    )
    feature_job.catch_up(get_table_path(data_dir, FEED))
    monitor = monitors.FeatureRowMonitor(
        spark, new_scratch_path(spark, "feature-monitor"), model_path
    )
    return monitor.catch_up(feature_job.output)


def stream_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running confusion matrix over incoming scored payments."""
    job = monitors.ConfusionMonitor(spark, new_scratch_path(spark, "confusion"))
    return job.catch_up(get_table_path(data_dir, SCORE_LOG))


STREAM_CONFUSION_SQL = f"SELECT label, prediction, count(*) AS n FROM {sql.LABELLED_PREDICTIONS} GROUP BY ALL"


def stream_daily_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track alerts, frauds and caught or missed amounts per payment date, including late data."""
    job = monitors.DailyDetectionMonitor(
        spark, new_scratch_path(spark, "daily-detection")
    )
    return job.catch_up(get_table_path(data_dir, SCORE_LOG))


STREAM_DAILY_DETECTION_SQL = """
SELECT newtime::DATE AS pay_date, count(*) AS n, count(*) FILTER (prediction = 1) AS flagged,
       count(*) FILTER (label = 1) AS frauds,
       count(*) FILTER (label = 1 AND prediction = 1) AS caught,
       coalesce(sum(amt) FILTER (isfinite(amt) AND label = 1 AND prediction = 1), 0)
           AS caught_amount,
       coalesce(sum(amt) FILTER (isfinite(amt) AND label = 1 AND prediction = 0), 0)
           AS missed_amount
FROM score_log WHERE newtime IS NOT NULL AND prediction IN (0, 1) GROUP BY pay_date"""


def stream_fraud_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track fraud volume and rate per time-of-day period, deduplicating redelivered messages."""
    job = monitors.PeriodMonitor(spark, new_scratch_path(spark, "periods"))
    return job.catch_up(get_table_path(data_dir, FEED))


STREAM_FRAUD_BY_PERIOD_SQL = f"""
SELECT time_period, count(*) AS n, count(*) FILTER (is_fraud = 1) AS volume, avg(is_fraud) AS rate
FROM {sql.with_time_features("(SELECT DISTINCT ON (row_id) * FROM transaction_feed)")}
WHERE is_fraud IN (0, 1) GROUP BY time_period"""


def stream_roc_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC AUC of incoming scores with guaranteed bounds, using fixed-size state."""
    job = monitors.RocMonitor(spark, new_scratch_path(spark, "roc-area"))
    return job.catch_up(get_table_path(data_dir, SCORE_LOG))


def stream_card_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track cards with flagged payments so that they can be blocked."""
    job = CardAlerts(spark, new_scratch_path(spark, "card-alerts"))
    return job.catch_up(get_table_path(data_dir, SCORE_LOG))


STREAM_CARD_ALERTS_SQL = """
SELECT cc_num, count(*) AS alerts, coalesce(sum(amt) FILTER (isfinite(amt)), 0) AS flagged_amount,
       max(score) FILTER (isfinite(score)) AS max_score,
       min(newtime) AS first_alert, max(newtime) AS last_alert
FROM score_log WHERE prediction = 1 AND cc_num IS NOT NULL GROUP BY cc_num"""


def stream_latest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each payment's latest amount and label as late labels and corrections arrive."""
    job = LatestPayments(spark, new_scratch_path(spark, "latest-payments"))
    return job.catch_up(get_table_path(data_dir, FEED))


STREAM_LATEST_TRANSACTIONS_SQL = """
SELECT trans_num, row_id, sent_at, cc_num, amt, is_fraud
FROM transaction_feed WHERE trans_num IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY sent_at DESC, row_id DESC) = 1"""

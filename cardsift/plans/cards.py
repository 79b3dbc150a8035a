"""Queries for per-card activity over time."""

from pyspark.sql import DataFrame, SparkSession

from cardsift.functions.clock import parse_time
from cardsift.operators import cards
from cardsift.operators.drift import union_train_test
from cardsift.plans import sql_parts as sql
from cardsift.plans.tables import SCORE_LOG, TEST, TRAIN, load
from cardsift.schemas import PAYMENT_TIME


def card_activity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each payment with its card's prior activity, all-time and over the last 24 hours."""
    payments_df = union_train_test(
        load(spark, data_dir, TRAIN), load(spark, data_dir, TEST)
    )
    payment_time = parse_time(PAYMENT_TIME).alias("newtime")
    return cards.add_activity_history(
        payments_df.select("dataset", "row_id", "cc_num", payment_time, "amt")
    )


CARD_ACTIVITY_HISTORY_SQL = f"""
WITH payments AS (
    SELECT dataset, row_id, cc_num, newtime, amt, IF(isfinite(amt), amt, NULL) AS amount,
           cc_num IS NOT NULL AND newtime IS NOT NULL AS placed
    FROM {sql.with_time_features(sql.ALL_TRANSACTIONS)})
SELECT p.dataset, p.row_id, p.cc_num, p.newtime, any_value(p.amt) AS amt,
       IF(p.placed, count(h.row_id), NULL) AS n_before, avg(h.amount) AS mean_before,
       date_diff('second', max(h.newtime), p.newtime) AS seconds_since_last,
       IF(p.placed, count(*) FILTER (h.newtime >= p.newtime - INTERVAL 1 DAY), NULL) AS n_24h,
       IF(p.placed, coalesce(sum(h.amount) FILTER (h.newtime >= p.newtime - INTERVAL 1 DAY), 0),
          NULL) AS amount_24h
FROM payments p LEFT JOIN payments h ON h.cc_num = p.cc_num AND h.newtime < p.newtime
GROUP BY p.dataset, p.row_id, p.cc_num, p.newtime, p.placed"""


def fraud_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize frauds per card, with the first alert time and the savings from blocking then."""
    return cards.sessionize_frauds(load(spark, data_dir, SCORE_LOG), pause_hours=48)


FRAUD_EPISODES_SQL = """
WITH frauds AS (
    SELECT *, newtime > lag(newtime) OVER (PARTITION BY cc_num ORDER BY newtime) + INTERVAL 48 HOUR
              AS resumes
    FROM score_log WHERE label = 1 AND cc_num IS NOT NULL AND newtime IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY cc_num ORDER BY newtime) AS episode
    FROM frauds),
alerted AS (
    SELECT *, min(newtime) FILTER (prediction = 1) OVER (PARTITION BY cc_num, episode) AS alert,
           coalesce(newtime >= alert, false) AS saved
    FROM numbered)
SELECT cc_num, min(newtime) AS started_at, max(newtime) AS ended_at, count(*) AS frauds,
       count(*) FILTER (prediction = 1) AS flagged, min(alert) AS first_alert,
       coalesce(sum(amt) FILTER (isfinite(amt) AND saved), 0) AS saved_amount,
       coalesce(sum(amt) FILTER (isfinite(amt) AND NOT saved), 0) AS lost_amount
FROM alerted GROUP BY cc_num, episode"""

"""Fraud breakdowns by segment and time over the labelled datasets."""

from pyspark.sql import DataFrame, SparkSession

from cardsift.operators import segments
from cardsift.operators.drift import union_train_test
from cardsift.operators.features import add_time_features
from cardsift.plans import sql_parts as sql
from cardsift.plans.tables import TEST, TRAIN, load

_LABELLED_SQL = f"(FROM {sql.with_time_features(TRAIN)} WHERE is_fraud IN (0, 1))"


def fraud_volume_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraudulent payments per time-of-day period."""
    return segments.compute_fraud_volume(
        add_time_features(load(spark, data_dir, TRAIN)), "time_period"
    )


FRAUD_VOLUME_BY_PERIOD_SQL = f"""
SELECT time_period, count(*) AS volume FROM {_LABELLED_SQL} WHERE is_fraud = 1 GROUP BY ALL"""


def fraud_timing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fraud volume, share, rate and confidence interval by period and by weekend flag."""
    return segments.build_timing_report(load(spark, data_dir, TRAIN))


FRAUD_TIMING_REPORT_SQL = f"""
WITH labelled AS {_LABELLED_SQL},
rates AS (
    SELECT 'time_period' AS dimension, time_period AS bucket, {sql.FRAUD_COUNTS}
    FROM labelled GROUP BY time_period
    UNION ALL
    SELECT 'is_weekend', is_weekend, {sql.FRAUD_COUNTS} FROM labelled GROUP BY is_weekend)
SELECT dimension, bucket, n, frauds AS volume,
       frauds / (SELECT nullif(sum(is_fraud), 0) FROM labelled) AS share,
       rate, {sql.CI_LO}, {sql.CI_HI}
FROM rates"""


def fraud_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly weekday and weekend fraud rates, a finer grain than the five time periods."""
    return segments.compute_hourly_rates(load(spark, data_dir, TRAIN))


FRAUD_BY_HOUR_SQL = f"""
WITH timed AS (FROM {_LABELLED_SQL} WHERE newtime IS NOT NULL)
SELECT is_weekend, hours, count(is_fraud) AS n, count(*) FILTER (is_fraud = 1) AS frauds,
       avg(is_fraud) AS rate, rate / (SELECT nullif(avg(is_fraud), 0) FROM timed) AS lift
FROM (SELECT (i // 24)::INT AS is_weekend, (i % 24)::INT AS hours FROM range(48) AS slots(i))
LEFT JOIN timed USING (is_weekend, hours) GROUP BY is_weekend, hours"""


def fraud_by_holder_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate and confidence interval per cardholder gender, job and city."""
    return segments.compute_cardholder_rates(load(spark, data_dir, TRAIN))


FRAUD_BY_HOLDER_SEGMENT_SQL = f"""
SELECT *, {sql.CI_LO}, {sql.CI_HI}
FROM (
    SELECT CASE WHEN grouping(gender) = 0 THEN 'gender'
                WHEN grouping(job) = 0 THEN 'job' ELSE 'city' END AS dimension,
           coalesce(gender, job, city) AS segment, state, {sql.FRAUD_COUNTS}
    FROM train_transactions WHERE is_fraud IN (0, 1)
    GROUP BY GROUPING SETS ((gender), (job), (city, state)))"""


def fraud_by_category_and_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud counts and losses by category and time-of-day period, with subtotals."""
    return segments.build_category_period_cube(load(spark, data_dir, TRAIN))


FRAUD_BY_CATEGORY_AND_PERIOD_SQL = f"""
SELECT ['cell', 'category', 'period', 'total'][grouping(category, time_period) + 1] AS grain,
       category, time_period, {sql.FRAUD_COUNTS}, {sql.FRAUD_AMOUNT}
FROM {_LABELLED_SQL} GROUP BY CUBE (category, time_period) HAVING count(*) > 0"""


def fraud_by_amount_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate for each exact decile of the payment amount."""
    return segments.compute_amount_decile_rates(load(spark, data_dir, TRAIN))


FRAUD_BY_AMOUNT_DECILE_SQL = f"""
SELECT decile, min(amt) AS min_amount, max(amt) AS max_amount, {sql.FRAUD_COUNTS}
FROM (SELECT *, (10 * (rank() OVER (ORDER BY amt) - 1) // count(*) OVER () + 1)::INT AS decile
      FROM train_transactions WHERE is_fraud IN (0, 1) AND isfinite(amt))
GROUP BY decile"""


def riskiest_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten riskiest merchants per category, discounting those with few payments."""
    return segments.rank_merchants_by_risk(load(spark, data_dir, TRAIN), top=10)


RISKIEST_MERCHANTS_SQL = f"""
WITH rates AS (
    SELECT category, merchant, {sql.FRAUD_COUNTS} FROM train_transactions
    WHERE is_fraud IN (0, 1) AND category IS NOT NULL AND merchant IS NOT NULL GROUP BY ALL)
SELECT category,
       (row_number() OVER (PARTITION BY category ORDER BY ci_lo DESC, merchant))::INT AS risk_rank,
       merchant, n, frauds, rate, ci_lo
FROM (SELECT *, {sql.CI_LO} FROM rates WHERE frauds > 0) QUALIFY risk_rank <= 10"""


def monthly_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly volume, fraud rate and losses for the training and test sets."""
    combined_df = union_train_test(
        load(spark, data_dir, TRAIN), load(spark, data_dir, TEST)
    )
    return segments.compute_monthly_trend(combined_df, "dataset")


MONTHLY_FRAUD_TREND_SQL = f"""
WITH months AS (
    SELECT dataset, date_trunc('month', newtime)::DATE AS month_start,
           {sql.FRAUD_COUNTS}, {sql.FRAUD_AMOUNT}
    FROM {sql.with_time_features(sql.ALL_TRANSACTIONS)}
    WHERE is_fraud IN (0, 1) AND newtime IS NOT NULL GROUP BY ALL)
SELECT this.*, earlier.rate AS previous_rate
FROM months this LEFT JOIN months earlier
ON earlier.dataset = this.dataset AND earlier.month_start + INTERVAL 1 MONTH = this.month_start"""

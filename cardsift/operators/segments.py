"""Fraud metrics by segment and time. Rates include only payments labelled 0 or 1."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    broadcast,
    desc,
    expr,
    lag,
    row_number,
    struct,
    when,
)

from cardsift.functions.numeric import is_binary, is_finite, sum_where, wilson_interval
from cardsift.operators.features import add_time_features
from cardsift.operators.running import add_running_totals
from cardsift.schemas import LABEL


def compute_fraud_volume(payments_df: DataFrame, *keys: str) -> DataFrame:
    """Count frauds per group as ``volume``, omitting groups with none."""
    return (
        payments_df.filter(f"{LABEL} = 1")
        .groupBy(*keys)
        .agg(expr("count(*) AS volume"))
    )


def compute_fraud_rates(
    payments_df: DataFrame, *keys: str, amount: str | None = None
) -> DataFrame:
    """Compute the payment count ``n``, fraud count ``frauds`` and fraud ``rate`` per group.

    Args:
        amount: optional column to sum over fraudulent payments, as ``fraud_amount``.
    """
    fraud_count_sql = f"count_if({LABEL} = 1)"
    agg_exprs = [
        expr("count(*) AS n"),
        expr(f"{fraud_count_sql} AS frauds"),
        expr(f"try_divide({fraud_count_sql}, count(*)) AS rate"),
    ]
    if amount:
        agg_exprs.append(sum_where(amount, f"{LABEL} = 1").alias("fraud_amount"))
    return payments_df.filter(is_binary(LABEL)).groupBy(*keys).agg(*agg_exprs)


def add_confidence_interval(rates_df: DataFrame) -> DataFrame:
    """Add the 95% Wilson interval (``ci_lo``, ``ci_hi``) to :func:`compute_fraud_rates` output."""
    lower, upper = wilson_interval("frauds", "n")
    return rates_df.withColumns({"ci_lo": lower, "ci_hi": upper})


def build_timing_report(payments_df: DataFrame) -> DataFrame:
    """Report fraud volume, share of all fraud and fraud rate by time period and by weekend flag."""
    buckets_df = add_time_features(payments_df).selectExpr(
        "stack(2, 'time_period', time_period, 'is_weekend', is_weekend) AS (dimension, bucket)",
        LABEL,
    )
    return add_confidence_interval(
        compute_fraud_rates(buckets_df, "dimension", "bucket")
    ).selectExpr(
        "dimension",
        "bucket",
        "n",
        "frauds AS volume",
        "try_divide(frauds, sum(frauds) OVER (PARTITION BY dimension)) AS share",
        "rate",
        "ci_lo",
        "ci_hi",
    )


def compute_hourly_rates(payments_df: DataFrame) -> DataFrame:
    """Compute the fraud rate and ``lift`` over the overall rate for every weekday/weekend hour."""
    time_features_df = add_time_features(payments_df).filter("newtime IS NOT NULL")
    rates_df = compute_fraud_rates(time_features_df, "is_weekend", "hours")
    all_hours_df = payments_df.sparkSession.range(48, numPartitions=1).selectExpr(
        "int(id DIV 24) AS is_weekend", "int(id % 24) AS hours"
    )
    # The broadcast and the unpartitioned window each process at most 48 rows.
    return (
        all_hours_df.join(broadcast(rates_df), ["is_weekend", "hours"], "left")
        .fillna(0, ["n", "frauds"])
        .selectExpr(
            "*", "try_divide(rate * sum(n) OVER (), sum(frauds) OVER ()) AS lift"
        )
    )


def compute_cardholder_rates(payments_df: DataFrame) -> DataFrame:
    """Compute fraud rates by cardholder gender, job and city. Cities are disambiguated by state."""
    segments_df = payments_df.selectExpr(
        """stack(3, 'gender', gender, NULL,
                    'job', job, NULL,
                    'city', city, state) AS (dimension, segment, state)""",
        LABEL,
    )
    return add_confidence_interval(
        compute_fraud_rates(segments_df, "dimension", "segment", "state")
    )


def build_category_period_cube(payments_df: DataFrame) -> DataFrame:
    """Cube fraud rates and amounts by category and time period; ``grain`` labels the subtotals."""
    rates_df = compute_fraud_rates(
        add_time_features(payments_df), "category", "time_period", amount="amt"
    )
    return (
        rates_df.cube("category", "time_period")
        .agg(
            expr(
                "array('cell', 'category', 'period', 'total')[grouping_id()] AS grain"
            ),
            *(
                expr(f"sum({name}) AS {name}")
                for name in ("n", "frauds", "fraud_amount")
            ),
        )
        .selectExpr(
            "grain",
            "category",
            "time_period",
            "n",
            "frauds",
            "frauds / n AS rate",
            "fraud_amount",
        )
    )


def compute_amount_decile_rates(payments_df: DataFrame) -> DataFrame:
    """Compute fraud rates by exact amount decile. Equal amounts fall in the same decile."""
    amount_counts_df = compute_fraud_rates(
        payments_df.filter(is_finite("amt")), "amt"
    ).drop("rate")
    return (
        add_running_totals(amount_counts_df, ["amt"], ["n"])
        .groupBy(expr("int(10 * (running_n - n) DIV total_n) + 1 AS decile"))
        .agg(
            expr("min(amt) AS min_amount"),
            expr("max(amt) AS max_amount"),
            expr("sum(n) AS n"),
            expr("sum(frauds) AS frauds"),
        )
        .selectExpr("*", "frauds / n AS rate")
    )


def rank_merchants_by_risk(payments_df: DataFrame, top: int = 10) -> DataFrame:
    """Return each category's ``top`` merchants with fraud, by their rate's lower confidence bound.

    Ranking by the lower bound stops a merchant with one fraud in two payments from ranking first.
    """
    valid_df = payments_df.filter("category IS NOT NULL AND merchant IS NOT NULL")
    rates_df = add_confidence_interval(
        compute_fraud_rates(valid_df, "category", "merchant").filter("frauds > 0")
    )
    risk_window = Window.partitionBy("category").orderBy(desc("ci_lo"), "merchant")
    # Spark also applies the rank limit before the shuffle, which avoids shuffling whole categories.
    return (
        rates_df.withColumn("risk_rank", row_number().over(risk_window))
        .filter(f"risk_rank <= {top:d}")
        .select("category", "risk_rank", "merchant", "n", "frauds", "rate", "ci_lo")
    )


def compute_monthly_trend(payments_df: DataFrame, *keys: str) -> DataFrame:
    """Compute monthly fraud rates and amounts per group, with the prior calendar month's rate."""
    with_month_df = (
        add_time_features(payments_df)
        .filter("newtime IS NOT NULL")
        .withColumn("month_start", expr("trunc(date(newtime), 'month')"))
    )
    previous_row = lag(struct("month_start", "rate")).over(
        Window.partitionBy(*keys).orderBy("month_start")
    )
    is_consecutive_month = previous_row["month_start"] == add_months("month_start", -1)
    return compute_fraud_rates(
        with_month_df, *keys, "month_start", amount="amt"
    ).withColumn("previous_rate", when(is_consecutive_month, previous_row["rate"]))

"""Per-card activity history and fraud sessionization.

The data is skewed: one card may hold a third of all payments, so no step here moves all of a card's
rows to one partition. Rows are pre-aggregated per second or per day, so a window spans either a
card's days or the seconds within one of its days.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    lag,
    lit,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from cardsift.functions.numeric import finite_or_null, sum_where
from cardsift.operators.lanes import (
    replicate_per_salt,
    salt_expr,
    salt_bitmask,
    add_group_aggregates,
)
from cardsift.schemas import ROW_ID
from cardsift.sources.workspace import materialize

_SECONDS_PER_DAY = 86_400
_TOTAL_COLUMNS = ("payments", "amounts", "amount")


def add_activity_history(payments: DataFrame) -> DataFrame:
    """Add aggregates of the card's activity strictly before each payment, to help detect bursts.

    Non-finite amounts are ignored. All added columns are null if the card or timestamp is null.

    Args:
        payments: rows with ``row_id``, ``cc_num``, ``amt``, and ``newtime`` in whole seconds.

    Returns:
        The input plus ``n_before`` and ``mean_before``, the ``seconds_since_last`` payment, and
        ``n_24h`` and ``amount_24h`` for the payments at most 24 hours earlier.
    """
    # Subtraction uses wall-clock time, whereas timestampdiff would apply the session time zone.
    epoch_second = expr("bigint(newtime - TIMESTAMP_NTZ '1970-01-01')")
    salted = materialize(
        payments.withColumns({"second": epoch_second, "lane": salt_expr(ROW_ID)}),
        "activity",
    )
    totals_per_second = (
        salted.dropna(subset=["cc_num", "second"])
        .groupBy("cc_num", "second")
        .agg(
            count("*").alias("payments"),
            count(finite_or_null("amt")).alias("amounts"),
            F.sum(finite_or_null("amt")).alias("amount"),
            salt_bitmask(),
        )
    )
    history = _add_trailing_day_totals(totals_per_second).join(
        _compute_prior_day_totals(totals_per_second), ["cc_num", "day"]
    )

    def sum_periods(period_a: str, period_b: str, metric: str) -> Column:
        return zeroifnull(f"{period_a}_{metric}") + zeroifnull(f"{period_b}_{metric}")

    metrics = {
        "n_before": sum_periods("earlier", "today", "payments"),
        "mean_before": try_divide(
            *(sum_periods("earlier", "today", x) for x in ("amount", "amounts"))
        ),
        "seconds_since_last": col("second") - coalesce("today_last", "earlier_last"),
        "n_24h": sum_periods("yesterday", "today", "payments"),
        "amount_24h": sum_periods("yesterday", "today", "amount"),
    }
    metrics_per_second = history.withColumns(metrics).select(
        "cc_num", "second", "lanes", *metrics
    )
    joined = salted.join(
        replicate_per_salt(metrics_per_second), ["cc_num", "second", "lane"], "left"
    )
    return joined.select(*payments.columns, *metrics)


def _epoch_day() -> Column:
    return floor(col("second") / _SECONDS_PER_DAY)


def _add_trailing_day_totals(totals_per_second: DataFrame) -> DataFrame:
    """Add totals for the current day so far, and for the previous day from the same time onward.

    Every row is duplicated with a 24-hour offset. Both totals are then running sums within one day,
    which avoids subtracting one large sum from another.
    """
    duplicated = (
        totals_per_second.withColumn("echo", explode(lit([False, True])))
        .withColumn(
            "second", col("second") + _SECONDS_PER_DAY * col("echo").cast("int")
        )
        .withColumn("day", _epoch_day())
    )
    is_shifted = col("echo")
    day_window = Window.partitionBy("cc_num", "day")
    preceding_window = day_window.orderBy("second").rangeBetween(
        Window.unboundedPreceding, -1
    )
    rest_of_day_window = day_window.orderBy(desc("second"))
    return duplicated.select(
        *("cc_num", "day", "second", "lanes", "echo"),
        *(
            F.sum(when(~is_shifted, col(x))).over(preceding_window).alias(f"today_{x}")
            for x in _TOTAL_COLUMNS
        ),
        F.max(when(~is_shifted, col("second")))
        .over(preceding_window)
        .alias("today_last"),
        *(
            F.sum(when(is_shifted, col(x)))
            .over(rest_of_day_window)
            .alias(f"yesterday_{x}")
            for x in _TOTAL_COLUMNS
        ),
    ).filter(~is_shifted)


def _compute_prior_day_totals(totals_per_second: DataFrame) -> DataFrame:
    """Compute cumulative totals over all preceding days, for each card and day."""
    daily_totals = totals_per_second.groupBy("cc_num", _epoch_day().alias("day")).agg(
        F.max("second").alias("last"),
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
    )
    preceding_window = (
        Window.partitionBy("cc_num")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return daily_totals.select(
        *("cc_num", "day"),
        F.max("last").over(preceding_window).alias("earlier_last"),
        *(
            F.sum(name).over(preceding_window).alias(f"earlier_{name}")
            for name in _TOTAL_COLUMNS
        ),
    )


def sessionize_frauds(scored: DataFrame, pause_hours: int = 48) -> DataFrame:
    """Group each card's frauds into sessions, split at gaps of more than ``pause_hours``.

    ``saved_amount`` is what blocking the card at the session's ``first_alert`` would have saved,
    including that payment, and ``lost_amount`` is the remainder.

    Raises:
        ValueError: if ``pause_hours`` is under 24, as same-day frauds always share a session.
    """
    if pause_hours < 24:
        raise ValueError("a pause must be at least 24 hours")
    frauds = scored.filter("label = 1 AND cc_num IS NOT NULL AND newtime IS NOT NULL")
    first_alert = F.min(when(col("prediction") == 1, col("newtime")))
    frauds_with_day = frauds.withColumn("day", to_date("newtime"))
    daily_totals = (
        add_group_aggregates(
            frauds_with_day, ["cc_num", "day"], ROW_ID, alert=first_alert
        )
        .groupBy("cc_num", "day", "alert")
        .agg(
            F.min("newtime").alias("started_at"),
            F.max("newtime").alias("ended_at"),
            count("*").alias("frauds"),
            expr("count_if(prediction = 1) AS flagged"),
            sum_where("amt", "newtime >= alert").alias("after"),
            sum_where("amt", "alert IS NULL OR newtime < alert").alias("before"),
        )
    )
    card_window = Window.partitionBy("cc_num").orderBy("day")
    gap = col("started_at") - lag("ended_at").over(card_window)
    session_window = Window.partitionBy("cc_num", "episode").orderBy("day")
    return (
        daily_totals.withColumn("resumes", gap > lit(timedelta(hours=pause_hours)))
        .withColumn("episode", count_if("resumes").over(card_window))
        .withColumn("blocked", F.min("alert").over(session_window) <= col("started_at"))
        .groupBy("cc_num", "episode")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("frauds").alias("frauds"),
            F.sum("flagged").alias("flagged"),
            F.min("alert").alias("first_alert"),
            expr("sum(after + IF(blocked, before, 0)) AS saved_amount"),
            expr("sum(IF(blocked, 0, before)) AS lost_amount"),
        )
        .drop("episode")
    )

"""Evaluation metrics for a model's predictions, by count and by monetary amount.

The input is a score log: ``label``, ``score``, ``prediction`` and ``amt``. Amounts are signed, so
refunds reduce the totals, and non-finite amounts are ignored.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr, row_number

from cardsift.functions.numeric import (
    finite_or_null,
    finite_or_null_sql,
    is_binary,
    is_finite,
    sum_where,
)
from cardsift.operators.curves import curve_points, roc_area

# SQL predicates for the cells of the confusion matrix.
CONFUSION_PREDICATES = {
    "tn": "label = 0 AND prediction = 0",
    "fp": "label = 0 AND prediction = 1",
    "fn": "label = 1 AND prediction = 0",
    "tp": "label = 1 AND prediction = 1",
}
CAUGHT = CONFUSION_PREDICATES["tp"]
MISSED = CONFUSION_PREDICATES["fn"]


def filter_labelled_predictions(scored: DataFrame) -> DataFrame:
    """Keep the rows that can be evaluated: both the label and the prediction are 0 or 1."""
    return scored.filter(is_binary("label") & is_binary("prediction"))


def confusion_count_exprs() -> list[Column]:
    """Return aggregate expressions for ``tn``, ``fp``, ``fn`` and ``tp``."""
    return [
        expr(f"count_if({predicate}) AS {cell}")
        for cell, predicate in CONFUSION_PREDICATES.items()
    ]


def confusion_counts(scored: DataFrame) -> DataFrame:
    """Count the rows per observed (label, prediction) pair, in batch or streaming."""
    return (
        filter_labelled_predictions(scored)
        .groupBy("label", "prediction")
        .agg(expr("count(*) AS n"))
    )


def fill_confusion_counts(counts: DataFrame) -> DataFrame:
    """Zero-fill :func:`confusion_counts` to four sorted rows, each with its ``label_total``."""
    sum_exprs = (
        f"coalesce(sum(IF({predicate}, n, 0)), 0) AS {cell}"
        for cell, predicate in CONFUSION_PREDICATES.items()
    )
    return counts.selectExpr(*sum_exprs).selectExpr("""stack(4, 0D, 0D, tn, tn + fp,
                    0D, 1D, fp, tn + fp,
                    1D, 0D, fn, fn + tp,
                    1D, 1D, tp, fn + tp) AS (label, prediction, n, label_total)""")


def build_confusion_matrix(scored: DataFrame) -> DataFrame:
    """Build the confusion matrix, with a row per true class and a column per predicted class."""
    return (
        filter_labelled_predictions(scored)
        .groupBy("label")
        .agg(
            *(
                expr(f"count_if(prediction = {prediction}) AS pred_{prediction}")
                for prediction in (0, 1)
            )
        )
    )


def decision_quality(scored: DataFrame) -> DataFrame:
    """Return one row with the predictions' confusion counts, ROC AUC and precision-recall AUC.

    Binary predictions give each curve a single operating point, so both AUCs follow from the four
    counts.
    """
    rates = (
        filter_labelled_predictions(scored)
        .agg(*confusion_count_exprs())
        .selectExpr(
            "*",
            "try_divide(tp, tp + fn) AS recall",
            "try_divide(tp + fn, tn + fp + fn + tp) AS prevalence",
            "coalesce(try_divide(tp, tp + fp), prevalence) AS precision",
        )
    )
    return rates.selectExpr(
        *CONFUSION_PREDICATES,
        "(recall + try_divide(tn, tn + fp)) / 2 AS auc_roc",
        "recall * precision + (1 - recall) * (precision + prevalence) / 2 AS auc_pr",
    )


def compute_metrics_by_group(scored: DataFrame, *group_keys: str) -> DataFrame:
    """Compute confusion counts, exact ROC AUC and caught and missed fraud amounts per group."""
    metrics = {
        cell: expr(f"count_if({predicate})")
        for cell, predicate in CONFUSION_PREDICATES.items()
    }
    metrics["caught_amount"] = sum_where("amt", CAUGHT)
    metrics["missed_amount"] = sum_where("amt", MISSED)
    per_score_exprs = [metric.alias(f"tied_{name}") for name, metric in metrics.items()]
    total_exprs = [expr(f"coalesce(sum(tied_{name}), 0) AS {name}") for name in metrics]
    points = curve_points(
        filter_labelled_predictions(scored), group_by=group_keys, extra=per_score_exprs
    )
    return points.groupBy(*group_keys).agg(*total_exprs, roc_area())


def summarize_holdout(scored: DataFrame) -> DataFrame:
    """Summarize a labelled, scored test set in one row.

    Returns its size and the ungrouped metrics from :func:`compute_metrics_by_group`.
    """
    return compute_metrics_by_group(scored).selectExpr(
        "tn + fp + fn + tp AS test_rows",
        "fn + tp AS test_frauds",
        "caught_amount + missed_amount AS fraud_amount",
        "*",
    )


def reconcile(scored: DataFrame, *, keep_one_sided: bool = False) -> DataFrame:
    """Compare predicted and actual amounts and counts for each class (the ``fraud`` column).

    Every row is counted once under its label and once under its prediction, so one aggregation
    replaces four aggregations and their joins. The counts exclude rows without an amount.

    Args:
        keep_one_sided: keep a class that is never predicted or never occurs.
    """
    unpivoted = filter_labelled_predictions(scored).selectExpr(
        "stack(2, int(label), true, int(prediction), false) AS (fraud, actual)",
        f"{finite_or_null_sql('amt')} AS amount",
    )
    totals = unpivoted.groupBy("fraud").agg(
        expr("sum(amount) FILTER (WHERE NOT actual) AS sum_amount_predicted"),
        expr("sum(amount) FILTER (WHERE actual) AS sum_amount_actual"),
        expr("count(amount) FILTER (WHERE actual) AS fraud_count_actual"),
        expr("count(amount) FILTER (WHERE NOT actual) AS fraud_count_predicted"),
        expr("bool_or(actual) AND bool_or(NOT actual) AS two_sided"),
    )
    return (totals if keep_one_sided else totals.filter("two_sided")).drop("two_sided")


def summarize_detection(scored: DataFrame) -> DataFrame:
    """Return one row with missed, caught and flagged amounts, and each outcome's share of rows."""
    return filter_labelled_predictions(scored).agg(
        sum_where("amt", MISSED, empty=None).alias("missed_amount"),
        sum_where("amt", CAUGHT, empty=None).alias("caught_amount"),
        sum_where("amt", "prediction = 1", empty=None).alias("flagged_amount"),
        expr("avg(label) AS fraud_share"),
        expr("avg(prediction) AS flagged_share"),
        expr(f"avg(double({MISSED})) AS missed_share"),
    )


def compute_threshold_savings(scored: DataFrame) -> DataFrame:
    """Evaluate flagging the scores above each whole-percent threshold.

    Returns true and false positive counts, and the amounts caught, missed and wrongly blocked.
    """
    # ``reach`` is the highest percent threshold that a score exceeds, or -1. Multiplying by 100
    # introduces rounding error, so ``nearest`` is only an estimate, corrected by exact comparison.
    score_bins = (
        scored.filter(is_binary("label") & is_finite("score"))
        .selectExpr("*", "int(rint(least(greatest(score, 0D), 1D) * 100)) AS nearest")
        .groupBy(expr("IF(score > nearest / 100D, nearest, nearest - 1) AS reach"))
        .agg(
            expr("count_if(label = 1) AS frauds"),
            expr("count_if(label = 0) AS honest"),
            sum_where("amt", "label = 1").alias("fraud_amount"),
            sum_where("amt", "label = 0").alias("honest_amount"),
        )
    )
    thresholds = scored.sparkSession.range(-1, 101, numPartitions=1).selectExpr(
        "int(id) AS reach"
    )
    flagged_window = (
        "OVER (ORDER BY reach ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    )
    unflagged_window = (
        "OVER (ORDER BY reach ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    # The broadcast and the unpartitioned windows cover 102 rows at most.
    return (
        thresholds.join(broadcast(score_bins), "reach", "left")
        .selectExpr(
            "reach AS threshold_pct",
            f"coalesce(sum(frauds) {flagged_window}, 0) AS tp",
            f"coalesce(sum(honest) {flagged_window}, 0) AS fp",
            f"coalesce(sum(fraud_amount) {flagged_window}, 0D) AS caught_amount",
            f"coalesce(sum(honest_amount) {flagged_window}, 0D) AS false_alarm_amount",
            f"coalesce(sum(fraud_amount) {unflagged_window}, 0D) AS missed_amount",
        )
        .filter("threshold_pct >= 0")
    )


def compute_calibration(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Compute the mean score, observed fraud rate and Brier score per equal-width score bin."""
    return (
        scored.filter(is_binary("label"))
        .filter("score BETWEEN 0 AND 1")
        .groupBy(expr(f"int(least(floor(score * {bins:d}), {bins - 1})) AS bin"))
        .agg(
            expr("count(*) AS n"),
            expr("count_if(label = 1) AS frauds"),
            expr("avg(score) AS mean_score"),
            expr("avg(label) AS rate"),
            expr("avg((score - label) * (score - label)) AS brier"),
        )
    )


def build_review_queue(scored: DataFrame, per_day: int = 20) -> DataFrame:
    """Return each day's top ``per_day`` flagged payments by score, breaking ties by lowest id."""
    flagged = scored.filter("prediction = 1 AND newtime IS NOT NULL").filter(
        is_finite("score")
    )
    rank_window = Window.partitionBy("pay_date").orderBy(desc("score"), "row_id")
    # Spark also applies the rank limit before the shuffle, which avoids shuffling a full day.
    return (
        flagged.withColumn("pay_date", expr("date(newtime)"))
        .withColumn("queue_rank", row_number().over(rank_window))
        .filter(f"queue_rank <= {per_day:d}")
        .select("pay_date", "queue_rank", "row_id", "cc_num", "amt", "score")
    )


def aggregate_daily_detection(scored: DataFrame) -> DataFrame:
    """Aggregate alerts, frauds and caught and missed amounts per day, in batch or streaming."""
    return (
        scored.filter(is_binary("prediction"))
        .filter("newtime IS NOT NULL")
        .groupBy(expr("date(newtime) AS pay_date"))
        .agg(
            expr("count(*) AS n"),
            expr("count_if(prediction = 1) AS flagged"),
            expr("count_if(label = 1) AS frauds"),
            expr(f"count_if({CAUGHT}) AS caught"),
            sum_where("amt", CAUGHT).alias("caught_amount"),
            sum_where("amt", MISSED).alias("missed_amount"),
        )
    )


def aggregate_card_alerts(scored: DataFrame) -> DataFrame:
    """Aggregate the count, amount and time span of each card's alerts, in batch or streaming."""
    return (
        scored.filter("prediction = 1 AND cc_num IS NOT NULL")
        .groupBy("cc_num")
        .agg(
            expr("count(*) AS alerts"),
            sum_where("amt", "true").alias("flagged_amount"),
            F.max(finite_or_null("score")).alias("max_score"),
            expr("min(newtime) AS first_alert"),
            expr("max(newtime) AS last_alert"),
        )
    )

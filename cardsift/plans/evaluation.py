"""Model evaluation queries on the score log: predictions, financial impact, curves, thresholds."""

from pyspark.sql import DataFrame, SparkSession

from cardsift.models.calibration import Calibration
from cardsift.operators import curves, decisions
from cardsift.plans import sql_parts as sql
from cardsift.plans.tables import SCORE_LOG, load
from cardsift.sources.workspace import new_scratch_path

_CONFUSION_COUNTS_SQL = """count(*) FILTER (label = 0 AND prediction = 0) AS tn,
                count(*) FILTER (label = 0 AND prediction = 1) AS fp,
                count(*) FILTER (label = 1 AND prediction = 0) AS fn,
                count(*) FILTER (label = 1 AND prediction = 1) AS tp"""

_CURVE_POINTS_SQL = f"""(
    SELECT *, fp / nullif(honest, 0) AS fpr, tp / nullif(frauds, 0) AS tpr,
           tp / (tp + fp) AS "precision", 2 * tp / (tp + fp + frauds) AS f1
    FROM (SELECT DISTINCT score AS threshold,
                 count(*) FILTER (label = 0) OVER (ORDER BY score DESC) AS fp,
                 count(*) FILTER (label = 1) OVER (ORDER BY score DESC) AS tp,
                 count(*) FILTER (label = 0) OVER () AS honest,
                 count(*) FILTER (label = 1) OVER () AS frauds
          FROM {sql.LABELLED_SCORES}))"""


def classifier_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, ROC AUC and PR AUC for the binary predictions."""
    return decisions.decision_quality(load(spark, data_dir, SCORE_LOG))


CLASSIFIER_QUALITY_REPORT_SQL = f"""
SELECT tn, fp, fn, tp, (r + tn / nullif(tn + fp, 0)) / 2 AS auc_roc,
       r * p + (1 - r) * (p + v) / 2 AS auc_pr
FROM (SELECT {_CONFUSION_COUNTS_SQL}, avg(prediction) FILTER (label = 1) AS r, avg(label) AS v,
             coalesce(avg(label) FILTER (prediction = 1), v) AS p
      FROM {sql.LABELLED_PREDICTIONS})"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix, with true classes as rows and predicted classes as columns."""
    return decisions.build_confusion_matrix(load(spark, data_dir, SCORE_LOG))


CONFUSION_MATRIX_SQL = f"""
SELECT label, count(*) FILTER (prediction = 0) AS pred_0, count(*) FILTER (prediction = 1) AS pred_1
FROM {sql.LABELLED_PREDICTIONS} GROUP BY label"""


def money_reconciliation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile predicted and actual amounts and counts for legitimate and fraudulent payments."""
    return decisions.reconcile(load(spark, data_dir, SCORE_LOG))


MONEY_RECONCILIATION_REPORT_SQL = f"""
WITH amounts AS (SELECT *, IF(isfinite(amt), amt, NULL) AS amount FROM {sql.LABELLED_PREDICTIONS}),
predicted AS (SELECT prediction, sum(amount) AS total, count(amount) AS n FROM amounts GROUP BY 1),
actual AS (SELECT label, sum(amount) AS total, count(amount) AS n FROM amounts GROUP BY 1)
SELECT label::INT AS fraud, predicted.total AS sum_amount_predicted,
       actual.total AS sum_amount_actual, actual.n AS fraud_count_actual,
       predicted.n AS fraud_count_predicted
FROM predicted JOIN actual ON prediction = label"""


def detection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize caught, missed and flagged amounts, and the shares of frauds, alerts and misses."""
    return decisions.summarize_detection(load(spark, data_dir, SCORE_LOG))


DETECTION_SUMMARY_SQL = f"""
SELECT sum(amt) FILTER (isfinite(amt) AND label = 1 AND prediction = 0) AS missed_amount,
       sum(amt) FILTER (isfinite(amt) AND label = 1 AND prediction = 1) AS caught_amount,
       sum(amt) FILTER (isfinite(amt) AND prediction = 1) AS flagged_amount,
       avg(label) AS fraud_share, avg(prediction) AS flagged_share,
       avg(label * (1 - prediction)) AS missed_share
FROM {sql.LABELLED_PREDICTIONS}"""


def missed_fraud_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the false negatives, with the columns needed to investigate them."""
    # Adding 0 prevents predicate pushdown to the Parquet reader, which treats -0.0 as != 0.0.
    false_negatives_df = load(spark, data_dir, SCORE_LOG).filter(
        "label = 1 AND prediction + 0 = 0"
    )
    return false_negatives_df.select(
        "row_id", "newtime", "cc_num", "merchant", "amt", "score"
    )


MISSED_FRAUD_ROWS_SQL = """
SELECT row_id, newtime, cc_num, merchant, amt, score
FROM score_log WHERE label = 1 AND prediction = 0"""


def daily_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-scoring flagged payments per day for manual review."""
    return decisions.build_review_queue(load(spark, data_dir, SCORE_LOG), per_day=20)


DAILY_REVIEW_QUEUE_SQL = """
SELECT newtime::DATE AS pay_date,
       (row_number() OVER (PARTITION BY pay_date ORDER BY score DESC, row_id))::INT AS queue_rank,
       row_id, cc_num, amt, score
FROM score_log WHERE prediction = 1 AND newtime IS NOT NULL AND isfinite(score)
QUALIFY queue_rank <= 20"""


def quality_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, ROC AUC and missed fraud amount per merchant."""
    metrics_df = decisions.compute_metrics_by_group(
        load(spark, data_dir, SCORE_LOG), "merchant"
    )
    return metrics_df.select(
        "merchant", *decisions.CONFUSION_PREDICATES, "auc_roc", "missed_amount"
    )


QUALITY_BY_MERCHANT_SQL = f"""
SELECT merchant, {_CONFUSION_COUNTS_SQL}, {sql.auc_roc("label")},
       coalesce(sum(amt) FILTER (isfinite(amt) AND label > prediction), 0) AS missed_amount
FROM {sql.with_concordant_pairs(f"{sql.LABELLED_PREDICTIONS} WHERE isfinite(score)", "score", "label", "merchant")}
GROUP BY merchant"""


def score_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and PR AUC of the continuous scores."""
    return curves.areas(load(spark, data_dir, SCORE_LOG))


SCORE_AREAS_SQL = f"""
WITH strips AS (
    SELECT (tpr - lag(tpr, 1, 0) OVER down)
           * ("precision" + coalesce(lag("precision") OVER down, "precision")) / 2 AS area
    FROM {_CURVE_POINTS_SQL} WINDOW down AS (ORDER BY threshold DESC))
SELECT count(*) AS n, count(*) FILTER (label = 1) AS frauds, {sql.auc_roc("label")},
       (SELECT sum(area) FROM strips) AS auc_pr
FROM {sql.with_concordant_pairs(sql.LABELLED_SCORES, "score", "label")}"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve: the origin and one point per distinct score."""
    return curves.roc_points(load(spark, data_dir, SCORE_LOG))


ROC_CURVE_SQL = f"""
SELECT threshold, fp, tp, fpr, tpr FROM {_CURVE_POINTS_SQL}
UNION ALL
SELECT NULL, 0, 0, IF(bool_or(label = 0), 0, NULL), IF(bool_or(label = 1), 0, NULL)
FROM {sql.LABELLED_SCORES}"""


def roc_curve_thinned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the ROC curve to about 1,000 exact points for plotting, at any data size."""
    return curves.thinned_roc_points(load(spark, data_dir, SCORE_LOG), points=1_000)


def threshold_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 at every distinct score."""
    return curves.precision_recall_points(load(spark, data_dir, SCORE_LOG))


THRESHOLD_CURVES_SQL = f"""
SELECT threshold, tp + fp AS flagged, "precision", tpr AS recall, f1 FROM {_CURVE_POINTS_SQL}"""


def choose_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select thresholds for the best F1 and the best recall at three false positive rate limits."""
    return curves.operating_points(load(spark, data_dir, SCORE_LOG))


CHOOSE_THRESHOLDS_SQL = f"""
SELECT goal, threshold, tp, fp, tpr, fpr, f1
FROM (VALUES ('max_f1', 1), ('fpr_0.001', 0.001), ('fpr_0.01', 0.01), ('fpr_0.05', 0.05))
     AS goals(goal, budget)
JOIN {_CURVE_POINTS_SQL} ON fp <= budget * honest AND frauds > 0 AND honest > 0
QUALIFY row_number() OVER (
    PARTITION BY goal ORDER BY IF(goal = 'max_f1', f1, tp) DESC, threshold DESC) = 1"""


def savings_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute caught, missed and false positive amounts at each threshold from 0% to 100%."""
    return decisions.compute_threshold_savings(load(spark, data_dir, SCORE_LOG))


SAVINGS_BY_THRESHOLD_SQL = f"""
SELECT threshold_pct, count(*) FILTER (flagged AND label = 1) AS tp,
       count(*) FILTER (flagged AND label = 0) AS fp,
       coalesce(sum(amount) FILTER (flagged AND label = 1), 0) AS caught_amount,
       coalesce(sum(amount) FILTER (flagged AND label = 0), 0) AS false_alarm_amount,
       coalesce(sum(amount) FILTER (NOT flagged AND label = 1), 0) AS missed_amount
FROM (SELECT i::INT AS threshold_pct, label, score > i / 100 AS flagged,
             IF(isfinite(amt), amt, NULL) AS amount
      FROM range(101) AS percents(i) LEFT JOIN {sql.LABELLED_SCORES} ON true)
GROUP BY threshold_pct"""


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scores with observed fraud rates. Training on balanced classes inflates scores."""
    return decisions.compute_calibration(load(spark, data_dir, SCORE_LOG))


SCORE_CALIBRATION_SQL = f"""
SELECT least(floor(score * 10), 9)::INT AS bin, count(*) AS n, sum(label)::BIGINT AS frauds,
       avg(score) AS mean_score, avg(label) AS rate, avg((score - label) ^ 2) AS brier
FROM {sql.LABELLED_SCORES} WHERE score BETWEEN 0 AND 1 GROUP BY bin"""


def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a calibration, then map each score to a fraud probability and expected loss."""
    scored_df = load(spark, data_dir, SCORE_LOG)
    path = new_scratch_path(spark, "calibration")
    Calibration.fit(scored_df).publish(spark, path)
    return Calibration.load(spark, path).apply(
        scored_df.select("row_id", "amt", "label", "score")
    )

"""Data profiling queries for exploring the training and test sets before model training."""

from pyspark.sql import DataFrame, SparkSession

from cardsift.operators import distributions, profile
from cardsift.operators.curves import feature_areas
from cardsift.operators.drift import compute_numeric_drift, union_train_test
from cardsift.operators.features import add_time_features
from cardsift.plans import sql_parts as sql
from cardsift.plans.tables import TEST, TRAIN, load
from cardsift.schemas import LABEL, MEASURE_COLUMNS, RAW_FEATURES, TRANSACTIONS

_TEXT_COLUMNS = [
    field.name for field in TRANSACTIONS if field.dataType.simpleString() == "string"
]
_NUMERIC_COLUMNS = [
    name for name in TRANSACTIONS.names if name not in (*_TEXT_COLUMNS, "dob")
]
_PLOT_COLUMNS = (*MEASURE_COLUMNS, LABEL)


def _finite_sql(table: str) -> str:
    return f"(SELECT *, {{c}}::DOUBLE AS x FROM {table} WHERE isfinite({{c}}::DOUBLE))"


_PLOTTED_VALUES_SQL = sql.union_over_columns(
    _PLOT_COLUMNS, f"SELECT row_id, '{{c}}' AS col_name, x FROM {_finite_sql(TRAIN)}"
)
_BINNED_SQL = f"""(
    SELECT *, min(x) OVER col AS low, max(x) OVER col - low AS width,
           IF(width = 0, 0, least(floor(20 * (x - low) / nullif(width, 0)), 19))::INT AS bin
    FROM {_PLOTTED_VALUES_SQL} WINDOW col AS (PARTITION BY col_name))"""


def profile_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, moments, ranges and approximate quartiles per dataset and numeric column."""
    dfs = (load(spark, data_dir, table) for table in (TRAIN, TEST))
    return union_train_test(*(profile.summarize(df, _NUMERIC_COLUMNS) for df in dfs))


def summary_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the non-null count, minimum and maximum per dataset and string column."""
    dfs = (load(spark, data_dir, table) for table in (TRAIN, TEST))
    return union_train_test(*(profile.summarize_text(df, _TEXT_COLUMNS) for df in dfs))


SUMMARY_TEXT_COLUMNS_SQL = "SELECT * FROM " + sql.union_over_columns(
    _TEXT_COLUMNS,
    f"""SELECT dataset, '{{c}}' AS col_name, count("{{c}}") AS n,
               min("{{c}}") AS min_value, max("{{c}}") AS max_value
        FROM (VALUES ('train'), ('test')) AS files(dataset)
        LEFT JOIN {sql.ALL_TRANSACTIONS} USING (dataset) GROUP BY dataset""",
)


def describe_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moments, ranges and exact interpolated quartiles of the raw features and label."""
    return profile.describe(load(spark, data_dir, TRAIN), (*RAW_FEATURES, LABEL))


DESCRIBE_EXACT_SQL = "SELECT * FROM " + sql.union_over_columns(
    (*RAW_FEATURES, LABEL),
    f"""SELECT '{{c}}' AS col_name, count(x) AS n, avg(x) AS mean, stddev_samp(x - low) AS stddev,
               min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
               quantile_cont(x, 0.75) AS p75, max(x) AS max_value
        FROM (SELECT x, min(x) OVER () AS low FROM {_finite_sql(TRAIN)})""",
)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values in each training column, and unreadable times under the name ``newtime``."""
    train_df = add_time_features(load(spark, data_dir, TRAIN))
    return profile.count_missing_values(
        train_df.drop("is_weekend", "hours", "time_period")
    )


NULL_COUNTS_SQL = (
    f"WITH timed AS {sql.with_time_features(TRAIN)} SELECT * FROM "
    + sql.union_over_columns(
        (*TRANSACTIONS.names, "newtime"),
        """SELECT '{c}' AS col_name, count(*) AS n_missing FROM timed
       WHERE "{c}" IS NULL OR typeof("{c}") = 'DOUBLE' AND contains("{c}"::VARCHAR, 'nan')""",
    )
)


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of training rows with each label."""
    return profile.count_by_label(load(spark, data_dir, TRAIN))


CLASS_COUNTS_SQL = (
    "SELECT is_fraud, count(*) AS n FROM train_transactions GROUP BY is_fraud"
)


def class_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training set's legitimate-to-fraud ratio, which shows how much to oversample."""
    return profile.compute_class_imbalance(load(spark, data_dir, TRAIN))


CLASS_IMBALANCE_SQL = """
SELECT count(*) FILTER (is_fraud = 0) AS major, count(*) FILTER (is_fraud = 1) AS minor,
       major // nullif(minor, 0) AS ratio
FROM train_transactions"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations of the numeric measures and the label."""
    return distributions.compute_correlations(
        load(spark, data_dir, TRAIN), _PLOT_COLUMNS
    )


CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) AS n,
               IF(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS r
        FROM train_transactions WHERE isfinite({a}::DOUBLE) AND isfinite({b}::DOUBLE)"""
    for a in _PLOT_COLUMNS
    for b in _PLOT_COLUMNS
)


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bin histogram of each numeric measure and the label."""
    return distributions.compute_histograms(load(spark, data_dir, TRAIN), _PLOT_COLUMNS)


NUMERIC_HISTOGRAMS_SQL = f"""
SELECT col_name, bin, low + bin * width / 20 AS lo, low + (bin + 1) * width / 20 AS hi,
       count(*) AS n
FROM {_BINNED_SQL} GROUP BY ALL"""


def pair_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram per pair of numeric columns, as bounded-size input for a pair plot."""
    return distributions.compute_joint_histograms(
        load(spark, data_dir, TRAIN), _PLOT_COLUMNS
    )


PAIR_HISTOGRAMS_SQL = f"""
WITH binned AS (SELECT *, list_position({list(_PLOT_COLUMNS)}, col_name) AS place FROM {_BINNED_SQL})
SELECT a.col_name AS col_a, b.col_name AS col_b, a.bin AS bin_a, b.bin AS bin_b, count(*) AS n
FROM binned a JOIN binned b ON a.row_id = b.row_id AND a.place < b.place GROUP BY ALL"""


def amount_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, median, maximum and total amount per shopping category."""
    return profile.summarize_amounts(load(spark, data_dir, TRAIN), "category")


AMOUNT_BY_CATEGORY_SQL = """
SELECT category, count(*) AS n, min(amt) AS min_amount, median(amt) AS median_amount,
       max(amt) AS max_amount, sum(amt) AS total_amount
FROM train_transactions WHERE isfinite(amt) GROUP BY category"""


def approx_cards_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct counts of all cards and of defrauded cards per category."""
    return profile.approx_distinct_cards(load(spark, data_dir, TRAIN), "category")


def approx_amount_quantiles_by_merchant(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Estimate each merchant's p50, p90 and p99 amounts using quantile sketches."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return profile.approx_amount_quantiles(
        load(spark, data_dir, TRAIN), "merchant", quantiles
    )


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate ROC AUC of each numeric measure against the fraud label."""
    return feature_areas(load(spark, data_dir, TRAIN), MEASURE_COLUMNS, LABEL)


SINGLE_FEATURE_AUC_SQL = "SELECT * FROM " + sql.union_over_columns(
    MEASURE_COLUMNS,
    f"""SELECT '{{c}}' AS col_name, count(*) AS n, count(*) FILTER (is_fraud = 1) AS frauds,
               {sql.auc_roc(LABEL)}
        FROM {sql.with_concordant_pairs(f"{_finite_sql(TRAIN)} WHERE is_fraud IN (0, 1)", "x", LABEL)}
    """,
)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric measure's distribution drift between the training and test sets."""
    return compute_numeric_drift(
        load(spark, data_dir, TRAIN), load(spark, data_dir, TEST), MEASURE_COLUMNS
    )


FEATURE_DRIFT_SQL = "SELECT * FROM " + sql.union_over_columns(
    MEASURE_COLUMNS,
    f"""SELECT '{{c}}' AS col_name, count(a) AS n_train, count(b) AS n_test,
               avg(a) AS mean_train, avg(b) AS mean_test, max(abs(share_a - share_b)) AS ks
        FROM (SELECT *, count(a) OVER (ORDER BY x) / nullif(count(a) OVER (), 0) AS share_a,
                        count(b) OVER (ORDER BY x) / nullif(count(b) OVER (), 0) AS share_b
              FROM (SELECT x, IF(dataset = 'train', x, NULL) AS a,
                              IF(dataset = 'test', x, NULL) AS b
                    FROM {_finite_sql(sql.ALL_TRANSACTIONS)}))""",
)

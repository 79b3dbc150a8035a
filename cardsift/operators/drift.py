"""Data drift and overlap between the training and test datasets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardsift.operators.columns import unpivot_finite_values, restore_column_names
from cardsift.operators.encoding import fit_frequency_codes
from cardsift.operators.running import add_running_totals
from cardsift.schemas import CATEGORICAL_COLUMNS


def union_train_test(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union both datasets, adding a leading ``dataset`` column of 'train' or 'test'."""
    return train.selectExpr("'train' AS dataset", "*").unionByName(
        test.selectExpr("'test' AS dataset", "*")
    )


def compute_numeric_drift(
    train: DataFrame, test: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute counts, means and the exact Kolmogorov-Smirnov distance ``ks`` per numeric column."""
    combined = union_train_test(train, test).withColumn(
        "in_train", expr("dataset = 'train'")
    )
    value_counts = (
        unpivot_finite_values(combined, columns, ["in_train"])
        .groupBy("col_index", "value")
        .agg(
            expr("count_if(in_train) AS train"), expr("count_if(NOT in_train) AS test")
        )
    )
    cdf_diff_sql = (
        "try_divide(running_train, total_train) - try_divide(running_test, total_test)"
    )
    drift_stats = (
        add_running_totals(value_counts, ["value"], ["train", "test"], ["col_index"])
        .groupBy("col_index")
        .agg(
            expr("sum(train) AS n_train"),
            expr("sum(test) AS n_test"),
            expr("try_divide(sum(value * train), sum(train)) AS mean_train"),
            expr("try_divide(sum(value * test), sum(test)) AS mean_test"),
            expr(f"max(abs({cdf_diff_sql})) AS ks"),
        )
    )
    return restore_column_names(drift_stats, columns).fillna(0, ["n_train", "n_test"])


def compute_encoding_drift(
    train: DataFrame, test: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Compare the code that each categorical value would get from either dataset.

    ``status`` is 'new', 'gone', 'same' or 'moved'. A model would misinterpret every 'moved' value
    if the encoding were refitted on the test dataset.
    """
    codes = fit_frequency_codes(union_train_test(train, test), columns, ["dataset"])
    comparison = codes.groupBy("col_name", "value").agg(
        expr("sum(IF(dataset = 'train', n, 0)) AS n_train"),
        expr("sum(IF(dataset = 'test', n, 0)) AS n_test"),
        expr("max(IF(dataset = 'train', code, NULL)) AS train_code"),
        expr("max(IF(dataset = 'test', code, NULL)) AS test_code"),
    )
    return comparison.selectExpr(
        "*",
        """CASE WHEN train_code IS NULL THEN 'new'
                WHEN test_code IS NULL THEN 'gone'
                WHEN train_code = test_code THEN 'same'
                ELSE 'moved' END AS status""",
    )


def find_duplicate_payments(train: DataFrame, test: DataFrame) -> DataFrame:
    """Find duplicate ``trans_num`` values, within one dataset or across both."""
    return (
        union_train_test(train, test)
        .filter("trans_num IS NOT NULL")
        .groupBy("trans_num")
        .agg(
            expr("count_if(dataset = 'train') AS n_train"),
            expr("count_if(dataset = 'test') AS n_test"),
        )
        .filter("n_train + n_test > 1")
        .selectExpr("*", "n_train > 0 AND n_test > 0 AS in_both")
    )

"""Data profiling: counts, moments, quantiles, missing values and class balance.

Numeric statistics exclude null, NaN and infinite values separately for each column.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, percentile_approx

from cardsift.functions.numeric import finite_or_null, is_binary, is_finite
from cardsift.functions.sql_text import quoted
from cardsift.operators.columns import (
    column_name_at,
    select_finite_values,
    unpivot_finite_values,
    restore_column_names,
    aggregate_per_column,
)
from cardsift.operators.quantiles import (
    quantile,
    compute_quantile_bounds,
    rank_distinct_values,
    clamp_to_quantile_bounds,
)
from cardsift.schemas import LABEL, ROW_ID

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4_000


def summarize(
    df: DataFrame, columns: Sequence[str], accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Compute counts, moments, range and approximate quartiles of numeric columns in one pass."""
    sketch = f"percentile_approx({{c}}, array{tuple(QUARTILES.values())}, {accuracy:d})"
    return aggregate_per_column(
        select_finite_values(df, columns),
        columns,
        n_rows="count(*)",
        n="count({c})",
        mean="avg({c})",
        # Force 0 for constant columns, where merging partial moments introduces rounding error.
        stddev="IF(count({c}) > 1 AND min({c}) = max({c}), 0D, stddev_samp({c}))",
        min_value="min({c})",
        **{name: f"{sketch}[{position}]" for position, name in enumerate(QUARTILES)},
        max_value="max({c})",
    )


def summarize_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the non-null count, minimum and maximum (by code point) of string columns."""
    return aggregate_per_column(
        df, columns, n="count({c})", min_value="min({c})", max_value="max({c})"
    )


def describe(
    df: DataFrame, columns: Sequence[str], by_label: str | None = None
) -> DataFrame:
    """Compute moments, range and exact, interpolated quartiles of numeric columns.

    The first pass finds the mean and narrow bounds around each quartile. The second sorts only the
    values within those bounds and computes the variance from mean-centred values, which is
    numerically stable even for tightly clustered 16-digit numbers.

    Args:
        by_label: a 0/1 column. If given, each class is described separately.
    """
    keys = [by_label] if by_label else []
    if by_label:
        df = df.filter(is_binary(by_label))
    values = unpivot_finite_values(df, columns, keys)
    group_by = [*keys, "col_index"]
    # Small enough to broadcast: one row per column and class.
    bounds = broadcast(
        compute_quantile_bounds(values, group_by, list(QUARTILES.values()))
    )
    clamped = values.join(bounds, group_by).select(
        *group_by,
        expr("value AS exact"),
        expr("value - mean AS offset"),
        clamp_to_quantile_bounds(len(QUARTILES)).alias("value"),
    )
    partial_aggs = [
        expr("min(exact) AS low"),
        expr("max(exact) AS high"),
        expr("sum(exact) AS total"),
        expr("sum(offset) AS offsets"),
        expr("sum(offset * offset) AS squares"),
    ]
    sum_sq_deviations = "IF(min(low) = max(high), 0D, abs(sum(squares) - pow(sum(offsets), 2) / sum(n)))"
    stats = (
        rank_distinct_values(clamped, group_by, partial_aggs)
        .groupBy(*group_by)
        .agg(
            expr("sum(n) AS n"),
            expr("sum(total) / sum(n) AS mean"),
            expr(f"sqrt(try_divide({sum_sq_deviations}, sum(n) - 1)) AS stddev"),
            expr("min(low) AS min_value"),
            *(quantile(q).alias(name) for name, q in QUARTILES.items()),
            expr("max(high) AS max_value"),
        )
    )
    if not by_label:
        return restore_column_names(stats, columns).fillna(0, ["n"])
    named_stats = stats.withColumn("col_index", column_name_at(columns, "col_index"))
    return named_stats.withColumnRenamed("col_index", "col_name")


def get_first_rows(df: DataFrame, count: int, id_col: str = ROW_ID) -> DataFrame:
    """Return the ``count`` rows with the lowest ids, which must be unique.

    The ids are collected first, so the other columns are read only from files containing those ids.
    """
    lowest_ids = df.select(id_col).orderBy(id_col).take(count)
    return df.filter(col(id_col) <= lowest_ids[-1][0]) if lowest_ids else df.limit(0)


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count the null or NaN values in each column."""
    missing_flags = [
        (
            f"{quoted(name)} IS NULL OR isnan({quoted(name)}) AS {quoted(name)}"
            if dtype in ("float", "double")
            else f"{quoted(name)} IS NULL AS {quoted(name)}"
        )
        for name, dtype in df.dtypes
    ]
    return aggregate_per_column(
        df.selectExpr(*missing_flags), df.columns, n_missing="count_if({c})"
    )


def count_by_label(df: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Count rows per label, including null and unexpected labels."""
    return df.groupBy(label_col).agg(expr("count(*) AS n"))


def compute_class_imbalance(df: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Return the non-fraud (``major``) and fraud (``minor``) counts and their floored ratio."""
    counts = df.selectExpr(
        f"count_if({quoted(label_col)} = 0) AS major",
        f"count_if({quoted(label_col)} = 1) AS minor",
    )
    return counts.selectExpr("*", "major DIV nullif(minor, 0) AS ratio")


def class_sizes(df: DataFrame, label_col: str = LABEL) -> tuple[int, int]:
    """Return the row counts for label 0 and label 1."""
    [counts] = compute_class_imbalance(df, label_col).collect()
    return counts.major, counts.minor


def summarize_amounts(df: DataFrame, key: str, amount_col: str = "amt") -> DataFrame:
    """Compute the count, minimum, exact median, maximum and sum of finite amounts per ``key``."""
    values = df.filter(is_finite(amount_col)).select(
        key, finite_or_null(amount_col).alias("value")
    )
    return (
        rank_distinct_values(values, [key])
        .groupBy(key)
        .agg(
            expr("sum(n) AS n"),
            expr("min(value) AS min_amount"),
            quantile(0.5).alias("median_amount"),
            expr("max(value) AS max_amount"),
            expr("sum(value * n) AS total_amount"),
        )
    )


def approx_amount_quantiles(
    df: DataFrame,
    key: str,
    quantiles: Mapping[str, float],
    amount_col: str = "amt",
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Compute the count, maximum and approximate ``quantiles`` of finite amounts per ``key``.

    Only sketches are shuffled, so key skew adds little cost.
    """
    sketch = percentile_approx(amount_col, list(quantiles.values()), accuracy)
    return (
        df.filter(is_finite(amount_col))
        .groupBy(key)
        .agg(
            expr("count(*) AS n"),
            *(sketch[position].alias(name) for position, name in enumerate(quantiles)),
            F.max(amount_col).alias("max_amount"),
        )
    )


def approx_distinct_cards(df: DataFrame, key: str, label_col: str = LABEL) -> DataFrame:
    """Count rows and estimate distinct cards and distinct defrauded cards per ``key``.

    A theta sketch is exact up to 2^14 cards and within about 1% beyond that. It depends only on
    the set of cards, not on row order or duplicates.
    """
    estimate_template = "theta_sketch_estimate(theta_sketch_agg({card}, 14)) AS {name}"
    return df.groupBy(key).agg(
        expr("count(*) AS n"),
        expr(estimate_template.format(card="cc_num", name="cards")),
        expr(
            estimate_template.format(
                card=f"IF({quoted(label_col)} = 1, cc_num, NULL)", name="fraud_cards"
            )
        ),
    )

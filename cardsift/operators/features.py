"""Build the numeric feature table from raw payments. Shared by training, testing and streaming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour

from cardsift.functions.clock import (
    DAY_PERIODS,
    HourRange,
    parse_time,
    time_period,
    weekend_flag,
)
from cardsift.functions.evaluation_order import evaluate_once
from cardsift.functions.numeric import finite_or_null_sql
from cardsift.functions.sql_text import quoted
from cardsift.operators.encoding import CategoryDictionaries
from cardsift.schemas import (
    FEATURE_TABLE,
    LABEL,
    MODEL_FEATURES,
    PAYMENT_TIME,
    RAW_FEATURES,
)
from cardsift.sources.workspace import materialize


def add_time_features(
    df: DataFrame,
    column: str = PAYMENT_TIME,
    periods: Sequence[HourRange] = DAY_PERIODS,
    layout: str | None = None,
) -> DataFrame:
    """Add the parsed timestamp ``newtime``, plus ``is_weekend``, ``hours`` and ``time_period``.

    An unparseable timestamp yields nulls and the fallback period.
    """
    return (
        df.withColumn("newtime", evaluate_once(parse_time(column, layout)))
        .withColumns({"is_weekend": weekend_flag("newtime"), "hours": hour("newtime")})
        .withColumn("time_period", time_period("hours", periods))
    )


def add_rejection_reason(
    payments: DataFrame, *, require_label: bool = False
) -> DataFrame:
    """Add the time features and a rejection ``reason``, which is null for valid payments.

    Labels other than 0 or 1 are set to null.

    Args:
        require_label: also reject payments without a valid label, as required for training.
    """
    label_sql = f"IF({LABEL} IN (0, 1), {LABEL}, NULL)"
    null_checks = {"unreadable time": "newtime"}
    null_checks |= {
        f"missing or non-finite {name}": finite_or_null_sql(name)
        for name in RAW_FEATURES
    }
    if require_label:
        null_checks["missing or invalid label"] = label_sql
    when_clauses = " ".join(
        f"WHEN {expr} IS NULL THEN '{reason}'" for reason, expr in null_checks.items()
    )
    return add_time_features(payments).withColumns(
        {LABEL: F.expr(label_sql), "reason": F.expr(f"CASE {when_clauses} END")}
    )


def build_feature_table(
    payments: DataFrame,
    dictionaries: CategoryDictionaries,
    *,
    require_label: bool = False,
) -> DataFrame:
    """Return each valid payment's id, features and label, without names, addresses or raw text."""
    valid_payments = add_rejection_reason(payments, require_label=require_label).filter(
        "reason IS NULL"
    )
    return dictionaries.encode(valid_payments).selectExpr(
        *map(quoted, FEATURE_TABLE.names)
    )


def fit_features(payments: DataFrame) -> tuple[CategoryDictionaries, DataFrame]:
    """Fit dictionaries on all training payments and materialize features for the valid ones."""
    dictionaries = CategoryDictionaries.fit(payments)
    features = build_feature_table(payments, dictionaries, require_label=True)
    return dictionaries, materialize(features, "features")


def build_validated_features(
    payments: DataFrame,
    dictionaries: CategoryDictionaries,
    *,
    require_label: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build the feature table, including invalid payments flagged with a rejection ``reason``.

    Invalid rows retain their raw timestamp and label as ``given_time`` and ``given_label``.
    The ``keep`` columns are passed through for all rows.
    """
    validated = add_rejection_reason(
        payments.withColumn("given_label", col(LABEL)), require_label=require_label
    )
    return dictionaries.encode(validated).selectExpr(
        *map(quoted, FEATURE_TABLE.names),
        *map(quoted, keep),
        "reason",
        f"IF(reason IS NULL, NULL, {PAYMENT_TIME}) AS given_time",
        "IF(reason IS NULL, NULL, given_label) AS given_label",
    )


def feature_array(features: Sequence[str] = MODEL_FEATURES) -> Column:
    """Assemble ``features``, in order, as unscaled doubles. Codes are not one-hot encoded."""
    return F.expr(f"array({', '.join(f'double({quoted(name)})' for name in features)})")

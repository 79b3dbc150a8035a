"""Expressions for numbers and binary labels that may be null, NaN, infinite or out of range."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from cardsift.functions.sql_text import double_literal, quoted

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def is_finite_sql(name: str) -> str:
    """Build SQL for :func:`is_finite`. Spark sorts NaN above infinity, so one check covers both."""
    return f"abs(double({quoted(name)})) < double('inf')"


def finite_or_null_sql(name: str) -> str:
    """Build SQL for :func:`finite_or_null`."""
    return f"IF({is_finite_sql(name)}, double({quoted(name)}), NULL)"


def is_finite(name: str) -> Column:
    """Return false for NaN and infinities, null for null, and true otherwise."""
    return expr(is_finite_sql(name))


def finite_or_null(name: str) -> Column:
    """Cast a column to double, replacing NaN and infinities with null so aggregates skip them."""
    return expr(finite_or_null_sql(name))


def is_binary(name: str) -> Column:
    """Check whether a label or prediction is 0 or 1."""
    # Adding 0 blocks predicate pushdown to the Parquet reader, which distinguishes -0.0 from 0.0.
    return expr(f"{quoted(name)} + 0 IN (0, 1)")


def sum_where(name: str, condition: str, *, empty: float | None = 0.0) -> Column:
    """Sum the finite values of a column over the rows that match a SQL ``condition``.

    The result is ``empty`` if there are no such values.
    """
    fallback = "NULL" if empty is None else double_literal(empty)
    return expr(
        f"coalesce(sum(IF({condition}, {finite_or_null_sql(name)}, NULL)), {fallback})"
    )


def equal_width_bin(name: str, low: float, high: float, num_bins: int) -> Column:
    """Return the zero-based bin index of a value in ``[low, high]``, or null if it isn't finite.

    The last bin includes ``high``. If ``low == high``, all finite values map to bin 0.
    """
    if low == high:
        return expr(f"IF({is_finite_sql(name)}, 0, NULL)")
    offset = f"double({quoted(name)}) - {double_literal(low)}"
    bin_index = f"floor({num_bins} * ({offset}) / {double_literal(high - low)})"
    return expr(
        f"IF({is_finite_sql(name)}, int(least({bin_index}, {num_bins - 1})), NULL)"
    )


def wilson_interval(
    events_col: str, trials_col: str, z: float = Z_95
) -> tuple[Column, Column]:
    """Return the lower and upper Wilson score bounds for the rate ``events_col / trials_col``.

    Unlike the normal approximation, the interval stays within [0, 1] and is wide for small samples,
    which matters when events are rare.
    """
    k = quoted(events_col)
    n = f"double({quoted(trials_col)})"
    z_sql = double_literal(z)
    centre = f"{k} + {z_sql} * {z_sql} / 2"
    margin = f"{z_sql} * sqrt({k} * ({n} - {k}) / {n} + {z_sql} * {z_sql} / 4)"
    denominator = f"({n} + {z_sql} * {z_sql})"
    return (
        expr(f"IF({k} = 0, 0D, ({centre} - {margin}) / {denominator})"),
        expr(f"IF({k} = {n}, 1D, ({centre} + {margin}) / {denominator})"),
    )

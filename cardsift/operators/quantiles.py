"""Exact quantiles for groups of any size.

Spark's built-in ``percentile`` holds all of a group's distinct values in one task's memory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cardsift.functions.sql_text import double_literal
from cardsift.operators.running import add_running_totals

# Order-preserving index of log-scale buckets, each about 0.1% wide. The offset makes the logarithm
# of any double positive. The full double range spans three million buckets, real data a few thousand.
_LOG_BUCKET_SQL = "IF(value = 0, 0, int(signum(value) * (ln(abs(value)) + 750) * 1024))"


def rank_distinct_values(
    values: DataFrame, group_by: Sequence[str], extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Return each distinct ``value`` per group with its count ``n``, ``running_n`` and ``total_n``.

    Args:
        extra_aggs: additional aggregates to compute for each distinct value.
    """
    counts = values.groupBy(*group_by, "value").agg(expr("count(*) AS n"), *extra_aggs)
    return add_running_totals(counts, ["value"], ["n"], group_by)


def quantile(q: float) -> Column:
    """Aggregate :func:`rank_distinct_values` to the interpolated value at rank ``q * (n - 1)``."""
    lower, upper = _adjacent_ranks_sql(q, "value", "value")
    return expr(
        f"{lower} + max({_quantile_position_sql(q)} - floor({_quantile_position_sql(q)})) * ({upper} - {lower})"
    )


def compute_quantile_bounds(
    values: DataFrame, group_by: Sequence[str], quantiles: Sequence[float]
) -> DataFrame:
    """Compute each group's ``mean`` and ``fences``, a lower and an upper bound for each quantile.

    A log-scale histogram locates the buckets containing each quantile without sorting the values.
    ``quantiles`` must be in ascending order.
    """
    histogram = values.groupBy(*group_by, expr(f"{_LOG_BUCKET_SQL} AS band")).agg(
        expr("count(*) AS n"),
        expr("sum(value) AS total"),
        expr("min(value) AS low"),
        expr("max(value) AS high"),
    )
    window = Window.partitionBy(*group_by)
    ranked = histogram.withColumns(
        {
            "running_n": F.sum("n").over(window.orderBy("band")),
            "total_n": F.sum("n").over(window),
        }
    )
    bounds_sql = ", ".join(
        bound for q in quantiles for bound in _adjacent_ranks_sql(q, "low", "high")
    )
    return ranked.groupBy(*group_by).agg(
        expr("sum(total) / sum(n) AS mean"), expr(f"array({bounds_sql}) AS fences")
    )


def clamp_to_quantile_bounds(quantile_count: int) -> Column:
    """Clamp ``value`` to an adjacent bound unless it lies within a pair of bounds in ``fences``.

    This preserves the sort order and every value that a quantile depends on, so the quantiles stay
    exact while few distinct values remain to be sorted.
    """
    last_idx = 2 * quantile_count - 1
    when_clauses = " ".join(
        f"WHEN value <= fences[{lower_idx + 1}] THEN greatest(value, fences[{lower_idx}])"
        for lower_idx in range(0, last_idx, 2)
    )
    return expr(f"CASE {when_clauses} ELSE fences[{last_idx}] END")


def _quantile_position_sql(q: float) -> str:
    return f"{double_literal(q)} * (total_n - 1)"


def _adjacent_ranks_sql(q: float, lower_col: str, upper_col: str) -> tuple[str, str]:
    """Return SQL aggregates for ``lower_col`` and ``upper_col`` at q's floor and ceiling ranks."""
    return (
        f"min(IF(running_n > floor({_quantile_position_sql(q)}), {lower_col}, NULL))",
        f"min(IF(running_n > ceil({_quantile_position_sql(q)}), {upper_col}, NULL))",
    )

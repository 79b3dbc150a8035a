"""Histograms and correlations for pair plots and heat maps."""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, expr

from cardsift.functions.evaluation_order import evaluate_once
from cardsift.functions.numeric import equal_width_bin
from cardsift.functions.sql_text import double_literal, quoted
from cardsift.operators.columns import (
    column_name_at,
    select_finite_values,
    aggregate_per_column,
)
from cardsift.sources.tables import create_small_dataframe

BINS = 20

ValueRange = tuple[float, float]


def compute_histograms(
    df: DataFrame, columns: Sequence[str], bins: int = BINS
) -> DataFrame:
    """Count the rows in each column's non-empty equal-width bins, with edges ``lo`` and ``hi``."""
    ranges = _compute_value_ranges(df, columns)
    counts = _count_cells(
        _bin_columns(df, ranges, bins), [quoted(name) for name in columns], bins
    )
    lows_sql = ", ".join(double_literal(low) for low, _ in ranges.values())
    widths_sql = ", ".join(double_literal(high - low) for low, high in ranges.values())
    edge_template = (
        f"array({lows_sql})[panel] + {{}} * array({widths_sql})[panel] / {bins}"
    )
    return counts.select(
        column_name_at(columns, "panel").alias("col_name"),
        expr("cell AS bin"),
        expr(edge_template.format("cell")).alias("lo"),
        expr(edge_template.format("(cell + 1)")).alias("hi"),
        "n",
    )


def compute_joint_histograms(
    df: DataFrame, columns: Sequence[str], bins: int = BINS
) -> DataFrame:
    """Count rows per non-empty 2D bin of each column pair, as in :func:`compute_histograms`."""
    pairs = list(combinations(columns, 2))
    cell_exprs = [f"{quoted(a)} * {bins} + {quoted(b)}" for a, b in pairs]
    counts = _count_cells(
        _bin_columns(df, _compute_value_ranges(df, columns), bins),
        cell_exprs,
        bins * bins,
    )
    return counts.select(
        column_name_at([a for a, _ in pairs], "panel").alias("col_a"),
        column_name_at([b for _, b in pairs], "panel").alias("col_b"),
        expr(f"int(cell DIV {bins}) AS bin_a"),
        expr(f"cell % {bins} AS bin_b"),
        "n",
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for every ordered column pair, over the ``n`` rows finite in both.

    ``r`` is null where either column is constant on those rows. Each unordered pair is computed
    once, in a single pass, so the matrix is exactly symmetric.
    """
    values = evaluate_once(array(*map(quoted, columns))).alias("row")
    pair_stats = (
        select_finite_values(df, columns)
        .select(values)
        .selectExpr("row", "posexplode(row) AS (a, x)")
        .filter("x IS NOT NULL")
        .selectExpr("a", "x", "posexplode(row) AS (b, y)")
        .filter("a <= b AND y IS NOT NULL")
        .groupBy(expr(f"a * {len(columns)} + b AS pair"))
        .agg(
            expr("count(*) AS n"),
            expr("min(x) < max(x) AND min(y) < max(y) AS varies"),
            expr("try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)) AS r"),
        )
    )
    pairs = product(enumerate(columns), repeat=2)
    matrix = create_small_dataframe(
        df.sparkSession,
        [
            (left, right, min(a, b) * len(columns) + max(a, b))
            for (a, left), (b, right) in pairs
        ],
        "col_a string, col_b string, pair int",
    )
    # Safe to broadcast: there is only one row of statistics per column pair.
    return matrix.join(broadcast(pair_stats), "pair", "left").selectExpr(
        "col_a",
        "col_b",
        "coalesce(n, 0) AS n",
        "IF(varies, IF(col_a = col_b OR abs(r) > 1, signum(r), r), NULL) AS r",
    )


def _compute_value_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ValueRange]:
    """Return the minimum and maximum finite value of each column; both are 0 if it has none."""
    bounds = aggregate_per_column(
        select_finite_values(df, columns),
        columns,
        low="nvl(min({c}), 0D)",
        high="nvl(max({c}), 0D)",
    )
    return {row.col_name: (row.low, row.high) for row in bounds.collect()}


def _bin_columns(df: DataFrame, ranges: dict[str, ValueRange], bins: int) -> DataFrame:
    return df.select(
        *(equal_width_bin(name, *ranges[name], bins).alias(name) for name in ranges)
    )


def _count_cells(
    df: DataFrame, cell_exprs: Sequence[str], cells_per_panel: int
) -> DataFrame:
    """Count rows per ``panel`` (an index into ``cell_exprs``) and its non-null ``cell`` value.

    The two are packed into one integer, which is the cheapest grouping key for Spark.
    """
    keys_sql = ", ".join(
        f"{panel * cells_per_panel} + {cell}" for panel, cell in enumerate(cell_exprs)
    )
    counts = df.selectExpr(f"explode(array({keys_sql})) AS key").groupBy("key").count()
    return counts.filter("key IS NOT NULL").selectExpr(
        f"key DIV {cells_per_panel} AS panel",
        f"key % {cells_per_panel} AS cell",
        "count AS n",
    )

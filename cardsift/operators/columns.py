"""Helpers for processing many columns in a single scan, with one result row per column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, inline

from cardsift.functions.numeric import finite_or_null_sql
from cardsift.functions.sql_text import quoted, text_literal


def select_finite_values(
    df: DataFrame, columns: Sequence[str], passthrough: Sequence[str] = ()
) -> DataFrame:
    """Select ``passthrough`` unchanged and ``columns`` as doubles, nulling non-finite values."""
    finite_exprs = (f"{finite_or_null_sql(name)} AS {quoted(name)}" for name in columns)
    return df.selectExpr(*map(quoted, passthrough), *finite_exprs)


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    group_by: Sequence[str] = (),
    **statistics: str,
) -> DataFrame:
    """Compute statistics in a single aggregation, returning one row per group and ``col_name``.

    Args:
        statistics: SQL aggregates by output name, where ``{c}`` is a placeholder for the column.
    """
    template = ", ".join(f"{sql} AS {name}" for name, sql in statistics.items())
    structs_sql = ", ".join(
        f"struct({text_literal(name)} AS col_name, {template.format(c=quoted(name))})"
        for name in columns
    )
    aggregated = df.groupBy(*group_by).agg(expr(f"array({structs_sql}) AS _records"))
    return aggregated.select(*group_by, inline("_records"))


def unpivot_finite_values(
    df: DataFrame, columns: Sequence[str], passthrough: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per finite value: ``passthrough``, ``col_index`` and a double ``value``.

    An index is much cheaper to group by than a name; :func:`restore_column_names` maps it back.
    """
    values_sql = ", ".join(finite_or_null_sql(name) for name in columns)
    explode_sql = f"posexplode(array({values_sql})) AS (col_index, value)"
    return df.selectExpr(*map(quoted, passthrough), explode_sql).filter(
        "value IS NOT NULL"
    )


def column_name_at(columns: Sequence[str], index_sql: str) -> Column:
    """Look up the column name at the position given by the SQL expression ``index_sql``."""
    return expr(f"array({', '.join(map(text_literal, columns))})[{index_sql}]")


def restore_column_names(results: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``col_index`` with ``col_name``, adding a row of nulls for each missing column."""
    name_lookup = results.sparkSession.range(len(columns), numPartitions=1).select(
        expr("int(id) AS col_index"), column_name_at(columns, "id").alias("col_name")
    )
    return name_lookup.join(broadcast(results), "col_index", "left").drop("col_index")

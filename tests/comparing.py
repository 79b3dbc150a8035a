"""Helpers for comparing Spark results against DuckDB and against each other."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cardsift.plans.tables import SCHEMAS, get_table_path


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = get_table_path(str(data_dir), table)
        connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{path}')")
    return connection


def assert_matches_sql(
    result: DataFrame | pa.Table, sql: str, data_dir: str | Path
) -> None:
    """Assert that ``result`` matches the column names, types and rows of a DuckDB query."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = pa.table(connect_duckdb(data_dir).sql(sql))
    assert [(f.name, _type_name(f.type)) for f in actual.schema] == [
        (f.name, _type_name(f.type)) for f in expected.schema
    ]
    assert_same_rows(actual, expected)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match within float tolerance, ignoring order but counting duplicates."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected):
        assert _is_close(left, right), f"{left} != {right}"


def to_sorted_rows(table: DataFrame | pa.Table | list) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        map(tuple, table), key=lambda row: [_sort_key(value) for value in row]
    )


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def _type_name(arrow_type: pa.DataType) -> str:
    return (
        f"list of {arrow_type.value_type}"
        if pa.types.is_list(arrow_type)
        else str(arrow_type)
    )


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    return (2,) if value != value else (1, value)


def _is_close(left, right) -> bool:
    if isinstance(left, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and right is not None:
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right

"""Parse the lines of CSV exports into typed transactions, assigning a status to every line.

The input of each function has one row per line, with the columns ``file_name`` and ``line``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    min_by,
    size,
    split,
    struct,
    when,
)

from cardsift.functions.csv_text import TYPE_PATTERNS, field_value_sql, split_fields
from cardsift.functions.evaluation_order import evaluate_once
from cardsift.functions.sql_text import quoted
from cardsift.schemas import LABEL, PAYMENT_TIME, TRANSACTIONS

STATUSES = ("skipped", "bad_shape", "bad_value", "accepted")

_WIDTH = len(TRANSACTIONS)
# An export leaves the name of its first column, the row index, blank.
_IS_HEADER = f"startswith(line, ',{PAYMENT_TIME},')"
_IS_SKIPPED = f"line = '' OR {_IS_HEADER}"
_PATTERN_OVERRIDES = {LABEL: "[01]"}


def parse_lines(
    lines: DataFrame, *, keep_skipped: bool = True, carry: Sequence[str] = ()
) -> DataFrame:
    """Parse each line into typed values, a ``status`` and, for invalid lines, a ``reason``.

    Headers and empty lines are ``skipped``. A stray quote or a wrong number of fields is a
    ``bad_shape``, and a field that is invalid for its column is a ``bad_value``. All other lines
    are ``accepted``, with empty fields as nulls. The ``carry`` columns are passed through.
    """
    if not keep_skipped:
        lines = lines.filter(f"NOT ({_IS_SKIPPED})")
    value_exprs, error_cases = [], []
    for position, column in enumerate(TRANSACTIONS):
        field_sql = f"get(fields, {position})"
        data_type = column.dataType.simpleString()
        value_sql = field_value_sql(
            field_sql, data_type, _PATTERN_OVERRIDES.get(column.name)
        )
        value_exprs.append(f"{value_sql} AS {quoted(column.name)}")
        if data_type != "string":
            error_cases.append(
                f"WHEN {quoted(column.name)} IS NULL AND {field_sql} != '' THEN 'invalid {column.name}'"
            )
    parsed = (
        _with_fields(lines)
        .selectExpr("file_name", "line", *carry, "fields", *value_exprs)
        .withColumn("misfit", evaluate_once(expr(f"CASE {' '.join(error_cases)} END")))
    )
    return parsed.selectExpr(
        "* EXCEPT (fields, misfit)",
        f"""CASE WHEN {_IS_SKIPPED} THEN 'skipped'
                 WHEN fields IS NULL OR size(fields) != {_WIDTH} THEN 'bad_shape'
                 WHEN misfit IS NOT NULL THEN 'bad_value'
                 ELSE 'accepted' END AS status""",
        f"""CASE WHEN {_IS_SKIPPED} THEN NULL
                 WHEN fields IS NULL THEN 'stray quote'
                 WHEN size(fields) != {_WIDTH} THEN size(fields) || ' fields instead of {_WIDTH}'
                 ELSE misfit END AS reason""",
    )


def get_accepted_transactions(lines: DataFrame) -> DataFrame:
    """Return the transactions parsed from the accepted lines."""
    return parse_lines(lines).filter("status = 'accepted'").select(*TRANSACTIONS.names)


def audit_lines(lines: DataFrame) -> DataFrame:
    """Count the lines of each file, in total and per status."""
    status_counts = (
        expr(f"count_if(status = '{status}') AS n_{status}") for status in STATUSES
    )
    return (
        parse_lines(lines)
        .groupBy("file_name")
        .agg(expr("count(*) AS n_lines"), *status_counts)
    )


def find_invalid_headers(lines: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Find files that don't start with the transactions header, or have a different one later.

    Returns:
        ``file_name`` and the offending line's column ``names``, excluding the index column.
    """

    def parse_header(line_col: str) -> Column:
        fields = coalesce(split_fields(line_col), split(line_col, ","))
        return F.slice(fields, 2, size(fields))

    def is_invalid_header(line_col: str) -> Column:
        return parse_header(line_col) != lit(TRANSACTIONS.names[1:])

    headers = (
        lines.filter("line != ''")
        .groupBy("file_name")
        .agg(
            min_by("line", struct(*order_by)).alias("opening"),
            F.max(
                when(expr(_IS_HEADER) & is_invalid_header("line"), col("line"))
            ).alias("later"),
        )
        .withColumn("header", coalesce("later", "opening"))
    )
    return headers.filter(is_invalid_header("header")).select(
        "file_name", parse_header("header").alias("names")
    )


def infer_columns(lines: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Infer each file's schema: the name, narrowest type and non-empty value count per column.

    Only well-formed data lines are considered. Names come from a file's first header.

    Args:
        order_by: the columns that define the line order within a file.
    """
    # One bit per type. A bitwise AND over a column leaves the types that match all of its values.
    type_bits = {
        data_type: 1 << position for position, data_type in enumerate(TYPE_PATTERNS)
    }
    bigint_mask = type_bits["bigint"] | type_bits["double"]
    other_type_cases = " ".join(
        f"WHEN {field_value_sql('field', data_type)} IS NOT NULL THEN {type_bits[data_type]}"
        for data_type in ("double", "date", "timestamp")
    )
    # Failed casts are slow, so check the int range instead. Numbers and dates all sort before ':'.
    type_mask_sql = f"""CASE WHEN field = '' THEN NULL
                       WHEN whole BETWEEN {-(2**31)} AND {2**31 - 1} THEN {type_bits["int"] | bigint_mask}
                       WHEN whole IS NOT NULL THEN {bigint_mask}
                       WHEN field >= ':' AND field != 'NaN' THEN 0
                       {other_type_cases} ELSE 0 END"""
    narrowest_type_cases = " ".join(
        f"WHEN (fits & {bit}) != 0 THEN '{data_type}'"
        for data_type, bit in type_bits.items()
    )
    column_stats = (
        _with_fields(lines)
        .filter(f"NOT {_IS_HEADER} AND size(fields) = {_WIDTH}")
        .selectExpr("file_name", "posexplode(fields) AS (col_index, field)")
        .withColumn("whole", expr(field_value_sql("field", "bigint")))
        .groupBy("file_name", "col_index")
        .agg(
            expr(f"bit_and({type_mask_sql}) AS fits"),
            expr("count_if(field != '') AS n"),
        )
    )
    headers = (
        lines.filter(_IS_HEADER)
        .groupBy("file_name")
        .agg(min_by("line", struct(*order_by)).alias("line"))
        .select(
            "file_name",
            coalesce(split_fields("line"), split("line", ",")).alias("names"),
        )
    )
    name_sql = field_value_sql("get(names, col_index)", "string")
    return column_stats.join(headers, "file_name", "left").selectExpr(
        "file_name",
        "col_index",
        f"coalesce({name_sql}, '_c' || col_index) AS col_name",
        f"CASE {narrowest_type_cases} ELSE 'string' END AS data_type",
        "n",
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("fields", evaluate_once(split_fields("line")))

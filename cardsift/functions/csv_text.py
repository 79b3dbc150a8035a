"""Expressions for strict CSV field parsing.

Spark's CSV reader tolerates malformed quotes and accepts padded or signed numbers. That is too
permissive for financial data, so exports are split and cast with these expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from cardsift.functions.sql_text import quoted, text_literal

# Possessive quantifiers avoid backtracking, regardless of field length.
_UNQUOTED_FIELD = r'[^",]*+'
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|{_UNQUOTED_FIELD})'
_VALID_CSV_LINE = rf"^{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_CONTENT = rf'"?((?<="){_QUOTED_CONTENT}|{_UNQUOTED_FIELD})"?,'

# Accepted format for each data type, narrowest type first.
TYPE_PATTERNS = {
    "int": r"-?\d+",
    "bigint": r"-?\d+",
    "double": r"-?\d+(?:\.\d+)?(?:[eE][-+]?\d+)?|NaN",
    "date": r"(?!0000)\d{4}-\d\d-\d\d",
    "timestamp": r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
}


def split_fields(line_col: str) -> Column:
    """Split a CSV line into fields without enclosing quotes; return null if quoting is malformed.

    Embedded quotes remain doubled; :func:`field_value_sql` unescapes them.
    """
    line = quoted(line_col)
    return expr(
        f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
                 WHEN {line} RLIKE {text_literal(_VALID_CSV_LINE)}
                 THEN regexp_extract_all({line} || ',', {text_literal(_FIELD_CONTENT)}, 1) END"""
    )


def field_value_sql(field: str, kind: str, pattern: str | None = None) -> str:
    """Build SQL that casts a field to type ``kind``, yielding null if it is empty or invalid.

    Args:
        field: SQL expression for one element of :func:`split_fields`.
        kind: ``"string"`` or a key of ``TYPE_PATTERNS``.
        pattern: a stricter regex that overrides the type's default.
    """
    if kind == "string":
        return f"""IF({field} = '', NULL, replace({field}, '""', '"'))"""
    anchored_pattern = text_literal(rf"^(?:{pattern or TYPE_PATTERNS[kind]})\z")
    target_type = "timestamp_ntz" if kind == "timestamp" else kind
    return f"IF({field} RLIKE {anchored_pattern}, try_cast({field} AS {target_type}), NULL)"

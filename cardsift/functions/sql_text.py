"""Format identifiers and literals for Spark SQL.

Expressions that repeat across many columns are built as SQL strings. A SQL expression takes one
JVM call, while the same tree built with the Column API takes several calls per node.
"""


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_literal(value: float) -> str:
    """Format a number as a full-precision SQL double. A bare ``0.1`` would parse as a decimal."""
    return f"double('{float(value)!r}')"

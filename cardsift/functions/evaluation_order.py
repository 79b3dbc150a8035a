"""Prevent the optimizer from duplicating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Evaluate ``expr`` once per row. Use the result as a top-level column in a ``select``.

    Predicate pushdown inlines a projected expression into the filter once per reference. Spark
    can't push the filter through a generator, so this explodes a single-element array.
    """
    return explode(array(expr))

"""Registry of built-in queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardsift.plans import (
    balancing,
    cards,
    evaluation,
    features,
    loading,
    profiling,
    segments,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    loading,
    profiling,
    segments,
    cards,
    features,
    balancing,
    training,
    evaluation,
    streams,
)

# Every public function defined in these modules is registered as a query.
QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

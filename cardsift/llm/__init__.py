"""Prepare a text corpus for language-model training: extract, filter, deduplicate and pack.

Operators read the ``doc_id`` and ``text`` columns. Per-document operators preserve all input rows
and columns, but overwrite any column that has the same name as an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

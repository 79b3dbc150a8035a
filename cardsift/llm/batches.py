"""Apply vectorized functions to a text column in size-limited batches."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, inline, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from cardsift.functions.sql_text import quoted
from cardsift.llm.texts import Texts

# Intermediate arrays are about 30x the size of the input, so keep slices small for cache locality.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 13
# Sending a batch to Python keeps several copies of it in memory, all outside the executor heap.
ARROW_BATCH_BYTES = 8_000_000
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, np.ndarray | pa.Array | Sequence]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    Spark reads the setting at execution time, so it is left in place. Rows are never split.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)


def iter_text_slices(
    column: pa.Array, limit: int = SLICE_BYTES
) -> Iterator[tuple[int, Texts]]:
    """Yield ``(row_offset, texts)`` slices of about ``limit`` bytes, split on row boundaries."""
    sizes = np.maximum(
        pc.binary_length(column).fill_null(0).to_numpy(), limit // SLICE_ROWS + 1
    )
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes, dtype=np.int64) // limit, prepend=-1)
    )
    # Arrow's default allocator retains much of its freed memory, even after release_unused().
    original_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        for start, end in pairwise([*starts.tolist(), len(column)]):
            yield start, Texts.of(column[start:end])
    finally:
        pa.set_memory_pool(original_pool)
    # Python workers are reused across tasks and would otherwise stay at their peak memory usage.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch by selecting, ordering and casting ``columns`` to match ``schema``."""
    return pa.record_batch(
        [_to_arrow_array(columns[field.name], field.type) for field in schema], schema
    )


def _to_arrow_array(
    values: np.ndarray | pa.Array | Sequence, kind: pa.DataType
) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def sanitize_utf8(name: str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(col(name).cast("string"))


def map_texts(
    func: Callable[[Texts], Columns],
    schema: str,
    source: str = "text",
    limit: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to produce one struct per text. Only the text column is sent to Python."""
    batch_schema = arrow_schema(schema)

    @arrow_udf(StructType.fromDDL(schema))
    def analyse(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for _, texts in iter_text_slices(column, limit):
                yield to_record_batch(func(texts), batch_schema).to_struct_array()

    return analyse(sanitize_utf8(source))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing existing columns with the same names."""
    limit_arrow_batch_size(df.sparkSession)
    field_names = {name.lower() for name in df.select(struct).schema[0].dataType.names}
    passthrough_cols = (
        quoted(name) for name in df.columns if name.lower() not in field_names
    )
    # The generator blocks predicate pushdown, which would re-evaluate the struct expression.
    return df.select(*passthrough_cols, inline(array(struct)))


def explode_texts(
    df: DataFrame,
    func: Callable[[Texts], tuple[np.ndarray, Columns]],
    schema: str,
    limit: int = SLICE_BYTES,
    source: str = "text",
) -> DataFrame:
    """Explode each text into zero or more rows, dropping ``source`` and repeating other columns.

    ``func`` returns the index of the input text for each output row, and the new columns.
    The ``source`` column may also be binary.
    """
    limit_arrow_batch_size(df.sparkSession)
    base_schema = df.drop(source).schema
    output_schema = StructType(base_schema.fields + StructType.fromDDL(schema).fields)
    batch_schema = to_arrow_schema(output_schema)

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, texts in iter_text_slices(batch[source], limit):
                indices, columns = func(texts)
                repeated = {
                    name: batch[name].take(indices + offset)
                    for name in base_schema.names
                }
                yield to_record_batch({**repeated, **columns}, batch_schema)

    if df.schema[source].dataType != BinaryType():
        df = df.withColumn(source, sanitize_utf8(source))
    return df.mapInArrow(explode, output_schema)

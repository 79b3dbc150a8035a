"""Helpers to read and write Parquet tables and create small DataFrames from in-memory rows."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsift.schemas import conform_to_schema
from cardsift.sources.screened import drop_quarantined_rows

# Default file count for exported tables. When read as a stream, each file is one micro-batch.
MAX_FILES = 100


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory, drop quarantined rows, and validate against ``schema``."""
    return conform_to_schema(
        drop_quarantined_rows(spark.read.parquet(path)), schema, path
    )


def write_table(
    df: DataFrame, path: str, max_files: int | None = None, *, spread: bool = False
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return a DataFrame that reads it back.

    Args:
        max_files: the maximum number of output files. This also limits write parallelism, so
            increase or omit it for very large tables.
        spread: repartition the rows evenly across ``max_files`` files. Otherwise partitions are
            coalesced, which avoids a shuffle but may produce fewer files.
    """
    options = {}
    if max_files is not None:
        df = df.repartition(max_files) if spread else df.coalesce(max_files)
        options["maxRecordsPerFile"] = 0
    df.write.mode("overwrite").options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )

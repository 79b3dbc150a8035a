"""Parquet directories hash-bucketed by a key, so that joins on that key avoid a shuffle.

Spark stores bucketing metadata only in its catalog. Each directory is therefore registered as an
external table just long enough to plan a read or a write. Dropping the table keeps its files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardsift.functions.sql_text import quoted, text_literal
from cardsift.sources import filesystem


def write_buckets(df: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Overwrite ``path`` with bucketed Parquet. Each partition of ``df`` should hold one bucket."""
    with _temporary_table_name(df.sparkSession) as name:
        writer = df.write.bucketBy(num_buckets, key).format("parquet").mode("overwrite")
        writer.option(
            "path", filesystem.qualify_path(df.sparkSession, path)
        ).saveAsTable(name)


def read_buckets(
    spark: SparkSession, path: str, schema: StructType, key: str, num_buckets: int
) -> DataFrame:
    """Read data written by :func:`write_buckets` with the same ``key`` and ``num_buckets``."""
    with _temporary_table_name(spark) as name:
        spark.sql(f"""CREATE TABLE {name} ({schema.toDDL()}) USING parquet
                CLUSTERED BY ({quoted(key)}) INTO {num_buckets:d} BUCKETS
                LOCATION {text_literal(filesystem.qualify_path(spark, path))}""")
        return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"cardsift_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")

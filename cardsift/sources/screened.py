"""A Parquet table that stores valid and quarantined rows in separate partitions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import IntegerType, StructField, StructType

from cardsift.schemas import REASON_FIELD

# Partitioned writes sort each task's rows by this column. An integer type enables radix sort.
_PARTITION_FIELD = StructField("quarantined", IntegerType())


@dataclass(frozen=True)
class ScreenedTable:
    """A Parquet table with one partition for accepted rows and one for quarantined rows.

    Both partitions are written in a single pass and commit, so they stay consistent. A row is
    quarantined if its ``reason`` is not null.

    Attributes:
        columns: the schema of accepted rows.
        evidence: the schema of quarantined rows, excluding ``reason``.
    """

    spark: SparkSession
    path: str
    columns: StructType
    evidence: StructType

    def write(self, df: DataFrame, path: str | None = None) -> None:
        """Overwrite both partitions with ``df`` at ``path``, which defaults to the table's path."""
        writer = (
            _add_partition_column(df)
            .write.partitionBy(_PARTITION_FIELD.name)
            .mode("overwrite")
        )
        writer.option("partitionOverwriteMode", "static").parquet(path or self.path)

    def accepted(self) -> DataFrame:
        """Return the rows that passed validation."""
        return self._read(self.spark.read, 0, self.columns)

    def accepted_stream(self, files_per_batch: int = 1) -> DataFrame:
        """Return the rows that passed validation as a streaming DataFrame."""
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        return self._read(reader, 0, self.columns)

    def quarantined(self) -> DataFrame:
        """Return the quarantined rows with their rejection reasons."""
        return self._read(
            self.spark.read, 1, StructType([*self.evidence, REASON_FIELD])
        )

    def _read(
        self,
        reader: DataFrameReader | DataStreamReader,
        partition: int,
        schema: StructType,
    ) -> DataFrame:
        df = reader.schema(StructType([*schema, _PARTITION_FIELD])).parquet(self.path)
        return df.filter(f"{_PARTITION_FIELD.name} = {partition}").drop(
            _PARTITION_FIELD.name
        )


def drop_quarantined_rows(df: DataFrame) -> DataFrame:
    """Filter out quarantined rows if ``df`` was read from a :class:`ScreenedTable`."""
    return (
        df.filter(f"{_PARTITION_FIELD.name} = 0")
        if _PARTITION_FIELD.name in df.columns
        else df
    )


def _add_partition_column(df: DataFrame) -> DataFrame:
    return df.withColumn(_PARTITION_FIELD.name, expr("int(reason IS NOT NULL)"))

"""Read CSV files as raw lines for strict validation, or with Spark's permissive CSV reader."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count
from pyspark.sql.types import StructType

from cardsift.operators.running import add_running_totals
from cardsift.sources.workspace import materialize

# Maximum number of input splits (about 50 TB of files) for which the offsets are broadcast.
_MAX_BROADCAST_SPLITS = 400_000


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all files under ``path`` into rows of ``file_name`` (the full path) and ``line``.

    Lines end with LF or CRLF. Large uncompressed files are split across tasks, so line numbers
    aren't assigned yet, but sorting by ``position`` restores the line order within a file.
    """
    text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    strip_cr_expr = "string(substr(binary(value), 1, octet_length(value) - 1))"
    return text_df.selectExpr(
        "_metadata.file_path AS file_name",
        rf"IF(endswith(value, '\r'), {strip_cr_expr}, value) AS line",
        "struct(_metadata.file_block_start AS split, monotonically_increasing_id() AS tick)"
        " AS position",
    )


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no`` within each file and a 0-based ``line_id`` across all files.

    Files are ordered by name, so neither number depends on the directory's location or the input
    splits. The lines are materialized once to keep their splits stable, and aren't shuffled.
    """
    lines_df = materialize(lines_df, "lines").withColumn("split", col("position.split"))
    splits_df = lines_df.groupBy("file_name", "split").agg(
        count("*").alias("lines"), F.min("position.tick").alias("first_tick")
    )
    preceding_lines = col("running_lines") - col("lines")
    offsets_df = add_running_totals(
        splits_df, ["file_name", "split"], ["lines"]
    ).select(
        "file_name",
        "split",
        (preceding_lines - col("first_tick")).alias("shift"),
        F.min(preceding_lines)
        .over(Window.partitionBy("file_name"))
        .alias("file_start"),
    )
    if offsets_df.count() <= _MAX_BROADCAST_SPLITS:
        offsets_df = broadcast(offsets_df)
    line_id = col("position.tick") + col("shift")
    line_number_cols = {"line_id": line_id, "line_no": line_id - col("file_start") + 1}
    numbered_df = lines_df.join(offsets_df, ["file_name", "split"]).withColumns(
        line_number_cols
    )
    return numbered_df.drop("split", "shift", "file_start")


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read arbitrary CSV files with a header row, for exploratory analysis.

    Without ``schema`` the types are inferred, which requires an extra pass. Invalid values
    silently become null; use :func:`cardsift.jobs.ingest.ingest_csv` to audit them.
    """
    return spark.read.csv(
        path, schema, header=True, inferSchema=schema is None, escape='"'
    )

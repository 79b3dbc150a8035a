"""Load CSV exports into a typed Parquet table, quarantining invalid lines."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import LongType, StructField, StructType

from cardsift.operators.csv_lines import (
    get_accepted_transactions,
    audit_lines,
    infer_columns,
    parse_lines,
    find_invalid_headers,
)
from cardsift.operators.features import add_time_features
from cardsift.operators.segments import compute_fraud_volume
from cardsift.schemas import CSV_LINES, ROW_ID, TRANSACTIONS, SchemaError
from cardsift.sources.csv_files import number_lines, read_lines
from cardsift.sources.filesystem import find_first_data_file, is_parquet
from cardsift.sources.screened import ScreenedTable
from cardsift.sources.tables import read_table

# Maximum number of files listed in an error message.
_MAX_REPORTED_FILES = 10


def get_ingested_table(spark: SparkSession, path: str) -> ScreenedTable:
    """Return the :func:`ingest_csv` output: transactions, and bad lines with file and reason."""
    quarantine_schema = StructType([CSV_LINES["file_name"], CSV_LINES["line"]])
    return ScreenedTable(spark, path, TRANSACTIONS, quarantine_schema)


def read_row_lineage(spark: SparkSession, path: str) -> DataFrame:
    """Return the source file, line number and original index for each renumbered ``row_id``."""
    fields = [
        CSV_LINES["file_name"],
        CSV_LINES["line_no"],
        StructField("file_row_id", LongType()),
    ]
    lineage_schema = StructType([TRANSACTIONS[ROW_ID], *fields])
    return replace(get_ingested_table(spark, path), columns=lineage_schema).accepted()


def ingest_csv(
    spark: SparkSession, source: str, output: str, *, renumber: bool = False
) -> ScreenedTable:
    """Overwrite ``output`` with the contents of the CSV files under ``source``, without a shuffle.

    Args:
        renumber: set ``row_id`` to the global line number across all files, since each file's index
            restarts at 0. IDs are deterministic for the same files, regardless of input splits.
    """
    lines = read_lines(spark, source)
    if renumber:
        df = parse_lines(
            number_lines(lines), keep_skipped=False, carry=["line_id", "line_no"]
        )
        df = df.withColumnRenamed(ROW_ID, "file_row_id").withColumnRenamed(
            "line_id", ROW_ID
        )
    else:
        df = parse_lines(lines, keep_skipped=False)
    table = get_ingested_table(spark, output)
    table.write(
        df.withColumn("line", expr("IF(reason IS NULL, NULL, line)")).drop("status")
    )
    return table


def load_transactions(spark: SparkSession, source: str, staging_path: str) -> DataFrame:
    """Load validated transactions from Parquet or CSV. CSV is first ingested into ``staging_path``.

    The format is detected from the first data file. Mixed-format input fails with either reader.

    Raises:
        SchemaError: if the table or any CSV header doesn't match the transactions schema.
    """
    if is_parquet(spark, find_first_data_file(spark, source)):
        return read_table(spark, source, TRANSACTIONS)
    invalid_headers = find_invalid_headers(read_lines(spark, source), ["position"])
    if files := invalid_headers.orderBy("file_name").take(_MAX_REPORTED_FILES + 1):
        errors = [
            f"the header of {name} {_describe_header_mismatch(header)}"
            for name, header in files
        ]
        errors[_MAX_REPORTED_FILES:] = ["more files differ"] * (
            len(files) > _MAX_REPORTED_FILES
        )
        raise SchemaError("; ".join(errors))
    return ingest_csv(spark, source, staging_path, renumber=True).accepted()


def _describe_header_mismatch(header: list[str]) -> str:
    missing = ", ".join(name for name in TRANSACTIONS.names[1:] if name not in header)
    return f"lacks {missing}" if missing else "has extra or reordered columns"


def check_csv(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    """Validate a directory of CSV files without ingesting it.

    Returns:
        Line counts by file and status, and the columns of each file whose inferred ``data_type``
        is incompatible with the ``expected_type``.
    """
    lines = read_lines(spark, source)
    types = [field.dataType.simpleString() for field in TRANSACTIONS]
    expected_type = lit(types)[col("col_index")]
    column_types = infer_columns(lines, ["position"]).withColumn(
        "expected_type", expected_type
    )
    is_compatible = """n = 0 OR expected_type IN (data_type, 'string')
              OR data_type = 'int' AND expected_type IN ('bigint', 'double')
              OR data_type = 'bigint' AND expected_type = 'double'"""
    return audit_lines(lines), column_types.filter(f"NOT ({is_compatible})")


def csv_fraud_volume(spark: SparkSession, source: str) -> DataFrame:
    """Compute fraud volume by time of day directly from the valid lines of a CSV directory."""
    payments = get_accepted_transactions(read_lines(spark, source))
    return compute_fraud_volume(add_time_features(payments), "time_period")

"""Ingestion queries: CSV validation, exports, previews and the feed upsert."""

from pyspark.sql import DataFrame, SparkSession

from cardsift.functions.csv_text import TYPE_PATTERNS
from cardsift.jobs.merge import PaymentTable
from cardsift.operators.csv_lines import audit_lines, infer_columns
from cardsift.operators.drift import find_duplicate_payments, union_train_test
from cardsift.operators.profile import get_first_rows
from cardsift.plans import sql_parts as sql
from cardsift.plans.tables import CSV_LINES, FEED, TEST, TRAIN, load
from cardsift.sources.tables import MAX_FILES, write_table
from cardsift.sources.workspace import new_scratch_path


def csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each CSV file's lines by status: skipped, malformed, invalid value or accepted."""
    return audit_lines(load(spark, data_dir, CSV_LINES))


CSV_LOAD_AUDIT_SQL = f"""
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (status = 'skipped') AS n_skipped,
       count(*) FILTER (status = 'bad_shape') AS n_bad_shape,
       count(*) FILTER (status = 'bad_value') AS n_bad_value,
       count(*) FILTER (status = 'accepted') AS n_accepted
FROM {sql.CSV_STATUSES} GROUP BY file_name"""


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column names and types to help detect schema drift."""
    return infer_columns(load(spark, data_dir, CSV_LINES), ["line_no", "line_id"])


INFER_CSV_SCHEMA_SQL = f"""
WITH lines AS {sql.CSV_FIELDS},
headers AS (
    SELECT file_name, coalesce(fields, split(line, ',')) AS names FROM lines WHERE {sql.IS_CSV_HEADER}
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no, line_id) = 1),
cells AS (
    SELECT file_name, unnest(range(23))::INT AS col_index, unnest(fields) AS cell
    FROM lines WHERE NOT {sql.IS_CSV_HEADER} AND len(fields) = 23)
SELECT file_name, col_index,
       coalesce(nullif(any_value(names)[col_index + 1], ''), '_c' || col_index) AS col_name,
       CASE WHEN count(cell) = 0 THEN 'string'
            {" ".join(
                f"WHEN bool_and(cell IS NULL OR {sql.matches_type('cell', dtype)}) THEN '{dtype}'"
                for dtype in TYPE_PATTERNS
            )}
            ELSE 'string' END AS data_type,
       count(cell) AS n
FROM cells LEFT JOIN headers USING (file_name) GROUP BY file_name, col_index"""


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the training table as a bounded number of Parquet files, and read it back."""
    return write_table(
        load(spark, data_dir, TRAIN), new_scratch_path(spark, "export"), MAX_FILES
    )


PARQUET_SINK_SQL = "SELECT * FROM train_transactions"


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview: the first five training and five test rows by ``row_id``."""
    return union_train_test(
        *(get_first_rows(load(spark, data_dir, table), 5) for table in (TRAIN, TEST))
    )


PREVIEW_ROWS_SQL = f"""
SELECT * FROM {sql.ALL_TRANSACTIONS}
QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY row_id) <= 5"""


def repeated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payments. Those in both datasets cause leakage and inflate test metrics."""
    return find_duplicate_payments(
        load(spark, data_dir, TRAIN), load(spark, data_dir, TEST)
    )


REPEATED_TRANSACTIONS_SQL = f"""
SELECT trans_num, count(*) FILTER (dataset = 'train') AS n_train,
       count(*) FILTER (dataset = 'test') AS n_test, count(DISTINCT dataset) = 2 AS in_both
FROM {sql.ALL_TRANSACTIONS} WHERE trans_num IS NOT NULL GROUP BY trans_num HAVING count(*) > 1"""


def merge_feed_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the test set as a payment table, upsert the feed into it, and return the result."""
    table = PaymentTable(spark, new_scratch_path(spark, "payments"))
    table.load(load(spark, data_dir, TEST))
    table.merge(load(spark, data_dir, FEED))
    return table.payments().drop("row_id", "sent_at")


MERGE_FEED_INTO_HISTORY_SQL = """
WITH messages AS (
    SELECT * EXCLUDE (row_id, sent_at) FROM transaction_feed WHERE trans_num IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY sent_at DESC, row_id DESC) = 1),
history AS (
    SELECT * EXCLUDE (row_id) FROM test_transactions WHERE trans_num IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY row_id DESC) = 1)
SELECT *, IF(trans_num IN (SELECT trans_num FROM history), 'updated', 'inserted') AS outcome
FROM messages
UNION ALL
SELECT *, 'kept' FROM history ANTI JOIN messages USING (trans_num)"""

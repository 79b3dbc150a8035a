"""The five input tables. Each is a Parquet file or directory at ``<data_dir>/<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from cardsift import schemas
from cardsift.sources.tables import read_table

TRAIN = "train_transactions"
TEST = "test_transactions"
FEED = "transaction_feed"
SCORE_LOG = "score_log"
CSV_LINES = "csv_lines"

SCHEMAS = {
    TRAIN: schemas.TRANSACTIONS,
    TEST: schemas.TRANSACTIONS,
    FEED: schemas.FEED,
    SCORE_LOG: schemas.SCORE_LOG,
    CSV_LINES: schemas.CSV_LINES,
}


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of ``table`` under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table and validate its schema."""
    return read_table(spark, get_table_path(data_dir, table), SCHEMAS[table])

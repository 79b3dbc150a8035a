"""Schemas and column roles for the tables that the library reads and writes."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ROW_ID = "row_id"
LABEL = "is_fraud"
PAYMENT_TIME = "trans_date_trans_time"

# Numeric payment columns passed through to the feature table unchanged.
RAW_FEATURES = (
    "cc_num",
    "amt",
    "zip",
    "lat",
    "long",
    "city_pop",
    "merch_lat",
    "merch_long",
)
# Raw features excluding the card number, which is an identifier rather than a measure.
MEASURE_COLUMNS = tuple(name for name in RAW_FEATURES if name != "cc_num")
# String columns that are dictionary-encoded in the feature table.
CATEGORICAL_COLUMNS = ("merchant", "category", "gender", "job")
ENCODED_COLUMNS = tuple(f"{name}_ix" for name in CATEGORICAL_COLUMNS)
FEATURES = (*RAW_FEATURES, *ENCODED_COLUMNS, "is_weekend", "time_period")
# Models use every feature except the cardholder's coordinates.
MODEL_FEATURES = tuple(name for name in FEATURES if name not in ("lat", "long"))

TRANSACTIONS = StructType(
    [
        StructField(ROW_ID, LongType()),
        StructField(PAYMENT_TIME, StringType()),
        StructField("cc_num", LongType()),
        StructField("merchant", StringType()),
        StructField("category", StringType()),
        StructField("amt", DoubleType()),
        StructField("first", StringType()),
        StructField("last", StringType()),
        StructField("gender", StringType()),
        StructField("street", StringType()),
        StructField("city", StringType()),
        StructField("state", StringType()),
        StructField("zip", IntegerType()),
        StructField("lat", DoubleType()),
        StructField("long", DoubleType()),
        StructField("city_pop", IntegerType()),
        StructField("job", StringType()),
        StructField("dob", DateType()),
        StructField("trans_num", StringType()),
        StructField("unix_time", LongType()),
        StructField("merch_lat", DoubleType()),
        StructField("merch_long", DoubleType()),
        StructField(LABEL, IntegerType()),
    ]
)

# Live feed messages. Here row_id is the message ID, which stays the same on redelivery.
FEED = StructType([*TRANSACTIONS, StructField("sent_at", TimestampNTZType())])

# The frequency and code of each value in each categorical column.
DICTIONARIES = StructType(
    [
        StructField("col_name", StringType()),
        StructField("value", StringType()),
        StructField("n", LongType()),
        StructField("code", DoubleType()),
    ]
)

FEATURE_TABLE = StructType(
    [
        TRANSACTIONS[ROW_ID],
        *(TRANSACTIONS[name] for name in RAW_FEATURES),
        *(StructField(name, DoubleType()) for name in ENCODED_COLUMNS),
        StructField("is_weekend", IntegerType()),
        StructField("time_period", IntegerType()),
        TRANSACTIONS[LABEL],
    ]
)

# Scored payments, the input to every model evaluation report.
SCORE_LOG = StructType(
    [
        TRANSACTIONS[ROW_ID],
        StructField("newtime", TimestampNTZType()),
        *(TRANSACTIONS[name] for name in ("cc_num", "merchant", "category", "amt")),
        StructField("label", DoubleType()),
        StructField("score", DoubleType()),
        StructField("prediction", DoubleType()),
    ]
)

# Why a row was quarantined or left unscored; null otherwise.
REASON_FIELD = StructField("reason", StringType())

# Scoring output. A superset of SCORE_LOG, so it can be read as a score log.
SCORED = StructType([*SCORE_LOG, TRANSACTIONS["trans_num"], REASON_FIELD])

# Landing table for raw CSV exports, one row per line.
CSV_LINES = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

# Maps each target type to the source types that can be upcast to it losslessly.
_UPCAST_SOURCE_TYPES = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
    "string": {"timestamp", "timestamp_ntz"},
}


class SchemaError(ValueError):
    """Raised when an input has a missing column, an incompatible type or a duplicate key."""


def conform_to_schema(
    df: DataFrame, schema: StructType, input_name: str = "the input"
) -> DataFrame:
    """Select the columns of ``schema`` from ``df``, widening their types where that is lossless.

    Raises:
        SchemaError: if any columns are missing or have incompatible types; lists all of them.
    """
    actual = dict(df.dtypes)
    expected = {field.name: field.dataType.simpleString() for field in schema}
    if list(actual.items()) == list(expected.items()):
        return df
    errors = []
    for name, dtype in expected.items():
        if name not in actual:
            errors.append(f"column {name} is missing")
        elif actual[name] != dtype and actual[name] not in _UPCAST_SOURCE_TYPES.get(
            dtype, ()
        ):
            errors.append(f"column {name} is {actual[name]}, not {dtype}")
    if errors:
        raise SchemaError(f"{input_name} has the wrong schema: {'; '.join(errors)}")
    return df.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) `{name}`" for name, dtype in expected.items())
    )

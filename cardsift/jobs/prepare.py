"""Build a feature table from raw payments, quarantining rows that fail validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from cardsift.operators.encoding import CategoryDictionaries
from cardsift.operators.features import build_validated_features
from cardsift.schemas import (
    FEATURE_TABLE,
    RAW_FEATURES,
    ROW_ID,
    SCORED,
    TRANSACTIONS,
    conform_to_schema,
)
from cardsift.sources.screened import ScreenedTable

# Quarantined rows include every value checked by validation, but omit names and addresses.
_QUARANTINE_SCHEMA = StructType(
    [
        *(FEATURE_TABLE[name] for name in (ROW_ID, *RAW_FEATURES)),
        StructField("given_time", StringType()),
        StructField("given_label", IntegerType()),
    ]
)


def prepared(spark: SparkSession, path: str) -> ScreenedTable:
    """Return the feature table written by any job in this module, including quarantined rows."""
    return ScreenedTable(spark, f"{path}/features", FEATURE_TABLE, _QUARANTINE_SCHEMA)


def load_dictionaries(spark: SparkSession, path: str) -> CategoryDictionaries:
    """Load the category dictionaries saved by :func:`prepare_training`."""
    return CategoryDictionaries.load(spark, f"{path}/dictionaries")


def fit_dictionaries(payments: DataFrame, output: str) -> CategoryDictionaries:
    """Fit category dictionaries on training payments, and save them for test and streaming jobs."""
    dictionaries = CategoryDictionaries.fit(payments)
    dictionaries.save(f"{output}/dictionaries")
    return dictionaries


def prepare_training(payments: DataFrame, output: str) -> ScreenedTable:
    """Fit and save the category dictionaries, and write features for valid, labelled payments."""
    payments = conform_to_schema(payments, TRANSACTIONS, "the training input")
    dictionaries = fit_dictionaries(payments, output)
    table = prepared(payments.sparkSession, output)
    table.write(build_validated_features(payments, dictionaries, require_label=True))
    return table


def prepare_with_training_dictionaries(
    payments: DataFrame, train_dir: str, output: str
) -> ScreenedTable:
    """Write features for labelled or unlabelled payments, encoded with the training dictionaries.

    Args:
        train_dir: the output directory of :func:`prepare_training`.
    """
    spark = payments.sparkSession
    payments = conform_to_schema(payments, TRANSACTIONS)
    table = prepared(spark, output)
    table.write(build_validated_features(payments, load_dictionaries(spark, train_dir)))
    return table


def prepare_for_scoring(payments: DataFrame, train_dir: str, output: str) -> DataFrame:
    """Write features plus the payment columns needed in the scored output.

    Features are built as in :func:`prepare_with_training_dictionaries`.

    Returns:
        All written rows, including quarantined ones, for ``FraudModel.score_features``.
    """
    spark = payments.sparkSession
    payments = conform_to_schema(payments, TRANSACTIONS)
    extra_fields = [
        SCORED[name] for name in ("newtime", "merchant", "category", "trans_num")
    ]
    names = [field.name for field in extra_fields]
    table = prepared(spark, output)
    table.write(
        build_validated_features(
            payments, load_dictionaries(spark, train_dir), keep=names
        )
    )
    schema = StructType([*FEATURE_TABLE, *extra_fields, SCORED["reason"]])
    return spark.read.schema(schema).parquet(table.path)

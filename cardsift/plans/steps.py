"""Feature engineering and model training steps shared by several queries."""

from pyspark.sql import DataFrame, SparkSession

from cardsift.jobs.train import train_model
from cardsift.operators.encoding import CategoryDictionaries
from cardsift.operators.features import build_feature_table, fit_features
from cardsift.plans.tables import TEST, TRAIN, load
from cardsift.sources.workspace import new_scratch_path


def build_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training feature table without materializing it, for queries that read it once."""
    train_df = load(spark, data_dir, TRAIN)
    return build_feature_table(
        train_df, CategoryDictionaries.fit(train_df), require_label=True
    )


def materialize_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the training feature table for queries that read it repeatedly."""
    return fit_features(load(spark, data_dir, TRAIN))[1]


def build_train_test_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized training features and the test features with the same encoding."""
    dictionaries, train_features_df = fit_features(load(spark, data_dir, TRAIN))
    return train_features_df, build_feature_table(
        load(spark, data_dir, TEST), dictionaries
    )


def train_and_register_model(spark: SparkSession, data_dir: str) -> str:
    """Train and register the best model for a data directory, and return the registry path."""
    registry_path = new_scratch_path(spark, "registry")
    train_model(load(spark, data_dir, TRAIN), registry_path)
    return registry_path

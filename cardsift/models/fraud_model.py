"""A classifier bundled with the category dictionaries and features that it was trained with."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession

from cardsift.models.examples import predict
from cardsift.operators.encoding import CategoryDictionaries
from cardsift.operators.features import add_rejection_reason
from cardsift.schemas import MODEL_FEATURES, SCORED
from cardsift.sources.filesystem import exists
from cardsift.sources.tables import create_small_dataframe, write_table
from cardsift.sources.versions import VersionedOutput

_FEATURE_NAMES_SCHEMA = "names array<string>"


@dataclass(frozen=True)
class FraudModel:
    """Everything needed to score raw payments."""

    dictionaries: CategoryDictionaries
    classifier: Transformer
    features: tuple[str, ...] = MODEL_FEATURES

    def score(self, payments_df: DataFrame) -> DataFrame:
        """Score a table or batch, returning one row per payment in the schema quality reports read.

        A payment with a missing feature gets a null score and a rejection ``reason``. Labels are
        passed through and never affect the score.
        """
        return self.score_features(
            self.dictionaries.encode(add_rejection_reason(payments_df))
        )

    def score_features(self, features_df: DataFrame) -> DataFrame:
        """Score payments that already have feature and ``reason`` columns. See :meth:`score`."""
        scored_df = predict(
            self.classifier, features_df, self.features, usable="reason IS NULL"
        )
        return scored_df.selectExpr(*SCORED.names)

    def save(self, path: str) -> None:
        """Save the model to a directory.

        Call this inside ``VersionedOutput.publish`` if there may be concurrent readers.
        """
        self.dictionaries.save(f"{path}/dictionaries")
        feature_names_df = create_small_dataframe(
            self.dictionaries.table.sparkSession,
            [(self.features,)],
            _FEATURE_NAMES_SCHEMA,
        )
        write_table(feature_names_df, f"{path}/features")
        PipelineModel([self.classifier]).write().overwrite().save(f"{path}/classifier")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model, or the latest version if ``path`` is a model registry.

        Raises:
            FileNotFoundError: if ``path`` is neither a saved model nor a registry.
        """
        if not exists(spark, f"{path}/classifier"):
            path = VersionedOutput(spark, path).latest_folder()
        [classifier] = PipelineModel.load(f"{path}/classifier").stages
        features = MODEL_FEATURES
        # Models saved before features became configurable have no feature list.
        if exists(spark, f"{path}/features"):
            [(features,)] = (
                spark.read.schema(_FEATURE_NAMES_SCHEMA)
                .parquet(f"{path}/features")
                .collect()
            )
        return cls(
            CategoryDictionaries.load(spark, f"{path}/dictionaries"),
            classifier,
            tuple(features),
        )

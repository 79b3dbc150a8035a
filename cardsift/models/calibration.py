"""Calibrate scores to fraud probabilities, since training on balanced classes overstates risk."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, when

from cardsift.functions.numeric import finite_or_null, is_binary
from cardsift.sources.versions import VersionedOutput
from cardsift.sources.workspace import checkpoint

_VALID_SCORE_SQL = "score + 0 BETWEEN 0 AND 1"


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing (isotonic) mapping from scores to labels that minimises squared error.

    It interpolates linearly between the fitted scores and is constant outside their range.

    Attributes:
        mapping: a pipeline with one isotonic model, or no stages if there were no valid rows.
    """

    mapping: PipelineModel

    @classmethod
    def fit(cls, scored_df: DataFrame) -> Self:
        """Fit on all rows with a 0/1 ``label`` and a ``score`` in [0, 1], without binning.

        Tied scores are aggregated first. Spark then pools adjacent violators within each range
        partition, so only the boundaries of the pooled steps are collected to the driver.
        """
        fraud_rates_df = checkpoint(
            scored_df.filter(is_binary("label") & expr(_VALID_SCORE_SQL))
            .groupBy(F.abs("score").alias("_score"))
            .agg(avg("label").alias("label"), count("*").alias("rows"))
        )
        estimator = IsotonicRegression(
            featuresCol="_score", weightCol="rows", predictionCol="_mapped"
        )
        return cls(
            PipelineModel(
                [] if fraud_rates_df.isEmpty() else [estimator.fit(fraud_rates_df)]
            )
        )

    def apply(self, scored_df: DataFrame) -> DataFrame:
        """Add ``probability`` and ``expected_loss`` columns. The loss keeps the amount's sign.

        Both are null for a score outside [0, 1]. The loss is also null for a non-finite amount.
        """
        is_valid_score = expr(_VALID_SCORE_SQL)
        input_df = scored_df.withColumn(
            "_score", when(is_valid_score, F.abs("score")).otherwise(0.0)
        )
        # Cap at 1: rounding in the running sums can push an all-fraud step slightly above it.
        probability = expr(
            "least(_mapped, 1D)" if self.mapping.stages else "double(NULL)"
        )
        return (
            self.mapping.transform(input_df)
            .withColumn("probability", when(is_valid_score, probability))
            .withColumn("expected_loss", col("probability") * finite_or_null("amt"))
            .drop("_score", "_mapped")
        )

    def publish(self, spark: SparkSession, path: str) -> None:
        """Save the mapping as the next version at ``path``."""
        with VersionedOutput(spark, path).publish() as version_path:
            self.mapping.write().overwrite().save(f"{version_path}/mapping")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest mapping published at ``path``."""
        return cls(
            PipelineModel.load(
                f"{VersionedOutput(spark, path).latest_folder()}/mapping"
            )
        )

"""Stateless streaming jobs that append one output row per input row.

Jobs that encode text use ``foreachBatch`` so that large dictionaries can be filtered to the values
present in each batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import IntegerType, StructField, StructType

from cardsift.jobs.prepare import prepared, load_dictionaries
from cardsift.models.fraud_model import FraudModel
from cardsift.operators.features import build_validated_features
from cardsift.schemas import FEED, SCORED
from cardsift.sources.versions import VersionedOutput
from cardsift.streaming.base import StreamJob
from cardsift.streaming.sinks import AppendOnlyTable


class Archive(StreamJob):
    """Archive every delivered message to ``output/rows``, unchanged and exactly once."""

    input_schema = FEED

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.format("parquet").option(
            "path", f"{self.output}/rows"
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(FEED).parquet(f"{self.output}/rows")


class FeatureFeed(StreamJob):
    """Append features for incoming payments to a table, quarantining invalid payments.

    Args:
        training: the path to load dictionaries from: prepared training features or a saved model.
    """

    input_schema = FEED
    files_per_batch = 1_000

    def __init__(self, spark: SparkSession, output: str, training: str) -> None:
        super().__init__(spark, output)
        self.table = prepared(spark, output)
        self._training = training

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        dictionaries = load_dictionaries(self.spark, self._training)
        sink = AppendOnlyTable(self.spark, self.table.path)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            sink.append(
                batch_id,
                lambda: build_validated_features(batch_df, dictionaries),
                self.table.write,
            )

        return stream_df.writeStream.foreachBatch(process_batch)

    def result(self) -> DataFrame:
        return self.table.accepted()


class Scorer(StreamJob):
    """Score incoming payments and append them to ``output/rows``, which monitors can stream from.

    Args:
        model_path: a saved model, or a registry whose latest version is loaded at query startup.
    """

    input_schema = FEED
    files_per_batch = 1_000

    def __init__(self, spark: SparkSession, output: str, model_path: str) -> None:
        super().__init__(spark, output)
        self._model = model_path

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        model = FraudModel.load(self.spark, self._model)
        sink = AppendOnlyTable(self.spark, f"{self.output}/rows")

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            sink.append(batch_id, lambda: model.score(batch_df))

        return stream_df.writeStream.foreachBatch(process_batch)

    def result(self) -> DataFrame:
        return self.spark.read.schema(SCORED).parquet(f"{self.output}/rows")


class RefreshingScorer(StreamJob):
    """Score payments, loading new model versions from a registry without a restart.

    Models are swapped between batches and committed batches are never rescored, so each row has
    exactly one score. ``model_version`` records which model produced it.
    """

    input_schema = FEED
    files_per_batch = 1_000

    def __init__(self, spark: SparkSession, output: str, registry_path: str) -> None:
        super().__init__(spark, output)
        self._registry = VersionedOutput(spark, registry_path)
        self._version, self._model = None, None

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        sink = AppendOnlyTable(self.spark, f"{self.output}/rows")

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            sink.append(batch_id, lambda: self._score(batch_df))

        return stream_df.writeStream.foreachBatch(process_batch)

    def result(self) -> DataFrame:
        schema = StructType([*SCORED, StructField("model_version", IntegerType())])
        return self.spark.read.schema(schema).parquet(f"{self.output}/rows")

    def _score(self, batch_df: DataFrame) -> DataFrame:
        latest_version = self._registry.latest(required=True)
        if latest_version != self._version:
            self._model = FraudModel.load(
                self.spark, self._registry.folder(latest_version)
            )
            self._version = latest_version
        return self._model.score(batch_df).withColumn(
            "model_version", lit(latest_version)
        )

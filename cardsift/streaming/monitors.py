"""Streaming jobs that maintain running aggregates and publish a full report after each batch.

No watermarks are used, so late data is always counted.
"""

from abc import abstractmethod
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import DataStreamWriter

from cardsift.functions.numeric import is_binary
from cardsift.jobs.prepare import prepared
from cardsift.models.examples import predict
from cardsift.models.fraud_model import FraudModel
from cardsift.operators.decisions import (
    fill_confusion_counts,
    confusion_counts,
    aggregate_daily_detection,
)
from cardsift.operators.features import add_time_features
from cardsift.operators.score_sketch import compute_auc_bounds, compute_score_histogram
from cardsift.schemas import FEATURE_TABLE, FEED, LABEL, ROW_ID, SCORE_LOG
from cardsift.sources.filesystem import exists
from cardsift.sources.tables import create_small_dataframe
from cardsift.sources.versions import VersionedOutput
from cardsift.streaming.base import StateSize, StreamJob
from cardsift.streaming.sinks import publish_batch


class Monitor(StreamJob):
    """Publish running aggregates as one sorted file per batch under ``output/reports``."""

    state = StateSize.BOUNDED
    output_mode = "complete"
    sort_by: tuple[str, ...]

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.reports = VersionedOutput(spark, f"{output}/reports")

    @abstractmethod
    def count(self, df: DataFrame) -> DataFrame:
        """Aggregate the input rows."""

    def report(self, counts_df: DataFrame, batch_id: int) -> DataFrame:
        """Build the report from a batch's counts. Its size must not grow with the input."""
        return counts_df

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self.count(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._publish)
        )

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.reports.latest_folder())

    def _publish(self, counts_df: DataFrame, batch_id: int) -> None:
        report_df = (
            self.report(counts_df, batch_id)
            .repartition(1)
            .sortWithinPartitions(*self.sort_by)
        )
        publish_batch(self.reports, report_df, batch_id)

    def _with_previous(self, batch_counts_df: DataFrame, batch_id: int) -> DataFrame:
        """Union a batch's counts with the matching columns of the previous report, if any."""
        if not batch_id:
            return batch_counts_df
        previous_df = self.spark.read.schema(batch_counts_df.schema).parquet(
            self.reports.folder(batch_id - 1)
        )
        return batch_counts_df.union(previous_df)


class ConfusionMonitor(Monitor):
    """Track confusion matrix counts for a stream of scored payments."""

    input_schema = SCORE_LOG
    sort_by = ("label", "prediction")

    def count(self, df: DataFrame) -> DataFrame:
        return confusion_counts(df)


class FraudMonitor(Monitor):
    """Score incoming payments and report all four cells of the confusion matrix.

    The query is stateless: each batch is scored independently and added to the previous report.

    Args:
        model_path: a saved model, or a registry whose latest version is loaded at query startup.
    """

    input_schema = FEED
    state = StateSize.NONE
    sort_by = ("label", "prediction")

    def __init__(self, spark: SparkSession, output: str, model_path: str) -> None:
        super().__init__(spark, output)
        self._model_path, self._model = model_path, None

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        model = FraudModel.load(self.spark, self._model_path)
        self._model = replace(
            model, dictionaries=replace(model.dictionaries, send_once=True)
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._publish(self.count(batch_df), batch_id)

        return stream_df.writeStream.foreachBatch(process_batch)

    def count(self, df: DataFrame) -> DataFrame:
        return confusion_counts(self._model.score(df))

    def report(self, counts_df: DataFrame, batch_id: int) -> DataFrame:
        return fill_confusion_counts(self._with_previous(counts_df, batch_id))

    def result(self) -> DataFrame:
        """Return the latest report, or an all-zero confusion matrix if there is none yet."""
        if self.reports.latest() is None:
            return fill_confusion_counts(
                create_small_dataframe(
                    self.spark, [], "label double, prediction double, n long"
                )
            )
        return super().result()


class FeatureRowMonitor(FraudMonitor):
    """Score incoming feature rows and report all four cells of the confusion matrix.

    The source is either a plain directory of feature rows, such as a balanced dataset, or the
    output of a ``FeatureFeed``.
    """

    input_schema = FEATURE_TABLE

    def read(self, source: str, files_per_batch: int) -> DataFrame:
        table = prepared(self.spark, source)
        if exists(self.spark, table.path):
            return table.accepted_stream(files_per_batch)
        return super().read(source, files_per_batch)

    def count(self, df: DataFrame) -> DataFrame:
        return confusion_counts(
            predict(self._model.classifier, df, self._model.features)
        )


class DailyDetectionMonitor(Monitor):
    """Aggregate alerts, frauds and amounts by payment date. Late rows update their original date."""

    input_schema = SCORE_LOG
    files_per_batch = 1_000
    sort_by = ("pay_date",)

    def count(self, df: DataFrame) -> DataFrame:
        return aggregate_daily_detection(df)


class PeriodMonitor(Monitor):
    """Track fraud volume and rate by time-of-day period, deduplicating redelivered messages.

    Duplicates can arrive at any time, so the ID of every labelled message is kept in state.
    """

    input_schema = FEED
    state = StateSize.GROWING
    files_per_batch = 1_000
    output_mode = "update"
    sort_by = ("time_period",)

    def count(self, df: DataFrame) -> DataFrame:
        # Unlike dropDuplicates, an aggregation combines duplicates before the shuffle, so a burst
        # of redeliveries can't cause skew. current_timestamp() is the batch's logged timestamp.
        return (
            add_time_features(df.filter(is_binary(LABEL)))
            .withColumn("batch_time", current_timestamp())
            .groupBy(ROW_ID, "time_period", LABEL)
            .agg(expr("min(batch_time) = max(batch_time) AS is_new"))
        )

    def report(self, counts_df: DataFrame, batch_id: int) -> DataFrame:
        new_messages_df = counts_df.filter("is_new")
        batch_counts_df = new_messages_df.selectExpr(
            "time_period", "1L AS n", f"bigint({LABEL}) AS volume"
        )
        return (
            self._with_previous(batch_counts_df, batch_id)
            .groupBy("time_period")
            .agg(
                expr("sum(n) AS n"),
                expr("sum(volume) AS volume"),
                expr("sum(volume) / sum(n) AS rate"),
            )
        )


class RocMonitor(Monitor):
    """Estimate cumulative ROC AUC, with guaranteed bounds, from a fixed-size score histogram."""

    input_schema = SCORE_LOG
    files_per_batch = 1_000
    sort_by = ("n",)

    def count(self, df: DataFrame) -> DataFrame:
        return compute_score_histogram(df)

    def report(self, counts_df: DataFrame, batch_id: int) -> DataFrame:
        return compute_auc_bounds(counts_df)

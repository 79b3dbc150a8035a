"""Streaming jobs that upsert into tables keyed by card or payment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cardsift.operators.decisions import aggregate_card_alerts
from cardsift.operators.history import (
    PAYMENT_KEY,
    RECENCY_COLUMNS,
    get_latest_per_key,
    get_keyed_payments,
    get_unkeyed_payments,
)
from cardsift.schemas import FEED, LABEL, REASON_FIELD, SCORE_LOG
from cardsift.streaming.base import StateSize, StreamJob
from cardsift.streaming.sinks import AppendOnlyTable, UpsertTable


class CardAlerts(StreamJob):
    """Maintain one row per card with flagged payments. Each batch upserts only updated cards."""

    input_schema = SCORE_LOG
    state = StateSize.GROWING
    files_per_batch = 1_000

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.table = UpsertTable(spark, f"{output}/cards", ["cc_num"])

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            aggregate_card_alerts(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.table.upsert)
        )

    def result(self) -> DataFrame:
        return self.table.read()


class LatestPayments(StreamJob):
    """Keep the amount and label from each payment's latest message, regardless of arrival order.

    The upsert table resolves the latest row, so the query is stateless and needs no watermark.
    """

    input_schema = FEED
    files_per_batch = 1_000

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.table = UpsertTable(
            spark, f"{output}/payments", [PAYMENT_KEY], RECENCY_COLUMNS
        )
        self._quarantine = f"{output}/quarantine"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        quarantine_sink = AppendOnlyTable(self.spark, self._quarantine)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not get_unkeyed_payments(batch_df).isEmpty():
                quarantine_sink.append(batch_id, lambda: get_unkeyed_payments(batch_df))
            valid_df = get_keyed_payments(batch_df).select(
                PAYMENT_KEY, "row_id", "sent_at", "cc_num", "amt", LABEL
            )
            self.table.upsert(
                get_latest_per_key(valid_df, [PAYMENT_KEY], RECENCY_COLUMNS), batch_id
            )

        return stream_df.writeStream.foreachBatch(process_batch)

    def result(self) -> DataFrame:
        return self.table.read()

    def quarantined(self) -> DataFrame:
        """Return the messages quarantined for a missing payment key."""
        return self.spark.read.schema(StructType([*FEED, REASON_FIELD])).parquet(
            self._quarantine
        )

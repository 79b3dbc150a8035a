"""Upsert new payments, late-arriving labels and corrections into a payments table."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructField, StructType

from cardsift.operators.history import (
    PAYMENT_KEY,
    RECENCY_COLUMNS,
    to_feed_schema,
    get_latest_per_key,
    merge_payments,
    get_keyed_payments,
    get_unkeyed_payments,
)
from cardsift.schemas import FEED, REASON_FIELD, TRANSACTIONS, conform_to_schema
from cardsift.sources import filesystem
from cardsift.sources.buckets import read_buckets, write_buckets
from cardsift.sources.tables import read_table, write_table
from cardsift.sources.versions import VersionedOutput

_TABLE_SCHEMA = StructType([*FEED, StructField("outcome", StringType())])

_MIN_BUCKET_ROWS = 4_000
_MAX_BUCKET_ROWS = 4_000_000


class PaymentTable:
    """A table with one row per ``trans_num``. Each write atomically publishes a new version.

    Payments are hash-bucketed by key, so a merge shuffles only the feed. Each version also stores
    the input rows that were quarantined for a missing ``trans_num``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.versions = VersionedOutput(spark, path)

    def load(self, history: DataFrame, num_buckets: int | None = None) -> None:
        """Rebuild the table from transactions, deduplicating to the last row per payment.

        Args:
            num_buckets: the bucket count, which sets the parallelism of later merges. The default
                is based on the history's size; increase it if the table will grow substantially.
        """
        messages = to_feed_schema(
            conform_to_schema(history, TRANSACTIONS, "the history")
        )
        num_buckets = num_buckets or self._buckets_for(messages.count())
        payments = _newest(messages, num_buckets).withColumn("outcome", lit("inserted"))
        self._publish(payments, num_buckets, get_unkeyed_payments(messages))

    def merge(self, feed: DataFrame) -> None:
        """Upsert feed messages in any order. Replaying a message leaves payments unchanged."""
        feed = conform_to_schema(feed, FEED, "the feed")
        self._publish(
            self.merged_with(feed), self._buckets(), get_unkeyed_payments(feed)
        )

    def merged_with(self, feed: DataFrame) -> DataFrame:
        """Return the payments that :meth:`merge` would publish."""
        updates = _newest(conform_to_schema(feed, FEED, "the feed"), self._buckets())
        return merge_payments(self.payments().drop("outcome"), updates)

    def payments(self) -> DataFrame:
        """Return the current payments, each with its ``outcome`` from the latest load or merge."""
        path = self.versions.latest_folder()
        num_buckets = self._buckets(path)
        return read_buckets(
            self.spark, f"{path}/payments", _TABLE_SCHEMA, PAYMENT_KEY, num_buckets
        )

    def quarantined(self) -> DataFrame:
        """Return the rows quarantined by the latest load or merge."""
        path = f"{self.versions.latest_folder()}/quarantine"
        return read_table(self.spark, path, StructType([*FEED, REASON_FIELD]))

    def _publish(
        self, payments: DataFrame, num_buckets: int, rejected: DataFrame
    ) -> None:
        with self.versions.publish() as version_dir:
            write_buckets(payments, f"{version_dir}/payments", PAYMENT_KEY, num_buckets)
            filesystem.touch(
                self.spark, f"{version_dir}/payments/_BUCKETS-{num_buckets}"
            )
            write_table(rejected, f"{version_dir}/quarantine")

    def _buckets(self, version_dir: str | None = None) -> int:
        version_dir = version_dir or self.versions.latest_folder()
        [marker] = filesystem.glob(self.spark, f"{version_dir}/payments/_BUCKETS-*")
        return int(marker.rpartition("-")[2])

    def _buckets_for(self, count: int) -> int:
        cores = self.spark.sparkContext.defaultParallelism
        return max(
            math.ceil(count / _MAX_BUCKET_ROWS),
            min(cores, count // _MIN_BUCKET_ROWS),
            2,
        )


def _newest(messages: DataFrame, num_buckets: int) -> DataFrame:
    """Return the latest message per payment, repartitioned to match the table's bucketing."""
    latest = get_latest_per_key(
        get_keyed_payments(messages), [PAYMENT_KEY], RECENCY_COLUMNS
    )
    return latest.repartition(num_buckets, PAYMENT_KEY)

"""Common file source, checkpointing and startup logic for streaming jobs."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from cardsift.sources.filesystem import is_file

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_start_lock = threading.Lock()


class StateSize(Enum):
    """The amount of state a streaming query keeps between micro-batches."""

    NONE = "nothing"
    BOUNDED = "a number of counters that doesn't grow with the data"
    GROWING = "something for every card or message"


def read_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1
) -> DataFrame:
    """Stream Parquet files from a directory, oldest first. A single file is read as one batch."""
    if is_file(spark, path):
        # The file source requires a directory or glob, so build a glob that matches only this file.
        parent_dir, separator, filename = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{filename}}}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


class StreamJob(ABC):
    """Base class for jobs that stream from a Parquet directory to ``output``.

    The checkpoint is stored under ``output``, so restarting with the same path resumes the job.

    Attributes:
        state_partitions: the partition count for unbounded state, fixed on the first run. Defaults
            to two per core, or to the shuffle partition count if dynamic allocation is enabled.
    """

    input_schema: StructType
    state = StateSize.NONE
    state_partitions: int | None = None
    files_per_batch = 1

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark, self.output = spark, output

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the writer that connects the input stream to the job's sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output published so far. Safe to read at any time, from any session."""

    def start(
        self,
        source: str,
        *,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query in the background.

        Args:
            every: the trigger interval, such as ``"30 seconds"``. If omitted, the query processes
                all available files and stops.
        """
        stream_df = self.read(source, files_per_batch or self.files_per_batch)
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.output}/checkpoint"
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with _temporary_conf(self.spark, self._state_settings()):
            return writer.trigger(**trigger).start()

    def catch_up(self, source: str, *, files_per_batch: int | None = None) -> DataFrame:
        """Process all new files, then stop and return :meth:`result`."""
        self.start(source, files_per_batch=files_per_batch).awaitTermination()
        return self.result()

    def read(self, source: str, files_per_batch: int) -> DataFrame:
        """Return the job's input as a streaming DataFrame."""
        return read_stream(self.spark, source, self.input_schema, files_per_batch)

    def _state_settings(self) -> dict[str, str]:
        if self.state is StateSize.BOUNDED:
            # Use few partitions: only partial counts are shuffled, and each state partition writes
            # a file per batch.
            return {_SHUFFLE_PARTITIONS_KEY: "2"}
        if self.state is StateSize.NONE:
            return {}
        # A partition count tuned for large batch jobs would be far too high for a micro-batch.
        shuffle_partitions = int(self.spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
        cores = self.spark.sparkContext.defaultParallelism
        uses_dynamic_allocation = (
            self.spark.conf.get("spark.dynamicAllocation.enabled", "false") == "true"
        )
        default_partitions = (
            shuffle_partitions
            if uses_dynamic_allocation
            else min(shuffle_partitions, max(2 * cores, 16))
        )
        conf = {
            _SHUFFLE_PARTITIONS_KEY: str(self.state_partitions or default_partitions)
        }
        # Use RocksDB unless a provider is set; the default store keeps all state on executor heaps.
        return (
            conf
            if self.spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
            else conf | _ROCKSDB_CONF
        )


@contextmanager
def _temporary_conf(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session config.

    A streaming query copies the config at startup, so it is safe to restore immediately afterwards.
    """
    with _start_lock:
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

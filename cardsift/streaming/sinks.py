"""Idempotent ``foreachBatch`` sinks for cases where Spark's built-in file sink can't be used.

Each batch uses its batch ID as the output version. When Spark replays a batch after a failure, a
committed version is skipped and a partial one is overwritten, giving exactly-once semantics.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardsift.operators.history import get_latest_per_key
from cardsift.sources import filesystem
from cardsift.sources.tables import write_table
from cardsift.sources.versions import VersionedOutput


def publish_batch(output: VersionedOutput, batch_df: DataFrame, batch_id: int) -> None:
    """Write a batch as version ``batch_id``, unless that version is already committed."""
    if output.is_complete(batch_id):
        # Force evaluation with a no-op write; streaming state only advances if the batch runs.
        batch_df.write.format("noop").mode("overwrite").save()
        return
    with output.publish(batch_id) as version_dir:
        batch_df.write.mode("overwrite").parquet(version_dir)


class AppendOnlyTable:
    """A Parquet table with exactly-once appends that other streams can use as a source.

    Each batch is fully written to a staging directory before its files are moved into the table. A
    replay moves only the remaining files, so published files are never duplicated or removed.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self._staging = VersionedOutput(
            spark, filesystem.qualify_path(spark, f"{path}-staging")
        )
        # Readers and downstream streams may start before the first batch is written.
        filesystem.make_directory(spark, path)

    def append(
        self,
        batch_id: int,
        build_batch: Callable[[], DataFrame],
        write_batch: Callable[[DataFrame, str], object] = write_table,
    ) -> None:
        """Append a batch. ``build_batch`` is called only if the batch is not already staged."""
        if not self._staging.is_complete(batch_id):
            with self._staging.publish(batch_id) as version_dir:
                write_batch(build_batch(), version_dir)
        staging_dir = self._staging.folder(batch_id)
        for file in filesystem.glob(self.spark, f"{staging_dir}/{{part-*,*=*/part-*}}"):
            filesystem.move(
                self.spark, file, self.path + file.removeprefix(staging_dir)
            )


class UpsertTable:
    """A merge-on-read table for streaming upserts, with one row per key.

    Each batch writes only its own rows, and readers select the latest row per key. Tiered
    compaction limits the number of directories to read: every 8th batch merges the previous 7,
    every 64th the previous 63, and so on. Each row is therefore rewritten a logarithmic number of
    times rather than once per batch.

    Args:
        recency_columns: columns that determine the latest row per key. Ties go to the later batch.
    """

    fan_in = 8

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        recency_columns: Sequence[str] = (),
    ) -> None:
        self._versions = VersionedOutput(spark, path)
        self._keys = keys
        self._recency = recency_columns

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch with one row per key. Batch IDs must be sequential, starting at 0."""
        batch_df = batch_df.withColumn("_batch", lit(batch_id).cast("bigint"))
        versions_to_compact = set(self._needed(batch_id - 1)) - set(
            self._needed(batch_id)
        )
        if versions_to_compact:
            batch_df = self._newest(
                batch_df.unionByName(self._read(versions_to_compact))
            )
        publish_batch(self._versions, batch_df, batch_id)

    def read(self) -> DataFrame:
        """Return a snapshot of the table as of the last committed batch."""
        active_versions = self._needed(self._versions.latest(required=True))
        df = self._read(active_versions)
        return (self._newest(df) if len(active_versions) > 1 else df).drop("_batch")

    def superseded(self) -> list[str]:
        """Return directories that no new reader or replayed batch needs, for retention cleanup."""
        committed_versions = self._versions.complete()
        latest_version = max(committed_versions, default=-1)
        retained_versions = {
            *self._needed(latest_version),
            *self._needed(latest_version - 1),
        }
        return [
            self._versions.folder(version)
            for version in committed_versions
            if version not in retained_versions
        ]

    def _needed(self, batch_id: int) -> list[int]:
        """Return the versions that together cover batches 0 through ``batch_id``."""
        versions, span = [], 1
        while batch_id >= 0:
            while (batch_id + 1) % (span * self.fan_in) == 0:
                span *= self.fan_in
            versions.append(batch_id)
            batch_id -= span
        return versions

    def _read(self, versions: Iterable[int]) -> DataFrame:
        return self._versions.spark.read.parquet(*map(self._versions.folder, versions))

    def _newest(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, self._keys, [*self._recency, "_batch"])

"""Versioned output directories with atomic commits.

Overwriting a Parquet directory in place leaves no readable data if the job fails mid-write. Writing
a new version and then a commit marker keeps the previous version intact. It needs no rename, so it
is also safe on object stores. Concurrent writers to the same location are not supported.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from cardsift.sources import filesystem

_COMMIT_MARKER = "_COMPLETE"
_LATEST_POINTER_FILE = "_LATEST"


@dataclass(frozen=True)
class VersionedOutput:
    """An output stored as version directories under ``root``, numbered from 0."""

    spark: SparkSession
    root: str

    def folder(self, version: int) -> str:
        """Return the directory path for a version, whether or not it exists."""
        return f"{self.root}/v{version:08d}"

    def is_complete(self, version: int) -> bool:
        """Return whether a version has been committed."""
        return filesystem.exists(self.spark, f"{self.folder(version)}/{_COMMIT_MARKER}")

    def complete(self) -> list[int]:
        """Return all committed versions in ascending order. Requires a full listing of ``root``."""
        markers = filesystem.glob(self.spark, f"{self.root}/v[0-9]*/{_COMMIT_MARKER}")
        return sorted(
            int(marker.split("/")[-2].removeprefix("v")) for marker in markers
        )

    def latest(self, *, required: bool = False) -> int | None:
        """Return the latest committed version, or ``None`` if there is none.

        The search starts from a pointer file to avoid listing a stream's old versions. A stale or
        missing pointer does not affect correctness.

        Raises:
            FileNotFoundError: if ``required`` is set and no version has been published.
        """
        pointer = filesystem.read_text_file(
            self.spark, f"{self.root}/{_LATEST_POINTER_FILE}"
        )
        if pointer.isdigit() and self.is_complete(version := int(pointer)):
            while self.is_complete(version + 1):
                version += 1
            return version
        version = max(self.complete(), default=None)
        if required and version is None:
            raise FileNotFoundError(f"nothing is published at {self.root}")
        return version

    def latest_folder(self) -> str:
        """Return the directory of the latest committed version, which must exist."""
        return self.folder(self.latest(required=True))

    @contextmanager
    def publish(self, version: int | None = None) -> Iterator[str]:
        """Yield the directory for a version (the next one by default) and commit it on success.

        The directory may contain partial output from a failed attempt, so write in overwrite mode.
        """
        if version is None:
            version = 0 if (latest := self.latest()) is None else latest + 1
        yield self.folder(version)
        filesystem.touch(self.spark, f"{self.folder(version)}/{_COMMIT_MARKER}")
        filesystem.write_text_file(
            self.spark, f"{self.root}/{_LATEST_POINTER_FILE}", str(version)
        )

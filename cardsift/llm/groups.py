"""Grouping keys and vectorised processing of grouped rows."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, xxhash64
from pyspark.sql.types import StructType


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Like ``applyInArrow``, but with many groups per call, which suits millions of small groups.

    Args:
        key: a non-null numeric column whose groups are known to be of bounded size.
        func: called with a batch of complete groups and their boundary offsets.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_group = None
        for batch in batches:
            rows = (
                batch
                if pending_group is None
                else pa.concat_batches([pending_group, batch])
            )
            keys = rows[key].to_numpy()
            offsets = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            if len(offsets) > 1:
                yield func(rows[: offsets[-1]], offsets)
            pending_group = rows[offsets[-1] :]
        if pending_group:
            yield func(pending_group, np.array([0, len(pending_group)]))

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def document_key() -> Column:
    """Return a composite document key of the nullable ``doc_id`` and a hash of ``text``."""
    return struct("doc_id", xxhash64("text").alias("variant"))

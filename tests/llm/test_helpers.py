"""Tests for text batching, bounded sampling and grouped processing."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cardsift.llm.batches import (
    SLICE_ROWS,
    map_texts,
    iter_text_slices,
    with_struct_fields,
)
from cardsift.llm.groups import map_groups
from cardsift.llm.sampling import bounded_sample
from tests.comparing import get_physical_plan, to_sorted_rows


def test_slices_cover_every_text_once_and_are_bounded():
    texts = ["x" * 300, None, "y" * 5_000_000, *["z" * 999] * 3_000, *[""] * 20_000]

    batches = [
        batch for _, batch in iter_text_slices(pa.array(["skipped", *texts])[1:])
    ]

    actual = [text for batch in batches for text in batch.strings().to_pylist()]
    assert actual == [text or "" for text in texts]
    assert all(len(batch) <= SLICE_ROWS for batch in batches)
    assert all(len(batch.data) - batch.offsets[1] <= 1 << 20 for batch in batches)


def test_bounded_sample_fills_to_limit_and_is_independent_of_partitioning(spark):
    df = spark.range(9_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "key % 1000 = 1 AS rare"
    )

    sample = to_sorted_rows(bounded_sample(df, "key", 50, by="rare"))

    assert Counter(rare for _, rare in set(sample)) == {False: 50, True: 6}
    assert (
        to_sorted_rows(bounded_sample(df.repartition(5), "key", 50, by="rare"))
        == sample
    )
    with pytest.raises(ValueError, match="more than 500"):
        bounded_sample(df, "key", 1, by="key")


def test_filter_on_udf_output_evaluates_udf_once(spark):
    length_udf = map_texts(lambda texts: {"n": np.diff(texts.offsets)}, "n long")

    filtered_df = with_struct_fields(
        spark.range(12).selectExpr("id AS N", "id AS text"), length_udf
    ).filter("n > 1")

    assert to_sorted_rows(filtered_df) == [(10, 2), (11, 2)]
    assert get_physical_plan(filtered_df, "simple").count("ArrowEvalPython") == 1


def test_map_groups_reassembles_groups_spanning_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    df = session.range(400).selectExpr("bigint(sqrt(id)) AS key")

    def compute_group_sizes(batch, offsets):
        return pa.record_batch(
            {"key": batch["key"].take(offsets[:-1]), "n": np.diff(offsets)}
        )

    assert to_sorted_rows(
        map_groups(df, "key", compute_group_sizes, "key long, n long")
    ) == [(key, 2 * key + 1) for key in range(20)]

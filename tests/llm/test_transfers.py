"""Tests for Arrow batch sizes and memory pools when sending text to Python workers."""

import numpy as np
import pyarrow as pa
import pytest

from cardsift.llm.batches import (
    ARROW_BATCH_BYTES_KEY,
    explode_texts,
    map_texts,
    iter_text_slices,
    with_struct_fields,
)


@pytest.fixture
def long_texts(spark):
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    yield spark.range(0, 300, 1, 1).selectExpr("rpad(string(id), 100000, 'x') AS text")
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)


@pytest.mark.parametrize("exploding", [False, True])
def test_arrow_batch_size_is_bounded_for_long_texts(long_texts, exploding):
    def get_batch_sizes(texts):
        return {"size": np.full(len(texts), len(texts.data))}

    def get_indexed_batch_sizes(texts):
        return np.arange(len(texts)), get_batch_sizes(texts)

    if exploding:
        sizes_df = explode_texts(
            long_texts, get_indexed_batch_sizes, "size long", limit=1 << 28
        )
    else:
        sizes_df = with_struct_fields(
            long_texts, map_texts(get_batch_sizes, "size long", limit=1 << 28)
        )

    row_count, max_batch_bytes = sizes_df.selectExpr("count(*)", "max(size)").first()
    assert row_count == 300
    assert max_batch_bytes < 8 << 20


def test_text_slicing_uses_system_memory_pool_and_restores_default():
    original_backend = pa.default_memory_pool().backend_name

    observed_backends = [
        pa.default_memory_pool().backend_name
        for _ in iter_text_slices(pa.array(["some text"]))
    ]

    assert observed_backends == ["system"]
    assert pa.default_memory_pool().backend_name == original_backend


def test_preserves_batch_size_configured_on_session(spark, long_texts):
    spark.conf.set(ARROW_BATCH_BYTES_KEY, "20000000")

    with_struct_fields(long_texts, map_texts(dict, "size long"))

    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "20000000"

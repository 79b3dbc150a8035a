"""Exact top-k search by inner product, with a KD-tree per shard.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Partitioning
is by id, so duplicate vectors cause no skew. Each block searches the shards in waves of 1, 8, 64
and so on. Each wave uses every query's current kth result as a threshold, which prunes tree nodes
and keeps the wave's output near 8 * k rows per query, regardless of its shard count.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
    xxhash64,
)

from cardsift.llm.batches import arrow_schema
from cardsift.llm.box_tree import (
    LEAF_SIZE,
    NO_ID,
    NO_SCORE,
    KDTreeNode,
    TopKSearch,
    Vectors,
)
from cardsift.sources.workspace import materialize

_WAVE_GROWTH = 8
_RESULT_SCHEMA = "query_id long, vec_id long, score long"
# Below this squared norm, no inner product can overflow a long.
_MAX_SQUARED_NORM = 2.0**62


def quantize(vector_col: str, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or null if null, non-finite or out of range."""
    scaled = f"{scale}D * double(x)"
    return expr(
        f"transform({vector_col}, x -> IF(abs({scaled}) < 9E18, floor({scaled}), NULL))"
    )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    shard_values: int = 1 << 22,
    block_values: int = 1 << 20,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query, breaking ties by smallest id.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. A query
    never matches candidates with the same id. Rows are dropped if the id, vector or any component
    is null, or if the norm reaches 2^31, where scores would overflow. Shorter vectors are
    zero-padded. Duplicate candidates produce duplicate results. Queries are deduplicated by id,
    keeping the lexicographically largest vector.

    Args:
        shard_values: approximate candidate vector components per task. Does not affect results.
        block_values: approximate query vector components per task. Does not affect results.

    Returns:
        A DataFrame with ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    indexed_df = _filter_valid_vectors(vectors).withColumn(
        "row", monotonically_increasing_id()
    )
    vectors = materialize(indexed_df, "vectors")
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    queries = materialize(queries, "queries")
    schedule = _ShardSchedule(
        _choose_num_partitions(vectors, shard_values, 8 * LEAF_SIZE),
        _choose_num_partitions(queries, block_values, 128),
    )

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    top_k_df = queries.sparkSession.createDataFrame(
        [], f"{_RESULT_SCHEMA}, rank int"
    ).limit(0)
    wave = range(1)
    while wave:
        thresholds_df = top_k_df.filter(col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS floor_score", "vec_id AS floor_id"
        )
        matches_df = schedule.search(
            queries.join(thresholds_df, "vec_id", "left"), vectors, wave, k
        )
        ranked_df = matches_df.union(top_k_df.drop("rank")).withColumn(
            "rank", row_number().over(rank_window)
        )
        top_k_df = materialize(ranked_df.filter(col("rank") <= k), "top-k")
        wave = range(
            wave.stop, min(wave.stop + _WAVE_GROWTH * len(wave), schedule.shards)
        )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<long>) AS vector"
    )
    squared_norm = "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"
    return typed_df.filter(
        f"vec_id IS NOT NULL AND {squared_norm} < {_MAX_SQUARED_NORM}D"
    )


def _choose_num_partitions(df: DataFrame, max_values: int, min_rows: int) -> int:
    """Choose enough partitions to bound their size, and one per core if each gets ``min_rows``."""
    num_rows, dim = df.agg(count("*"), F.max(size("vector"))).first()
    cores = df.sparkSession.sparkContext.defaultParallelism
    # Even a low-dimensional vector occupies a row in every working array.
    return max(
        ceil(num_rows * max(dim or 0, 64) / max_values),
        min(cores, num_rows // min_rows),
        1,
    )


@dataclass(frozen=True)
class _ShardSchedule:
    """Round-robin schedule: at step ``t``, block ``b`` searches shard ``(b + t) % shards``."""

    shards: int
    blocks: int

    def search(
        self, queries: DataFrame, vectors: DataFrame, steps: range, k: int
    ) -> DataFrame:
        """Search the shards scheduled for ``steps`` for matches above each query's threshold."""
        block_id = pmod(xxhash64("vec_id"), lit(self.blocks))
        first, last = steps[0], steps[-1]
        shards_expr = f"explode(transform(sequence({first}, {last}), t -> (block + t) % {self.shards}))"
        blocks_df = queries.withColumn("block", block_id).withColumn(
            "shard", expr(shards_expr)
        )
        shard_id = pmod(xxhash64("row"), lit(self.shards))
        is_scheduled = f"b -> pmod(shard - b, {self.shards}) BETWEEN {first} AND {last}"
        scheduled_blocks = explode(
            expr(f"filter(sequence(0L, {self.blocks - 1}L), {is_scheduled})")
        )
        shards_df = (
            vectors.withColumn("shard", shard_id)
            .withColumn("block", scheduled_blocks)
            .drop("row")
        )
        output_schema = arrow_schema(_RESULT_SCHEMA)

        def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
            if not len(block) or not len(shard):
                return output_schema.empty_table()
            return pa.table(_search_shard(block, shard, k), output_schema)

        cogrouped = blocks_df.groupBy("block", "shard").cogroup(
            shards_df.groupBy("block", "shard")
        )
        return cogrouped.applyInArrow(search_shard, _RESULT_SCHEMA)


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> list[np.ndarray]:
    dim = max(
        1, *(pc.max(pc.list_value_length(t["vector"])).as_py() for t in (block, shard))
    )
    queries = _pad_vectors(block, dim)
    threshold_scores = block["floor_score"].fill_null(NO_SCORE).to_numpy()
    threshold_ids = block["floor_id"].fill_null(NO_ID).to_numpy()
    search = TopKSearch(queries, k, threshold_scores, threshold_ids)
    search.visit(KDTreeNode(_pad_vectors(shard, dim)))
    is_new = (search.scores != threshold_scores[:, None]) | (
        search.ids != threshold_ids[:, None]
    )
    return [
        queries.ids[np.nonzero(is_new)[0]],
        search.ids[is_new],
        search.scores[is_new],
    ]


def _pad_vectors(table: pa.Table, dim: int) -> Vectors:
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    values = np.zeros((len(table), dim), np.int64)
    values[np.arange(dim) < lengths[:, None]] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    return Vectors(table["vec_id"].to_numpy(), values)

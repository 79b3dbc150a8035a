"""Partition posting lists into tiles: bounded units of work for pairwise document comparison.

A posting has its list's ``key`` and ``list_weight``, and its node's ``node``, ``component``,
``n_shingles``, ``signature`` and ``earlier``. Each function assigns postings to tiles. Rows that
do not need to be compared with each other share the same ``side``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from cardsift.operators.lanes import replicate_per_salt, salt_expr, salt_bitmask

# A node's weight is 1, plus 1 per 512 shingles, so a block holds up to a million shingles.
WEIGHT = "1 + n_shingles DIV 512"
BLOCK_WEIGHT = 2048
_MAX_HUBS = 8


def blocks(postings: DataFrame, block_weight: int) -> DataFrame:
    """Create one tile per block. Most posting lists fit in one block and need no further pass."""
    return _assign_tiles(
        postings, [_assign_block(col("list_weight"), block_weight)], col("node")
    )


def blocks_with_hubs(
    postings: DataFrame, degrees: DataFrame, block_weight: int
) -> DataFrame:
    """Pair each block with its posting list's hubs, the few nodes with the highest ``degree``.

    Edited copies often match their original but not each other. The original then has a high degree
    within its own block, so using it as a hub links the other blocks in linear time.
    """
    degree_rank = row_number().over(
        Window.partitionBy("key").orderBy(desc("degree"), "node")
    )
    last_block = ceil(col("list_weight") / block_weight) - 1
    hubs_df = (
        postings.join(degrees, "node")
        .withColumn("place", degree_rank)
        .filter(col("place") <= _MAX_HUBS)
        .withColumn("block", explode(sequence(lit(0), last_block)))
    )
    tiled_df = _assign_tiles(
        postings, [_assign_block(col("list_weight"), block_weight)], lit(0)
    )
    return tiled_df.union(_assign_tiles(hubs_df, [col("block")], lit(1)))


def block_pairs(postings: DataFrame, block_weight: int) -> DataFrame:
    """Tile all pairs in each posting list, except within its highest-weight component (the core).

    Nodes outside the core are assigned to the first blocks, which are paired with every block.
    """
    salted_df = postings.withColumn("lane", salt_expr("node"))
    multi_component_df = (
        salted_df.groupBy("key", "component")
        .agg(F.sum(expr(WEIGHT)).alias("weight"), salt_bitmask())
        .groupBy("key")
        .agg(
            F.max(struct("weight", "component")).alias("core"),
            (F.sum("weight") - F.max("weight")).alias("outer_weight"),
            bit_or("lanes").alias("lanes"),
        )
        .filter("outer_weight > 0")
    )
    in_core = col("component") == col("core.component")
    core_weight = col("core.weight")
    outer_weight = col("outer_weight")
    n_outer_blocks = ceil(outer_weight / block_weight)
    core_block = when(
        in_core, n_outer_blocks + _assign_block(core_weight, block_weight)
    )
    n_paired_blocks = n_outer_blocks + when(in_core, 0).otherwise(
        ceil(core_weight / block_weight)
    )
    replicated_df = (
        salted_df.join(replicate_per_salt(multi_component_df), ["key", "lane"])
        .withColumn(
            "own", core_block.otherwise(_assign_block(outer_weight, block_weight))
        )
        .withColumn("other", explode(sequence(lit(0), n_paired_blocks - 1)))
    )
    block_pair = [least("own", "other"), greatest("own", "other")]
    return _assign_tiles(replicated_df, block_pair, expr("IF(own = other, node, own)"))


def _assign_block(total_weight: Column, block_weight: int) -> Column:
    """Hash a node into one of the blocks needed for ``total_weight``, independently per list."""
    return pmod(xxhash64("key", "node"), ceil(total_weight / block_weight))


def _assign_tiles(
    postings: DataFrame, block_cols: list[Column], side: Column
) -> DataFrame:
    return postings.select(
        xxhash64("key", *block_cols).alias("tile"),
        side.cast("long").alias("side"),
        *("node", "component", "n_shingles", "signature", "earlier"),
    )

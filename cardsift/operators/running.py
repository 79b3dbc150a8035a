"""Distributed running totals over ordered data that is too large for one task.

Ranks, exact quantiles, ROC curves and distribution distances all reduce to running totals. A plain
window function would process each group in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from cardsift.sources.workspace import checkpoint, materialize

_RANGE_COLUMN = "_range"


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive ``running_<col>`` and a group-level ``total_<col>`` for each value column.

    Rows are split into range partitions of similar size, so a large group spans many of them.
    Each partition is summed independently and then offset by the totals of the preceding ones.

    Args:
        order_by: sort keys within a group. They must be unique within the group, so aggregate ties
            first; that also stops a frequent value from skewing one partition.
        value_cols: numeric columns without nulls.
        group_by: grouping keys; totals restart for each group. Null is treated as a regular key.
    """
    sort_keys = [*group_by, *order_by]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    # Range bounds are sampled, so checkpoint to give both consumers below the same partitioning.
    partitioned_df = checkpoint(
        sorted_df.withColumn(_RANGE_COLUMN, spark_partition_id())
    )
    num_partitions = max(partitioned_df.rdd.getNumPartitions(), 1)
    partition_window = Window.partitionBy(_RANGE_COLUMN, *group_by).orderBy(*order_by)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # The window's default hash partitioning would assign several ranges to some tasks.
    totals_df = partitioned_df.repartitionById(num_partitions, _RANGE_COLUMN).select(
        "*",
        *(
            F.sum(name).over(running_window).alias(f"running_{name}")
            for name in value_cols
        ),
        *(F.sum(name).over(total_window).alias(f"total_{name}") for name in value_cols),
    )
    if num_partitions > 1:
        totals_df = _adjust_cross_range_totals(
            totals_df, partitioned_df, value_cols, group_by
        )
    return totals_df.drop(_RANGE_COLUMN)


def assign_sequential_ids(
    df: DataFrame, id_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Replace ``id_col`` with a zero-based row number. The ``order_by`` keys must be unique.

    Rows are sorted and materialized once, with consecutive ids within each range partition. Reading
    the result only adds a per-partition offset, so the rows are not shuffled again.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_exprs = {
        _RANGE_COLUMN: spark_partition_id(),
        id_col: monotonically_increasing_id(),
    }
    partitioned_df = materialize(sorted_df.withColumns(id_exprs), "numbered")
    sizes_df = partitioned_df.groupBy(_RANGE_COLUMN).agg(
        count("*").alias("rows"), F.min(id_col).alias("first")
    )
    preceding_rows = F.sum("rows").over(Window.orderBy(_RANGE_COLUMN)) - col("rows")
    # One row per range partition.
    offsets_df = checkpoint(
        sizes_df.select(_RANGE_COLUMN, (preceding_rows - col("first")).alias("_shift"))
    )
    joined_df = partitioned_df.join(broadcast(offsets_df), _RANGE_COLUMN)
    return joined_df.withColumn(id_col, col(id_col) + col("_shift")).select(*df.columns)


def _adjust_cross_range_totals(
    totals_df: DataFrame,
    partitioned_df: DataFrame,
    value_cols: Sequence[str],
    group_by: Sequence[str],
) -> DataFrame:
    """Adjust the totals of groups that span more than one range partition."""
    group_window = Window.partitionBy(*group_by)
    preceding_window = group_window.orderBy(_RANGE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    join_key = struct(_RANGE_COLUMN, *group_by)
    offsets_df = (
        partitioned_df.groupBy(_RANGE_COLUMN, *group_by)
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .select(
            join_key.alias("_piece"),
            count("*").over(group_window).alias("_pieces"),
            struct(
                *(F.sum(name).over(preceding_window).alias(name) for name in value_cols)
            ).alias("_before"),
            struct(
                *(F.sum(name).over(group_window).alias(name) for name in value_cols)
            ).alias("_overall"),
        )
        .filter("_pieces > 1")
    )
    adjusted_cols = {}
    for name in value_cols:
        offset = coalesce(col("_before")[name], lit(0))
        adjusted_cols[f"running_{name}"] = col(f"running_{name}") + offset
        adjusted_cols[f"total_{name}"] = coalesce(
            col("_overall")[name], f"total_{name}"
        )
    # The broadcast has at most two rows per range: only its first and last groups can span ranges.
    joined_df = totals_df.withColumn("_piece", join_key).join(
        broadcast(offsets_df), "_piece", "left"
    )
    return joined_df.withColumns(adjusted_cols).select(*totals_df.columns)

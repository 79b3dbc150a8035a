"""Exact distributed k-nearest neighbour search, without an all-pairs comparison.

1. A k-d tree fitted on a sample partitions the space into cells with similar row counts.
2. Each row searches its own cell. The distance to its k-th local neighbour is its search radius.
3. Each row also searches any other cells within that radius, and the results are merged.

Duplicate payments can put any number of rows on one point, which no split can separate. To limit
this skew, only the ``k + 1`` lowest ids per point remain candidates, which is lossless because
ties are broken by lower id. A cell with too many queries is also split across several tasks.
"""

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, PandasCogroupedOps, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, expr, inline, row_number

from cardsift.functions.numeric import is_finite_sql
from cardsift.functions.sql_text import quoted
from cardsift.operators import kdtree
from cardsift.operators.kdtree import KdTree
from cardsift.schemas import ROW_ID, SchemaError
from cardsift.sources.workspace import checkpoint

# The standard number of neighbours for SMOTE.
DEFAULT_NUM_NEIGHBORS = 5
ROWS_PER_CELL = 200_000

# These cap the size of the sample and the broadcast tree. Beyond the cap, cells get larger instead.
_MAX_CELLS = 1 << 16
_SAMPLE_PER_CELL = 24

_CELL_ASSIGNMENT_SCHEMA = "id bigint, point array<double>, cell int"
_NEIGHBORS_SCHEMA = (
    "id bigint, neighbors array<struct<squared: double, neighbor_id: bigint>>"
)

# Pickle the task functions by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(kdtree)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_nearest_neighbors(
    df: DataFrame,
    columns: Sequence[str],
    *,
    k: int = DEFAULT_NUM_NEIGHBORS,
    id_col: str = ROW_ID,
    scaled: bool = False,
    slack: float = 0.0,
    cell_rows: int = ROWS_PER_CELL,
) -> DataFrame:
    """Find each row's ``k`` nearest neighbours by Euclidean distance, excluding the row itself.

    Ties are broken by lower id. Only rows with finite values in all ``columns`` are included.

    Args:
        df: the input rows. They are scanned three times, so they should be materialized.
        id_col: a unique integer column.
        scaled: scale each column by its sample standard deviation.
        slack: approximation tolerance. Each distance may be up to ``1 + slack`` times the true
            distance at its rank, which greatly reduces cross-cell searches. 0 is exact.
        cell_rows: approximate number of rows searched per task.

    Returns:
        ``id_col``, ``neighbor_rank`` (1-based), ``neighbor_id`` and ``distance``.

    Raises:
        SchemaError: if an id is null or duplicated.
    """
    spark = df.sparkSession
    coordinates = ", ".join(f"double({quoted(name)})" for name in columns)
    points = df.where(" AND ".join(map(is_finite_sql, columns))).selectExpr(
        f"bigint({quoted(id_col)}) AS id", f"array({coordinates}) AS point"
    )
    row_count, weights = _compute_count_and_weights(points, len(columns), scaled)
    cell_count = _cell_count(
        row_count, cell_rows, spark.sparkContext.defaultParallelism
    )
    broadcast_tree = spark.sparkContext.broadcast(
        tuple(_fit_partition_tree(points, row_count, cell_count, weights))
    )

    assigned_points = checkpoint(
        points.mapInArrow(
            lambda batches: _assign_cells(batches, KdTree(*broadcast_tree.value)),
            _CELL_ASSIGNMENT_SCHEMA,
        )
    )
    # The hash doesn't change the grouping, but sorts much faster than an array.
    duplicate_rank = row_number().over(
        Window.partitionBy(F.hash("point"), "point").orderBy("id")
    )
    candidates = assigned_points.withColumn("copy", duplicate_rank).where(
        f"copy <= {k + 1}"
    )
    task_count = _task_count(spark, cell_count)
    slice_rows = 3 * row_count // (2 * cell_count) + 1

    local_results = checkpoint(
        _cogroup_by_cell(
            assigned_points, candidates, task_count, slice_rows
        ).applyInArrow(
            lambda cell_queries, cell_candidates: _search_local_cell(
                cell_queries, cell_candidates, KdTree(*broadcast_tree.value), k, slack
            ),
            f"{_NEIGHBORS_SCHEMA}, point array<double>, reach double, cells array<int>",
        )
    )
    cross_cell_queries = local_results.select(
        "id", "point", "reach", explode("cells").alias("cell")
    )
    cross_cell_results = _cogroup_by_cell(
        cross_cell_queries, candidates, task_count, slice_rows
    ).applyInArrow(
        lambda cell_queries, cell_candidates: _search_candidates(
            cell_queries, cell_candidates, weights, k, slack, cell_queries["reach"]
        )[0],
        _NEIGHBORS_SCHEMA,
    )

    rank = row_number().over(Window.partitionBy("id").orderBy("squared", "neighbor_id"))
    return (
        cross_cell_results.union(local_results.select(*cross_cell_results.columns))
        .select("id", inline("neighbors"))
        .withColumn("neighbor_rank", rank)
        .where(f"neighbor_rank <= {k:d}")
        .selectExpr(
            f"id AS {quoted(id_col)}",
            "neighbor_rank",
            "neighbor_id",
            "sqrt(squared) AS distance",
        )
    )


def _compute_count_and_weights(
    points: DataFrame, dimensions: int, scaled: bool
) -> tuple[int, np.ndarray]:
    """Return the point count and axis weights. Constant axes add no distance, so get weight 1."""
    scale_exprs = [
        f"stddev_samp(point[{axis}])" if scaled else "1D" for axis in range(dimensions)
    ]
    summary = points.selectExpr(
        "count(*)", "count(DISTINCT id)", f"array({', '.join(scale_exprs)})"
    )
    [(row_count, id_count, scales)] = summary.collect()
    if id_count < row_count:
        raise SchemaError(
            f"neighbours are named by id, but {row_count} rows have only {id_count} ids"
        )
    return row_count, np.array(
        [1 / scale if scale and math.isfinite(scale) else 1.0 for scale in scales]
    )


def _cell_count(row_count: int, cell_rows: int, parallelism: int) -> int:
    """Choose enough cells to respect ``cell_rows``, and to use all cores given enough rows."""
    target_count = max(
        math.ceil(row_count / cell_rows), min(parallelism, row_count // 500), 1
    )
    return min(target_count, _MAX_CELLS)


def _task_count(spark: SparkSession, cell_count: int) -> int:
    """Overprovision tasks so cells rarely share one, up to a cap based on Spark's parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        4 * cell_count,
        max(4 * spark.sparkContext.defaultParallelism, shuffle_partitions),
    )


def _fit_partition_tree(
    points: DataFrame, row_count: int, cell_count: int, weights: np.ndarray
) -> KdTree:
    """Fit a tree with about ``cell_count`` leaves. Sampling affects partitioning, not results."""
    fraction = min(cell_count * _SAMPLE_PER_CELL / max(row_count, 1), 1.0)
    sample = _to_point_matrix(
        points.select("point").sample(fraction, seed=0).toArrow(), weights
    )
    return KdTree.build(sample, weights, _SAMPLE_PER_CELL * 3 // 2, tight=False)


def _cogroup_by_cell(
    queries: DataFrame, candidates: DataFrame, task_count: int, slice_rows: int
) -> PandasCogroupedOps:
    """Cogroup queries and candidates by cell, in slices of up to roughly ``slice_rows`` queries."""
    # Small enough to broadcast: one row per cell.
    slice_counts = broadcast(
        queries.groupBy("cell").agg(expr(f"count(*) DIV {slice_rows} + 1 AS slices"))
    )
    sliced_queries = queries.join(slice_counts, "cell").selectExpr(
        *queries.columns, "pmod(xxhash64(id), slices) AS slice"
    )
    replicated_candidates = candidates.join(slice_counts, "cell").selectExpr(
        "id AS id",
        "point AS point",
        "cell AS cell",
        "explode(sequence(0, slices - 1)) AS slice",
    )
    # An explicit partition count stops Spark from coalescing these small but CPU-heavy partitions.
    left, right = (
        side.repartition(task_count, "cell", "slice").groupBy("cell", "slice")
        for side in (sliced_queries, replicated_candidates)
    )
    return left.cogroup(right)


def _assign_cells(
    batches: Iterator[pa.RecordBatch], tree: KdTree
) -> Iterator[pa.RecordBatch]:
    """Add a ``cell`` column with each point's leaf index."""
    for batch in batches:
        yield batch.append_column(
            "cell", pa.array(tree.locate(_to_point_matrix(batch, tree.weights)))
        )


def _search_local_cell(
    queries: pa.Table, candidates: pa.Table, tree: KdTree, k: int, slack: float
) -> pa.Table:
    """Search each query's own cell, and list the other ``cells`` that may have closer points."""
    # Use k + 1 to allow for the row itself, which is a candidate unless it has many duplicates.
    neighbors, sq_radius = _search_candidates(
        queries, candidates, tree.weights, k + 1, slack
    )
    points = _to_point_matrix(queries, tree.weights)
    local_cells = queries["cell"].to_numpy()
    rows = [np.empty(0, np.int64)]
    cells = [np.empty(0, np.int32)]
    for cell, rows_in_range in tree.within(points, sq_radius, slack):
        rows.append(rows_in_range[local_cells[rows_in_range] != cell])
        cells.append(np.full(len(rows[-1]), cell, np.int32))
    rows = np.concatenate(rows)
    cells = np.concatenate(cells)
    cells_to_search = _to_list_array(
        pa.array(cells[np.argsort(rows)]), np.bincount(rows, minlength=len(points))
    )
    return (
        neighbors.append_column("point", queries["point"])
        .append_column("reach", pa.array(sq_radius))
        .append_column("cells", cells_to_search)
    )


def _search_candidates(
    queries: pa.Table,
    candidates: pa.Table,
    weights: np.ndarray,
    k: int,
    slack: float,
    sq_radius: pa.ChunkedArray | float = np.inf,
) -> tuple[pa.Table, np.ndarray]:
    """Return each query's ``k`` nearest candidates minus itself, and the k-th squared distance."""
    candidates = candidates.sort_by("id")
    query_points = _to_point_matrix(queries, weights)
    candidate_points = _to_point_matrix(candidates, weights)
    indices, sq_distances = kdtree.find_k_nearest(
        query_points, candidate_points, weights, k, np.asarray(sq_radius), slack
    )
    query_ids = queries["id"].to_numpy()
    neighbor_ids = np.append(candidates["id"].to_numpy(), 0)[indices]
    valid_mask = (indices < len(candidates)) & (neighbor_ids != query_ids[:, None])
    pairs = pa.StructArray.from_arrays(
        [sq_distances[valid_mask], neighbor_ids[valid_mask]], ["squared", "neighbor_id"]
    )
    return (
        pa.table(
            {
                "id": query_ids,
                "neighbors": _to_list_array(pairs, valid_mask.sum(axis=1)),
            }
        ),
        sq_distances[:, -1],
    )


def _to_point_matrix(
    rows: pa.Table | pa.RecordBatch, weights: np.ndarray
) -> np.ndarray:
    return np.asarray(pc.list_flatten(rows["point"])).reshape(-1, len(weights))


def _to_list_array(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )

"""Connected components of a graph given as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, greatest, least, max_by, min_by

from cardsift.operators.lanes import replicate_per_salt, salt_expr, salt_bitmask
from cardsift.sources.workspace import materialize


def connected_components(
    input_edges: DataFrame, edges_per_task: int = 500_000
) -> DataFrame:
    """Return each ``node`` connected to a smaller one, with the smallest as its ``component``.

    ``input_edges`` has the same two columns, where ``component`` is any node known to be connected.
    It is read twice, so it should be materialized.

    Each task first contracts a bounded partition of the edges. Then, until the graph is a star
    forest, every edge moves to the minimum neighbours of its endpoints, which halves the depth of
    each tree and merges trees. Each iteration is materialized in the shared workspace.
    """
    partitioned_edges = input_edges.select("node", "component").repartition(
        input_edges.count() // edges_per_task + 1
    )
    edges = materialize(
        partitioned_edges.mapInArrow(_contract_edges, "node long, parent long"), "links"
    )
    while not _is_star_forest(edges):
        edges = materialize(_compress_paths(edges), "links")
    return edges.withColumnRenamed("parent", "component")


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one from each node to its local component's minimum."""
    pairs = [np.column_stack(batch.columns) for batch in batches]
    if not pairs:
        return
    nodes, edges = np.unique(np.concatenate(pairs), return_inverse=True)
    root = np.arange(len(nodes))
    while len(edges := root[edges][root[edges[:, 0]] != root[edges[:, 1]]]):
        np.minimum.at(root, edges.max(axis=1), edges.min(axis=1))
        while (root[root] != root).any():
            root = root[root]
    has_parent = nodes[root] != nodes
    yield pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[root][has_parent]}
    )


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    return edges.withColumn("end", explode(array("node", "parent")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    is_inner = expr("count(*) > 1 AND any(end = node) AS is_inner")
    return (
        not _explode_endpoints(edges)
        .groupBy("end")
        .agg(is_inner)
        .filter("is_inner")
        .count()
    )


def _compress_paths(edges: DataFrame) -> DataFrame:
    # Look up each endpoint's minimum neighbour, including the endpoint itself. The join is salted
    # to handle skew from high-degree nodes.
    endpoints = _explode_endpoints(edges).withColumn(
        "lane", salt_expr("node", "parent")
    )
    min_neighbours = endpoints.groupBy("end").agg(
        F.min("parent").alias("smallest"), salt_bitmask()
    )
    edge_minima = (
        endpoints.join(replicate_per_salt(min_neighbours), ["end", "lane"])
        .groupBy("node", "parent")
        .agg(
            max_by("smallest", "end").alias("of_node"),
            min_by("smallest", "end").alias("of_parent"),
        )
    )
    # A node keeps the edge to its minimum neighbour; its other edges move to that neighbour.
    new_endpoints = expr("IF(parent = of_node, node, of_node)"), "of_parent"
    new_edges = edge_minima.select(
        greatest(*new_endpoints).alias("node"), least(*new_endpoints).alias("parent")
    )
    return new_edges.filter("node != parent").distinct()

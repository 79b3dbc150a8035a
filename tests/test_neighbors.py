"""Test nearest-neighbor search against a brute-force reference implementation."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsift.operators import kdtree
from cardsift.operators.neighbors import find_nearest_neighbors
from cardsift.plans import balancing
from cardsift.schemas import SchemaError
from cardsift.sources.tables import create_small_dataframe
from tests.comparing import (
    assert_same_rows,
    connect_duckdb,
    get_physical_plan,
    to_sorted_rows,
)


def pairwise_distances(points):
    return np.sqrt(((points[:, None] - points) ** 2).sum(axis=2))


def brute_force_knn(points, k=5):
    distances = pairwise_distances(points)
    np.fill_diagonal(distances, np.inf)
    return [
        (row_id, rank, neighbor_id, distances[row_id, neighbor_id])
        for row_id in range(len(points))
        for rank, neighbor_id in enumerate(
            np.argsort(distances[row_id], kind="stable")[:k], start=1
        )
    ]


def make_points_df(spark, points):
    columns = {f"x{axis}": points[:, axis] for axis in range(points.shape[1])}
    table = pa.table({"row_id": np.arange(len(points)), **columns})
    return spark.createDataFrame(table).repartition(3), list(columns)


def make_edge_case_points(kind, count, seed=0):
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(count, 4))
    if kind == "a third are copies":
        points[::3] = points[0]
    elif kind == "a grid full of ties":
        points = rng.integers(0, 5, size=(count, 4)).astype(float)
    elif kind == "one hot card and many rare ones":
        cards = np.where(rng.random(count) < 1 / 3, 7, rng.integers(0, count, count))
        points[:, 0] = 9.9e15 + 1e9 * cards
    elif kind == "far outliers":
        points = rng.standard_cauchy(size=(count, 4)) ** 3
    return points


EDGE_CASE_KINDS = [
    "a third are copies",
    "a grid full of ties",
    "one hot card and many rare ones",
    "far outliers",
]


@settings(max_examples=40, deadline=None, database=None)
@given(
    st.sampled_from(EDGE_CASE_KINDS),
    st.integers(1, 700),
    st.integers(1, 7),
    st.integers(0, 1_000),
)
def test_kdtree_search_matches_brute_force(kind, count, k, seed):
    points = make_edge_case_points(kind, count, seed)
    queries = make_edge_case_points(kind, 50, seed + 1)
    weights = np.array([1, 0.5, 2, 1])
    k = min(k, count)
    sq_distances = kdtree.squared_distance(queries[:, None], points, weights)

    indices, nearest_sq_distances = kdtree.find_k_nearest(queries, points, weights, k)

    assert (indices == np.argsort(sq_distances, axis=1, kind="stable")[:, :k]).all()
    assert (nearest_sq_distances == np.sort(sq_distances, axis=1)[:, :k]).all()


@pytest.mark.parametrize("kind", EDGE_CASE_KINDS)
def test_search_across_many_cells_is_exact(spark, kind):
    points = make_edge_case_points(kind, 600)

    neighbors_df = find_nearest_neighbors(*make_points_df(spark, points), cell_rows=40)

    assert_same_rows(neighbors_df, brute_force_knn(points))
    assert "Cartesian" not in get_physical_plan(
        neighbors_df
    ) and "NestedLoop" not in get_physical_plan(neighbors_df)


def test_search_handles_cells_with_fewer_than_k_rows(spark):
    points = make_edge_case_points("far outliers", 120)

    neighbors_df = find_nearest_neighbors(
        *make_points_df(spark, points), k=50, cell_rows=20
    )

    assert_same_rows(neighbors_df, brute_force_knn(points, k=50))


def test_scaled_search_is_scale_invariant_and_ignores_constant_columns(spark):
    points = np.random.default_rng(1).normal(size=(200, 3))
    rescaled_points = np.column_stack([points * [1, 1e6, 1e-6], np.full(200, 0.1)])

    neighbors_df = find_nearest_neighbors(
        *make_points_df(spark, rescaled_points), scaled=True, cell_rows=50
    )

    assert_same_rows(neighbors_df, brute_force_knn(points / points.std(axis=0, ddof=1)))


def test_approximate_search_has_bounded_error_and_high_recall(spark):
    points = np.random.default_rng(2).normal(size=(1_500, 6))
    exact_distances = np.array(
        [distance for *_, distance in brute_force_knn(points)]
    ).reshape(-1, 5)

    actual = to_sorted_rows(
        find_nearest_neighbors(*make_points_df(spark, points), slack=0.5, cell_rows=100)
    )

    row_ids, _, neighbor_ids, distances = (
        np.array(column).reshape(-1, 5) for column in zip(*actual)
    )
    assert np.allclose(distances, pairwise_distances(points)[row_ids, neighbor_ids])
    assert (row_ids != neighbor_ids).all() and all(
        len(set(ids)) == 5 for ids in neighbor_ids
    )
    assert (np.diff(distances) >= 0).all() and (
        distances <= 1.5 * exact_distances
    ).all()
    assert (distances <= exact_distances[:, -1:] * (1 + 1e-12)).mean() > 0.9


def test_approximate_query_has_high_recall_on_edge_cases(spark, odd_dir):
    exact = connect_duckdb(odd_dir).sql(balancing.SMOTE_NEIGHBORS_SCALED_SQL).fetchall()
    kth_distance = {
        row_id: distance for row_id, rank, _, distance in exact if rank == 5
    }

    actual = to_sorted_rows(balancing.smote_neighbors_approx(spark, odd_dir))

    assert [row[:2] for row in actual] == [row[:2] for row in sorted(exact)]
    assert (
        np.mean(
            [
                distance <= kth_distance[row_id] * (1 + 1e-9)
                for row_id, *_, distance in actual
            ]
        )
        > 0.9
    )


def test_search_skips_invalid_rows_and_handles_fewer_than_k_rows(spark):
    rows = [(1, 0, 0), (2, 1, 0), (3, 0, 1), (4, None, 0), (5, float("nan"), 0)]
    df = create_small_dataframe(spark, rows, "row_id bigint, x double, y double")

    neighbors_df = find_nearest_neighbors(df, ["x", "y"]).drop("distance")

    assert to_sorted_rows(neighbors_df) == [
        (1, 1, 2),
        (1, 2, 3),
        (2, 1, 1),
        (2, 2, 3),
        (3, 1, 1),
        (3, 2, 2),
    ]
    assert find_nearest_neighbors(df.filter("row_id = 1"), ["x", "y"]).isEmpty()


def test_search_rejects_duplicate_ids(spark):
    with pytest.raises(SchemaError, match="2 rows have only 1 ids"):
        find_nearest_neighbors(
            create_small_dataframe(spark, [(1, 0), (1, 1)], "row_id bigint, x double"),
            ["x"],
        )

"""Tests for k-d tree top-k search against a brute-force reference."""

from math import inf, nan

import numpy as np
import pytest

from cardsift.llm.box_tree import NO_ID, NO_SCORE, KDTreeNode, TopKSearch, Vectors
from cardsift.llm.search import quantize, top_k
from cardsift.sources.tables import create_small_dataframe
from tests.comparing import to_sorted_rows

SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(queries, rows, k):
    neighbours = []
    for query_id, query in queries:
        scored = [
            (-sum(map(int.__mul__, query, v)), i) for i, v in rows if i != query_id
        ]
        neighbours += [
            (query_id, rank, i, -s)
            for rank, (s, i) in enumerate(sorted(scored)[:k], start=1)
        ]
    return sorted(neighbours)


def run_search(points, queries, k):
    search = TopKSearch(
        queries, k, *(np.full(len(queries.ids), x) for x in (NO_SCORE, NO_ID))
    )
    search.visit(KDTreeNode(points, leaf_rows=8))
    return search


@pytest.mark.parametrize(
    ("width", "limit"), [(1, 3), (2, 2), (3, 50), (16, 4), (3, 10**9)]
)
def test_single_tree_matches_brute_force_with_ties_or_large_components(width, limit):
    rng = np.random.default_rng(width)
    points = Vectors(
        rng.permutation(600) - 50, rng.integers(-limit, limit, (600, width))
    )
    rows = list(zip(points.ids.tolist(), points.values.tolist()))

    search = run_search(points, points[np.arange(40)], 7)

    neighbours = [
        (rows[query][0], rank + 1, search.ids[query, rank], search.scores[query, rank])
        for query, rank in np.ndindex(40, 7)
    ]
    assert sorted(neighbours) == brute_force_knn(rows[:40], rows, 7)


@pytest.mark.parametrize("spread", [0, 1_000])
def test_search_prunes_most_leaves_even_with_duplicate_vectors(monkeypatch, spread):
    values = np.random.default_rng(0).integers(-spread, spread + 1, (4_096, 3)) + 5
    points = Vectors(np.arange(4_096), values)
    leaf_query_counts = []
    score_leaf = TopKSearch._score_leaf

    def score_leaf_spy(search, leaf, query_indices):
        leaf_query_counts.append(len(query_indices))
        score_leaf(search, leaf, query_indices)

    monkeypatch.setattr(TopKSearch, "_score_leaf", score_leaf_spy)
    run_search(points, points[np.arange(20)], 5)

    assert sum(leaf_query_counts) < 0.15 * 20 * 512


def test_sharded_and_batched_search_matches_brute_force(spark):
    values = np.random.default_rng(3).integers(-3, 4, (900, 5)).tolist()
    rows = [(n, vector if n % 3 else [3] * 5) for n, vector in enumerate(values)]
    vectors = create_small_dataframe(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS shard", "2 AS score"
    )

    neighbours = top_k(
        vectors.filter("vec_id < 50"),
        vectors,
        60,
        shard_values=4_000,
        block_values=1_200,
    )

    assert to_sorted_rows(neighbours) == brute_force_knn(rows[:50], rows, 60)


def test_top_k_handles_edge_cases_and_skips_invalid_vectors(spark):
    valid_rows = [
        (0, [1, 2]),
        (1, []),
        (2, [3]),
        (2, [3]),
        (3, [1, 1, 9]),
        (-(2**63), [-4, 0]),
    ]
    invalid_rows = [(4, None), (5, [1, None]), (None, [1, 1]), (6, [2**31, 0])]
    vectors = create_small_dataframe(spark, valid_rows + invalid_rows, SCHEMA)

    neighbours = top_k(vectors, vectors, 20)

    assert to_sorted_rows(neighbours) == brute_force_knn(
        dict(valid_rows).items(), valid_rows, 20
    )


def test_quantize_rounds_down_and_returns_null_for_invalid_values(spark):
    df = create_small_dataframe(
        spark, [([-0.001, 0.5, 0.99, nan, inf, None, 1e30],)], "x array<float>"
    )

    assert df.select(quantize("x", 64)).first()[0] == [
        -1,
        32,
        63,
        None,
        None,
        None,
        None,
    ]

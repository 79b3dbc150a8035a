"""Test that SMOTE interpolates between nearest neighbors, samples evenly and is deterministic per seed."""

import math
from collections import Counter

import numpy as np
import pytest

from cardsift.jobs.balance import balance_features
from cardsift.operators.smote import smote
from cardsift.plans import balancing, features
from cardsift.schemas import FEATURE_TABLE, FEATURES
from cardsift.sources.tables import create_small_dataframe
from tests.comparing import assert_same_rows, connect_duckdb, to_sorted_rows
from tests.samples import to_dataframe, make_learnable_features

SCHEMA = "row_id bigint, x double, y double, is_fraud int"
TRIANGLE = [(1, 0, 0), (2, 1, 0), (3, 0, 1)]


def make_imbalanced_df(spark, minority_rows, majority_count, rare_class=1):
    majority_rows = [(100 + n, 9, 9, 1 - rare_class) for n in range(majority_count)]
    return create_small_dataframe(
        spark, [(*row, rare_class) for row in minority_rows] + majority_rows, SCHEMA
    )


@pytest.fixture(scope="module", params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def balanced(spark, folder):
    return balancing.build_balanced_training_set(spark, folder).collect()


def test_preserves_original_rows_and_balances_classes(balanced, folder):
    original_rows = (
        connect_duckdb(folder).sql(features.PREPARE_TRAINING_FEATURES_SQL).fetchall()
    )
    synthetic_ids = sorted(row.row_id for row in balanced if row.is_synthetic)

    retained_rows = [row for row in balanced if not row.is_synthetic]
    assert to_sorted_rows(retained_rows) == to_sorted_rows(
        [(*row, False, None, None, None) for row in original_rows]
    )
    assert synthetic_ids == list(range(len(balanced) - len(original_rows)))
    assert 2 * sum(row.is_fraud for row in balanced) == len(balanced)


def test_synthetic_rows_interpolate_between_base_and_neighbor(balanced, folder):
    neighbors = connect_duckdb(folder).sql(balancing.SMOTE_NEIGHBORS_SQL).fetchall()
    pairs = {(row, neighbor) for row, _, neighbor, _ in neighbors}
    originals_by_id = {row.row_id: row for row in balanced if not row.is_synthetic}

    for row in (row for row in balanced if row.is_synthetic):
        assert (row.base_id, row.neighbor_id) in pairs
        assert 0 <= row.gap < 1
        for name in FEATURES:
            base, neighbor = (
                originals_by_id[row.base_id][name],
                originals_by_id[row.neighbor_id][name],
            )
            interpolated = base + row.gap * (neighbor - base)
            expected = (
                math.trunc(interpolated) if isinstance(base, int) else interpolated
            )
            assert math.isclose(row[name], expected, rel_tol=1e-12)
            assert min(base, neighbor) <= row[name] <= max(base, neighbor)


def test_bases_neighbors_and_gaps_are_uniformly_distributed(balanced):
    synthetic = [row for row in balanced if row.is_synthetic]

    for counts in Counter(r.base_id for r in synthetic), Counter(
        (r.base_id, r.neighbor_id) for r in synthetic
    ):
        assert max(counts.values()) - min(counts.values()) <= 1
    gaps = np.sort([row.gap for row in synthetic])
    assert np.abs(gaps - np.linspace(0, 1, len(gaps))).max() < 2 / math.sqrt(len(gaps))


def test_profile_matches_balanced_set_statistics(spark, balanced, folder):
    expected = []
    for label in (0, 1):
        rows = [row for row in balanced if row.is_fraud == label]
        is_original = np.array([not row.is_synthetic for row in rows])
        for name in FEATURES:
            x = np.array([float(row[name]) for row in rows])
            moments = (
                is_original.sum(),
                x[is_original].mean(),
                len(x),
                x.mean(),
                (x - x[0]).std(ddof=1),
            )
            expected.append(
                (label, name, *moments, *np.quantile(x, [0, 0.25, 0.5, 0.75, 1]))
            )

    assert_same_rows(balancing.balanced_set_profile(spark, folder), expected)


def test_output_depends_on_seed_but_not_partitioning_or_broadcast(spark):
    minority_rows = [(n, 0, 0) for n in range(20)] + [
        (n, n, n % 7) for n in range(20, 60)
    ]
    df = make_imbalanced_df(spark, minority_rows, 700)
    baseline = to_sorted_rows(smote(df, ["x", "y"]))

    assert (
        to_sorted_rows(smote(df.repartition(5), ["x", "y"], broadcast_values=0))
        == baseline
    )
    assert to_sorted_rows(smote(df, ["x", "y"], seed=13)) != baseline


def test_oversamples_non_fraud_minority_under_extreme_imbalance(spark):
    frauds = spark.range(100, 60_103).selectExpr("id", "9D", "9D", "1")

    balanced_df = smote(
        make_imbalanced_df(spark, TRIANGLE, 0, rare_class=0).union(frauds), ["x", "y"]
    )

    assert to_sorted_rows(
        balanced_df.filter("is_synthetic").selectExpr(
            "count(*)",
            "count(DISTINCT row_id)",
            "max(row_id)",
            "max(is_fraud)",
            "bool_and(x = 0 OR y = 0 OR abs(x + y - 1) < 1e-12)",
        )
    ) == [(60_000, 60_000, 59_999, 0, True)]


def test_neighbor_search_uses_only_distance_columns(spark):
    df = make_imbalanced_df(spark, [(1, 0, 0), (2, 1, 100), (3, 5, 0)], 6)

    balanced_df = smote(df, ["x", "y"], k=1, distance_columns=["x"], scaled=True)

    pairs_df = balanced_df.filter("is_synthetic").select("base_id", "neighbor_id")
    assert to_sorted_rows(pairs_df) == [(1, 2), (2, 1), (3, 2)]


@pytest.mark.parametrize(("rare", "common"), [(0, 0), (0, 5), (1, 5), (3, 3)])
def test_adds_no_rows_when_balanced_or_minority_is_too_small(spark, rare, common):
    assert (
        smote(make_imbalanced_df(spark, TRIANGLE[:rare], common), ["x", "y"]).count()
        == rare + common
    )


def test_job_overwrites_output_and_reports_class_counts(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "rows"))
    features_df = to_dataframe(
        spark, make_learnable_features(100, seed=1), FEATURE_TABLE
    ).repartition(6)

    assert balance_features(features_df, str(tmp_path), max_files=2).count() == 180

    assert len(list((tmp_path / "rows").glob("*.parquet"))) <= 2
    report = spark.read.parquet(str(tmp_path / "report"))
    assert to_sorted_rows(report) == [("after", 90, 90, 1), ("before", 90, 10, 9)]

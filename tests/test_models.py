"""Test cross-validation folds, model fitting and persistence on small synthetic datasets."""

import numpy as np
import pytest
from pyspark.ml import Estimator
from pyspark.sql.functions import spark_partition_id

from cardsift.jobs.score import score_payments
from cardsift.jobs.train import read_leaderboard, train_model
from cardsift.models import selection
from cardsift.models.candidates import (
    CANDIDATES,
    FOREST,
    LOGISTIC_GRID,
    RIDGE,
    boosting,
    forest,
)
from cardsift.models.examples import TooFewExamples, predict, training_examples
from cardsift.models.fraud_model import FraudModel
from cardsift.models.selection import Search, assign_folds
from cardsift.operators.smote import smote
from cardsift.plans import features
from cardsift.schemas import FEATURE_TABLE, MODEL_FEATURES, SchemaError
from tests.comparing import to_sorted_rows
from tests.samples import (
    to_dataframe,
    make_learnable_features,
    make_learnable_payments,
    payment,
)

LASSO = CANDIDATES[8]


@pytest.fixture(scope="module")
def rows(spark):
    return to_dataframe(spark, make_learnable_features(410, seed=1), FEATURE_TABLE)


@pytest.fixture(scope="module")
def payments(spark):
    return to_dataframe(spark, make_learnable_payments(400, seed=1))


@pytest.fixture(scope="module")
def registry(tmp_path_factory):
    return str(tmp_path_factory.mktemp("registry"))


@pytest.fixture(scope="module")
def trained(payments, registry):
    return train_model(
        payments, registry, Search([LASSO, RIDGE, LASSO, RIDGE], balance_folds=True)
    )


def test_folds_are_stratified_and_independent_of_partitioning(rows):
    folds_df = assign_folds(rows, (369, 41), folds=2, seed=12)

    counts = to_sorted_rows(folds_df.groupBy("is_fraud", "fold").count())

    assert counts == [(0, 0, 185), (0, 1, 184), (1, 0, 21), (1, 1, 20)]
    assert to_sorted_rows(
        assign_folds(rows.repartition(7), (369, 41), 2, seed=12)
    ) == to_sorted_rows(folds_df)
    assert to_sorted_rows(assign_folds(rows, (369, 41), 2, seed=13)) != to_sorted_rows(
        folds_df
    )


def test_large_folds_are_evenly_distributed_across_partitions(spark):
    column_exprs = [f"id AS {name}" for name in ("row_id", *MODEL_FEATURES)]
    large_df = spark.range(300_004).selectExpr(*column_exprs, "int(id < 4) AS is_fraud")

    folds_df = assign_folds(large_df, (300_000, 4), folds=2, seed=12)

    counts = to_sorted_rows(
        folds_df.groupBy("is_fraud", "fold", spark_partition_id()).count()
    )
    assert [n for label, *_, n in counts if label == 0] == pytest.approx(
        [37_500] * 8, rel=0.02
    )
    assert [n for label, *_, n in counts if label == 1] == [2, 2]


@pytest.mark.parametrize(
    ("frauds", "balance_folds"), [(0, False), (1, False), (3, True)]
)
def test_cross_validation_raises_on_too_few_frauds(rows, frauds, balance_folds):
    few_frauds_df = rows.filter(f"is_fraud = 0 OR row_id < {10 * frauds}")

    with pytest.raises(TooFewExamples, match=f"369 honest and {frauds} fraud rows"):
        Search([RIDGE], balance_folds).cross_validate(few_frauds_df)


def test_empty_training_set_raises(rows):
    with pytest.raises(TooFewExamples, match="no training row"):
        training_examples(rows.filter("amt > 1e9"))


def test_smote_does_not_leak_validation_rows_into_training(rows, monkeypatch):
    parent_pairs = []

    def recording_smote(df, **options):
        balanced_df = smote(df, **options)
        parent_pairs.append(
            balanced_df.filter("is_synthetic")
            .select("base_id", "neighbor_id")
            .collect()
        )
        return balanced_df

    monkeypatch.setattr(selection, "smote", recording_smote)
    scores = Search([RIDGE], balance_folds=True).cross_validate(rows).collect()

    fold_by_id = dict(
        assign_folds(rows, (369, 41), 2, seed=12).select("row_id", "fold").collect()
    )
    parent_folds = [
        {fold_by_id[parent] for pair in pairs for parent in pair}
        for pairs in parent_pairs
    ]
    assert sorted(map(sorted, parent_folds)) == [[0], [1]]
    sizes = [(score.n_fit, score.n_valid, score.valid_frauds) for score in scores]
    assert sizes == [(368, 206, 21), (370, 204, 20)]
    assert min(score.auc_roc for score in scores) > 0.85


def test_random_forest_is_independent_of_partitioning(rows):
    forests = [
        FOREST.estimator().fit(training_examples(df))
        for df in (rows, rows.repartition(5))
    ]

    first, second = (
        to_sorted_rows(predict(model, rows).select("row_id", "score"))
        for model in forests
    )

    assert first == second


def test_search_fits_each_candidate_per_fold_and_refits_only_best(rows, monkeypatch):
    fit_calls, original_fit = [], Estimator.fit

    def recording_fit(estimator, examples):
        fit_calls.append(type(estimator).__name__)
        return original_fit(estimator, examples)

    monkeypatch.setattr(Estimator, "fit", recording_fit)
    result = Search([*LOGISTIC_GRID, forest(1, 1), boosting(1, 1)]).select(rows)

    assert result.winner.family == "logistic"
    assert (len(fit_calls), fit_calls.count("GBTClassifier")) == (23, 2)


def test_search_respects_settings_and_is_independent_of_partitioning(rows):
    search = Search([forest(trees=7, max_depth=3, max_bins=8)], rows_per_task=100)

    first, second = (search.select(df) for df in (rows, rows.repartition(5)))

    assert to_sorted_rows(first.leaderboard) == to_sorted_rows(second.leaderboard)
    assert to_sorted_rows(predict(first.classifier, rows)) == to_sorted_rows(
        predict(second.classifier, rows)
    )
    assert [tree.depth <= 3 for tree in first.classifier.trees] == [True] * 7
    assert training_examples(rows, rows_per_task=100).rdd.getNumPartitions() == 5


def test_loaded_model_scores_with_saved_feature_list(spark, payments, tmp_path):
    train_model(payments, str(tmp_path), Search([RIDGE], features=["lat", "amt"]))
    test_df = to_dataframe(
        spark, [payment(0), payment(1, cc_num=7, merch_lat=1.0), payment(2, amt=900.0)]
    )

    model = FraudModel.load(spark, str(tmp_path))

    baseline, other_card, high_amount = (
        score for _, score in to_sorted_rows(model.score(test_df)["row_id", "score"])
    )
    assert model.features == ("lat", "amt")
    assert baseline == other_card < 0.5 < high_amount


@pytest.mark.parametrize(
    "names", [["is_fraud"], ["amt", "row_id"], ["gap"], ["amt", "amt"], []]
)
def test_search_rejects_invalid_feature_lists(names):
    with pytest.raises(SchemaError):
        Search(features=names)


def test_best_and_worst_ties_are_broken_by_candidate_order(spark, trained, registry):
    leaderboard = read_leaderboard(spark, registry).orderBy("candidate_id").collect()

    assert trained.winner == RIDGE
    assert [row.is_best for row in leaderboard] == [False, True, False, False]
    assert [row.is_worst for row in leaderboard] == [True, False, False, False]
    assert leaderboard[0].mean_auc == 0.5


def test_scoring_preserves_all_rows_with_null_scores_for_invalid_features(
    spark, trained, registry
):
    overrides = [
        {},
        {"is_fraud": 1},
        {"is_fraud": 7},
        {"merchant": None, "category": "never seen"},
        {"amt": float("nan")},
        {"lat": None},
        {"trans_date_trans_time": "soon"},
    ]
    edge_cases_df = to_dataframe(
        spark, [payment(row_id, **fields) for row_id, fields in enumerate(overrides)]
    )

    scored = (
        FraudModel.load(spark, registry)
        .score(edge_cases_df)
        .orderBy("row_id")
        .collect()
    )

    assert [row.label for row in scored[:3]] == [0, 1, None]
    assert len({row.score for row in scored[:3]}) == 1
    assert all(row.prediction == (row.score > 0.5) for row in scored[:4])
    assert [(row.score, row.prediction, row.reason) for row in scored[4:]] == [
        (None, None, "missing or non-finite amt"),
        (None, None, "missing or non-finite lat"),
        (None, None, "unreadable time"),
    ]


def test_scoring_validates_schema_before_loading_model(payments, tmp_path):
    with pytest.raises(SchemaError, match="column amt is missing"):
        score_payments(
            payments.drop("amt"), str(tmp_path / "model"), str(tmp_path / "out")
        )

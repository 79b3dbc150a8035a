"""Test batched ROC AUC computation over multiple score columns using synthetic data."""

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql.functions import expr, udf

from cardsift.models import selection
from cardsift.models.candidates import (
    CANDIDATES,
    LOGISTIC_GRID,
    RIDGE,
    boosting,
    forest,
)
from cardsift.models.examples import training_examples
from cardsift.models.selection import Search
from cardsift.operators import ranking
from cardsift.operators.ranking import roc_areas
from cardsift.schemas import FEATURE_TABLE
from tests.comparing import get_physical_plan
from tests.samples import to_dataframe, make_learnable_features


@pytest.fixture(scope="module")
def rows(spark):
    return to_dataframe(spark, make_learnable_features(410, seed=1), FEATURE_TABLE)


@pytest.mark.parametrize("range_rows", [70, 1_000])
def test_auc_matches_pairwise_comparison(spark, monkeypatch, range_rows):
    monkeypatch.setattr(ranking, "_VALUES_PER_SORT", range_rows)
    rng = np.random.default_rng(1)
    labels = rng.integers(2, size=300)
    noisy_scores = rng.normal(labels)
    scores = np.column_stack([noisy_scores, noisy_scores.round(), np.zeros(300)])
    df = spark.createDataFrame(
        np.c_[labels, scores].tolist(), ["label", "fine", "tied", "flat"]
    )

    aucs = roc_areas(df, ["fine", "tied", "flat"], 300, range_rows=range_rows)

    signs = np.sign(scores[labels == 1, None] - scores[labels == 0])
    assert aucs == ((signs + 1) / 2).mean(axis=(0, 1)).tolist()


def test_auc_ignores_null_labels_and_null_or_non_finite_scores(spark):
    data = [
        (1, 2.0, 1.0),
        (0, 1.0, None),
        (0, np.nan, None),
        (0, np.inf, None),
        (None, 9.0, 0.0),
    ]
    df = spark.createDataFrame(data, "label int, some double, one_sided double")
    df = df.selectExpr("*", "double(NULL) AS none")

    assert roc_areas(df, ["some", "one_sided", "none"], 5, range_rows=3) == [
        1.0,
        None,
        None,
    ]
    assert roc_areas(df.limit(0), ["some"], 0) == [None]


def test_model_aucs_match_spark_evaluator(rows):
    examples = training_examples(rows)
    candidates = (RIDGE, CANDIDATES[8], forest(3, 2), boosting(2, 2))
    models = [candidate.estimator().fit(examples) for candidate in candidates]

    aucs = selection._compute_roc_aucs(models, examples, 410)

    evaluate_auc = BinaryClassificationEvaluator(numBins=0).evaluate
    assert aucs == pytest.approx(
        [evaluate_auc(model.transform(examples)) for model in models], abs=1e-12
    )


def test_search_evaluates_all_candidates_in_one_batch_per_fold(rows, monkeypatch):
    batch_sizes = []

    def recording_roc_areas(df, score_columns, row_count):
        batch_sizes.append(len(score_columns))
        return roc_areas(df, score_columns, row_count)

    monkeypatch.setattr(selection, "roc_areas", recording_roc_areas)
    Search([RIDGE, CANDIDATES[8], forest(1, 1)]).cross_validate(rows)

    assert batch_sizes == [3, 3]


def test_range_boundary_estimation_scores_only_a_sample(spark):
    rows_scored = spark.sparkContext.accumulator(0)

    @udf("double")
    def counting_score(value):
        rows_scored.add(1)
        return float(value)

    df = spark.range(6_000).select(
        expr("id DIV 3000 AS label"), counting_score("id").alias("s")
    )

    assert roc_areas(df, ["s"], 6_000, range_rows=3_000) == [1.0]
    assert 6_000 < rows_scored.value < 7_000


def test_feature_vectors_are_unpacked_once_for_all_logistic_models(rows, monkeypatch):
    examples, plans = training_examples(rows), []
    models = [candidate.estimator().fit(examples) for candidate in LOGISTIC_GRID[1:6]]

    def recording_roc_areas(df, score_columns, row_count):
        plans.append(get_physical_plan(df))
        return roc_areas(df, score_columns, row_count)

    monkeypatch.setattr(selection, "roc_areas", recording_roc_areas)
    aucs = selection._compute_roc_aucs(models, examples, 410)

    evaluate_auc = BinaryClassificationEvaluator(numBins=0).evaluate
    assert aucs == pytest.approx(
        [evaluate_auc(model.transform(examples)) for model in models], abs=1e-12
    )
    assert [plan.count("UDF(") for plan in plans] == [1]

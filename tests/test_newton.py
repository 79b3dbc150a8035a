"""Test logistic regression fits that share packed training data, using small synthetic datasets."""

from threading import Barrier

import numpy as np
import pytest
from pyspark.sql.functions import expr, udf
from cardsift.models.candidates import LOGISTIC_GRID
from cardsift.models.examples import as_examples
from cardsift.models.newton import NewtonLogistic, packed
from cardsift.models.selection import Search
from cardsift.schemas import FEATURE_TABLE
from tests.samples import to_dataframe, make_learnable_features

FEATURE_NAMES = ["cc_num", "amt", "lat", "merch_lat", "zip"]


@pytest.fixture(scope="module")
def rows(spark):
    """Return large-magnitude, skewed, nearly collinear and constant features, one class per partition."""
    card, log_amt, lat, offset, noise = np.random.default_rng(3).normal(size=(5, 600))
    values = [
        9.9e15 + 3e13 * card,
        np.exp(2 * log_amt),
        lat,
        lat + offset / 5,
        np.full(600, 0.1),
    ]
    table = np.column_stack([*values, log_amt + lat / 2 + noise > 1.5]).tolist()
    return spark.createDataFrame(
        table, [*FEATURE_NAMES, "is_fraud"]
    ).repartitionByRange(2, "is_fraud")


def test_non_finite_feature_raises(rows):
    invalid_df = rows.withColumn("amt", expr("IF(lat > 2, double('nan'), amt)"))

    with pytest.raises(ValueError, match="finite"), packed(
        as_examples(invalid_df, FEATURE_NAMES), len(FEATURE_NAMES)
    ):
        pass


@pytest.mark.parametrize("balance_folds", [False, True])
def test_logistic_candidates_share_one_scan_per_fold(spark, monkeypatch, balance_folds):
    rows_read = spark.sparkContext.accumulator(0)
    original_split = Search._split

    @udf("boolean")
    def count_row(label):
        rows_read.add(1)
        return True

    def counting_split(*args):
        split = original_split(*args)
        return split._replace(fit=split.fit.filter(count_row("label")))

    monkeypatch.setattr(Search, "_split", counting_split)
    features = to_dataframe(spark, make_learnable_features(410, seed=1), FEATURE_TABLE)

    scores = Search(LOGISTIC_GRID[:3], balance_folds).cross_validate(features).collect()

    assert rows_read.value == sum(
        score.n_fit for score in scores if score.candidate_id == 0
    )


def test_logistic_grid_runs_concurrently_regardless_of_parallel_fits(
    spark, monkeypatch
):
    barrier = Barrier(len(LOGISTIC_GRID), timeout=30)
    original_fit = NewtonLogistic._fit

    def fit_after_barrier(estimator, examples):
        barrier.wait()
        return original_fit(estimator, examples)

    monkeypatch.setattr(NewtonLogistic, "_fit", fit_after_barrier)
    features = to_dataframe(spark, make_learnable_features(410, seed=1), FEATURE_TABLE)

    scores = Search(LOGISTIC_GRID, balance_folds=True, parallel_fits=2).cross_validate(
        features
    )

    assert scores.count() == 18

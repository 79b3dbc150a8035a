"""Tests for histogram-based gradient boosting, compared with Spark ML on synthetic data."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml import Estimator
from pyspark.sql.functions import expr
from cardsift.models import candidates, histograms
from cardsift.models.boosting import BinnedBoosting
from cardsift.models.candidates import boosting
from cardsift.models.examples import as_examples, feature_values, predict
from cardsift.sources.workspace import checkpoint

FEATURE_NAMES = ["cc_num", "amt", "lat", "is_weekend", "zip"]
ROW_COUNT = 24_000


@pytest.fixture(scope="module")
def rows(spark):
    """Rows with large-valued, skewed, signed, binary and constant features; bins use a sample."""
    card, size, lat, day, noise = np.random.default_rng(3).normal(size=(5, ROW_COUNT))
    values = [
        9.9e15 + 3e13 * card,
        np.exp(2 * size),
        lat,
        1.0 * (day > 0.5),
        np.full(ROW_COUNT, 0.1),
    ]
    label = size + lat * card + (day > 0.5) + noise > 1
    pandas_df = pd.DataFrame(
        dict(zip(FEATURE_NAMES, values), is_fraud=label.astype(int))
    )
    return checkpoint(spark.createDataFrame(pandas_df).repartition(3, "lat"))


@pytest.fixture
def fitted(monkeypatch):
    """Record the estimator's class name on each call to ``Estimator.fit``."""
    estimator_names, original_fit = [], Estimator.fit

    def recording_fit(estimator, examples_df):
        estimator_names.append(type(estimator).__name__)
        return original_fit(estimator, examples_df)

    monkeypatch.setattr(Estimator, "fit", recording_fit)
    return estimator_names


def predict_scores(model, df, feature_names=FEATURE_NAMES):
    return (
        predict(model, df, feature_names).select("score").toPandas()["score"].to_numpy()
    )


@pytest.mark.parametrize("shape", [(4, 4, 32), (2, 2, 300), (2, 0, 8)])
def test_binned_boosting_matches_spark_ml(rows, shape):
    examples_df = as_examples(rows, FEATURE_NAMES)

    actual = BinnedBoosting(*shape, seed=5, count=ROW_COUNT).fit(examples_df)

    expected = boosting(*shape).estimator(seed=5).fit(examples_df)
    assert np.allclose(
        predict_scores(actual, rows), predict_scores(expected, rows), rtol=0, atol=1e-9
    )
    assert np.allclose(
        actual.featureImportances, expected.featureImportances, rtol=0, atol=1e-9
    )
    assert actual.totalNumNodes == expected.totalNumNodes
    expected_losses = expected.evaluateEachIteration(examples_df)
    assert actual.evaluateEachIteration(examples_df) == pytest.approx(
        expected_losses, abs=1e-9
    )


def test_trees_are_independent_of_partition_count(rows):
    values_df = as_examples(rows, FEATURE_NAMES).select(
        feature_values().alias("values"), "label"
    )
    bin_edges = [np.linspace(-2, 2, 9)] * len(FEATURE_NAMES)

    single_task_trees, multi_task_trees = (
        histograms.fit_boosted_trees(
            values_df.repartition(num_tasks),
            ROW_COUNT,
            bin_edges,
            [1, 0.1],
            4,
            num_tasks,
        )
        for num_tasks in (1, 7)
    )

    assert [tree.tolist() for tree in single_task_trees] == [
        tree.tolist() for tree in multi_task_trees
    ]
    assert (
        single_task_trees[0]["rows"][0]
        == single_task_trees[0]["squares"][0]
        == ROW_COUNT
    )


def test_rebatching_emits_each_row_exactly_once():
    ids = np.arange(200_000)
    batches = [
        pa.record_batch([chunk], ["id"])
        for chunk in np.split(ids, [0, 9, 65_536, 199_000])
    ]

    blocks = list(histograms._rebatch_rows(iter(batches)))

    assert [len(block) for block in blocks] == [65_536] * 3 + [3_392]
    assert np.array_equal(pa.concat_tables(blocks)["id"], ids)


def test_fit_rejects_non_finite_features(rows):
    invalid_df = rows.withColumn("amt", expr("IF(lat > 3, double('nan'), amt)"))

    with pytest.raises(Exception, match="finite features"):
        BinnedBoosting(1, 1, 32, seed=5, count=ROW_COUNT).fit(
            as_examples(invalid_df, FEATURE_NAMES)
        )

"""Logistic regression fitted to full convergence, for when accurate coefficients are needed.

Spark's default tolerance is enough to rank payments but not to estimate coefficients precisely.
Features are centred first, since a 16-digit card number would cause precision loss in every sum.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardsift.concurrency import in_parallel
from cardsift.functions.sql_text import double_literal
from cardsift.models.candidates import LOGISTIC_GRID, PARALLEL_FITS, Candidate
from cardsift.models.examples import predict, training_examples
from cardsift.schemas import LABEL, MODEL_FEATURES
from cardsift.sources.tables import create_small_dataframe


@dataclass(frozen=True)
class LogisticFit:
    """A model fitted on ``n`` rows whose features were centred by subtracting ``centre``."""

    n: int
    centre: Sequence[float]
    model: LogisticRegressionModel

    @property
    def objective(self) -> float:
        """The mean log loss plus the penalty on the standardised coefficients."""
        return self.model.summary.objectiveHistory[-1]

    @property
    def coefficients(self) -> list[float]:
        """One coefficient per model feature, in the original feature units."""
        return self.model.coefficients.toArray().tolist()

    @property
    def intercept(self) -> float:
        """The intercept for uncentred features."""
        return self.model.intercept - math.sumprod(self.coefficients, self.centre)

    def predict(self, df: DataFrame) -> DataFrame:
        """Score feature rows and return ``row_id``, ``label``, ``score`` and ``prediction``."""
        scored_df = predict(self.model, _centre_features(df, self.centre))
        return scored_df.select("row_id", "label", "score", "prediction")


def fit_to_convergence(
    df: DataFrame, candidates: Sequence[Candidate]
) -> list[LogisticFit]:
    """Fit each logistic candidate to convergence.

    Return an empty list if either class is missing, since the objective then has no minimum.
    """
    mean_exprs = (f"avg(double({name}))" for name in MODEL_FEATURES)
    [(n, fraud_count, *means)] = df.selectExpr(
        "count(*)", f"count_if({LABEL} = 1)", *mean_exprs
    ).collect()
    if not 0 < fraud_count < n:
        return []
    train_df = training_examples(_centre_features(df, means), n)

    def fit_candidate(candidate: Candidate) -> LogisticFit:
        estimator = candidate.estimator().setTol(1e-10).setMaxIter(1_000)
        return LogisticFit(n, means, estimator.fit(train_df))

    return in_parallel(df.sparkSession, fit_candidate, candidates, PARALLEL_FITS)


def build_coefficient_table(
    df: DataFrame, candidates: Sequence[Candidate] = LOGISTIC_GRID
) -> DataFrame:
    """Fit each candidate and return its hyperparameters, objective, intercept and coefficients."""
    fits = zip(candidates, fit_to_convergence(df, candidates))
    return create_small_dataframe(
        df.sparkSession,
        [
            (
                idx,
                c.reg_param,
                c.elastic_net,
                fit.n,
                fit.objective,
                fit.intercept,
                fit.coefficients,
            )
            for idx, (c, fit) in enumerate(fits)
        ],
        "candidate_id int, reg_param double, elastic_net double, n bigint, objective double, "
        "intercept double, coefficients array<double>",
    )


def _centre_features(df: DataFrame, means: Sequence[float]) -> DataFrame:
    offsets = zip(MODEL_FEATURES, map(double_literal, means))
    return df.withColumns(
        {name: expr(f"{name} - {offset}") for name, offset in offsets}
    )

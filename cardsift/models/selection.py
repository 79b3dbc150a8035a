"""Model selection by cross-validated ROC AUC.

Spark ML's ``CrossValidator`` is not used because it can't balance a fold once for all candidates,
assigns folds that depend on the partitioning, and runs its folds sequentially.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from itertools import batched, chain, product
from statistics import fmean
from typing import NamedTuple

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from cardsift.concurrency import in_parallel
from cardsift.functions.sql_text import double_literal
from cardsift.models.candidates import CANDIDATES, PARALLEL_FITS, Candidate
from cardsift.models.examples import (
    TooFewExamples,
    as_examples,
    validate_features,
    row_hash,
    choose_num_tasks,
    training_examples,
)
from cardsift.models.memory import FitMemory
from cardsift.models.newton import LogisticModel, NewtonLogistic, packed
from cardsift.operators.profile import class_sizes
from cardsift.operators.ranking import roc_areas
from cardsift.operators.smote import SEED, smote
from cardsift.schemas import FEATURE_TABLE, LABEL, MODEL_FEATURES
from cardsift.sources.tables import create_small_dataframe
from cardsift.sources.workspace import checkpoint

_MIN_ROWS_PER_BUCKET = 1_000

_Model = Transformer | LogisticModel
_Linear = LogisticRegressionModel | LogisticModel


class _FoldResult(NamedTuple):
    """Metrics for one candidate on one fold, after training on ``n_fit`` rows of the others."""

    candidate_id: int
    fold: int
    family: str
    n_fit: int
    n_valid: int
    valid_frauds: int
    auc_roc: float
    fit_auc: float | None


class _Split(NamedTuple):
    fit: DataFrame
    valid: DataFrame
    n_fit: int
    n_valid: int
    valid_frauds: int


@dataclass(frozen=True)
class Selection:
    """The best candidate, its classifier refitted on all rows, and the candidate leaderboard."""

    winner: Candidate
    classifier: Transformer
    features: tuple[str, ...]
    leaderboard: DataFrame


def assign_folds(
    df: DataFrame,
    class_counts: Sequence[int],
    folds: int,
    seed: int,
    rows_per_task: int | None = None,
) -> DataFrame:
    """Add a random ``fold`` column to feature rows, stratified by class.

    Each class, of ``class_counts[label]`` rows, is hashed into up to one bucket per task, and folds
    are assigned round-robin within each bucket. Independent sampling could leave a fold without
    any row of a rare class. Row placement depends only on row content, so a fold can be used for
    training without another shuffle.
    """
    num_tasks = choose_num_tasks(
        sum(class_counts) * (folds - 1) // folds, rows_per_task
    )
    num_buckets = lit(
        [min(size // _MIN_ROWS_PER_BUCKET + 1, num_tasks) for size in class_counts]
    )[col(LABEL)]
    hash_col = row_hash(seed)
    row_number = F.row_number().over(Window.partitionBy(LABEL, "deck").orderBy("draw"))
    return (
        df.withColumns(
            {"draw": hash_col, "deck": pmod(hash_col, num_buckets).cast("int")}
        )
        .repartitionById(num_tasks, "deck")
        .select(*df.columns, ((row_number - 1) % folds).alias("fold"))
    )


def _compute_roc_aucs(
    models: Sequence[_Model], examples: DataFrame, count: int
) -> list[float | None]:
    """Compute each model's exact ROC AUC on ``count`` examples, scoring all models in one pass."""
    models_by_column = {f"margin_{i}": model for i, model in enumerate(models)}
    linear_models = {
        name: m for name, m in models_by_column.items() if isinstance(m, _Linear)
    }
    num_features = max(
        (len(model.coefficients) for model in linear_models.values()), default=0
    )
    # Unpacking a vector costs far more than a weighted sum, so the linear models share that step.
    feature_exprs = (
        f"coalesce(unpacked[{i}], 0D) AS x_{i}" for i in range(num_features)
    )
    margin_exprs = (
        f"{_linear_margin_sql(model)} AS {name}"
        for name, model in linear_models.items()
    )
    scored = (
        examples.withColumn("unpacked", vector_to_array(col("features")))
        .selectExpr("features", "label", *feature_exprs)
        .selectExpr("features", "label", *margin_exprs)
    )
    for name, model in models_by_column.items():
        if name not in linear_models:
            margin = vector_to_array(col("rawPrediction"))[1].alias(name)
            scored = model.transform(scored).select(*scored.columns, margin)
    return roc_areas(scored, list(models_by_column), count)


def _linear_margin_sql(model: _Linear) -> str:
    """Build the SQL for a logistic model's log odds from the features ``x_0``, ``x_1``, etc."""
    weights = enumerate(model.coefficients.toArray())
    terms = (f"x_{i} * {double_literal(weight)}" for i, weight in weights if weight)
    return " + ".join([*terms, double_literal(model.intercept)])


@dataclass(frozen=True)
class Search:
    """Cross-validated search over candidates. Methods take the original, unbalanced feature rows.

    Attributes:
        balance_folds: oversample each training split separately, instead of oversampling before
            splitting into folds. This costs more but avoids data leakage, because no synthetic
            training row is derived from a held-out fraud, so the metrics hold up on new data.
        scaled: let SMOTE measure distance in standard deviations instead of raw units.
        features: the feature columns that the candidates are trained on.
        rows_per_task: controls the parallelism of each fit; see :func:`choose_num_tasks`.
        measure_fit: also report each candidate's ROC AUC on its training rows, as ``fit_auc``.
    """

    candidates: Sequence[Candidate] = CANDIDATES
    balance_folds: bool = False
    folds: int = 2
    seed: int = SEED
    parallel_fits: int = PARALLEL_FITS
    scaled: bool = False
    features: Sequence[str] = MODEL_FEATURES
    rows_per_task: int | None = None
    measure_fit: bool = False

    def __post_init__(self) -> None:
        validate_features(self.features)

    def cross_validate(self, df: DataFrame) -> DataFrame:
        """Compute each candidate's exact ROC AUC on each fold, training on the other folds.

        Raises:
            TooFewExamples: if a fold would lack a class, or the two rows per class that
                SMOTE needs.
        """
        folds_df = self._folded(df if self.balance_folds else self._balanced(df))
        scores = create_small_dataframe(
            df.sparkSession,
            self._fold_scores(folds_df),
            "candidate_id int, fold int, family string, n_fit bigint, n_valid bigint, "
            "valid_frauds bigint, auc_roc double, fit_auc double",
        )
        return scores if self.measure_fit else scores.drop("fit_auc")

    def select(self, df: DataFrame, balanced_df: DataFrame | None = None) -> Selection:
        """Cross-validate, and refit the candidate with the best mean ROC AUC on all balanced rows.

        Ties go to the earlier candidate.

        Args:
            balanced_df: ``df`` after SMOTE, if the caller has already computed it.
        """
        if self.balance_folds:
            scores = self._fold_scores(self._folded(df))
            examples = self._examples(balanced_df or self._balanced(df))
            count = None
        else:
            examples = self._folded(balanced_df or self._balanced(df))
            scores = self._fold_scores(examples)
            count = scores[0].n_fit + scores[0].n_valid
        scores_by_candidate = list(batched(scores, self.folds))
        mean_aucs = [
            fmean(score.auc_roc for score in fold_scores)
            for fold_scores in scores_by_candidate
        ]
        best_candidate = self.candidates[mean_aucs.index(max(mean_aucs))]
        classifier = best_candidate.fit(examples, count, self.seed)
        leaderboard = self._leaderboard(df.sparkSession, scores_by_candidate, mean_aucs)
        return Selection(best_candidate, classifier, tuple(self.features), leaderboard)

    def _balanced(self, df: DataFrame) -> DataFrame:
        return smote(df, seed=self.seed, scaled=self.scaled)

    def _checked_sizes(self, df: DataFrame) -> tuple[int, int]:
        n_legitimate, n_fraud = class_sizes(df)
        min_per_fold = 2 if self.balance_folds else 1
        if min(n_legitimate, n_fraud) < self.folds * min_per_fold:
            raise TooFewExamples(
                f"each of {self.folds} folds needs at least {min_per_fold} row(s) of both classes, "
                f"but there are {n_legitimate} honest and {n_fraud} fraud rows"
            )
        return n_legitimate, n_fraud

    def _examples(self, df: DataFrame, count: int | None = None) -> DataFrame:
        return training_examples(df, count, self.features, self.rows_per_task)

    def _folded(self, df: DataFrame) -> DataFrame:
        """Build examples with a ``fold`` column, shuffled and checkpointed once for all fits.

        The feature columns are retained only if each fold has yet to be balanced.
        """
        class_counts = self._checked_sizes(df)
        columns = FEATURE_TABLE.names
        folds_df = assign_folds(
            df.select(columns), class_counts, self.folds, self.seed, self.rows_per_task
        )
        passthrough = ["fold", *columns] if self.balance_folds else ["fold"]
        return checkpoint(as_examples(folds_df, self.features, passthrough))

    def _fold_scores(self, folds_df: DataFrame) -> list[_FoldResult]:
        """Evaluate every candidate on every fold and return the results in candidate order."""
        spark = folds_df.sparkSession
        folds = range(self.folds)
        counts = folds_df.groupBy("fold", "label").count().collect()
        splits = in_parallel(
            spark,
            lambda fold: self._split(folds_df, counts, fold),
            folds,
            self.parallel_fits,
        )
        candidate_ids = range(len(self.candidates))
        memory = FitMemory()
        logistic_ids = [
            i for i in candidate_ids if self.candidates[i].family == "logistic"
        ]

        def fit_trial(
            trial: tuple[list[int], int],
        ) -> list[tuple[tuple[int, int], _Model]]:
            group, fold = trial
            fitted_models = self._fit(
                [self.candidates[i] for i in group], splits[fold], memory
            )
            return [((i, fold), model) for i, model in zip(group, fitted_models)]

        # Tree models are listed last and take longest to train, so schedule them first.
        groups = [
            *([i] for i in reversed(candidate_ids) if i not in logistic_ids),
            logistic_ids,
        ]
        trials = product(filter(None, groups), folds)
        models = dict(
            chain.from_iterable(
                in_parallel(spark, fit_trial, trials, self.parallel_fits)
            )
        )

        def evaluate_fold(fold: int) -> list[_FoldResult]:
            fold_models = [models[i, fold] for i in candidate_ids]
            train_df, valid_df, n_fit, n_valid, n_fraud = splits[fold]
            valid_aucs = _compute_roc_aucs(fold_models, valid_df, n_valid)
            train_aucs = (
                _compute_roc_aucs(fold_models, train_df, n_fit)
                if self.measure_fit
                else [None] * len(fold_models)
            )
            return [
                _FoldResult(
                    i,
                    fold,
                    c.family,
                    n_fit,
                    n_valid,
                    n_fraud,
                    valid_aucs[i],
                    train_aucs[i],
                )
                for i, c in enumerate(self.candidates)
            ]

        return sorted(
            chain.from_iterable(
                in_parallel(spark, evaluate_fold, folds, self.parallel_fits)
            )
        )

    def _fit(
        self, candidates: Sequence[Candidate], split: _Split, memory: FitMemory
    ) -> list[_Model]:
        """Fit candidates of one family. Logistic models share one cached dataset and its scans."""
        if candidates[0].family != "logistic":
            return [
                memory.fit(candidate, split.fit, split.n_fit, self.seed)
                for candidate in candidates
            ]
        spark = split.fit.sparkSession
        required_bytes = candidates[0].cached_bytes(split.n_fit)
        estimators = [NewtonLogistic(c.reg_param, c.elastic_net) for c in candidates]
        with memory.room(spark, required_bytes), packed(
            split.fit, len(self.features)
        ) as examples:
            return in_parallel(
                spark, lambda e: e.fit(examples), estimators, len(estimators)
            )

    def _split(self, folds_df: DataFrame, counts: Sequence[Row], fold: int) -> _Split:
        valid_df = folds_df.filter(f"fold = {fold}")
        other_folds_df = folds_df.filter(f"fold != {fold}")
        valid_counts, train_counts = [0, 0], [0, 0]
        for fold_id, label, count in counts:
            (valid_counts if fold_id == fold else train_counts)[int(label)] += count
        n_fit = sum(train_counts)
        train_df = other_folds_df
        if self.balance_folds:
            n_fit = 2 * max(train_counts)
            train_df = self._examples(self._balanced(other_folds_df), n_fit)
        return _Split(train_df, valid_df, n_fit, sum(valid_counts), valid_counts[1])

    def _leaderboard(
        self,
        spark: SparkSession,
        scores: Sequence[Sequence[_FoldResult]],
        mean_aucs: list[float],
    ) -> DataFrame:
        best_id = mean_aucs.index(max(mean_aucs))
        worst_id = mean_aucs.index(min(mean_aucs))
        train_aucs = [
            fmean(s.fit_auc for s in fold_scores) if self.measure_fit else None
            for fold_scores in scores
        ]
        return create_small_dataframe(
            spark,
            [
                (
                    i,
                    *astuple(candidate),
                    train_aucs[i],
                    mean_aucs[i],
                    i == best_id,
                    i == worst_id,
                )
                for i, candidate in enumerate(self.candidates)
            ],
            "candidate_id int, family string, reg_param double, elastic_net double, trees int, "
            "max_depth int, max_bins int, fit_auc double, mean_auc double, is_best boolean, "
            "is_worst boolean",
        )

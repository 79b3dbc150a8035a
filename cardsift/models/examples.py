"""Prepare feature rows for training and scoring with Spark ML."""

import math
from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, unwrap_udt, when

from cardsift.functions.evaluation_order import evaluate_once
from cardsift.operators.features import feature_array
from cardsift.schemas import FEATURES, LABEL, MODEL_FEATURES, ROW_ID, SchemaError
from cardsift.sources.workspace import checkpoint

DECISION_THRESHOLD = 0.5

_MAX_ROWS_PER_TASK = 2_000_000


class TooFewExamples(ValueError):
    """Raised when there are too few usable rows, overall or in one class, to train a model."""


def validate_features(features: Sequence[str]) -> tuple[str, ...]:
    """Check that ``features`` are distinct columns of :data:`FEATURES` and return them as a tuple.

    Raises:
        SchemaError: if the selection is empty, has duplicates or names any other column. The label,
            id and lineage columns would cause target leakage.
    """
    if invalid := [name for name in features if name not in FEATURES]:
        raise SchemaError(
            f"no model may use {', '.join(invalid)}; choose from {FEATURES}"
        )
    if not features or len(set(features)) < len(features):
        raise SchemaError("a model needs at least one feature, and each only once")
    return tuple(features)


def row_hash(seed: int) -> Column:
    """Return a deterministic hash of a feature row's content and the seed."""
    return expr(f"xxhash64({seed:d}L, {ROW_ID}, {', '.join(MODEL_FEATURES)}, {LABEL})")


def as_examples(
    df: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Select the ``features`` vector, ``label`` and ``extra_cols`` from labelled feature rows."""
    vector = array_to_vector(feature_array(validate_features(features)))
    # Declaring the feature and class counts as metadata saves every fit a pass to infer them.
    feature_attrs = {"num_attrs": len(features)}
    label_attrs = {"type": "nominal", "num_vals": 2}
    return df.select(
        vector.alias("features", metadata={"ml_attr": feature_attrs}),
        expr(f"double({LABEL})").alias("label", metadata={"ml_attr": label_attrs}),
        *extra_cols,
    )


def feature_values() -> Column:
    """Return the array behind the dense vectors of :func:`as_examples`, without deserialising."""
    return unwrap_udt(col("features"))["values"]


def training_examples(
    df: DataFrame,
    count: int | None = None,
    features: Sequence[str] = MODEL_FEATURES,
    rows_per_task: int | None = None,
) -> DataFrame:
    """Apply :func:`as_examples` and checkpoint the result for iterative training.

    Tree models sample per partition. Rows are therefore partitioned and sorted by a hash of their
    content, so the same rows and seed give the same model on any cluster.

    Args:
        count: the number of rows, if known.
        rows_per_task: see :func:`choose_num_tasks`.

    Raises:
        TooFewExamples: if there are no rows.
    """
    count = count or df.count()
    if not count:
        raise TooFewExamples("no training row is both usable and labelled")
    num_partitions = choose_num_tasks(count, rows_per_task)
    hash_key = row_hash(seed=0)
    partitioned_df = df.repartition(num_partitions, hash_key).sortWithinPartitions(
        hash_key
    )
    return checkpoint(as_examples(partitioned_df, features))


def predict(
    classifier: Transformer,
    df: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    usable: str = "true",
) -> DataFrame:
    """Add ``label``, the fraud probability ``score`` and the 0/1 ``prediction`` to feature rows.

    Args:
        features: the features that the classifier was fitted on, in the same order.
        usable: a SQL predicate. Rows that fail it are kept, with a null score and prediction.
    """
    is_usable = expr(usable)
    zeros = expr(f"array_repeat(0D, {len(features)})")
    vector = array_to_vector(when(is_usable, feature_array(features)).otherwise(zeros))
    return (
        classifier.transform(df.withColumn("features", vector))
        .select(
            *df.columns,
            expr(f"double({LABEL}) AS label"),
            evaluate_once(
                when(is_usable, vector_to_array(col("probability"))[1])
            ).alias("score"),
        )
        .withColumn("prediction", expr(f"double(score > {DECISION_THRESHOLD}D)"))
    )


def choose_num_tasks(num_rows: int, rows_per_task: int | None = None) -> int:
    """Return the number of tasks per training job. Like a seed, it affects folds and sampling.

    Args:
        rows_per_task: lower it to make full use of a large cluster. By default task size grows with
            the dataset, up to two million rows, because a fit runs hundreds of jobs and each task
            adds overhead.
    """
    if rows_per_task:
        return max(math.ceil(num_rows / rows_per_task), 1)
    base_tasks = 2 ** round(math.log2(max(math.sqrt(num_rows) / 128, 1)))
    return max(base_tasks, math.ceil(num_rows / _MAX_ROWS_PER_TASK))

"""A quality classifier: histogram gradient-boosted trees over document statistics."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from cardsift.llm import measures
from cardsift.llm.batches import Columns, map_texts, with_struct_fields
from cardsift.llm.boosting import Forest, fit_forest
from cardsift.llm.sampling import labelled_sample
from cardsift.llm.texts import Texts

# Count features are used as is. Ratio features are listed as denominator -> numerators.
_COUNT_FEATURES = ("n_words", "longest_word")
_RATIO_FEATURES = {
    "n_words": (
        *(
            "word_chars",
            "n_symbols",
            "n_repeat_words",
            "n_lines",
            "dup_line_words",
            "n_stops",
        ),
        *(
            "n_commas",
            "n_exclamations",
            "n_distinct_words",
            "top_word_count",
            "n_stutters",
        ),
        "n_short_words",
    ),
    "word_chars": ("n_letters", "n_digits", "n_symbols", "n_broken"),
    "n_letters": ("n_capitals",),
    "n_lines": ("n_dup_lines",),
}


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    max_examples: int = 40_000,
    n_trees: int = 80,
    depth: int = 4,
    learning_rate: float = 0.15,
) -> Forest:
    """Train the classifier on texts joined by ``doc_id`` to ``labels`` of 1 (good) or 0 (bad).

    Null and conflicting labels are ignored, and documents are deduplicated by ``doc_id``.

    Args:
        max_examples: the maximum training sample size. Text metrics are computed on executors;
            only twenty numbers per document are collected to the driver for training.
    """
    sample = labelled_sample(docs, labels, label_col, max_examples)
    metrics = with_struct_fields(sample, map_texts(measures.measure, measures.SCHEMA))
    example = F.min(struct("doc_id", "label", *measures.TEXT_METRICS)).alias("example")
    table = (
        metrics.groupBy("doc_id")
        .agg(example)
        .select("example.*")
        .toArrow()
        .sort_by("doc_id")
    )
    columns = {
        name: table[name].to_numpy() for name in ("label", *measures.TEXT_METRICS)
    }
    return fit_forest(
        _build_feature_matrix(columns), columns["label"], n_trees, depth, learning_rate
    )


def score_quality(docs: DataFrame, forest: Forest) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is good, and ``predicted`` (0 or 1).

    Null texts are scored as empty strings. Scoring needs no shuffle, and duplicate rows get the
    same score. A model trained on no examples returns 0.5 and therefore accepts every document.
    """

    def score_batch(texts: Texts) -> Columns:
        probability = forest.probability(_build_feature_matrix(measures.measure(texts)))
        return {
            "score": probability,
            "predicted": (probability >= 0.5).astype(np.int32),
        }

    return with_struct_fields(
        docs, map_texts(score_batch, "score double, predicted int")
    )


def _build_feature_matrix(metrics: dict[str, np.ndarray]) -> np.ndarray:
    ratios = (
        metrics[numerator] / np.maximum(metrics[denominator], 1)
        for denominator, numerators in _RATIO_FEATURES.items()
        for numerator in numerators
    )
    return np.column_stack([*(metrics[name] for name in _COUNT_FEATURES), *ratios])

"""Toxicity detection by maximal scoring segment search.

Each token is scored by its log-odds of coming from toxic text, and a linear scan finds every
maximal segment with a positive sum. Averaging would dilute a short toxic passage in a long text,
and plain sums would produce false positives on long texts. Instead, each segment is tested against
the null distribution of the maximum score in a clean text of the same length.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from cardsift.llm.batches import Columns, explode_texts, map_texts, with_struct_fields
from cardsift.llm.boosting import sigmoid
from cardsift.llm.lexicon import FOLDS, MIN_LOG_ODDS, Lexicon, TermCounts, tokenize
from cardsift.llm.sampling import labelled_sample
from cardsift.llm.segments import ExtremeValues, maximal_segments
from cardsift.llm.texts import Texts, lengths_to_offsets
from cardsift.sources.workspace import materialize

# A passage is significant if at most this fraction of same-length clean texts reach its score.
SIGNIFICANCE = 0.05
_MIN_SURPRISAL = -np.log(-np.log1p(-SIGNIFICANCE))


@dataclass(frozen=True)
class ToxicityModel:
    """Token scores, the null distribution of segment scores, and a logistic calibration."""

    lexicon: Lexicon
    chance: ExtremeValues
    intercept: float
    slope: float


@dataclass(frozen=True)
class _ScanResult:
    """Token counts per text, plus the text index, byte range and score of each maximal segment."""

    n_tokens: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    scores: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    *,
    max_examples: int = 25_000,
    max_terms: int = 50_000,
) -> ToxicityModel:
    """Fit a model on the documents labelled 1 (toxic) or 0 in ``labels``, joined on ``doc_id``.

    Null and conflicting labels are ignored. Exact duplicates and most near-duplicates count once,
    so that their neutral words are not learned as toxic. Calibration uses out-of-fold scores. The
    model flags nothing unless both classes have examples.

    Args:
        max_examples: maximum training sample size. The sampled texts stay on the executors.
        max_terms: maximum lexicon size.
    """
    examples_df = _deduplicate_examples(
        labelled_sample(docs, labels, label_col, max_examples)
    )
    term_counts = TermCounts.of(examples_df, max_terms)
    fold_dfs = (
        with_struct_fields(
            examples_df.filter(col("fold") == fold),
            _segment_scores(term_counts.lexicon(fold)),
        )
        for fold in range(FOLDS)
    )
    scored = reduce(DataFrame.union, fold_dfs).drop("text").toArrow().sort_by("family")
    is_toxic = scored["label"].to_numpy() == 1
    n_tokens = scored["n_tokens"].to_numpy()
    segments = scored["scores"].combine_chunks()
    text_idx = segments.value_parent_indices().to_numpy()
    scores = segments.flatten().to_numpy()
    null_dist = ExtremeValues.fit(
        scores[~is_toxic[text_idx]], n_tokens[~is_toxic].sum(), MIN_LOG_ODDS
    )
    evidence = _aggregate_excess_surprisal(
        null_dist.surprise(scores, n_tokens[text_idx]), text_idx, len(is_toxic)
    )
    return ToxicityModel(
        term_counts.lexicon(), null_dist, *_fit_logistic_calibration(evidence, is_toxic)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add document-level ``score`` (0 to 1), ``predicted`` (0 or 1) and ``n_passages`` columns.

    Texts with no significant passage, including null and empty texts, get the minimum score and are
    never flagged. Scoring requires no shuffle, and duplicate rows get the same score.
    """

    def score_batch(texts: Texts) -> Columns:
        scan = _scan_segments(texts, model.lexicon)
        surprisal = model.chance.surprise(scan.scores, scan.n_tokens[scan.owners])
        evidence = _aggregate_excess_surprisal(surprisal, scan.owners, len(texts))
        probability = sigmoid(model.intercept + model.slope * evidence)
        return {
            "score": probability,
            "predicted": (probability >= 0.5).astype(np.int32),
            "n_passages": np.bincount(
                scan.owners[surprisal > _MIN_SURPRISAL], minlength=len(texts)
            ),
        }

    return with_struct_fields(
        docs, map_texts(score_batch, "score double, predicted int, n_passages int")
    )


def toxic_passages(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return a row per significant passage: ``doc_id``, byte range, text, log-odds and p-value."""

    def extract_passages(texts: Texts) -> tuple[np.ndarray, Columns]:
        scan = _scan_segments(texts, model.lexicon)
        surprisal = model.chance.surprise(scan.scores, scan.n_tokens[scan.owners])
        is_significant = surprisal > _MIN_SURPRISAL
        text_idx = scan.owners[is_significant]
        starts = scan.starts[is_significant]
        ends = scan.ends[is_significant]
        return text_idx, {
            "start": starts - texts.offsets[text_idx],
            "end": ends - texts.offsets[text_idx],
            "passage": [
                texts.data[start:end].tobytes() for start, end in zip(starts, ends)
            ],
            "log_odds": scan.scores[is_significant],
            "p_value": -np.expm1(-np.exp(-surprisal[is_significant])),
        }

    schema = "start long, end long, passage string, log_odds double, p_value double"
    return explode_texts(docs.select("doc_id", "text"), extract_passages, schema)


def _scan_segments(texts: Texts, lexicon: Lexicon) -> _ScanResult:
    tokens = tokenize(texts)
    scores = lexicon.score(tokens)
    positions = np.flatnonzero(scores > 0)
    hits = list(zip(positions.tolist(), scores[positions].tolist(), strict=True))
    hit_offsets = np.searchsorted(positions, tokens.offsets).tolist()
    segments = [
        segment
        for start, end in pairwise(hit_offsets)
        for segment in maximal_segments(hits[start:end], lexicon.drift)
    ]
    first, last, segment_scores = np.array(segments).reshape(-1, 3).T
    first = first.astype(np.int64)
    last = last.astype(np.int64)
    return _ScanResult(
        tokens.counts,
        tokens.owners[first],
        tokens.starts[first],
        tokens.ends[last],
        segment_scores,
    )


def _segment_scores(lexicon: Lexicon) -> Column:
    def score_segments(texts: Texts) -> Columns:
        scan = _scan_segments(texts, lexicon)
        offsets = lengths_to_offsets(np.bincount(scan.owners, minlength=len(texts)))
        score_lists = pa.LargeListArray.from_arrays(offsets, scan.scores)
        return {"n_tokens": scan.n_tokens, "scores": score_lists}

    return map_texts(score_segments, "n_tokens long, scores array<double>")


def _aggregate_excess_surprisal(
    surprisal: np.ndarray, text_idx: np.ndarray, n_texts: int
) -> np.ndarray:
    """Sum the surprisal in excess of the significance threshold per text, and apply log1p."""
    return np.log1p(
        np.bincount(text_idx, (surprisal - _MIN_SURPRISAL).clip(0), n_texts)
    )


def _deduplicate_examples(sample_df: DataFrame) -> DataFrame:
    """Deduplicate by label and MinHash of 8-word shingles, assign a ``fold``, and materialize."""

    def compute_minhash(texts: Texts) -> Columns:
        words = texts.words()
        window_starts, hashes = words.windows(8)
        minhashes = np.full(len(texts), np.iinfo(np.int64).max)
        np.minimum.at(minhashes, words.owners[window_starts], hashes.view(np.int64))
        return {"lowest": pa.array(minhashes, mask=words.count(window_starts) == 0)}

    fingerprint = coalesce(
        map_texts(compute_minhash, "lowest long")["lowest"], xxhash64("text")
    )
    deduped_df = (
        sample_df.withColumn("family", xxhash64(fingerprint, "label"))
        .groupBy("family", "label")
        .agg(F.min("text").alias("text"))
        .withColumn("fold", pmod("family", lit(FOLDS)))
    )
    return materialize(deduped_df, "toxicity-examples")


def _fit_logistic_calibration(
    evidence: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression with a weak prior. Zero evidence always scores below 0.5."""
    design = np.column_stack([np.ones(len(evidence)), evidence])
    prior, l2_penalty = np.array([-2.0, 2.0]), 0.1
    # Using this upper bound on the Hessian prevents overshooting, even with separable classes.
    inv_hessian_bound = np.linalg.inv(design.T @ design / 4 + l2_penalty * np.eye(2))
    coefs = prior.copy()
    for _ in range(500):
        coefs += inv_hessian_bound @ (
            design.T @ (is_toxic - sigmoid(design @ coefs))
            - l2_penalty * (coefs - prior)
        )
    return min(float(coefs[0]), -0.1), max(float(coefs[1]), 0.1)

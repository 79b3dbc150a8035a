"""Token log-odds between toxic and clean text, smoothed by an informative Dirichlet prior.

See Monroe, Colaresi and Quinn, "Fightin' Words", 2008. A term is a word, or a stem followed by
``*``, which pools the counts of a word's rare forms.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from cardsift.llm.batches import Columns, explode_texts
from cardsift.llm.texts import Spans, Texts

FOLDS = 5
# A term is kept if its toxic-to-clean log-odds are significantly above this threshold.
MIN_LOG_ODDS = 1.5
# Minimum log-likelihood ratio against that threshold for a term to count as significant.
_MIN_LOG_LIKELIHOOD_RATIO = 6.0
# Prior pseudocount per term, split between the classes in proportion to their token totals.
_PRIOR_COUNT = 1.0
_STEM_SIZES = range(3, 9)
# Minimum number of distinct words that a stem must match in toxic text.
_MIN_FORMS = 3
_ALL_WORDS_KEY = "*"


def tokenize(texts: Texts) -> Spans:
    """Split texts into runs of letters, digits and non-ASCII other than common punctuation."""
    data, lowered = texts.data, texts.data | 0x20
    in_token = (lowered >= ord("a")) & (lowered <= ord("z")) | (data >= ord("0")) & (
        data <= ord("9")
    )
    in_token |= data >= 0x80
    # Exclude punctuation in U+0080 to U+00BF, U+2000 to U+203F and U+3000 to U+303F.
    lead_positions = np.flatnonzero((data == 0xE2) | (data == 0xE3))
    for starts, size in (
        (np.flatnonzero(data == 0xC2), 2),
        (lead_positions[data[lead_positions + 1] == 0x80], 3),
    ):
        in_token[starts[:, None] + np.arange(size)] = False
    return texts.runs(in_token)


def _dictionary_encode_tokens(spans: Spans) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct tokens, lowercased, and each span's index into them."""
    tokens, codes = spans.distinct()
    return pc.utf8_lower(tokens.view(pa.large_string())), codes


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of the discriminative terms. All other tokens share the pooled score ``drift``."""

    log_odds: Mapping[str, float]
    drift: float

    @cached_property
    def _heads(self) -> pa.Array:
        prefixes = {term.rstrip("*")[: _STEM_SIZES[0]] for term in self.log_odds}
        return pa.array(prefixes, pa.large_string())

    def score(self, spans: Spans) -> np.ndarray:
        """Return each token's log-odds by exact match, falling back to its longest known stem."""
        words, codes = _dictionary_encode_tokens(spans)
        is_candidate = pc.is_in(
            pc.utf8_slice_codeunits(words, 0, _STEM_SIZES[0]), self._heads
        )
        candidate_indices = pc.indices_nonzero(is_candidate).to_numpy()
        candidates = words.filter(is_candidate)
        terms = pa.array(list(self.log_odds), pa.large_string())
        term_scores = np.array([*self.log_odds.values(), np.nan])
        scores = np.full(len(words), self.drift)
        stems = (
            pc.utf8_replace_slice(candidates, size, 1 << 31, "*")
            for size in _STEM_SIZES
        )
        for lookup_keys in (*stems, candidates):
            term_indices = pc.index_in(lookup_keys, terms).fill_null(-1).to_numpy()
            scores[candidate_indices[term_indices >= 0]] = term_scores[
                term_indices[term_indices >= 0]
            ]
        return scores[codes]


@dataclass(frozen=True)
class TermCounts:
    """``counts[term, label, fold]``: the summed document frequencies of the term's words."""

    terms: list[str]
    counts: np.ndarray

    @classmethod
    def of(cls, examples_df: DataFrame, max_terms: int) -> "TermCounts":
        """Count terms in ``text`` by ``label`` and ``fold`` on Spark; collect the most toxic."""
        count_cols = [f"n_{i}" for i in range(2 * FOLDS)]
        label_fold_idx = col("label") * FOLDS + col("fold")
        clean_count, toxic_count = (
            expr(" + ".join(cols)) for cols in (count_cols[:FOLDS], count_cols[FOLDS:])
        )
        stem_exprs = (
            f"IF(length(word) >= {n}, left(word, {n}) || '*', NULL)"
            for n in _STEM_SIZES
        )
        exploded_terms = expr(
            f"explode(array('{_ALL_WORDS_KEY}', word, {', '.join(stem_exprs)})) AS term"
        )
        term = col("term")
        is_total = col("term") == _ALL_WORDS_KEY
        table = (
            explode_texts(
                examples_df.select("label", "fold", "text"),
                _distinct_words,
                "word string",
            )
            .groupBy("word")
            .agg(
                *(
                    count_if(label_fold_idx == i).alias(name)
                    for i, name in enumerate(count_cols)
                )
            )
            .select(exploded_terms, *count_cols)
            .groupBy("term")
            .agg(
                count_if(toxic_count > 0).alias("forms"),
                *(F.sum(name).alias(name) for name in count_cols),
            )
            .filter(
                is_total
                | (toxic_count > 1)
                & (~term.endswith("*") | (col("forms") >= _MIN_FORMS))
            )
            .orderBy(is_total.desc(), (toxic_count / (clean_count + 2)).desc(), term)
            .limit(max_terms + 1)
            .toArrow()
        )
        counts = np.column_stack([table[name].to_numpy() for name in count_cols])
        return cls(table["term"].to_pylist(), counts.reshape(-1, 2, FOLDS))

    def lexicon(self, holdout_fold: int | None = None) -> Lexicon:
        """Build a lexicon of significantly toxic terms, excluding ``holdout_fold`` if given.

        A stem is scored on its residual counts after subtracting the longer terms already
        selected, because at scoring time it only applies to tokens that those terms don't match.
        """
        counts = self.counts[:, :, np.arange(FOLDS) != holdout_fold].sum(axis=2)
        if not len(counts) or not counts[0].all():
            return Lexicon({}, -1.0)
        totals = counts[0]
        significant_rows = np.flatnonzero(
            _log_likelihood_ratio(counts, totals) >= _MIN_LOG_LIKELIHOOD_RATIO
        )
        residual_counts = {
            self.terms[row]: counts[row].copy() for row in significant_rows
        }
        log_odds, background_counts = {}, totals.copy()
        for term in sorted(
            residual_counts, key=lambda term: (-len(term.rstrip("*")), term)
        ):
            if (score := _log_odds(residual_counts[term], totals)) < MIN_LOG_ODDS:
                continue
            log_odds[term] = score
            background_counts -= residual_counts[term]
            stems = {term.rstrip("*")[:size] + "*" for size in _STEM_SIZES} - {term}
            for stem in stems & residual_counts.keys():
                residual_counts[stem] -= residual_counts[term]
        return Lexicon(log_odds, min(_log_odds(background_counts, totals), -1e-3))


def _distinct_words(texts: Texts) -> tuple[np.ndarray, Columns]:
    """Deduplicate words within each text so that repetition doesn't inflate the counts."""
    spans = tokenize(texts)
    tokens, codes = _dictionary_encode_tokens(spans)
    words = tokens.dictionary_encode()
    pairs, _ = np.unique(
        spans.owners << 32 | words.indices.to_numpy()[codes], return_counts=True
    )
    return pairs >> 32, {"word": words.dictionary.take(pairs & 0xFFFFFFFF)}


def _log_odds(counts: np.ndarray, totals: np.ndarray) -> float:
    clean_rate, toxic_rate = (counts + _PRIOR_COUNT * totals / totals.sum()) / totals
    return float(np.log(toxic_rate / clean_rate))


def _log_likelihood_ratio(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return each term's log-likelihood ratio against the class split at ``MIN_LOG_ODDS``."""
    threshold_weights = totals * np.exp([0, MIN_LOG_ODDS])
    expected = (
        counts.sum(axis=1, keepdims=True) * threshold_weights / threshold_weights.sum()
    )
    ratio = (counts * np.log(counts.clip(1) / expected.clip(1e-12))).sum(axis=1)
    return np.where(counts[:, 1] > expected[:, 1], ratio, 0)

"""Tests for the maximal segment scan and for toxicity scoring on texts with synthetic insults."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsift.llm.segments import ExtremeValues, maximal_segments
from cardsift.llm.toxicity import fit_toxicity, score_toxicity, toxic_passages
from cardsift.sources.tables import create_small_dataframe
from tests.comparing import to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    make_documents,
    insert_insults,
    make_labelled_corpus,
    make_prose,
)


def brute_force_maximal_segments(scores, low, high):
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    candidates = [(a, b) for a in range(low, high) for b in range(a + 1, high + 1)]
    total, _, a, b = max(
        ((sum(scores[a:b]), a - b, a, b) for a, b in candidates), default=(0,) * 4
    )
    if total <= 0:
        return []
    return [
        *brute_force_maximal_segments(scores, low, a),
        (a, b - 1, total),
        *brute_force_maximal_segments(scores, b, high),
    ]


def run_maximal_segments(scores):
    return maximal_segments(
        [(position, score) for position, score in enumerate(scores) if score > 0], -1
    )


@settings(max_examples=400, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from([-1] * 7 + [1, 2, 3, 5]), max_size=40))
def test_maximal_segments_match_brute_force(scores):
    assert run_maximal_segments(scores) == brute_force_maximal_segments(
        scores, 0, len(scores)
    )


def test_false_positive_rate_is_calibrated_across_text_lengths():
    rng = np.random.default_rng(0)

    def sample_segment_scores(size):
        scores = np.where(rng.random(size) < 0.02, 1 + rng.exponential(1.5, size), -1)
        return np.array(
            [1.0, *(segment.score for segment in run_maximal_segments(scores.tolist()))]
        )

    null_distribution = ExtremeValues.fit(
        sample_segment_scores(300_000), 300_000, floor=1
    )

    for size in (200, 4_000):
        max_scores = np.array([sample_segment_scores(size).max() for _ in range(500)])
        assert (
            0.015
            < (null_distribution.surprise(max_scores, size) > -np.log(0.05)).mean()
            < 0.1
        )


@pytest.fixture(scope="module")
def model(spark):
    corpus = make_labelled_corpus()
    # A third of the examples duplicate one toxic text. Its benign words must not enter the lexicon.
    duplicate_text = insert_insults("teapot lantern " * 3 + make_prose(60, 1), 1)
    docs = corpus["documents"] + [
        (n, duplicate_text, None, None, None) for n in range(1_000, 1_150)
    ]
    labels = corpus["labels"][:300] + [(n, 1, 1) for n in range(1_000, 1_150)]
    labels += [(None, 1, 1), (2, None, None), (3, 1, 1)]
    docs = create_small_dataframe(spark, docs, SCHEMAS["documents"])
    return fit_toxicity(docs, create_small_dataframe(spark, labels, SCHEMAS["labels"]))


def test_classifies_held_out_documents(spark, model):
    corpus = make_labelled_corpus()
    docs = create_small_dataframe(
        spark, corpus["documents"][300:] * 2, SCHEMAS["documents"]
    )

    scored = score_toxicity(docs.selectExpr("*", "'x' AS predicted"), model)

    expected = [(doc_id, toxic) for doc_id, _, toxic in corpus["labels"][300:]]
    assert to_sorted_rows(scored.select("doc_id", "predicted")) == sorted(expected * 2)
    assert all(term.startswith("gro") for term in model.lexicon.log_odds)


def test_locates_all_toxic_passages_in_very_long_text(spark, model):
    insults = ["Grobble ka GROBBLES, grobblewit", "grobblehead»…grobbleface"]
    text = f"{make_prose(90_000, 5, 'bb')} {insults[0]}! {make_prose(90_000, 6, 'cc')} «{insults[1]}"
    docs = make_documents(spark, [text, make_prose(180_000, 7)])

    passages = toxic_passages(docs, model).orderBy("start").collect()

    assert [row.passage for row in passages] == insults
    assert [text.encode()[row.start : row.end].decode() for row in passages] == insults
    assert all(row.doc_id == 0 and row.p_value < 0.05 for row in passages)
    scored = score_toxicity(docs, model).select("doc_id", "predicted", "n_passages")
    assert to_sorted_rows(scored) == [(0, 1, 2), (1, 0, 0)]


def test_edge_case_texts_get_minimum_score(spark, model):
    scored = score_toxicity(
        make_documents(spark, EDGE_CASE_TEXTS, [None] * len(EDGE_CASE_TEXTS)), model
    ).collect()

    assert len(scored) == len(EDGE_CASE_TEXTS)
    assert len({row.score for row in scored}) == 1 and 0 <= scored[0].score < 0.5


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_model_flags_no_documents(spark, label):
    docs = make_documents(
        spark, [None, *(insert_insults(make_prose(30, n), n) for n in range(20))]
    )

    single_class_model = fit_toxicity(
        docs, docs.selectExpr("doc_id", f"{label} AS toxic")
    )

    assert score_toxicity(docs, single_class_model).filter("predicted = 1").isEmpty()

"""Tests for text quality metrics, the rule ledger and the gradient-boosted classifier."""

import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from cardsift.llm import quality_rules as rules
from cardsift.llm.boosting import fit_forest, sigmoid
from cardsift.llm.measures import measure
from cardsift.llm.quality_model import fit_quality, score_quality
from cardsift.sources.tables import create_small_dataframe
from tests.comparing import to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    make_text_batch,
    make_documents,
    make_low_quality_text,
    make_labelled_corpus,
    make_prose,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_reference_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_distinct_words": len(set(words)),
        "top_word_count": max(Counter(words).values(), default=0),
        "n_stutters": sum(map(str.__eq__, words, words[1:])),
    }


TEXT_FRAGMENTS = [
    "a ",
    "a ",
    "a b ",
    "é#",
    "\n",
    "\r\n",
    "\t",
    "\x00",
    "x" * 8,
    "y" * 33,
    " ",
]


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join),
        min_size=1,
        max_size=6,
    )
)
@example(
    [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        make_prose(9, 1) + " " + make_prose(30, 2) + " " + make_prose(9, 1),
    ]
)
def test_metrics_match_python_reference(texts):
    metrics = measure(make_text_batch(texts))

    for i, text in enumerate(texts):
        expected = compute_reference_metrics(text or "")
        assert {name: metrics[name][i] for name in expected} == expected


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    texts = [
        make_prose(80, 1),
        make_prose(300_000, 2),
        None,
        make_low_quality_text(0),
        make_low_quality_text(1),
        f"{make_prose(12, 3)} " * 3,
    ]
    docs = make_documents(spark, [*texts, texts[0]], [*range(6), None])
    conflicting_columns_df = docs.selectExpr(
        "*", "'x' AS n_words", "7 AS failure_bits", "0 AS kept"
    )
    return rules.write_ledger(
        conflicting_columns_df, str(tmp_path_factory.mktemp("rules") / "ledger")
    )


def test_each_failed_rule_sets_its_failure_bit(ledger):
    assert to_sorted_rows(
        rules.apply_policy(ledger).select("doc_id", "failure_bits", "kept")
    ) == [
        (None, 0, True),
        (0, 0, True),
        (1, 0, True),
        (2, rules.build_rule_mask(["too_short"]), False),
        (3, rules.build_rule_mask(["symbols"]), False),
        (4, rules.build_rule_mask(["shouting", "exclamations"]), False),
        (5, rules.build_rule_mask(["repeated_passages"]), False),
    ]


def test_ablation_matches_policy_with_rule_disabled(ledger):
    policy = rules.CURRENT_POLICY

    report = {row.rule: row for row in rules.compute_rule_ablations(ledger).collect()}

    assert [report[name].n_failed for name in ("shouting", "endless_word")] == [1, 0]
    for rule in rules.RULES:
        other_rules_mask = ~(1 << rule.bit)
        ablated_policy = replace(
            policy,
            fatal=policy.fatal & other_rules_mask,
            warning=policy.warning & other_rules_mask,
        )
        n_kept = rules.apply_policy(ledger, ablated_policy).filter("kept").count()
        assert report[rule.name].n_regained == n_kept - 3


def test_policies_and_new_thresholds_are_evaluated_from_ledger_alone(ledger):
    transitions = rules.compare_policies(
        ledger, rules.BASE_POLICY, rules.CURRENT_POLICY
    )
    stricter_ledger = rules.evaluate(
        ledger, [rules.Rule(0, "too_short", "n_words < 100")]
    )

    assert to_sorted_rows(transitions.drop("n_words")) == [
        (False, False, 2),
        (True, False, 2),
        (True, True, 3),
    ]
    assert to_sorted_rows(
        rules.apply_policy(stricter_ledger).filter("kept").select("doc_id")
    ) == [(1,)]
    with pytest.raises(ValueError, match="bit of its own"):
        rules.evaluate(ledger, [rules.RULES[0]] * 2)


def test_policy_accepts_one_warning_and_rejects_two(spark):
    warnings = [["repeated_lines"], ["repeated_lines", "endless_word"]]
    ledger = create_small_dataframe(
        spark,
        [(rules.build_rule_mask(names),) for names in warnings],
        "failure_bits long",
    )

    assert [row.kept for row in rules.apply_policy(ledger).collect()] == [True, False]


def test_forest_learns_xor_and_matches_recursive_traversal():
    features = np.random.default_rng(0).normal(size=(3_000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > -0.5)).astype(int)

    forest = fit_forest(
        features[:2_000], labels[:2_000], trees=40, depth=3, learning_rate=0.3
    )

    def traverse_tree(row, tree, node=0):
        if node >= 7:
            return forest.leaf_value[tree, node - 7]
        go_right = row[forest.feature[tree, node]] > forest.threshold[tree, node]
        return traverse_tree(row, tree, 2 * node + 1 + go_right)

    assert (
        (forest.probability(features[2_000:]) > 0.5) == labels[2_000:]
    ).mean() > 0.96
    expected_logits = [
        forest.base + sum(traverse_tree(row, tree) for tree in range(40))
        for row in features[:20]
    ]
    assert forest.probability(features[:20]) == pytest.approx(
        sigmoid(np.array(expected_logits))
    )


def test_classifier_predicts_held_out_labels_and_scores_edge_cases(spark):
    corpus = make_labelled_corpus()
    docs = create_small_dataframe(spark, corpus["documents"] * 2, SCHEMAS["documents"])
    edge_case_labels = [
        (None, 1, 1),
        (1, None, None),
        (2, 0, 0),
        (3, 9, 9),
        (10**6, 0, 0),
    ]
    labels = create_small_dataframe(
        spark, corpus["labels"][:250] + edge_case_labels, SCHEMAS["labels"]
    )

    forest = fit_quality(docs.selectExpr("*", "5 AS label"), labels)

    held_out = score_quality(
        docs.filter("doc_id >= 250").selectExpr("*", "'x' AS score"), forest
    )
    expected = [row[:2] for row in corpus["labels"][250:]]
    assert to_sorted_rows(held_out.select("doc_id", "predicted")) == sorted(
        expected * 2
    )
    scores = [
        row.score
        for row in score_quality(
            make_documents(spark, EDGE_CASE_TEXTS), forest
        ).collect()
    ]
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores)
    assert (
        fit_quality(docs.repartition(3), labels).leaf_value == forest.leaf_value
    ).all()

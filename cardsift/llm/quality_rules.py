"""Rule-based quality filtering, with rule failures stored as a bitmask.

Texts are scanned once to build the ledger, a narrow table of metrics and failure bits. A versioned
policy over those bits later decides which documents to keep, so evaluating a policy or measuring a
rule's impact never requires rereading the texts.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from cardsift.llm import measures
from cardsift.llm.batches import map_texts, with_struct_fields


@dataclass(frozen=True)
class Rule:
    """A SQL predicate on the text metrics. Never reuse a bit: stored ledgers depend on it."""

    bit: int
    name: str
    fails_when: str


# No rule uses language-specific word lists. Where applicable, thresholds follow Rae et al.,
# "Scaling Language Models", 2021, appendix A.
RULES = (
    Rule(0, "too_short", "n_words < 20"),
    Rule(1, "repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule(2, "symbols", "10 * n_symbols > n_words"),
    Rule(3, "shouting", "2 * n_capitals > n_letters"),
    Rule(4, "few_letters", "10 * n_letters < 6 * word_chars"),
    Rule(5, "stuttering", "5 * n_stutters > n_words"),
    Rule(6, "broken_characters", "100 * n_broken > word_chars"),
    Rule(7, "repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule(8, "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule(9, "dominant_word", "4 * top_word_count > n_words"),
    Rule(10, "exclamations", "5 * n_exclamations > n_words"),
    Rule(11, "unpunctuated", "100 * (n_stops + n_exclamations + 1) < n_words"),
    Rule(12, "endless_word", "longest_word > 1000"),
)


def build_rule_mask(names: Iterable[str], rules: Sequence[Rule] = RULES) -> int:
    """Return the bitmask for the named rules."""
    bit_by_name = {rule.name: rule.bit for rule in rules}
    return sum({1 << bit_by_name[name] for name in names})


@dataclass(frozen=True)
class Policy:
    """Keeps a document with no ``fatal`` bit and at most ``tolerated`` of the ``warning`` bits."""

    version: int
    fatal: int
    warning: int = 0
    tolerated: int = 0

    def keeps(self, bits: Column) -> Column:
        """Return whether a document with these failure bits passes the policy."""
        n_warnings = bit_count(bits.bitwiseAND(self.warning))
        return (bits.bitwiseAND(self.fatal) == 0) & (n_warnings <= self.tolerated)


BASE_POLICY = Policy(1, fatal=build_rule_mask(["too_short", "repeated_passages"]))
CURRENT_POLICY = Policy(
    2,
    fatal=BASE_POLICY.fatal
    | build_rule_mask(
        ["symbols", "shouting", "few_letters", "stuttering", "broken_characters"]
    ),
    warning=build_rule_mask(["repeated_lines", "odd_word_length", "dominant_word"])
    | build_rule_mask(["exclamations", "unpunctuated", "endless_word"]),
    tolerated=1,
)


def write_ledger(
    docs: DataFrame, path: str, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Compute metrics on each full ``text``, write the ledger to a new ``path``, and read it back.

    The ledger has one row per input row, even for a null or duplicate ``doc_id``, with that id, the
    metrics and ``failure_bits``. All metrics are 0 for a null or empty text, so it fails
    ``too_short``. Other columns are ignored.
    """
    metrics_col = map_texts(measures.measure, measures.SCHEMA)
    metrics = with_struct_fields(docs.select("doc_id", "text"), metrics_col).drop(
        "text"
    )
    evaluate(metrics, rules).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def evaluate(ledger: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Compute ``failure_bits`` from the metrics, e.g. to test new thresholds on a stored ledger."""
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError("each rule needs a bit of its own, from 0 to 62")
    failure_exprs = (f"IF({rule.fails_when}, {1 << rule.bit}L, 0L)" for rule in rules)
    return ledger.withColumn("failure_bits", expr(" | ".join(["0L", *failure_exprs])))


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` that produced it."""
    policy_cols = {
        "kept": policy.keeps(col("failure_bits")),
        "policy_version": lit(policy.version),
    }
    return ledger.withColumns(policy_cols)


def compute_rule_ablations(
    ledger: DataFrame, policy: Policy = CURRENT_POLICY, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Count each rule's failures, and the documents and words recovered by disabling it."""
    bits = col("failure_bits")

    def sum_if(col_name: str, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col(col_name))), lit(0))

    def ablate_rule(rule: Rule) -> Column:
        is_recovered = ~policy.keeps(bits) & policy.keeps(
            bits.bitwiseAND(~(1 << rule.bit))
        )
        return struct(
            lit(rule.name).alias("rule"),
            sum_if("n_docs", bits.bitwiseAND(1 << rule.bit) != 0).alias("n_failed"),
            sum_if("n_docs", is_recovered).alias("n_regained"),
            sum_if("n_words", is_recovered).alias("words_regained"),
        )

    report = _aggregate_by_failure_mask(ledger).agg(
        array(*map(ablate_rule, rules)).alias("rules")
    )
    return report.select(inline("rules"))


def compare_policies(ledger: DataFrame, old: Policy, new: Policy) -> DataFrame:
    """Count documents and words for each combination of ``kept_before`` and ``kept_after``."""
    bits = col("failure_bits")
    kept_flags = old.keeps(bits).alias("kept_before"), new.keeps(bits).alias(
        "kept_after"
    )
    totals = (F.sum(col_name).alias(col_name) for col_name in ("n_docs", "n_words"))
    return _aggregate_by_failure_mask(ledger).groupBy(*kept_flags).agg(*totals)


def _aggregate_by_failure_mask(ledger: DataFrame) -> DataFrame:
    """Count documents and words per failure mask. Partial aggregation keeps the shuffle small."""
    totals = count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    return ledger.groupBy("failure_bits").agg(*totals)

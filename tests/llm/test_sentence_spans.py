"""Tests that span deduplication keeps only the first occurrence of each passage."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from cardsift.llm.sentence_spans import (
    remove_duplicate_spans,
    find_duplicate_ranges,
    sentence_offsets,
    sliding_spans,
)
from tests.comparing import to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_text_batch,
    make_documents,
    make_prose,
    words,
)


def reference_split_sentences(text):
    """Return the leading whitespace and the sentences (with trailing whitespace) as bytes."""
    texts = make_text_batch([text])
    data = text.encode()
    spans = texts.words()
    starts = [*spans.starts[sentence_offsets(texts, spans)[:-1]], len(data)]
    return data[: starts[0]], [
        data[start:end] for start, end in zip(starts, starts[1:])
    ]


def brute_force_remove_repeats(texts, min_sentences, min_words):
    seen, results = set(), []
    for text in texts:
        prefix, sentences = reference_split_sentences(text)
        sentence_words = [tuple(sentence.split()) for sentence in sentences]
        spans = [
            (start, end)
            for start, end in combinations(range(len(sentence_words) + 1), 2)
            if end - start >= min_sentences
            and sum(map(len, sentence_words[start:end])) >= min_words
        ]
        duplicate_indices = set()
        for start, end in spans:
            if (start + 1, end) not in spans or (start, end - 1) not in spans:
                duplicate_indices.update(
                    range(start, end)
                    if tuple(sentence_words[start:end]) in seen
                    else ()
                )
                seen.add(tuple(sentence_words[start:end]))
        retained_sentences = (
            sentence
            for i, sentence in enumerate(sentences)
            if i not in duplicate_indices
        )
        results.append((prefix + b"".join(retained_sentences)).decode())
    return results


def collect_deduplicated_texts(docs, **options):
    return [
        row.text
        for row in remove_duplicate_spans(docs, **options).orderBy("doc_id").collect()
    ]


def test_detects_sentence_boundaries():
    prefix, sentences = reference_split_sentences(' One. "Two?" 3.5 three\nfour!  five')

    assert [prefix, *sentences] == [
        b" ",
        b"One. ",
        b'"Two?" ',
        b"3.5 three\n",
        b"four!  ",
        b"five",
    ]


def test_deduplication_matches_brute_force_regardless_of_partitioning(spark):
    rng = random.Random(4)
    sentence_pool = [
        " ".join(words(rng.randint(1, 16), n, "bb")) + "." for n in range(7)
    ]
    texts = [
        "".join(
            rng.choice(sentence_pool) + rng.choice([" ", "\n", "  "])
            for _ in range(n % 12)
        )
        for n in range(150)
    ]

    expected = brute_force_remove_repeats(texts, 3, 12)

    for docs in (
        make_documents(spark, texts).coalesce(1),
        make_documents(spark, texts).repartition(7),
    ):
        assert (
            collect_deduplicated_texts(docs, min_sentences=3, min_words=12) == expected
        )
    assert 30 < sum(map(str.__ne__, texts, expected)) < 140


def test_detects_duplicate_passages_inserted_mid_sentence(spark):
    passages = [
        " ".join(words(60, n)) if n % 2 else make_prose(60, n)[:-1] for n in range(40)
    ]
    contexts = [
        (make_prose(40, 100 + n)[:-1], make_prose(40, 500 + n)) for n in range(120)
    ]
    texts = [
        " ".join([prefix, passage, suffix])
        for (prefix, suffix), passage in zip(contexts, passages * 2 + [""] * 40)
    ]

    result = collect_deduplicated_texts(make_documents(spark, texts))

    assert result[:40] == texts[:40] and result[80:] == texts[80:]
    for (prefix, suffix), text in zip(contexts[40:80], result[40:80]):
        assert (
            text.startswith(prefix)
            and text.endswith(suffix)
            and len(text.split()) <= 140 - 25
        )


@pytest.mark.parametrize("vocabulary", [1, 3, 20, 5_000])
def test_duplicate_49_word_passages_share_a_span_in_any_context(vocabulary):
    rng = random.Random(vocabulary)
    word_pool = make_prose(vocabulary + 1, 8).split()[:-1]

    def add_random_context(passage):
        prefix, suffix = (
            make_prose(rng.randint(1, 30), rng.getrandbits(32))[:-1] for _ in range(2)
        )
        return rng.choice(" \n").join([prefix, passage, suffix])

    for _ in range(1_000):
        passage = " ".join(rng.choices(word_pool, k=49))
        doc_indices, spans = sliding_spans(
            make_text_batch([add_random_context(passage), add_random_context(passage)]),
            3,
            25,
        )
        assert np.isin(
            spans["span"][doc_indices == 1], spans["span"][doc_indices == 0]
        ).any(), passage


def test_exact_duplicate_texts_become_empty(spark):
    texts = [make_prose(40 + n, n) for n in range(100)]

    assert (
        collect_deduplicated_texts(make_documents(spark, texts * 2))
        == texts + [""] * 100
    )


def test_handles_edge_case_rows_and_conflicting_column_names(spark):
    text = make_prose(50, 1)
    other_text = make_prose(50, 2)
    rows = [
        (None, text),
        (7, text),
        (7, text),
        (9, f"{other_text}\n{text}"),
        (9, "short"),
    ]
    rows += enumerate(EDGE_CASE_TEXTS[:-1] * 2, start=10)
    docs = make_documents(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    conflicting_columns_df = docs.selectExpr(
        "*", "1 AS document", "2 AS row", "3 AS removed", "4 AS `a.b`"
    )

    result = remove_duplicate_spans(conflicting_columns_df.repartition(3))

    assert result.columns == [*conflicting_columns_df.columns, "n_chars_removed"]
    expected = [(None, ""), *rows[1:3], (9, f"{other_text}\n"), *rows[4:]]
    assert to_sorted_rows(result.select("doc_id", "text")) == to_sorted_rows(expected)
    [row] = result.filter("doc_id = 9 AND n_chars_removed > 0").collect()
    assert (row.removed, row.n_chars_removed) == (
        [(len(other_text) + 1, len(rows[3][1]))],
        len(text),
    )


def test_deduplicates_within_very_long_document(spark):
    passage = make_prose(400_000, 3)

    assert collect_deduplicated_texts(
        make_documents(spark, [f"{passage} {passage}"])
    ) == [f"{passage} "]


def test_repeated_word_produces_single_duplicate_range(spark):
    docs = make_documents(spark, ["again " * 50_000])

    assert find_duplicate_ranges(docs, 3, 25).count() == 1
    assert collect_deduplicated_texts(docs) == ["again "]


def test_duplicate_ranges_are_deterministic_when_task_retry_reorders_rows(spark):
    ids_df = spark.range(0, 25_000, 1, 1)
    docs = ids_df.selectExpr(
        "id AS doc_id", "repeat(concat(id % 7000, ' b. '), 5) AS text"
    )

    original_ranges, retry_ranges = (
        find_duplicate_ranges(docs.sortWithinPartitions(sort_column), 3, 6)
        for sort_column in docs.columns
    )

    columns = ["document.doc_id", "start", "end"]
    assert to_sorted_rows(original_ranges.select(columns)) == to_sorted_rows(
        retry_ranges.select(columns)
    )


def test_passage_shared_by_all_documents_does_not_skew_partitions(
    spark, many_partitions
):
    docs = spark.range(0, 20_000, 1, 4).selectExpr(
        "id AS doc_id", "'a b. c d. e f.' AS text"
    )

    partition_ids_df = find_duplicate_ranges(docs, 3, 6).selectExpr(
        "spark_partition_id() AS task"
    )

    rows_per_partition = Counter(partition_ids_df.toArrow()["task"].to_pylist())
    assert (
        rows_per_partition.total() == 19_999
        and max(rows_per_partition.values()) < 3_000
    )

"""Tests for the corpus queries and pipeline on typical, edge-case and empty datasets."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor
from math import inf, nan

import pytest

import corpus_pipeline
from cardsift.llm import queries, stages
from cardsift.llm.tables import load
from tests.comparing import assert_same_rows, get_physical_plan, to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_duckdb_query,
    make_labelled_corpus,
    make_prose,
    write_corpus,
)

PER_DOCUMENT_QUERIES = [
    queries.token_round_trip,
    queries.rule_verdicts,
    queries.texts_without_repeats,
    queries.duplicate_groups,
    queries.document_languages,
    queries.quality_scores,
    queries.toxicity_scores,
]
OTHER_QUERIES = [
    corpus_pipeline.run,
    queries.packed_pieces,
    queries.nearest_embeddings,
    queries.page_texts,
]


def run_all_queries(spark, corpus_dir):
    with ThreadPoolExecutor(6) as pool:
        tables = pool.map(
            lambda query: query(spark, corpus_dir).toArrow(),
            OTHER_QUERIES + PER_DOCUMENT_QUERIES,
        )
        return dict(zip(OTHER_QUERIES + PER_DOCUMENT_QUERIES, tables))


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a labelled corpus with exact and near duplicates, a shared passage and edge cases."""
    contents = make_labelled_corpus()
    original = contents["documents"][29][1]
    texts = [
        original,
        f"{original} more",
        f"{make_prose(300, 901, 'cc')} {original}",
        *EDGE_CASE_TEXTS,
    ]
    contents["documents"] += [
        (400 + n, text, None, None, None) for n, text in enumerate(texts)
    ]
    contents["documents"] += [
        contents["documents"][2],
        (None, make_prose(90, 902), "aa", None, 0),
    ]
    contents["pages"] = [
        (None, None, None),
        *[(1, "u", "<article>é &amp; 😀</article>")] * 2,
    ]
    vectors = [
        [0.5, 1.0],
        None,
        [nan, 1.0],
        [inf, 1.0],
        [None, 1.0],
        [-0.01, 0.26],
        [1.0, 0.0],
    ]
    contents["embeddings"] = list(enumerate(vectors))
    return contents


@pytest.fixture(scope="module")
def folder(corpus, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("corpus"), corpus)


@pytest.fixture(scope="module")
def results(spark, folder):
    return run_all_queries(spark, folder)


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_returns_one_row_per_document_without_unexpected_nulls(corpus, results, query):
    table = results[query]

    assert to_sorted_rows(table.select(["doc_id"])) == to_sorted_rows(
        [row[:1] for row in corpus["documents"]]
    )
    # One row has null text. Another has a null doc_id, so its component_id is also null.
    for name in table.column_names:
        assert table[name].null_count == (name in ("doc_id", "text", "component_id"))


def test_empty_input_returns_empty_results_with_same_column_types(
    spark, results, tmp_path
):
    for query, table in run_all_queries(spark, write_corpus(tmp_path, {})).items():
        assert (len(table), table.schema.types) == (0, results[query].schema.types)


@pytest.mark.parametrize(
    ("query", "folds", "fold"),
    [
        (queries.document_languages, 4, 2),
        (queries.quality_scores, 3, 1),
        (queries.toxicity_scores, 5, 0),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, corpus, results, tmp_path, query, folds, fold
):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(b"%d" % doc_id) % folds == fold

    relabelled_corpus = {
        "documents": [
            (*r[:2], "zz", *r[3:]) if is_held_out(r[0]) else r
            for r in corpus["documents"]
        ],
        "labels": [
            (r[0], 1 - r[1], 1 - r[2]) if is_held_out(r[0]) else r
            for r in corpus["labels"]
        ],
    }

    result = query(spark, write_corpus(tmp_path, relabelled_corpus)).collect()

    assert all(row.held_out == is_held_out(row.doc_id) for row in result)
    assert_same_rows(result, results[query])


def test_checksums_neighbours_and_page_texts_match_known_values(results):
    [null_text_row] = [
        row
        for row in to_sorted_rows(results[queries.token_round_trip])
        if row[0] == 403
    ]
    pieces = results[queries.packed_pieces].select(["doc_id", "length", "ids_crc32"])

    assert null_text_row == (403, 0, *[hashlib.sha256().hexdigest()] * 2)
    assert (403, 1, zlib.crc32(b"\2\0\0\0")) in to_sorted_rows(pieces)
    assert to_sorted_rows(results[queries.nearest_embeddings]) == [
        (0, 1, 6, 2048),
        (0, 2, 5, 992),
    ]
    pages = to_sorted_rows(results[queries.page_texts])
    assert pages == [(None, None, "", 0), *[(1, "u", "é & 😀", 5)] * 2]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.nearest_embeddings, queries.NEAREST_EMBEDDINGS_SQL),
        (queries.duplicate_groups, queries.DUPLICATE_GROUPS_SQL),
    ],
    ids=["embeddings", "duplicates"],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    result = query(spark, data_dir).toArrow()
    expected = run_duckdb_query(sql, data_dir)

    assert result.schema.names == expected.schema.names
    assert result.schema.types == expected.schema.types
    assert_same_rows(result, expected)


def test_pipeline_packs_clean_documents_and_deduplicates_passages(corpus, results):
    pipeline_totals = (
        results[corpus_pipeline.run].group_by("doc_id").aggregate([("length", "sum")])
    )
    unfiltered_totals = (
        results[queries.packed_pieces].group_by("doc_id").aggregate([("length", "sum")])
    )
    packed_lengths = dict(to_sorted_rows(pipeline_totals))
    original_lengths = dict(to_sorted_rows(unfiltered_totals))

    clean_ids = {
        doc_id for doc_id, good, toxic in corpus["labels"] if good and not toxic
    }
    assert set(packed_lengths) & set(range(403)) == clean_ids | {402}
    assert all(
        packed_lengths[doc_id] == original_lengths[doc_id]
        for doc_id in clean_ids - {2} | {None}
    )
    assert 2 * packed_lengths[2] == original_lengths[2]
    assert packed_lengths[402] == pytest.approx(
        original_lengths[402] - original_lengths[29], abs=3
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_preserve_input_columns_that_conflict_with_internal_names(
    spark, folder, stage
):
    conflicting_columns = [
        "score",
        "predicted",
        "row",
        "document",
        "kept",
        "removed",
        "n_chars_removed",
        "a.b",
    ]
    docs = load(spark, folder, "documents").selectExpr(
        "*", *(f"'mine' AS `{n}`" for n in conflicting_columns)
    )

    result = stage(spark, docs, folder)

    assert get_physical_plan(result, "simple").count("ArrowEvalPython") <= 1
    rows = result.collect()
    assert result.dtypes == docs.dtypes
    assert {row[5:] for row in rows} == {("mine",) * len(conflicting_columns)}
    if stage is stages.cut_repeated_passages:
        rows_by_id = {row.doc_id: row for row in rows}
        assert 400 not in rows_by_id and rows_by_id[403].text is None
        assert rows_by_id[402].n_chars == len(rows_by_id[402].text)

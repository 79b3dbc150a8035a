"""Tests for language identification on held-out texts in synthetic languages."""

import pytest

from cardsift.llm.language import fit_dictionaries, identify_language
from cardsift.sources.tables import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, make_documents, make_prose


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (n, lang, make_prose(80, n, lang))
        for n, lang in enumerate(list(SYLLABLES) * 30)
    ]
    edge_case_rows = [
        (100, None, "unlabelled"),
        (101, "aa", None),
        (102, "dd", "123"),
        *[rows[0]] * 50,
    ]
    return fit_dictionaries(
        create_small_dataframe(
            spark, rows + edge_case_rows, "doc_id long, lang string, text string"
        )
    )


def collect_identified_languages(spark, texts, dictionaries):
    docs = make_documents(spark, texts).selectExpr("*", "'zz' AS lang", "'x' AS score")
    return identify_language(docs, dictionaries).orderBy("doc_id").collect()


def test_identifies_held_out_texts_regardless_of_length_and_case(spark, dictionaries):
    cases = [
        (lang, make_prose(n, 1_000 + n, lang))
        for lang in SYLLABLES
        for n in (8, 30, 200, 60_000)
    ]
    cases += [(lang, text.upper().replace(" ", "!! ")) for lang, text in cases]

    rows = collect_identified_languages(
        spark, [text for _, text in cases], dictionaries
    )

    assert sorted(dictionaries) == sorted(SYLLABLES)
    assert [row.accepted_lang for row in rows] == [lang for lang, _ in cases]
    assert all(0.5 < row.score <= 1 for row in rows)


def test_prediction_uses_full_text_rather_than_prefix(spark, dictionaries):
    [row] = collect_identified_languages(
        spark,
        [f"{make_prose(2_000, 1, 'aa')} {make_prose(9_000, 2, 'bb')}"],
        dictionaries,
    )

    assert row.best_lang == "bb"


def test_unknown_script_or_tie_is_rejected_but_reports_best_lang(spark, dictionaries):
    identical_dictionaries = {"second": dictionaries["aa"], "first": dictionaries["aa"]}

    [unknown] = collect_identified_languages(
        spark, ["これは見たことのない言語の文章です"], dictionaries
    )
    [tied] = collect_identified_languages(
        spark, [make_prose(50, 7)], identical_dictionaries
    )

    assert unknown.accepted_lang == "und" and unknown.best_lang in dictionaries
    assert (tied.best_lang, tied.accepted_lang, tied.margin) == ("first", "und", 0)


def test_handles_non_alphabetic_texts_and_empty_or_single_language_models(
    spark, dictionaries
):
    rows = collect_identified_languages(
        spark, [*EDGE_CASE_TEXTS, "12 € 😀"], dictionaries
    )

    for row in rows:
        assert (row.best_lang == "und") == (not any(map(str.isalpha, row.text or "")))
        assert 0 <= row.score <= (row.best_lang != "und")
    assert {
        row.best_lang
        for row in collect_identified_languages(spark, EDGE_CASE_TEXTS, {})
    } == {"und"}
    assert (
        collect_identified_languages(
            spark, [make_prose(40, 1)], {"aa": dictionaries["aa"]}
        )[0].accepted_lang
        == "aa"
    )

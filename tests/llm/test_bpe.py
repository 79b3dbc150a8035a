"""Tests that the tree encoder matches tiktoken and that decoding restores the original bytes."""

import random
import sys
from itertools import pairwise, product

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.pre_tokenizers import ByteLevel

from cardsift.llm import bpe
from cardsift.llm.merge_tree import TreeEncoder
from cardsift.llm.vocabulary import (
    SPLIT_PATTERN,
    ChunkTokenizer,
    pre_tokenize,
    resolve_tokenizer_path,
)
from cardsift.sources.tables import create_small_dataframe
from tests.comparing import get_physical_plan, to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_text_batch,
    make_documents,
    make_prose,
)


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def make_comparator(ranks):
    tokenize = ChunkTokenizer(TreeEncoder(ranks))
    reference_encode = make_tiktoken_encoding(ranks).encode_ordinary

    def assert_matches_tiktoken(texts):
        ids, offsets = tokenize(make_text_batch(texts))
        actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
        assert actual == [reference_encode(text or "") for text in texts]

    return assert_matches_tiktoken


@pytest.fixture(scope="module")
def compare(ranks):
    return make_comparator(ranks)


@settings(max_examples=150, deadline=None, derandomize=True)
@given(st.lists(st.text("ab \n\t'sé1.  日😀=", max_size=80), min_size=1, max_size=20))
def test_matches_tiktoken_on_mixed_characters_and_whitespace(compare, texts):
    compare(texts)


def test_matches_tiktoken_on_long_pre_tokens_with_cascading_merges(compare):
    rng = random.Random(1)
    long_word = "".join(rng.choices("etaoinsh", k=20_000))

    compare(
        [
            " " + "a" * 20_001,
            "-" * 4_099,
            "ab" * 3_000,
            " " * 2_500,
            "語" * 999,
            long_word,
        ]
    )


def test_matches_tiktoken_on_common_unicode_scripts(compare):
    compare(
        [
            f"a{chr(code_point)} {chr(code_point)}1 {chr(code_point)} "
            for code_point in range(0x800)
        ]
    )


def test_pre_tokenization_matches_huggingface_and_tiktoken_across_unicode_planes(
    compare,
):
    # A contraction stays in one pre-token after a letter or number, but not after other characters.
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode, 97),
    ]
    texts = [f"a{chr(code_point)}'s 1{chr(code_point)}" for code_point in code_points]

    pre_tokens, _ = pre_tokenize(make_text_batch(texts).strings())

    reference_split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    expected = [
        text[start:end] for text in texts for _, (start, end) in reference_split(text)
    ]
    assert pre_tokens.strings().to_pylist() == expected
    compare(texts)


@pytest.mark.parametrize("seed", range(12))
def test_matches_tiktoken_with_random_merge_ranks(seed):
    rng = random.Random(seed)
    multibyte_tokens = [
        bytes(token) for size in range(2, 7) for token in product(b"ab", repeat=size)
    ]
    tokens = [bytes([value]) for value in range(256)] + rng.sample(multibyte_tokens, 90)

    compare = make_comparator({token: rank for rank, token in enumerate(tokens)})

    compare(
        [
            "".join(rng.choices("ab", [1, rng.randint(1, 60)], k=n))
            for n in range(1, 700, 7)
        ]
    )


def test_encode_decode_round_trips_without_shuffle(spark, ranks):
    texts = [*EDGE_CASE_TEXTS, make_prose(200_000, 1), "x"]
    docs_df = make_documents(
        spark, texts, [*range(len(texts) - 2), None, 3]
    ).selectExpr("*", "1 AS ids")

    decoded_df = bpe.decode(bpe.encode(docs_df, ranks), ranks)

    rows = decoded_df.collect()
    reference_encode = make_tiktoken_encoding(ranks).encode_ordinary
    assert len(rows) == len(texts)
    assert all(row.ids == reference_encode(row.text or "") for row in rows)
    assert all(row.decoded == (row.text or "").encode() for row in rows)
    assert to_sorted_rows(bpe.round_trip(docs_df, ranks)) == to_sorted_rows(rows)
    assert "Exchange" not in get_physical_plan(decoded_df)


def test_invalid_utf8_becomes_replacement_character(spark, ranks):
    invalid_utf8_df = spark.sql("SELECT string(X'61FF62') AS text")

    assert bpe.round_trip(invalid_utf8_df, ranks).first().decoded == "a�b".encode()


def test_invalid_token_ids_decode_to_null(spark, ranks):
    token_id_lists = [None, [None], [-1], [ranks[b"a"], 10**6], [], [ranks[b"\xe6"]]]

    decoded_df = bpe.decode(
        create_small_dataframe(
            spark, enumerate(token_id_lists), "n int, ids array<int>"
        ),
        ranks,
    )

    assert [row.decoded for row in decoded_df.orderBy("n").collect()] == [None] * 4 + [
        b"",
        b"\xe6",
    ]


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="every byte"):
        TreeEncoder({b"a": 0})

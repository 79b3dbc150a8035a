"""Tests for categorical encoding, which must give the same codes with any join strategy."""

from collections import Counter
from dataclasses import replace
from statistics import median

import pytest
from pyspark.ml.feature import StringIndexer

from cardsift.operators.encoding import CategoryDictionaries
from cardsift.operators.features import build_feature_table
from cardsift.plans.tables import FEED, TEST, TRAIN, load, get_table_path
from cardsift.schemas import CATEGORICAL_COLUMNS, ENCODED_COLUMNS
from cardsift.sources.tables import create_small_dataframe
from cardsift.streaming.rows import FeatureFeed
from tests.comparing import assert_same_rows, get_physical_plan, to_sorted_rows


def words(spark, values):
    return create_small_dataframe(
        spark, list(enumerate(values)), "row_id bigint, k string"
    )


def test_codes_follow_frequency_then_code_point_and_unknowns_share_a_code(
    spark, tmp_path
):
    # In UTF-16 order the emoji would come before the full-width tilde.
    train_df = words(spark, ["b", "😀", "～", "", "c", "c", None])
    CategoryDictionaries.fit(train_df, ["k"]).save(str(tmp_path))
    dictionaries = CategoryDictionaries.load(spark, str(tmp_path), ["k"])

    encoded_df = dictionaries.encode(
        words(spark, ["c", "", "b", "～", "😀", "B", None])
    )

    assert [code for _, _, code in to_sorted_rows(encoded_df)] == [0, 1, 2, 3, 4, 5, 5]


def test_all_null_training_column_encodes_every_value_as_zero(spark):
    dictionaries = CategoryDictionaries.fit(words(spark, [None]), ["k"])

    assert to_sorted_rows(
        dictionaries.encode(words(spark, [None, "a"])).select("k_ix")
    ) == [(0,), (0,)]


def test_codes_match_string_indexer(spark, data_dir):
    is_ascii = " AND ".join(
        f"length({name}) <=> octet_length({name})" for name in CATEGORICAL_COLUMNS
    )
    train_df = load(spark, data_dir, TRAIN).filter(is_ascii)
    test_df = load(spark, data_dir, TEST)
    indexer = StringIndexer(
        inputCols=CATEGORICAL_COLUMNS, outputCols=ENCODED_COLUMNS, handleInvalid="keep"
    )

    assert_same_rows(
        CategoryDictionaries.fit(train_df)
        .encode(test_df)
        .select("row_id", *ENCODED_COLUMNS),
        indexer.fit(train_df).transform(test_df).select("row_id", *ENCODED_COLUMNS),
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 300])
def test_dictionaries_too_large_to_broadcast_use_sort_merge_join(
    spark, odd_dir, broadcast_bytes
):
    dictionaries = CategoryDictionaries.fit(load(spark, odd_dir, TRAIN))
    payments_df = load(spark, odd_dir, TEST)

    sort_merge_df = replace(dictionaries, broadcast_bytes=broadcast_bytes).encode(
        payments_df
    )

    assert "SortMergeJoin" in get_physical_plan(sort_merge_df)
    assert "SortMergeJoin" not in get_physical_plan(dictionaries.encode(payments_df))
    assert_same_rows(sort_merge_df, dictionaries.encode(payments_df))


def test_streams_can_use_dictionaries_too_large_to_broadcast(
    spark, odd_dir, tmp_path, monkeypatch
):
    dictionaries = CategoryDictionaries.fit(load(spark, odd_dir, TRAIN))
    monkeypatch.setattr(
        CategoryDictionaries,
        "load",
        lambda *_: replace(dictionaries, broadcast_bytes=300),
    )

    streamed_df = FeatureFeed(spark, str(tmp_path), "anywhere").catch_up(
        get_table_path(odd_dir, FEED)
    )

    assert_same_rows(
        streamed_df, build_feature_table(load(spark, odd_dir, FEED), dictionaries)
    )


def test_small_batch_does_not_shuffle_large_dictionary(spark):
    train_df = spark.range(5_000).selectExpr(
        "id AS row_id", "format_string('%04d', id) AS k"
    )
    dictionaries = replace(
        CategoryDictionaries.fit(train_df, ["k"]), broadcast_bytes=1_000
    )

    encoded_df = dictionaries.encode(words(spark, ["4999", "0007", "never seen", None]))

    assert [code for *_, code in to_sorted_rows(encoded_df)] == [4_999, 7, 5_000, 5_000]
    assert "hashpartitioning" not in get_physical_plan(encoded_df)


@pytest.mark.parametrize(
    "hot", ["'frequent'", "string(NULL)", "'never seen'", "'rare 4999'"]
)
def test_hot_key_does_not_skew_partitions_with_aqe_disabled(spark, hot):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 16)

    def make_skewed_df(hot_key_expr):
        key_expr = f"IF(id % 2 = 0, {hot_key_expr}, 'rare ' || id % 5000) AS k"
        return session.range(0, 90_000, 1, 8).selectExpr("id AS row_id", key_expr)

    dictionaries = CategoryDictionaries.fit(make_skewed_df("'frequent'"), ["k"])
    encoded_df = replace(dictionaries, broadcast_bytes=1_000).encode(
        make_skewed_df(hot)
    )

    encoded_table = encoded_df.selectExpr("*", "spark_partition_id() AS task").toArrow()
    partition_sizes = Counter(encoded_table["task"].to_pylist())
    assert len(partition_sizes) == 16 and max(partition_sizes.values()) < 1.5 * median(
        partition_sizes.values()
    )
    assert (
        encoded_table.sort_by("row_id")["k_ix"]
        == dictionaries.encode(make_skewed_df(hot)).toArrow()["k_ix"]
    )


@pytest.mark.parametrize("broadcast_bytes", [300, 1 << 20])
def test_send_once_encoding_matches_join_encoding(spark, odd_dir, broadcast_bytes):
    dictionaries = CategoryDictionaries.fit(load(spark, odd_dir, TRAIN))
    payments_df = load(spark, odd_dir, TEST)

    send_once_dictionaries = replace(
        dictionaries, broadcast_bytes=broadcast_bytes, send_once=True
    )

    assert_same_rows(
        send_once_dictionaries.encode(payments_df).select("row_id", *ENCODED_COLUMNS),
        dictionaries.encode(payments_df).select("row_id", *ENCODED_COLUMNS),
    )

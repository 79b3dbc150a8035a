"""Test that group aggregates are added to rows without shuffling a hot key into one partition."""

from collections import Counter

import pytest
from pyspark.sql.functions import count, spark_partition_id

from cardsift.operators.cards import add_activity_history
from cardsift.operators.lanes import add_group_aggregates


@pytest.fixture
def session(spark):
    """Return a session with AQE and automatic broadcast joins disabled so they cannot mask skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    return session


def test_group_aggregates_spread_hot_key_across_partitions(session):
    df = session.range(48_000).selectExpr("id", "IF(id % 3 = 0, -1, id) AS key")

    counts_df = add_group_aggregates(df, ["key"], "id", n=count("*")).select(
        "n", spark_partition_id()
    )

    rows_by_group_size, partition_sizes = (
        Counter(column.to_pylist()) for column in counts_df.toArrow().columns
    )
    assert rows_by_group_size == {1: 32_000, 16_000: 16_000}
    assert max(partition_sizes.values()) < 2 * 3_000


def test_activity_history_avoids_skew_for_hot_card_and_timestamp(session):
    df = session.range(48_000).selectExpr(
        "id AS row_id",
        "IF(id % 3 = 0, -1, id % 500) AS cc_num",
        "timestampadd(SECOND, id % 3 * id, TIMESTAMP_NTZ '2019-01-01') AS newtime",
        "1D AS amt",
    )

    partition_ids = (
        add_activity_history(df)
        .select("n_before", spark_partition_id())
        .toArrow()
        .column(1)
    )

    assert (
        len(partition_ids) == 48_000
        and max(Counter(partition_ids.to_pylist()).values()) < 2 * 3_000
    )

"""Test that running totals match a sequential computation regardless of range partitioning."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import count_if, desc, expr, lit, spark_partition_id

from cardsift.operators.running import assign_sequential_ids, add_running_totals
from cardsift.sources.tables import create_small_dataframe
from tests.comparing import assert_same_rows, get_physical_plan


@pytest.mark.parametrize("split", [False, True])
def test_running_totals_handle_skewed_null_and_small_groups(spark, request, split):
    if split:
        request.getfixturevalue("many_partitions")
    rng = random.Random(1)
    group_sizes = {"hot": 600, None: 300, "": 1, **{f"small {n}": 3 for n in range(30)}}
    rows, expected = [], []
    for group, size in group_sizes.items():
        amounts = [rng.randint(-5, 9) for _ in range(size)]
        for index, (amount, running_total) in enumerate(
            zip(amounts, accumulate(amounts))
        ):
            rows.append((group, -index, amount))
            expected.append((group, -index, amount, running_total, sum(amounts)))
    rng.shuffle(rows)
    df = create_small_dataframe(spark, rows, "g string, position int, amount bigint")

    assert_same_rows(
        add_running_totals(df, [desc("position")], ["amount"], ["g"]), expected
    )


def test_single_group_is_summed_across_multiple_partitions(spark, many_partitions):
    totals = add_running_totals(
        spark.range(4_000).withColumn("n", lit(1)), ["id"], ["n"]
    )

    per_partition_df = totals.groupBy(spark_partition_id()).agg(
        count_if(expr("running_n = id + 1"))
    )

    correct_counts = [count for _, count in per_partition_df.collect()]
    assert sum(correct_counts) == 4_000
    assert max(correct_counts) < 2_500


@pytest.mark.parametrize("size", [0, 1, 1_000])
def test_sequential_ids_are_read_without_extra_shuffle(spark, many_partitions, size):
    df = spark.range(size).selectExpr("-7 * id AS number", "id AS place")

    ranked_df = assign_sequential_ids(df, "number", ["number"])

    assert_same_rows(ranked_df, [(size - 1 - index, index) for index in range(size)])
    assert " Exchange" not in get_physical_plan(ranked_df)

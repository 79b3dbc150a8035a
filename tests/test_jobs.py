"""Tests for batch jobs: input validation, row reconciliation and recovery after a crash."""

import pytest

from cardsift.jobs import workflow
from cardsift.jobs.merge import PaymentTable
from cardsift.jobs.prepare import prepare_with_training_dictionaries, prepare_training
from cardsift.models.candidates import RIDGE
from cardsift.models.fraud_model import FraudModel
from cardsift.models.selection import Search
from cardsift.operators.history import apply_feed_to_history
from cardsift.schemas import FEATURE_TABLE, FEED, SchemaError
from cardsift.sources import filesystem
from cardsift.sources.versions import VersionedOutput
from tests.comparing import get_physical_plan, to_sorted_rows
from tests.samples import (
    CSV_HEADER,
    make_csv_line,
    to_dataframe,
    make_learnable_payments,
    message,
    payment,
    write_rows,
)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*_args, **_kwargs):
    raise SimulatedCrash


def test_prepare_quarantines_invalid_rows_with_reason_and_overwrites_output(
    spark, tmp_path
):
    rows = [
        payment(0),
        payment(1, is_fraud=2),
        payment(2, zip=None),
        payment(3, is_fraud=1),
    ]
    prepare_training(
        to_dataframe(spark, [payment(9, amt=None), payment(8)]), str(tmp_path)
    )

    table = prepare_training(to_dataframe(spark, rows), str(tmp_path))

    assert table.accepted().schema == FEATURE_TABLE
    assert to_sorted_rows(table.accepted().select("row_id", "is_fraud")) == [
        (0, 0),
        (3, 1),
    ]
    assert to_sorted_rows(
        table.quarantined().select("row_id", "zip", "given_label", "reason")
    ) == [
        (1, 12345, 2, "missing or invalid label"),
        (2, None, 0, "missing or non-finite zip"),
    ]


def test_unlabeled_payments_are_encoded_with_training_dictionaries(spark, tmp_path):
    train_rows = [
        payment(0, job="a"),
        payment(1, job="b", amt=None),
        payment(2, job="b", amt=None),
    ]
    unlabeled_rows = [
        payment(n, job=job, is_fraud=None) for n, job in enumerate("aaabz")
    ]
    prepare_training(to_dataframe(spark, train_rows), f"{tmp_path}/train")

    table = prepare_with_training_dictionaries(
        to_dataframe(spark, unlabeled_rows), f"{tmp_path}/train", f"{tmp_path}/later"
    )

    assert [row.job_ix for row in table.accepted().orderBy("row_id").collect()] == [
        1,
        1,
        1,
        0,
        2,
    ]
    assert table.quarantined().isEmpty()


def test_prepare_reports_all_schema_errors(spark, tmp_path):
    invalid_df = (
        to_dataframe(spark, [payment(0)])
        .drop("zip", "amt")
        .selectExpr("*", "'1' AS amt")
    )

    with pytest.raises(
        SchemaError, match="amt is string, not double; column zip is missing"
    ):
        prepare_training(invalid_df, str(tmp_path))


@pytest.fixture
def payment_table(spark, tmp_path):
    table = PaymentTable(spark, str(tmp_path))
    table.load(
        to_dataframe(spark, [payment(1), payment(2), payment(3, trans_num=None)])
    )
    return table


def collect_amounts(table):
    return to_sorted_rows(table.payments().select("trans_num", "amt", "outcome"))


def test_merge_is_idempotent_and_ignores_stale_updates(spark, payment_table):
    newer_messages = [
        message(7, 5, trans_num="t1", amt=None),
        message(8, trans_num="new", amt=8.0),
    ]
    stale_messages = [
        message(9, 4, trans_num="t1", amt=9.0),
        message(10, trans_num=None),
    ]
    assert to_sorted_rows(payment_table.quarantined().select("row_id")) == [(3,)]

    payment_table.merge(to_dataframe(spark, newer_messages, FEED))
    assert collect_amounts(payment_table) == [
        ("new", 8, "inserted"),
        ("t1", None, "updated"),
        ("t2", 12.5, "kept"),
    ]
    before = to_sorted_rows(payment_table.payments().drop("outcome"))

    for feed in (newer_messages, stale_messages):
        payment_table.merge(to_dataframe(spark, feed, FEED))
        assert to_sorted_rows(payment_table.payments().drop("outcome")) == before
    quarantined_df = payment_table.quarantined().select("row_id", "reason")
    assert to_sorted_rows(quarantined_df) == [(10, "missing trans_num")]


def test_interrupted_merge_leaves_table_unchanged(spark, payment_table, monkeypatch):
    before = collect_amounts(payment_table)
    feed_df = to_dataframe(spark, [message(7, trans_num="t1", amt=7.0)], FEED)

    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(filesystem, "touch", stop)
        payment_table.merge(feed_df)
    assert collect_amounts(payment_table) == before

    payment_table.merge(feed_df)
    assert collect_amounts(payment_table) == [
        ("t1", 7, "updated"),
        ("t2", 12.5, "kept"),
    ]


@pytest.mark.parametrize("buckets", [3, 20])
def test_merge_shuffles_only_feed_and_writes_one_file_per_bucket(
    spark, tmp_path, buckets
):
    PaymentTable(spark, str(tmp_path)).load(
        to_dataframe(spark, map(payment, range(300))), buckets
    )
    table = PaymentTable(spark.newSession(), str(tmp_path))
    feed_df = to_dataframe(table.spark, map(message, range(250, 350)), FEED)

    plan = get_physical_plan(table.merged_with(feed_df), "simple")
    table.merge(feed_df)

    plan_above_scan, bucketed_scan, _ = plan.partition("Bucketed: true")
    assert bucketed_scan and "Exchange" not in plan_above_scan
    assert len(table.payments().inputFiles()) == buckets
    outcome_counts_df = table.payments().groupBy("outcome").count()
    assert to_sorted_rows(outcome_counts_df) == [
        ("inserted", 50),
        ("kept", 250),
        ("updated", 50),
    ]
    assert not spark.catalog.listTables()


def test_apply_feed_to_history_keeps_latest_version_of_each_payment(spark):
    history = [payment(1), payment(2), payment(3, trans_num=None)]
    feed = [
        message(1, 1, trans_num="t2", is_fraud=1),
        message(2, 0, trans_num="t2"),
        message(3, trans_num="new"),
        message(3, trans_num="new"),
        *[message(2**63 - 1, trans_num=None, is_fraud=1)] * 2,
    ]

    merged_df = apply_feed_to_history(
        to_dataframe(spark, history), to_dataframe(spark, feed, FEED)
    )

    assert to_sorted_rows(merged_df.select("row_id", "trans_num", "is_fraud")) == [
        (0, "t1", 0),
        (1, None, 0),
        (2, "t2", 1),
        (3, "new", 0),
        (4, None, 1),
    ]


def test_workflow_recovers_from_crash_with_csv_and_parquet_inputs(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "train").mkdir()
    for seed in (1, 2):
        lines = [make_csv_line(**row) for row in make_learnable_payments(150, seed)]
        (tmp_path / "train" / f"{seed}.csv").write_text(
            "\n".join([CSV_HEADER, *lines, "cut off"])
        )
    holdout_rows = [*make_learnable_payments(100, seed=3), payment(100, amt=None)]
    paths = (
        f"{tmp_path}/train",
        write_rows(tmp_path / "test", holdout_rows),
        f"{tmp_path}/out",
    )
    runs = VersionedOutput(spark, paths[2])

    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(workflow, "save_selection", stop)
        workflow.run_workflow(spark, *paths, Search([RIDGE]))
    assert runs.complete() == []

    [summary] = workflow.run_workflow(spark, *paths, Search([RIDGE])).collect()

    def count_rows(subdir):
        return spark.read.parquet(f"{runs.latest_folder()}/{subdir}").count()

    assert [path.name for path in (tmp_path / "out").glob("*/")] == ["v00000000"]
    assert summary[:5] == (300, 540, "logistic", 100, 10)
    fraud_amounts = [row["amt"] for row in holdout_rows if row["is_fraud"]]
    assert summary.fraud_amount == pytest.approx(sum(fraud_amounts))
    assert summary.auc_roc > 0.9
    subdirs = [
        "landed/train",
        "test/features",
        "balanced/rows",
        "model/leaderboard",
        "scored",
    ]
    assert [count_rows(subdir) for subdir in subdirs] == [302, 101, 540, 1, 101]
    assert [
        count_rows(f"reports/{name}") for name in ("money", "confusion", "roc")
    ] == [2, 1, 101]
    assert (
        FraudModel.load(spark, f"{runs.latest_folder()}/model").classifier.numFeatures
        == 12
    )

"""Test that streaming matches batch results regardless of order, batching, restarts and crashes."""

import random

import pytest
from pyspark.sql.types import StructType

from cardsift.jobs.prepare import fit_dictionaries
from cardsift.jobs.train import refresh_model
from cardsift.models.candidates import RIDGE
from cardsift.models.fraud_model import FraudModel
from cardsift.operators.decisions import fill_confusion_counts, confusion_counts
from cardsift.plans import streams
from cardsift.plans.tables import FEED, SCHEMAS, SCORE_LOG, TRAIN, load, get_table_path
from cardsift.sources import filesystem
from cardsift.sources.tables import create_small_dataframe, write_table
from cardsift.sources.versions import VersionedOutput
from cardsift.streaming import monitors
from cardsift.streaming.rows import Archive, FeatureFeed, RefreshingScorer, Scorer
from cardsift.streaming.sinks import AppendOnlyTable, UpsertTable
from cardsift.streaming.upserts import CardAlerts, LatestPayments
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    to_sorted_rows,
)
from tests.samples import (
    make_learnable_payments,
    message,
    make_edge_case_tables,
    write_rows,
)


def split_into_batches(table):
    """Shuffle the rows of an edge-case table and split them into three batches."""
    rows = make_edge_case_tables()[table]
    random.Random(5).shuffle(rows)
    return rows[:40], rows[40:150], rows[150:]


def delete_second_commit(output_dir):
    """Delete batch 1 from the commit log so Spark treats it as unfinished and replays it."""
    for filename in ("1", ".1.crc"):
        (output_dir / "checkpoint" / "commits" / filename).unlink()


def run_with_crash_recovery(make_job, table, tmp_path):
    """Process two files, simulate a crash before the second commit, then restart with a third."""
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    first_batch, second_batch, third_batch = split_into_batches(table)
    write_rows(input_dir / "1.parquet", first_batch, SCHEMAS[table])
    write_rows(input_dir / "2.parquet", second_batch, SCHEMAS[table])
    make_job(str(output_dir)).catch_up(str(input_dir), files_per_batch=1)

    delete_second_commit(output_dir)
    write_rows(input_dir / "3.parquet", third_batch, SCHEMAS[table])
    job = make_job(str(output_dir))
    job.catch_up(str(input_dir), files_per_batch=1)
    return job


@pytest.fixture(scope="module")
def registry(spark, odd_dir, tmp_path_factory):
    registry_dir = str(tmp_path_factory.mktemp("registry"))
    refresh_model(load(spark, odd_dir, TRAIN), None, registry_dir, RIDGE)
    return registry_dir


@pytest.fixture(scope="module")
def scored_at_once(spark, odd_dir, registry):
    return FraudModel.load(spark, registry).score(load(spark, odd_dir, FEED))


@pytest.mark.parametrize(
    ("job_class", "table", "sql"),
    [
        (Archive, FEED, "FROM transaction_feed"),
        (monitors.ConfusionMonitor, SCORE_LOG, streams.STREAM_CONFUSION_SQL),
        (monitors.DailyDetectionMonitor, SCORE_LOG, streams.STREAM_DAILY_DETECTION_SQL),
        (monitors.PeriodMonitor, FEED, streams.STREAM_FRAUD_BY_PERIOD_SQL),
        (CardAlerts, SCORE_LOG, streams.STREAM_CARD_ALERTS_SQL),
    ],
    ids=["archive", "confusion", "daily", "periods", "alerts"],
)
def test_result_matches_sql_after_crash_recovery(
    spark, odd_dir, tmp_path, job_class, table, sql
):
    original_conf = spark.conf.getAll

    job = run_with_crash_recovery(
        lambda output: job_class(spark, output), table, tmp_path
    )

    assert_matches_sql(job.result(), sql, odd_dir)
    assert spark.conf.getAll == original_conf


def test_latest_payments_job_matches_sql_and_quarantines_null_keys(
    spark, odd_dir, tmp_path
):
    job = run_with_crash_recovery(
        lambda output: LatestPayments(spark, output), FEED, tmp_path
    )

    assert_matches_sql(job.result(), streams.STREAM_LATEST_TRANSACTIONS_SQL, odd_dir)
    null_key_df = load(spark, odd_dir, FEED).filter("trans_num IS NULL")
    assert_same_rows(job.quarantined().drop("reason"), null_key_df)
    assert not null_key_df.isEmpty()


def test_feature_stream_and_downstream_monitor_match_batch_results(
    spark, odd_dir, tmp_path, registry, scored_at_once
):
    training_dir = str(tmp_path / "train")
    fit_dictionaries(load(spark, odd_dir, TRAIN), training_dir)

    job = run_with_crash_recovery(
        lambda output: FeatureFeed(spark, output, training_dir), FEED, tmp_path
    )
    write_table(job.result(), str(tmp_path / "plain"), max_files=2)

    assert_matches_sql(job.result(), streams.STREAM_FEATURES_SQL, odd_dir)
    assert_same_rows(
        job.table.quarantined().select("row_id", "reason"),
        scored_at_once.filter("score IS NULL").select("row_id", "reason"),
    )
    for source in ("out", "plain"):
        monitor = monitors.FeatureRowMonitor(
            spark, str(tmp_path / f"monitor-{source}"), registry
        )
        counts_df = monitor.catch_up(str(tmp_path / source), files_per_batch=4)
        assert_same_rows(
            counts_df, fill_confusion_counts(confusion_counts(scored_at_once))
        )


def test_scorer_and_downstream_monitor_match_batch_results(
    spark, tmp_path, registry, scored_at_once
):
    scorer = run_with_crash_recovery(
        lambda output: Scorer(spark, output, registry), FEED, tmp_path
    )
    monitor = monitors.ConfusionMonitor(spark, str(tmp_path / "monitor"))

    assert_same_rows(scorer.result(), scored_at_once)
    counts_df = monitor.catch_up(f"{scorer.output}/rows", files_per_batch=9)
    assert_same_rows(counts_df, confusion_counts(scored_at_once))


def test_scores_files_without_label_column(spark, tmp_path, registry, scored_at_once):
    unlabelled_schema = StructType(
        [field for field in SCHEMAS[FEED] if field.name != "is_fraud"]
    )
    input_path = write_rows(
        tmp_path / "inbox" / "1.parquet",
        make_edge_case_tables()[FEED],
        unlabelled_schema,
    )

    scored_df = Scorer(spark, str(tmp_path / "out"), registry).catch_up(input_path)

    assert_same_rows(scored_df.drop("label"), scored_at_once.drop("label"))
    assert scored_df.filter("label IS NOT NULL").isEmpty()


@pytest.mark.parametrize(
    "job_class",
    [monitors.ConfusionMonitor, monitors.PeriodMonitor, CardAlerts, LatestPayments],
)
def test_empty_file_leaves_result_unchanged(spark, tmp_path, job_class):
    job = job_class(spark, str(tmp_path / "out"))
    input_dir = tmp_path / "inbox"
    write_rows(
        input_dir / "1.parquet", [message(1, label=1, prediction=1)], job.input_schema
    )
    initial_rows = to_sorted_rows(job.catch_up(str(input_dir)))

    write_rows(input_dir / "2.parquet", [], job.input_schema)

    assert to_sorted_rows(job.catch_up(str(input_dir))) == initial_rows != []


def test_fraud_monitor_publishes_sorted_cumulative_counts(
    spark, tmp_path, registry, scored_at_once
):
    job = run_with_crash_recovery(
        lambda output: monitors.FraudMonitor(spark, output, registry), FEED, tmp_path
    )

    assert_same_rows(
        job.result(), fill_confusion_counts(confusion_counts(scored_at_once))
    )
    reports = [
        spark.read.parquet(job.reports.folder(version)).collect()
        for version in job.reports.complete()
    ]
    assert len(reports) == 3
    assert all(report == sorted(report) for report in reports)
    assert all(
        list(cell_history) == sorted(cell_history) for cell_history in zip(*reports)
    )


def test_running_scorer_loads_refreshed_model(spark, odd_dir, tmp_path, registry):
    model_versions = VersionedOutput(spark, str(tmp_path / "registry"))
    input_dir = tmp_path / "inbox"
    with model_versions.publish() as version_dir:
        FraudModel.load(spark, registry).save(version_dir)
    messages = [message(**row) for row in make_learnable_payments(900, seed=4)]
    first_batch = write_rows(input_dir / "1.parquet", messages[:700], SCHEMAS[FEED])
    scorer = RefreshingScorer(spark, str(tmp_path / "out"), model_versions.root)

    query = scorer.start(str(input_dir), every="200 milliseconds")
    try:
        query.processAllAvailable()
        refresh_model(
            load(spark, odd_dir, TRAIN),
            spark.read.parquet(first_batch),
            model_versions.root,
            RIDGE,
        )
        staging_path = write_rows(
            tmp_path / "late.parquet", messages[700:], SCHEMAS[FEED]
        )
        spark.read.parquet(staging_path).write.mode("append").parquet(str(input_dir))
        query.processAllAvailable()
    finally:
        query.stop()

    old_model, new_model = (
        FraudModel.load(spark, model_versions.folder(version)) for version in (0, 1)
    )
    first_batch = spark.read.parquet(first_batch)
    second_batch = spark.read.parquet(staging_path)
    expected_df = (
        old_model.score(first_batch)
        .selectExpr("*", "0")
        .union(new_model.score(second_batch).selectExpr("*", "1"))
    )
    assert_same_rows(scorer.result(), expected_df)
    assert to_sorted_rows(new_model.score(second_batch)) != to_sorted_rows(
        old_model.score(second_batch)
    )

    # A replayed batch keeps its original scores even if a newer model has been published.
    with model_versions.publish() as version_dir:
        old_model.save(version_dir)
    delete_second_commit(tmp_path / "out")
    assert_same_rows(scorer.catch_up(str(input_dir)), expected_df)


def test_upsert_table_compaction_preserves_rows(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["k"])
    expected = {}
    table.fan_in = 2

    for batch_id in [0, 1, 2, 3, 3, 4, 5]:
        changes = {batch_id: batch_id, batch_id % 2 - 2: batch_id}
        table.upsert(
            create_small_dataframe(spark, changes.items(), "k int, v int"), batch_id
        )
        expected |= changes
        assert to_sorted_rows(table.read()) == sorted(expected.items())

    assert [batch_dir[-1] for batch_dir in table.superseded()] == ["0", "1", "2"]


def test_append_retry_is_idempotent_after_partial_commit(spark, tmp_path, monkeypatch):
    table = AppendOnlyTable(spark, str(tmp_path / "rows"))
    batch_df = spark.range(0, 90, 1, 3)
    original_move = filesystem.move

    def move_then_fail(*args):
        original_move(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "move", move_then_fail)
        table.append(0, lambda: batch_df)
    [published_file] = spark.read.parquet(table.path).inputFiles()
    for _ in range(2):
        table.append(0, lambda: batch_df.repartition(2))

    assert_same_rows(spark.read.parquet(table.path), batch_df)
    assert published_file in spark.read.parquet(table.path).inputFiles()


def test_valid_batch_writes_no_quarantine_files(spark, tmp_path):
    job = LatestPayments(spark, str(tmp_path / "out"))

    job.catch_up(
        write_rows(tmp_path / "inbox" / "1.parquet", [message(1)], SCHEMAS[FEED])
    )

    assert job.quarantined().isEmpty()
    assert not list((tmp_path / "out").glob("quarantine*/*"))


def test_monitor_reports_zero_counts_for_empty_feature_stream(
    spark, tmp_path, registry
):
    job = FeatureFeed(
        spark, str(tmp_path / "feed"), VersionedOutput(spark, registry).latest_folder()
    )
    job.catch_up(write_rows(tmp_path / "inbox" / "1.parquet", [], SCHEMAS[FEED]))

    monitor = monitors.FeatureRowMonitor(spark, str(tmp_path / "monitor"), registry)

    assert [row.n for row in monitor.catch_up(job.output).collect()] == [0] * 4


def test_fraud_monitor_does_not_reload_dictionaries_per_batch(
    spark, tmp_path, registry
):
    plans = []

    class PlanRecordingMonitor(monitors.FraudMonitor):
        def report(self, counts_df, batch_id):
            plans.append(get_physical_plan(counts_df))
            return super().report(counts_df, batch_id)

    for i in (1, 2):
        write_rows(tmp_path / "inbox" / f"{i}.parquet", [message(i)], SCHEMAS[FEED])
    counts_df = PlanRecordingMonitor(spark, str(tmp_path / "out"), registry).catch_up(
        str(tmp_path / "inbox")
    )

    assert sum(row.n for row in counts_df.collect()) == 2
    assert ["BroadcastExchange" in plan for plan in plans] == [False, False]

"""Tests for table I/O, versioned outputs and the checkpoint directory."""

from contextlib import ExitStack
from types import SimpleNamespace

import pytest

from cardsift.schemas import TRANSACTIONS, conform_to_schema
from cardsift.sources import filesystem, workspace
from cardsift.sources.filesystem import find_first_data_file
from cardsift.sources.tables import write_table
from cardsift.sources.versions import VersionedOutput
from tests.comparing import to_sorted_rows
from tests.samples import to_dataframe, payment


def make_stub_session(master, checkpoint_dir=None):
    """Return a stub SparkSession and a list recording the paths passed to setCheckpointDir."""
    recorded_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    return (
        SimpleNamespace(
            sparkContext=context, conf={workspace.CHECKPOINT_DIR_KEY: checkpoint_dir}
        ),
        recorded_dirs,
    )


def test_uses_configured_checkpoint_dir():
    session, recorded_dirs = make_stub_session("yarn", "hdfs:///shared")

    assert workspace.new_scratch_path(session, "features").startswith(
        "hdfs:///shared/cardsift/features-"
    )
    assert recorded_dirs == ["hdfs:///shared"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(make_stub_session(master)[0])


def test_local_session_falls_back_to_temp_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session, recorded_dirs = make_stub_session("local[4]")

    assert (
        [workspace.get_checkpoint_dir(session)]
        == recorded_dirs
        == [str(next(tmp_path.iterdir()))]
    )


def test_only_temp_checkpoint_dir_is_removed_at_exit(tmp_path, monkeypatch):
    configured_dir = tmp_path / "named"
    exit_stack = ExitStack()
    configured_dir.mkdir()
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    monkeypatch.setattr("atexit.register", exit_stack.callback)

    with exit_stack:
        for checkpoint_dir in (None, str(configured_dir)):
            workspace.get_checkpoint_dir(
                make_stub_session("local[4]", checkpoint_dir)[0]
            )
        assert len(list(tmp_path.iterdir())) == 2

    assert list(tmp_path.iterdir()) == [configured_dir]


@pytest.mark.parametrize(
    ("partitions", "spread", "files"), [(9, False, 4), (2, False, 2), (2, True, 4)]
)
def test_write_table_overwrites_with_expected_file_count(
    spark, tmp_path, partitions, spread, files
):
    write_table(spark.range(5), str(tmp_path))

    written_df = write_table(
        spark.range(0, 90, 1, partitions), str(tmp_path), 4, spread=spread
    )

    assert to_sorted_rows(written_df) == [(n,) for n in range(90)]
    assert len(list(tmp_path.glob("*.parquet"))) == files


def test_conform_to_schema_widens_types_and_drops_extra_columns(spark):
    expected_df = to_dataframe(spark, [payment(1)])
    input_df = expected_df.selectExpr(
        "'x' AS extra",
        "* EXCEPT (row_id, trans_date_trans_time)",
        "int(row_id) AS row_id",
        "timestamp(trans_date_trans_time) AS trans_date_trans_time",
    )

    conformed_df = conform_to_schema(input_df, TRANSACTIONS)

    assert (conformed_df.dtypes, conformed_df.collect()) == (
        expected_df.dtypes,
        expected_df.collect(),
    )


def test_version_is_visible_only_after_publish_completes(spark, tmp_path):
    versions = VersionedOutput(spark, str(tmp_path / "new"))
    with pytest.raises(FileNotFoundError):
        versions.latest_folder()

    with versions.publish() as first_version_dir:
        assert versions.latest() is None
    with pytest.raises(KeyboardInterrupt), versions.publish():
        raise KeyboardInterrupt

    assert versions.latest_folder() == first_version_dir
    with versions.publish():
        pass
    assert versions.complete() == [0, 1]


@pytest.mark.parametrize("note", ["0", "2", "7", ""])
def test_finds_latest_version_regardless_of_pointer_file_contents(
    spark, tmp_path, monkeypatch, note
):
    versions = VersionedOutput(spark, str(tmp_path))
    for _ in range(3):
        with versions.publish():
            pass
    filesystem.write_text_file(spark, f"{tmp_path}/_LATEST", note)
    if note in ("0", "2"):
        monkeypatch.delattr(filesystem, "glob")

    assert versions.latest() == 2


def test_find_first_data_file_ignores_hidden_and_metadata_files(spark, tmp_path):
    (tmp_path / "_log").mkdir()
    (tmp_path / "_log" / "0").touch()
    (tmp_path / ".hidden").touch()
    with pytest.raises(FileNotFoundError):
        find_first_data_file(spark, str(tmp_path))

    (tmp_path / "part-0").touch()
    assert find_first_data_file(spark, str(tmp_path)).endswith("/part-0")

"""Tests for the CLI commands, run individually and end to end."""

import pytest

from cardsift.cli import main
from cardsift.models.fraud_model import FraudModel
from cardsift.plans.catalog import QUERIES
from cardsift.schemas import FEED
from cardsift.sources.versions import VersionedOutput
from tests.comparing import to_sorted_rows
from tests.samples import (
    CSV_HEADER,
    make_csv_line,
    make_learnable_payments,
    message,
    write_rows,
)


def test_list_describes_every_query(capsys):
    main(["list"])

    lines = capsys.readouterr().out.splitlines()
    assert [line.partition(": ")[0] for line in lines] == list(QUERIES)
    assert "class_counts: The number of training rows with each label." in lines


def test_query_writes_its_result(spark, odd_dir, tmp_path):
    main(["query", "class_counts", odd_dir, "--output", str(tmp_path)])

    expected_df = QUERIES["class_counts"](spark, odd_dir)
    assert to_sorted_rows(spark.read.parquet(str(tmp_path))) == to_sorted_rows(
        expected_df
    )


def test_end_to_end_from_csv_ingest_to_stream_monitoring(spark, tmp_path, capsys):
    payments = make_learnable_payments(200, seed=1)
    (tmp_path / "a.csv").write_text(
        "\n".join([CSV_HEADER, *(make_csv_line(**row) for row in payments)])
    )
    write_rows(
        tmp_path / "feed" / "1.parquet", [message(**row) for row in payments[:50]], FEED
    )

    def run_cli(command):
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return capsys.readouterr().out.replace(" ", "")

    assert "cc_num:long" in run_cli("peek @a.csv --show 2")
    assert "a.csv|201|1|0|0|200|" in run_cli("inspect @a.csv")
    assert "200rowsaccepted" in run_cli("ingest @a.csv @table --renumber")
    assert "200rowsaccepted" in run_cli("prepare @table @train")
    assert "50rowsaccepted" in run_cli("prepare @feed @later --training @train")
    run_cli("balance @train @balanced --scaled")
    assert spark.read.parquet(f"{tmp_path}/balanced/rows").count() == 360
    assert "|0|forest|NULL|NULL|9|5|32|" in run_cli(
        "train @table @models --families forest --trees 9"
    )
    run_cli("refresh @table @feed @models --family logistic --features amt time_period")
    assert FraudModel.load(spark, f"{tmp_path}/models").features == (
        "amt",
        "time_period",
    )
    assert VersionedOutput(spark, f"{tmp_path}/models").complete() == [0, 1]
    assert "|tn|fp|fn|tp|" in run_cli("score @feed @models @scored")
    run_cli("calibrate @scored @mapping @calibrated --learn @scored")
    calibrated_df = spark.read.parquet(f"{tmp_path}/calibrated")
    assert calibrated_df.selectExpr("sum(probability)").first()[0] == pytest.approx(5)
    assert "|updated|50|" in run_cli("merge @feed @payments --history @table")
    assert "|label_total|" in run_cli("stream monitor @feed @monitor @models")


@pytest.mark.parametrize("command", ["prepare", "balance", "merge"])
def test_missing_input_exits_with_error_message(spark, tmp_path, capsys, command):
    with pytest.raises(SystemExit, match="1"):
        main([command, str(tmp_path / "nowhere"), str(tmp_path / "out")])

    last_line = capsys.readouterr().err.splitlines()[-1]
    assert last_line.startswith("cardsift: ") and "nowhere" in last_line

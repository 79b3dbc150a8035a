"""Tests for strict CSV parsing and the CSV ingestion jobs."""

import csv
import gzip
import io
import random
from itertools import product

import pytest

from cardsift.functions.csv_text import split_fields
from cardsift.jobs.ingest import (
    check_csv,
    csv_fraud_volume,
    ingest_csv,
    load_transactions,
    read_row_lineage,
)
from cardsift.operators.csv_lines import get_accepted_transactions, parse_lines
from cardsift.operators.features import fit_features
from cardsift.operators.smote import smote
from cardsift.schemas import TRANSACTIONS, SchemaError
from cardsift.sources.csv_files import read_csv
from cardsift.sources.tables import read_table, create_small_dataframe
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.samples import (
    CSV_HEADER,
    to_arrow_table,
    make_csv_line,
    make_learnable_payments,
    payment,
    write_rows,
)

# The malformed lines are synthetic test data.
EXPECTED_OUTCOMES = {
    CSV_HEADER: ("skipped", None),
    "": ("skipped", None),
    make_csv_line(): ("accepted", None),
    "," * 22: ("accepted", None),
    make_csv_line(amt='"-1.5e2"'): ("accepted", None),
    make_csv_line(amt="NaN"): ("accepted", None),
    " ": ("bad_shape", "1 fields instead of 23"),
    make_csv_line(merchant="a,b"): ("bad_shape", "24 fields instead of 23"),
    make_csv_line(merchant='a"b'): ("bad_shape", "stray quote"),
    make_csv_line(merchant='"a" '): ("bad_shape", "stray quote"),
    make_csv_line(merchant='"a', amt="x"): ("bad_shape", "stray quote"),
    make_csv_line(amt="$12.5"): ("bad_value", "invalid amt"),
    make_csv_line(amt="12.5 "): ("bad_value", "invalid amt"),
    make_csv_line(zip="2147483648"): ("bad_value", "invalid zip"),
    make_csv_line(dob="2019-02-29"): ("bad_value", "invalid dob"),
    make_csv_line(is_fraud="2"): ("bad_value", "invalid is_fraud"),
}


def make_lines_df(spark, lines):
    return create_small_dataframe(
        spark, [("a.csv", line) for line in lines], "file_name string, line string"
    )


@pytest.fixture
def exports(tmp_path):
    """Write a CRLF and a gzipped synthetic export, totalling three valid rows and one invalid."""
    export_dir = tmp_path / "exports"
    (export_dir / "march").mkdir(parents=True)
    night_fraud_line = make_csv_line(
        1, is_fraud="1", trans_date_trans_time="2019-03-04 23:00:00"
    )
    (export_dir / "a.csv").write_bytes(
        "\r\n".join([CSV_HEADER, make_csv_line(0), night_fraud_line, ""]).encode()
    )
    gzip_lines = [
        CSV_HEADER,
        make_csv_line(0, is_fraud="1"),
        "",
        CSV_HEADER,
        make_csv_line(amt="x", is_fraud="1"),
    ]
    (export_dir / "march" / "b.csv.gz").write_bytes(
        gzip.compress("\n".join(gzip_lines).encode())
    )
    return str(export_dir)


def test_parse_lines_assigns_first_matching_status(spark):
    parsed_rows = parse_lines(make_lines_df(spark, EXPECTED_OUTCOMES)).collect()

    assert {
        row.line: (row.status, row.reason) for row in parsed_rows
    } == EXPECTED_OUTCOMES


def reference_split_line(line):
    """Split a CSV line into fields with a state machine, returning None for invalid quoting."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += character.strip('"')
        elif character == ",":
            fields.append("")
            state = "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character != '"' and state != "closed":
            fields[-1] += character
            state = "plain"
        else:
            return None
    return None if state == "quoted" else fields


def test_split_fields_matches_reference_on_all_short_inputs(spark):
    lines = [
        "".join(chars)
        for length in range(10)
        for chars in product('a,"', repeat=length)
    ]

    split_df = make_lines_df(spark, lines).select("line", split_fields("line"))

    for line, fields in to_sorted_rows(split_df):
        unescaped = fields and [field.replace('""', '"') for field in fields]
        assert unescaped == reference_split_line(line), line


def test_csv_writer_output_round_trips(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices('a ,"\\é😀', k=rng.randint(1, 8))) for _ in range(200)]
    texts.append('",' * 50_000)
    rows = [
        payment(n, merchant=text, job=text[::-1], first=None)
        for n, text in enumerate(texts)
    ]
    buffer = io.StringIO()
    for row in rows:
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting).writerow(row.values())

    parsed_df = get_accepted_transactions(
        make_lines_df(spark, buffer.getvalue().splitlines())
    )

    assert_same_rows(parsed_df, to_arrow_table(rows, TRANSACTIONS))


def test_ingest_quarantines_invalid_lines_and_is_idempotent(spark, exports, tmp_path):
    for _ in range(2):
        table = ingest_csv(spark, exports, str(tmp_path / "out"))

    assert table.accepted().schema == TRANSACTIONS
    assert to_sorted_rows(table.accepted().select("row_id", "is_fraud")) == [
        (0, 0),
        (0, 1),
        (1, 1),
    ]
    assert_same_rows(read_table(spark, table.path, TRANSACTIONS), table.accepted())
    [invalid_row] = table.quarantined().collect()
    assert invalid_row.file_name.endswith("march/b.csv.gz")
    assert (invalid_row.line, invalid_row.reason) == (
        make_csv_line(amt="x", is_fraud="1"),
        "invalid amt",
    )


def test_check_csv_reports_column_type_mismatches(spark, exports):
    audit_df, mismatches_df = check_csv(spark, exports)

    assert to_sorted_rows(audit_df.drop("file_name")) == [
        (3, 1, 0, 0, 2),
        (5, 3, 0, 1, 1),
    ]
    assert to_sorted_rows(mismatches_df.drop("file_name")) == [
        (5, "amt", "string", 2, "double")
    ]


def test_fraud_volume_counts_only_accepted_lines(spark, exports):
    assert to_sorted_rows(csv_fraud_volume(spark, exports)) == [(1, 1), (4, 1)]


def test_load_transactions_assigns_unique_row_ids(spark, exports, tmp_path):
    loaded_df = load_transactions(spark, exports, str(tmp_path / "landed"))

    assert len({row.row_id for row in loaded_df.collect()}) == 3


def test_load_transactions_reports_missing_header_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text(CSV_HEADER.replace(",amt,", ",amount,"))

    with pytest.raises(SchemaError, match="lacks amt"):
        load_transactions(spark, str(tmp_path), str(tmp_path / "landed"))


@pytest.mark.parametrize("bad", ["a.csv", "m.csv", "z.csv"])
def test_rejects_reordered_columns_regardless_of_file_order(spark, tmp_path, bad):
    for name in ("a.csv", "m.csv", "z.csv"):
        header = (
            CSV_HEADER.replace(",lat,long,", ",long,lat,")
            if name == bad
            else CSV_HEADER
        )
        (tmp_path / name).write_text("\n".join([header, make_csv_line()]))

    with pytest.raises(
        SchemaError, match=rf"^the header of \S+/{bad} has extra or reordered \w+$"
    ):
        load_transactions(spark, str(tmp_path), str(tmp_path / "landed"))


def test_rejects_missing_headers_invalid_mid_file_headers_and_mixed_formats(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text(make_csv_line())
    (tmp_path / "b.csv").write_text(
        "\n".join([CSV_HEADER, make_csv_line(), CSV_HEADER + ",extra"])
    )
    (tmp_path / "c.csv").write_text("\n".join(["", CSV_HEADER.replace("amt", '"amt"')]))
    write_rows(tmp_path / "deeper" / "d.parquet", [payment(0)])

    with pytest.raises(SchemaError) as exc_info:
        load_transactions(spark, str(tmp_path), str(tmp_path / "landed"))

    is_reported = [
        name in str(exc_info.value) for name in ("a.csv", "b.csv", "c.csv", "d.parquet")
    ]
    assert is_reported == [True, True, False, True]


def test_row_ids_and_smote_output_are_independent_of_path_and_partitioning(
    spark, tmp_path
):
    def load_and_oversample(dir_name, max_partition_bytes):
        session = spark.newSession()
        export_dir = tmp_path / dir_name
        session.conf.set("spark.sql.files.maxPartitionBytes", max_partition_bytes)
        export_dir.mkdir()
        for seed in (1, 2):
            lines = [make_csv_line(**row) for row in make_learnable_payments(120, seed)]
            (export_dir / f"{seed}.csv").write_text("\n".join([CSV_HEADER, *lines]))
        payments_df = load_transactions(
            session, str(export_dir), f"{export_dir}-landed"
        )
        return to_sorted_rows(smote(fit_features(payments_df)[1]))

    assert load_and_oversample("whole", 1 << 27) == load_and_oversample("cut", 3_000)
    [lineage] = (
        read_row_lineage(spark, f"{tmp_path}/cut-landed")
        .filter("row_id = 221")
        .collect()
    )
    assert (lineage.file_name[-6:], lineage.line_no, lineage.file_row_id) == (
        "/2.csv",
        101,
        99,
    )


def test_read_csv_supports_inferred_and_explicit_schemas(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "\n".join([CSV_HEADER, make_csv_line(merchant='"a,""b"')])
    )

    inferred_df = read_csv(spark, str(tmp_path))
    explicit_df = read_csv(spark, str(tmp_path), TRANSACTIONS)

    assert {("_c0", "int"), ("cc_num", "bigint"), ("dob", "date")} <= set(
        inferred_df.dtypes
    )
    assert explicit_df.first().asDict() == payment(0, merchant='a,"b')

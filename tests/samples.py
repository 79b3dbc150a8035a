"""Test data builders. All names, addresses, card numbers and malformed lines are synthetic."""

import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsift.plans import tables
from cardsift.schemas import FEATURE_TABLE, TRANSACTIONS

CSV_HEADER = ",".join(["", *TRANSACTIONS.names[1:]])

EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "junk",
    "2019-03-04",
    "2019-3-4 5:6:7",
    "  2019-03-04 08:00:00.25 ",
    "2019-03-04 12:00:00.",
    "2019-03-04T16:00:00",
    "2019-03-04 17:00:00Z",
    "2019-03-04 17:00:00\n",
    "2019-02-30 10:00:00",
    "2019-03-04 24:00:00",
    "2019-03-04 23:59:60",
    "2019-03-10 02:30:00",
    "0000-01-01 10:00:00",
    "٢٠١٩-03-04 10:00:00",
]
_EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "Shop",
    "shop ",
    "caf\u00e9",
    "cafe\u0301",
    "～",
    "😀",
    'a,"b"',
]
_EDGE_CASE_NUMBERS = [None, nan, inf, -inf, 0.0, -0.0, -25.5]


def payment(row_id: int, **overrides) -> dict:
    """Build a valid, non-fraud payment on a Monday morning, with optional column overrides."""
    return {
        "row_id": row_id,
        "trans_date_trans_time": "2019-03-04 10:00:00",
        "cc_num": 9_900_000_000_000_001,
        "merchant": "shop",
        "category": "food",
        "amt": 12.5,
        "first": "Test",
        "last": "Holder",
        "gender": "F",
        "street": "1 Sample Way",
        "city": "Sampleton",
        "state": "ZZ",
        "zip": 12345,
        "lat": 40.0,
        "long": -80.0,
        "city_pop": 1000,
        "job": "tester",
        "dob": date(1980, 1, 2),
        "trans_num": f"t{row_id}",
        "unix_time": 1_551_693_600,
        "merch_lat": 40.5,
        "merch_long": -80.5,
        "is_fraud": 0,
    } | overrides


def message(row_id: int, minute: int = 0, **overrides) -> dict:
    """Build a feed message sent ``minute`` minutes after the start of 2021."""
    return payment(
        row_id, sent_at=datetime(2021, 1, 1) + timedelta(minutes=minute), **overrides
    )


def make_csv_line(row_id: int = 0, **raw_fields: str) -> str:
    """Format a payment as a CSV line, overriding the given fields with raw, unescaped text."""
    return ",".join(str(value) for value in payment(row_id, **raw_fields).values())


def make_learnable_payments(num_rows: int, seed: int) -> list[dict]:
    """Generate payments where every tenth is fraudulent, typically large and made at night."""
    rng = random.Random(seed)
    rows = []
    for row_id in range(num_rows):
        is_fraud = int(row_id % 10 == 0)
        hour = rng.choice([22, 23, 1, 14]) if is_fraud else rng.randrange(24)
        rows.append(
            payment(
                row_id,
                trans_date_trans_time=f"2019-03-{rng.randint(1, 28):02d} {hour:02d}:15:00",
                trans_num=f"{seed}-{row_id}",
                cc_num=9_900_000_000_000_001 + 1_000_003 * rng.randrange(8),
                merchant=f"shop {rng.randrange(60)}",
                amt=round(rng.gauss(300, 90) if is_fraud else rng.gauss(90, 60), 2),
                merch_lat=round(rng.uniform(39, 41), 4),
                is_fraud=is_fraud,
            )
        )
    return rows


def make_learnable_features(num_rows: int, seed: int) -> list[dict]:
    """Generate feature rows for the payments from ``make_learnable_payments``."""
    rng = random.Random(seed)
    defaults = dict.fromkeys(FEATURE_TABLE.names, 0)
    return [
        defaults
        | row
        | {"merchant_ix": rng.randrange(60), "time_period": rng.randrange(5)}
        for row in make_learnable_payments(num_rows, seed)
    ]


def to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    """Convert rows to an Arrow table. Missing columns are null and extra columns are dropped."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def to_dataframe(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = TRANSACTIONS
) -> DataFrame:
    """Convert rows to a DataFrame with the given schema."""
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_rows(
    path: Path, rows: Iterable[dict], schema: StructType = TRANSACTIONS
) -> str:
    """Write rows to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(rows, schema), path)
    return str(path)


def write_data_folder(data_dir: Path, rows_by_table: Mapping[str, list[dict]]) -> str:
    """Write each table to the path under ``data_dir`` that the catalog queries read from."""
    for table, rows in rows_by_table.items():
        write_rows(
            Path(tables.get_table_path(str(data_dir), table)),
            rows,
            tables.SCHEMAS[table],
        )
    return str(data_dir)


def make_empty_tables() -> dict[str, list[dict]]:
    """Return an empty list of rows for every table."""
    return {table: [] for table in tables.SCHEMAS}


def make_no_fraud_tables() -> dict[str, list[dict]]:
    """Build edge-case tables with boundary values and no fraud in train, test or the score log."""
    rng = random.Random(9)
    boundary_values = {
        "amt": [1e150, -3e149, 5e-324],
        "score": [5e-324, 1 - 2**-53, -1e308, 1e308],
        "cc_num": [2**63 - 1, -(2**63), 0],
        "zip": [2**31 - 1, -(2**31)],
        "dob": [date.min, date.max, date(1582, 10, 10)],
        "newtime": [datetime.min, datetime.max],
        "trans_date_trans_time": ["0001-1-1 0:0:0", "9999-12-31 23:59:59." + "9" * 30],
    }
    rows_by_table = make_edge_case_tables()
    for table in (tables.TRAIN, tables.TEST, tables.SCORE_LOG):
        non_fraud_rows = (
            row | {"is_fraud": 0, "label": -0.0} for row in rows_by_table[table]
        )
        rows_by_table[table] = [
            _inject_edge_cases(rng, row, boundary_values, 0.1) for row in non_fraud_rows
        ]
    return rows_by_table


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build all tables with nulls, NaN, infinities, ties, duplicates, hot keys and unusual text."""
    rng = random.Random(7)
    feed = [
        _make_edge_case_payment(rng, row_id)
        | {"sent_at": datetime(2021, 1, rng.randint(1, 3))}
        for row_id in range(150)
    ]
    return {
        tables.TRAIN: [
            _make_edge_case_payment(rng, 3 * row_id - 20) for row_id in range(500)
        ],
        tables.TEST: [
            _make_edge_case_payment(rng, row_id) | {"zip": None} for row_id in range(3)
        ]
        + [_make_edge_case_payment(rng, row_id) for row_id in range(3, 200)],
        tables.FEED: feed + rng.choices(feed, k=20) + [feed[0]] * 60,
        tables.SCORE_LOG: make_edge_case_scores(400),
        tables.CSV_LINES: _make_edge_case_csv_lines(),
    }


def make_edge_case_scores(num_rows: int) -> list[dict]:
    """Generate a score log with ties, scores on round thresholds, and out-of-range values."""
    rng = random.Random(11)
    rows = []
    for row_id in range(num_rows):
        label = float(rng.random() < 0.3)
        score = rng.choice(
            [rng.random() ** (2 - 1.5 * label), rng.randint(0, 100) / 100, 0.07]
        )
        row = {
            "row_id": row_id,
            "newtime": datetime(2018, 11, rng.randint(3, 5), rng.randrange(24), 30),
            "cc_num": 9_900_000_000_000_001 + rng.randrange(12),
            "merchant": rng.choice(["shop", "shop", f"shop {rng.randrange(30)}"]),
            "amt": round(rng.uniform(-20, 500), 2),
            "label": label,
            "score": score,
            "prediction": float(score > 0.5),
        }
        edge_cases = {
            "newtime": [None],
            "cc_num": [None],
            "merchant": _EDGE_CASE_STRINGS,
            "amt": _EDGE_CASE_NUMBERS,
            "label": [None, nan, 2.0, 0.5],
            "score": [*_EDGE_CASE_NUMBERS, 1.0, 1.5, 1e300],
            "prediction": [None, nan, -1.0],
        }
        rows.append(_inject_edge_cases(rng, row, edge_cases, 0.07))
    return rows


def _make_edge_case_payment(rng: random.Random, row_id: int) -> dict:
    month = rng.choice([1, 2, 4, 12])
    day = rng.randint(1, 28)
    hour = rng.randrange(24)
    row = payment(
        row_id,
        trans_date_trans_time=f"2019-{month:02d}-{day:02d} {hour:02d}:30:00",
        cc_num=9_900_000_000_000_001 + 4_001 * rng.randrange(9),
        merchant=rng.choice(
            ["shop", f"shop {rng.randrange(40)}", f"shop {rng.randrange(400)}"]
        ),
        category=rng.choice(["food", "food", "fuel", "travel"]),
        amt=rng.choice(
            [10.0, round(rng.uniform(1, 900), 2), round(rng.uniform(1, 90), 2)]
        ),
        gender=rng.choice("FM"),
        state=rng.choice(["ZZ", "ZY"]),
        city_pop=rng.choice([1000, 2_000_000_000]),
        lat=0.1,
        long=round(rng.uniform(-120, -70), 4),
        merch_lat=round(rng.uniform(25, 50), 6),
        trans_num=f"t{rng.randrange(300)}",
        is_fraud=int(rng.random() < 0.25),
    )
    edge_cases = {name: [None] for name in TRANSACTIONS.names[1:]}
    edge_cases |= dict.fromkeys(
        ["merchant", "category", "job", "city", "trans_num"], _EDGE_CASE_STRINGS
    )
    edge_cases |= dict.fromkeys(["amt", "merch_lat", "merch_long"], _EDGE_CASE_NUMBERS)
    edge_cases |= {
        "trans_date_trans_time": EDGE_CASE_TIMESTAMPS,
        "is_fraud": [None, 2, -1],
    }
    return _inject_edge_cases(rng, row, edge_cases, 0.06)


def _inject_edge_cases(
    rng: random.Random, row: dict, edge_cases: Mapping[str, list], probability: float
) -> dict:
    return row | {
        column: rng.choice(values)
        for column, values in edge_cases.items()
        if rng.random() < probability
    }


def _make_edge_case_csv_lines() -> list[dict]:
    files = {
        "clean.csv": [
            CSV_HEADER,
            *(make_csv_line(n, is_fraud=str(n % 2)) for n in range(4)),
        ],
        "Clean.csv": [
            make_csv_line(amt="12"),
            CSV_HEADER[:40],
            CSV_HEADER.replace("amt", '"a,""b"'),
        ],
        "only a header.csv": [CSV_HEADER, ""],
        "dirty.csv": [
            CSV_HEADER.replace("amt", '"a,""b"').replace("zip", ""),
            *(
                make_csv_line(merchant=text)
                for text in ['"a,b"', '"a""b"', '""', '""""', " x ", "😀"]
            ),
            *(
                make_csv_line(merchant=text)
                for text in ['a"b', '"a"b', '"a', ' "a"', "a,b", "a\rb"]
            ),
            *(
                make_csv_line(amt=text)
                for text in ["NaN", "-1e3", "1E+400", '"7.5"', "", "-0"]
            ),
            *(
                make_csv_line(amt=text)
                for text in ["$12.5", "12.", ".5", "+1", " 1", "nan", "1d"]
            ),
            *(
                make_csv_line(zip=text)
                for text in ["2147483647", "2147483648", "007", "1.0", "١"]
            ),
            *(
                make_csv_line(cc_num=text)
                for text in ["-9223372036854775808", "9223372036854775808"]
            ),
            *(
                make_csv_line(dob=day)
                for day in ["2019-02-29", "2020-02-29", "1980-1-2", "0000-01-01"]
            ),
            *(
                make_csv_line(is_fraud=text)
                for text in ["1", "1", "2", "yes", "", "1\r"]
            ),
            *(
                make_csv_line(trans_date_trans_time=text, is_fraud="1")
                for text in EDGE_CASE_TIMESTAMPS[1:9]
            ),
            make_csv_line()[:50],
            "," * 22,
            " ",
            "",
            CSV_HEADER,
        ],
    }
    lines = [
        (name, line_no, line)
        for name in files
        for line_no, line in enumerate(files[name], start=1)
    ]
    return [
        {"line_id": line_id, "file_name": name, "line_no": line_no, "line": line}
        for line_id, (name, line_no, line) in enumerate(lines)
    ]

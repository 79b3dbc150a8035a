"""SQL fragments shared by the DuckDB reference queries.

Each ``*_SQL`` constant in this package is a single-node reference implementation of a Spark query.
The tests compare their results; Spark never runs the reference SQL.
"""

from collections.abc import Sequence

from cardsift.schemas import CATEGORICAL_COLUMNS, RAW_FEATURES, TRANSACTIONS

ALL_TRANSACTIONS = """(
    SELECT 'train' AS dataset, * FROM train_transactions
    UNION ALL SELECT 'test', * FROM test_transactions)"""

LABELLED_PREDICTIONS = "(FROM score_log WHERE label IN (0, 1) AND prediction IN (0, 1))"
LABELLED_SCORES = "(FROM score_log WHERE label IN (0, 1) AND isfinite(score))"

FRAUD_COUNTS = (
    "count(*) AS n, count(*) FILTER (is_fraud = 1) AS frauds, avg(is_fraud) AS rate"
)
FRAUD_AMOUNT = (
    "coalesce(sum(amt) FILTER (is_fraud = 1 AND isfinite(amt)), 0) AS fraud_amount"
)

_WILSON_BOUND_TEMPLATE = (
    "(rate + 1.96 * 1.96 / (2 * n) {} 1.96 * sqrt(rate * (1 - rate) / n + 1.96 * 1.96 / 4 / n / n))"
    " / (1 + 1.96 * 1.96 / n)"
)
CI_LO = f"IF(rate = 0, 0, {_WILSON_BOUND_TEMPLATE.format('-')}) AS ci_lo"
CI_HI = f"IF(rate = 1, 1, {_WILSON_BOUND_TEMPLATE.format('+')}) AS ci_hi"

IS_CSV_HEADER = "starts_with(line, ',trans_date_trans_time,')"

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
# Parse each line into a list of unquoted fields, or null if its quoting is malformed.
CSV_FIELDS = f"""(
    SELECT *, IF(regexp_full_match(line || ',', '(?:(?:{_CSV_FIELD_PATTERN}),)+'),
                 [nullif(IF(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')
                  FOR f IN regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1)],
                 NULL) AS fields
    FROM csv_lines)"""


def matches_type(field: str, kind: str) -> str:
    """Build a predicate that checks whether a non-empty CSV field is valid for type ``kind``."""
    pattern = {
        "int": r"-?\d+",
        "bigint": r"-?\d+",
        "double": r"-?\d+(\.\d+)?([eE][-+]?\d+)?|NaN",
        "date": r"\d{4}-\d\d-\d\d",
        "timestamp": r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d",
    }[kind]
    format_check = f"regexp_full_match({field}, '{pattern}')"
    if kind == "double":
        return format_check
    value_check = (
        f"TRY_CAST({field} AS {kind}) IS NOT NULL AND NOT starts_with({field}, '0000-')"
    )
    return f"({format_check} AND {value_check})"


_ALL_FIELDS_VALID = " AND ".join(
    f"(fields[{i}] IS NULL OR {matches_type(f'fields[{i}]', column.dataType.simpleString())})"
    for i, column in enumerate(TRANSACTIONS, start=1)
    if column.dataType.simpleString() != "string"
)
CSV_STATUSES = f"""(
    SELECT *, CASE WHEN line = '' OR {IS_CSV_HEADER} THEN 'skipped'
                   WHEN len(fields) IS DISTINCT FROM 23 THEN 'bad_shape'
                   WHEN {_ALL_FIELDS_VALID} AND coalesce(fields[23], '0') IN ('0', '1')
                   THEN 'accepted' ELSE 'bad_value' END AS status
    FROM {CSV_FIELDS})"""


def union_over_columns(columns: Sequence[str], template: str) -> str:
    """Build a UNION ALL of ``template`` over ``columns``, replacing ``{c}`` with each name."""
    return (
        "("
        + " UNION ALL ".join(template.replace("{c}", name) for name in columns)
        + ")"
    )


def with_time_features(relation: str) -> str:
    """Build a subquery that adds ``newtime``, ``is_weekend``, ``hours`` and ``time_period``."""
    return rf"""(
    SELECT *,
           CASE WHEN regexp_full_match(
                         trans_date_trans_time,
                         ' *\d\d\d\d-\d\d?-\d\d? \d\d?:\d\d?:\d\d?(\.\d+)? *')
                     AND NOT starts_with(ltrim(trans_date_trans_time), '0000')
                THEN try_strptime(split_part(trim(trans_date_trans_time), '.', 1),
                                  '%Y-%m-%d %H:%M:%S') END AS newtime,
           (dayname(newtime) IN ('Saturday', 'Sunday'))::INT AS is_weekend,
           hour(newtime)::INT AS hours,
           CASE WHEN hours IN (5, 6, 7) THEN 0 WHEN hours IN (9, 10, 11) THEN 1
                WHEN hours IN (13, 14, 15) THEN 2 WHEN hours IN (17, 18, 19) THEN 3
                ELSE 4 END AS time_period
    FROM {relation})"""


def category_codes(table: str) -> str:
    """Build a subquery for the category dictionaries fitted on ``table``."""
    return union_over_columns(
        CATEGORICAL_COLUMNS,
        f"""SELECT '{{c}}' AS col_name, {{c}} AS value, count(*) AS n,
                   (row_number() OVER (ORDER BY count(*) DESC, {{c}}) - 1)::DOUBLE AS code
            FROM {table} WHERE {{c}} IS NOT NULL GROUP BY {{c}}""",
    )


def features(table: str) -> str:
    """Build a feature subquery for a table's valid payments, using the training dictionaries."""
    lookups = ", ".join(
        f"""coalesce((SELECT code FROM codes WHERE col_name = '{name}' AND value = {name}),
                     (SELECT count(*) FROM codes WHERE col_name = '{name}')) AS {name}_ix"""
        for name in CATEGORICAL_COLUMNS
    )
    all_finite = " AND ".join(f"isfinite({name}::DOUBLE)" for name in RAW_FEATURES)
    return f"""(
    WITH codes AS {category_codes("train_transactions")}
    SELECT row_id, {", ".join(RAW_FEATURES)}, {lookups}, is_weekend, time_period,
           IF(is_fraud IN (0, 1), is_fraud, NULL) AS is_fraud
    FROM {with_time_features(table)} WHERE newtime IS NOT NULL AND {all_finite})"""


def with_concordant_pairs(
    relation: str, score: str, label: str, key: str = "NULL"
) -> str:
    """Build a subquery that adds each row's concordant pair count as ``ordered_pairs``.

    For a fraud row, this is the number of legitimate rows with a lower score; ties count as half.
    """
    negatives = f"count(*) FILTER ({label} = 0)"
    return f"""(
    SELECT *, IF({label} = 1, {negatives} OVER (PARTITION BY {key} ORDER BY {score})
                              - {negatives} OVER (PARTITION BY {key}, {score}) / 2, 0) AS ordered_pairs
    FROM {relation})"""


def auc_roc(label: str) -> str:
    """Build the ROC AUC aggregate expression over the output of :func:`with_concordant_pairs`."""
    return f"sum(ordered_pairs) / nullif(sum({label}) * sum(1 - {label}), 0) AS auc_roc"

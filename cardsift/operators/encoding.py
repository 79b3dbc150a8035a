"""Dictionary encoding of categorical columns, with codes ordered by descending frequency.

The codes match Spark ML's ``StringIndexer`` with ``handleInvalid="keep"``. That class holds every
distinct value in one process, and merchant cardinality grows with the data, so here dictionaries
are stored as tables and applied with joins.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, count, desc, expr

from cardsift.functions.sql_text import quoted, text_literal
from cardsift.operators.running import add_running_totals
from cardsift.schemas import CATEGORICAL_COLUMNS, DICTIONARIES, ROW_ID
from cardsift.sources.tables import read_table, write_table
from cardsift.sources.workspace import checkpoint

MAX_BROADCAST_BYTES = 32 << 20

# Per-entry overhead in a broadcast hash table, excluding the string itself.
_ENTRY_OVERHEAD_BYTES = 48


class _DictionarySize(NamedTuple):
    entries: int = 0
    total_bytes: int = 0


def fit_frequency_codes(
    df: DataFrame,
    columns: Sequence[str] = CATEGORICAL_COLUMNS,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per ``col_name`` and non-null ``value``, with its count ``n`` and ``code``.

    Within each group, codes start at 0 and follow descending frequency, then code point order.
    """
    stack_args = ", ".join(f"{text_literal(name)}, {quoted(name)}" for name in columns)
    stack_sql = f"stack({len(columns)}, {stack_args}) AS (col_name, value)"
    counts = (
        df.selectExpr(*map(quoted, group_by), stack_sql)
        .filter("value IS NOT NULL")
        .groupBy(*group_by, "col_name", "value")
        .agg(expr("count(*) AS n"), expr("1 AS entries"))
    )
    ranked = add_running_totals(
        counts, [desc("n"), "value"], ["entries"], [*group_by, "col_name"]
    )
    return ranked.select(
        *group_by, "col_name", "value", "n", expr("double(running_entries - 1) AS code")
    )


@dataclass(frozen=True)
class CategoryDictionaries:
    """Category codes fitted once on training data, so encoding is consistent across datasets.

    Attributes:
        table: the materialized result of :func:`fit_frequency_codes`.
        broadcast_bytes: broadcast size limit for each column's dictionary.
        send_once: cache dictionaries within that limit on the executors. Useful for streaming,
            where a join would read and broadcast them again for every micro-batch.
    """

    table: DataFrame
    columns: Sequence[str] = CATEGORICAL_COLUMNS
    broadcast_bytes: int = MAX_BROADCAST_BYTES
    send_once: bool = False

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS) -> Self:
        """Fit dictionaries for all ``columns`` in one pass over ``df``."""
        return cls(checkpoint(fit_frequency_codes(df, columns)), columns)

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        columns: Sequence[str] = CATEGORICAL_COLUMNS,
    ) -> Self:
        """Load dictionaries written by :meth:`save`."""
        return cls(read_table(spark, path, DICTIONARIES), columns)

    def save(self, path: str) -> None:
        """Write the dictionaries to ``path``, overwriting any existing ones."""
        write_table(self.table, path)

    def unknown_code(self, column: str) -> int:
        """Return the code for null and unseen values, which is the first unused code."""
        return self._sizes.get(column, _DictionarySize()).entries

    def encode(self, df: DataFrame, id_col: str = ROW_ID) -> DataFrame:
        """Add a ``<column>_ix`` code for each column of a table or streaming micro-batch.

        Args:
            id_col: any high-cardinality column, used to salt the shuffle join.
        """
        encoded, code_exprs = df, {}
        for column in self.columns:
            code_col = f"{column}_ix"
            unknown_code = self.unknown_code(column)
            if self.send_once and self._is_small(column):
                code_exprs[code_col] = self._coders[column](
                    expr(f"binary({quoted(column)})")
                )
                continue
            entries = self._entries(column).toDF("_text", code_col)
            if self._is_small(column):
                encoded = _join_broadcast(encoded, column, entries)
            else:
                frequent_values, covers_all = self._frequent_values(df, column)
                encoded = _join_broadcast(
                    encoded,
                    column,
                    _lookup_codes(frequent_values, entries, unknown_code),
                )
                if not covers_all:
                    encoded = _fill_codes_by_salted_join(
                        encoded, column, code_col, entries, id_col
                    )
            code_exprs[code_col] = expr(
                f"coalesce({quoted(code_col)}, {unknown_code}D)"
            )
        return encoded.withColumns(code_exprs)

    def _entries(self, column: str) -> DataFrame:
        return self.table.filter(f"col_name = {text_literal(column)}").select(
            "value", "code"
        )

    def _is_small(self, column: str) -> bool:
        return (
            self._sizes.get(column, _DictionarySize()).total_bytes
            <= self.broadcast_bytes
        )

    def _frequent_values(self, df: DataFrame, column: str) -> tuple[DataFrame, bool]:
        """Return the frequent values in ``df`` that fit in a broadcast, and whether all values fit.

        With capacity for n values, any value in at least 1/n of the rows is always included.
        """
        values = df.selectExpr(f"{quoted(column)} AS _text").dropna()
        counts = checkpoint(values.groupBy("_text").count())
        [(distinct_count, row_count, max_value_bytes)] = counts.selectExpr(
            "count(*)", "sum(count)", "coalesce(max(octet_length(_text)), 0)"
        ).collect()
        capacity = self.broadcast_bytes // (max_value_bytes + _ENTRY_OVERHEAD_BYTES)
        if distinct_count > capacity:
            counts = counts.filter(col("count") > row_count // (capacity + 1))
        return counts.select("_text"), distinct_count <= capacity

    @cached_property
    def _sizes(self) -> dict[str, _DictionarySize]:
        entry_bytes = expr(f"octet_length(value) + {_ENTRY_OVERHEAD_BYTES}")
        sizes = self.table.groupBy("col_name").agg(count("*"), F.sum(entry_bytes))
        return {name: _DictionarySize(*size) for name, *size in sizes.collect()}

    @cached_property
    def _coders(self) -> dict[str, Callable[[Column], Column]]:
        broadcast_columns = filter(self._is_small, self.columns)
        return {
            name: _make_broadcast_encoder(self._entries(name), self.unknown_code(name))
            for name in broadcast_columns
        }


def _make_broadcast_encoder(
    entries: DataFrame, unknown_code: int
) -> Callable[[Column], Column]:
    """Broadcast a small dictionary and return a UDF that maps a string's bytes to its code."""
    keys, codes = (
        entries.selectExpr("binary(value)", "code").toArrow().to_pydict().values()
    )
    broadcast_lookup = entries.sparkSession.sparkContext.broadcast(
        dict(zip(keys, codes))
    )

    @arrow_udf("double")
    def encode_values(values: pa.Array) -> pa.Array:
        lookup = broadcast_lookup.value
        input_values = values.to_numpy(zero_copy_only=False)
        return pa.array(
            [lookup.get(value, unknown_code) for value in input_values], pa.float64()
        )

    return encode_values


def _join_broadcast(df: DataFrame, column: str, entries: DataFrame) -> DataFrame:
    return df.join(broadcast(entries), expr(f"{quoted(column)} = _text"), "left").drop(
        "_text"
    )


def _lookup_codes(
    values: DataFrame, entries: DataFrame, unknown_code: int
) -> DataFrame:
    """Look up codes for a small set of ``values``. The dictionary is scanned but not shuffled."""
    matched = entries.join(broadcast(values), "_text", "left_semi")
    return values.join(broadcast(matched), "_text", "left").fillna(unknown_code)


def _fill_codes_by_salted_join(
    df: DataFrame, column: str, code_col: str, entries: DataFrame, id_col: str
) -> DataFrame:
    """Fill the remaining null codes with a shuffle join.

    Only rare values are left to look up. The other rows join on a salt that matches no entry, so
    hot keys spread evenly, with or without adaptive query execution.
    """
    tail_lookup = entries.selectExpr(
        "'=' || _text AS _key", f"{quoted(code_col)} AS _tail_code"
    )
    join_key = f"""IF({quoted(code_col)} IS NULL AND {quoted(column)} IS NOT NULL,
                 '=' || {quoted(column)}, string(hash({quoted(id_col)})))"""
    joined = df.join(tail_lookup.hint("merge"), expr(f"{join_key} = _key"), "left")
    return joined.withColumn(code_col, coalesce(code_col, "_tail_code")).drop(
        "_key", "_tail_code"
    )

"""Parse a payment's local timestamp and derive calendar features from it.

Timestamps are wall-clock values (``timestamp_ntz``), so results are independent of the session
time zone and locale.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from cardsift.functions.sql_text import quoted, text_literal

HourRange = tuple[int, int]

# Inclusive hour ranges for early morning, late morning, afternoon and evening. Hours 8, 12 and 16
# fall between the ranges, so they map to the catch-all period along with the night hours.
DAY_PERIODS: tuple[HourRange, ...] = ((5, 7), (9, 11), (13, 15), (17, 19))

# yyyy-M-d H:m:s with optional fractional seconds and surrounding spaces. Year 0000 is invalid.
_TIMESTAMP_PATTERN = r"^ *((?!0000)\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?)(?:\.\d+)? *\z"


def parse_time(name: str, fmt: str | None = None) -> Column:
    """Parse a string or timestamp column to whole-second ``timestamp_ntz``, or null if invalid.

    Args:
        fmt: a Spark datetime pattern, for strings that aren't in ``yyyy-M-d H:m:s`` format.
    """
    if fmt:
        # Parse as UTC to avoid daylight saving time gaps.
        utc_sql = (
            f"try_to_timestamp({quoted(name)} || ' Z', {text_literal(fmt + ' X')})"
        )
        return expr(
            f"timestampadd(SECOND, unix_seconds({utc_sql}), TIMESTAMP_NTZ '1970-01-01')"
        )
    # The regex rejects formats that a plain cast would accept, such as a bare date or a time zone
    # suffix. The cast rejects invalid values that match the regex, such as 30 February.
    match_sql = (
        f"regexp_extract(string({quoted(name)}), {text_literal(_TIMESTAMP_PATTERN)}, 1)"
    )
    return expr(f"try_cast({match_sql} AS timestamp_ntz)")


def weekend_flag(time_col: str) -> Column:
    """Return 1 for Saturday and Sunday, 0 for other days, and null for a null timestamp."""
    return expr(f"int(weekday({quoted(time_col)}) >= 5)")


def time_period(hour_col: str, periods: Sequence[HourRange] = DAY_PERIODS) -> Column:
    """Return the index of the hour's first matching period, or ``len(periods)`` if none or null."""
    when_clauses = " ".join(
        f"WHEN {quoted(hour_col)} BETWEEN {start:d} AND {end:d} THEN {index}"
        for index, (start, end) in enumerate(periods)
    )
    return expr(f"CASE {when_clauses} ELSE {len(periods)} END")

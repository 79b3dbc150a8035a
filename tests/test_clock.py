"""Tests for payment timestamp parsing and derived time features."""

from datetime import datetime
from itertools import product

from cardsift.functions.clock import time_period
from cardsift.operators.features import add_time_features
from cardsift.sources.tables import create_small_dataframe
from tests.comparing import to_sorted_rows
from tests.samples import EDGE_CASE_TIMESTAMPS


def test_parses_only_valid_timestamps_in_expected_format(spark):
    features_df = add_time_features(
        create_small_dataframe(spark, [(t,) for t in EDGE_CASE_TIMESTAMPS], "t string"),
        "t",
    )

    assert dict(
        to_sorted_rows(features_df.filter("newtime IS NOT NULL").select("t", "newtime"))
    ) == {
        "2019-3-4 5:6:7": datetime(2019, 3, 4, 5, 6, 7),
        "  2019-03-04 08:00:00.25 ": datetime(2019, 3, 4, 8),
        # This timestamp falls in the session time zone's DST gap.
        "2019-03-10 02:30:00": datetime(2019, 3, 10, 2, 30),
    }
    unparsed_df = features_df.filter("newtime IS NULL").select(
        "is_weekend", "hours", "time_period"
    )
    assert set(to_sorted_rows(unparsed_df)) == {(None, None, 4)}


def test_date_and_time_boundaries_match_python_datetime(spark):
    years = (1, 1582, 1900, 2000, 2019, 9999)
    months = (0, 2, 4, 10, 13)
    days = (0, 10, 29, 31, 32)
    expected = {}
    for parts in product(years, months, days, (0, 23, 24), (0, 59, 60), (0, 59, 60)):
        text = "{:04d}-{}-{:02d} {}:{:02d}:{}.9999999".format(*parts)
        try:
            timestamp = datetime(*parts)
            expected[text] = (
                timestamp,
                int(timestamp.isoweekday() > 5),
                timestamp.hour,
            )
        except ValueError:
            expected[text] = (None, None, None)

    features_df = add_time_features(
        create_small_dataframe(spark, zip(expected), "t string"), "t"
    )

    assert {row[0]: row[1:4] for row in to_sorted_rows(features_df)} == expected


def test_is_weekend_flags_saturday_and_sunday_for_timestamp_columns(spark):
    friday_to_monday = [
        (datetime(2021, 3, day, 23, 59, 59, 500),) for day in (5, 6, 7, 8)
    ]
    features_df = add_time_features(
        create_small_dataframe(spark, friday_to_monday, "t timestamp_ntz"), "t"
    )

    assert [row.is_weekend for row in features_df.orderBy("t").collect()] == [
        0,
        1,
        1,
        0,
    ]


def test_parses_custom_timestamp_format(spark):
    rows = [
        ("03/10/2019 02:30",),
        ("02/30/2019 10:00",),
        ("2019-03-04 10:00:00",),
        (None,),
    ]

    features_df = add_time_features(
        create_small_dataframe(spark, rows, "t string"), "t", layout="MM/dd/yyyy HH:mm"
    )

    assert [row.newtime for row in features_df.collect()] == [
        datetime(2019, 3, 10, 2, 30),
        *[None] * 3,
    ]


def test_time_period_maps_hours_to_default_and_custom_ranges(spark):
    periods_df = spark.range(24).select(
        time_period("id"), time_period("id", [(0, 11), (12, 23)])
    )

    default_periods, custom_periods = zip(*periods_df.collect())

    assert "".join(map(str, default_periods)) == "444440004111422243334444"
    assert custom_periods == (0,) * 12 + (1,) * 12

"""Tests for the column functions, using Python's date arithmetic as the reference."""

from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import col, lit

from storekpi.functions import clock
from storekpi.functions.day_sets import (
    day_set_to_dates,
    collect_day_set,
    days_with_majority,
)
from storekpi.functions.measures import rounded_fraction
from storekpi.sources.literals import create_literal_table
from tests.support.comparison import rows_of
from tests.support.tables import utc

# Two days around each DST transition in New York, on the hour and one microsecond before it.
DST_TIMESTAMPS = [
    utc(start) + timedelta(hours=hours, microseconds=-micros)
    for start in ("2025-03-08", "2025-11-01")
    for hours in range(48)
    for micros in (0, 1)
]


@pytest.fixture
def instants(spark):
    return create_literal_table(spark, [(ts,) for ts in DST_TIMESTAMPS], "at timestamp")


@pytest.mark.parametrize("zone", ["Asia/Jakarta", "Asia/Kathmandu", "America/New_York"])
def test_local_datetime_fields_match_zoneinfo(instants, zone):
    sunday = date(2025, 3, 9)
    actual_df = instants.select(
        clock.local_datetime("at", zone),
        clock.local_day("at", zone),
        clock.local_month("at", zone),
        clock.iso_weekday(clock.local_day("at", zone)),
        clock.local_hour("at", zone),
        clock.local_time("at", zone),
        clock.on_local_days(col("at"), sunday, sunday, zone),
    )
    local_datetimes = [
        ts.astimezone(ZoneInfo(zone)).replace(tzinfo=None) for ts in DST_TIMESTAMPS
    ]
    assert rows_of(actual_df) == [
        (
            local_dt,
            local_dt.date(),
            local_dt.date().replace(day=1),
            local_dt.isoweekday(),
            local_dt.hour,
            f"{local_dt:%H:%M:%S.%f}",
            local_dt.date() == sunday,
        )
        for local_dt in local_datetimes
    ]


def test_elapsed_time_ignores_session_time_zone_dst(instants):
    round_trip = clock.to_instant(clock.local_datetime("at", "UTC"))
    actual_df = instants.select(round_trip, clock.add_seconds("at", clock.DAY))
    assert rows_of(actual_df) == [(ts, ts + timedelta(days=1)) for ts in DST_TIMESTAMPS]


def test_seconds_between_counts_boundaries(spark):
    start = datetime(2025, 3, 9, 1, 59, 50, 900_000)
    ends = [start + timedelta(seconds=seconds) for seconds in (20.2, 0.05, -0.95)]
    rows = [(start, end) for end in (*ends, None)]
    intervals_df = create_literal_table(
        spark, rows, "start timestamp_ntz, end timestamp_ntz"
    )
    assert rows_of(intervals_df.select(clock.seconds_between("start", "end"))) == [
        (21,),
        (0,),
        (-1,),
        (None,),
    ]


def test_floating_point_error_does_not_affect_half_up_rounding(spark):
    noisy_df = create_literal_table(
        spark, [(0.123455 - 1e-15,), (0.123455 + 1e-15,)], "x double"
    )
    assert rows_of(noisy_df.select(rounded_fraction(col("x")))) == [
        (0.12346,),
        (0.12346,),
    ]


def test_day_sets(spark):
    first = date(2025, 1, 1)
    middle = date(2025, 1, 15)
    last = date(2025, 1, 31)
    rows = [
        *[("a", first, True)] * 2,
        ("b", first, False),
        ("a", middle, True),
        ("b", middle, False),
        ("c", middle, None),
        ("c", last, True),
    ]
    items_df = (
        create_literal_table(spark, rows, "item string, day date, off boolean")
        .groupBy("item", clock.month_start("day").alias("month"))
        .agg(collect_day_set(col("off"), "day"), collect_day_set(lit(True), "day"))
        .toDF("item", "month", "off_days", "all_days")
    )
    monthly_df = items_df.groupBy("month").agg(
        days_with_majority("off_days", "all_days").alias("days")
    )
    assert rows_of(monthly_df.select(day_set_to_dates(col("days"), "month"))) == [
        ([first, last],)
    ]

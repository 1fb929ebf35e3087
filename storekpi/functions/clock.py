"""Helpers for local dates, times and durations.

Spark's `to_date`, `hour` and `date_format` interpret timestamps in the session time zone. These
functions use epoch seconds instead, so their results do not depend on that setting.
"""

from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    lpad,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    unix_timestamp,
    weekday,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_MICROS_PER_SECOND = 1_000_000


def today() -> date:
    """Return the current UTC date, the default cut-off for reports."""
    return datetime.now(UTC).date()


def start_of_day(day: date, zone: str) -> datetime:
    """Return the start of `day` in `zone` as a timezone-aware datetime."""
    return datetime.combine(day, time(), ZoneInfo(zone))


def local_day(timestamp: Column | str, zone: str) -> Column:
    """Return the date of a timestamp in `zone`."""
    return date_from_unix_date(floor(_local_seconds(timestamp, zone) / DAY).cast("int"))


def local_month(timestamp: Column | str, zone: str) -> Column:
    """Return the first day of a timestamp's month in `zone`."""
    return month_start(local_day(timestamp, zone))


def local_hour(timestamp: Column | str, zone: str) -> Column:
    """Return the hour of a timestamp in `zone`, from 0 to 23."""
    return floor(pmod(_local_seconds(timestamp, zone), DAY) / HOUR)


def local_time(timestamp: Column | str, zone: str) -> Column:
    """Format a timestamp's time of day in `zone` as `HH:mm:ss.SSSSSS`."""
    second_of_day = pmod(_local_seconds(timestamp, zone), DAY)
    return concat(
        _zero_pad(floor(second_of_day / HOUR), 2),
        lit(":"),
        _zero_pad(floor(second_of_day % HOUR / MINUTE), 2),
        lit(":"),
        _zero_pad(second_of_day % MINUTE, 2),
        lit("."),
        _zero_pad(pmod(unix_micros(timestamp), _MICROS_PER_SECOND), 6),
    )


def local_datetime(timestamp: Column | str, zone: str) -> Column:
    """Convert a timestamp to local time in `zone`, as a `TIMESTAMP_NTZ`."""
    micros = unix_micros(from_utc_timestamp(timestamp, zone))
    return _epoch_ntz() + expr("INTERVAL 1 MICROSECOND") * micros


def to_instant(timestamp_ntz: Column) -> Column:
    """Convert a `TIMESTAMP_NTZ` to a `TIMESTAMP`, interpreting it as UTC."""
    epoch_seconds = (timestamp_ntz - _epoch_ntz()).cast("decimal(18, 6)")
    return timestamp_seconds(epoch_seconds)


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO weekday of a date, from 1 for Monday to 7 for Sunday."""
    return weekday(day).cast("bigint") + 1


def time_slot(timestamp: Column | str, slot_seconds: int) -> Column:
    """Return the index of a timestamp's fixed-width time slot, counted from the epoch."""
    return floor(unix_timestamp(timestamp) / slot_seconds)


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp. Interval arithmetic would be affected by DST."""
    return timestamp_micros(unix_micros(timestamp) + seconds * _MICROS_PER_SECOND)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start`, each truncated to whole seconds first: 00.9 to 21.1 gives 21."""
    return unix_timestamp(end) - unix_timestamp(start)


def on_local_days(
    timestamp: Column, first_day: date, last_day: date, zone: str
) -> Column:
    """Match timestamps in an inclusive local date range. Supports predicate pushdown."""
    start = start_of_day(first_day, zone)
    end = start_of_day(last_day + timedelta(days=1), zone)
    return (timestamp >= start) & (timestamp < end)


def _local_seconds(timestamp: Column | str, zone: str) -> Column:
    return unix_seconds(from_utc_timestamp(timestamp, zone))


def _epoch_ntz() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _zero_pad(number: Column, width: int) -> Column:
    return lpad(number.cast("string"), width, "0")

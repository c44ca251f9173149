"""Time arithmetic in UTC.

The source tables hold timezone-naive timestamps, which are interpreted as UTC. These functions
work in microseconds since the epoch, so results do not depend on the session time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    dayofmonth,
    expr,
    floor,
    lit,
    month,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    trim,
    trunc,
    unix_date,
    unix_micros,
    when,
    year,
)

from wardflow.functions.numbers import integer_divide

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[ T]\d\d:\d\d:\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r" ?(?:Z|UTC|[+-]\d\d(?::?\d\d)?)"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def shift(time: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by a fixed offset, which may be negative."""
    return timestamp_micros(unix_micros(time) + to_micros(offset))


def period_number(time: Column | str, duration: timedelta) -> Column:
    """Return the index of the period of length `duration` containing `time`, from the epoch."""
    micros = unix_micros(time)
    return integer_divide(
        micros - pmod(micros, lit(to_micros(duration))), to_micros(duration)
    )


def period_start(period_index: Column, duration: timedelta) -> Column:
    """Return the start timestamp of the period with the given index."""
    return timestamp_micros(period_index * to_micros(duration))


def hour_bounds(hour_number: Column) -> tuple[Column, Column]:
    """Return the start (inclusive) and end (exclusive) of an hour counted from the epoch."""
    return period_start(hour_number, HOUR), period_start(hour_number + 1, HOUR)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole hours elapsed, truncated toward zero: 10:59 to 11:01 is 0."""
    return integer_divide(micros_between(start, end), to_micros(HOUR))


def calendar_day(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(time, DAY).cast("int"))


def calendar_month(time: Column | str) -> Column:
    """Return the first day of a timestamp's month."""
    return trunc(calendar_day(time), "month")


def midnight(day: Column | str) -> Column:
    """Return the timestamp at the start of a UTC date."""
    return period_start(unix_date(day), DAY)


def completed_years(birth_date: Column | str, day: Column | str) -> Column:
    """Return the age on `day`: the difference in calendar years, minus one before the birthday."""

    def to_yyyymmdd(date: Column | str) -> Column:
        return year(date) * 10_000 + month(date) * 100 + dayofmonth(date)

    return floor((to_yyyymmdd(day) - to_yyyymmdd(birth_date)) / 10_000)


def wall_clock_as_utc(wall_clock: Column) -> Column:
    """Convert a timestamp_ntz to a timestamp, interpreting it as UTC."""
    since_epoch = wall_clock - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_seconds(since_epoch.cast("decimal(20,6)"))


def parse_time(text: Column) -> Column:
    """Parse an ISO date or timestamp, assuming UTC if no time zone is given; null if invalid."""
    text = trim(text)
    default_suffix = (
        when(text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}\z"), "Z")
        .when(text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}{_TIMEZONE_PATTERN}\z"), "")
        .when(text.rlike(rf"\A{_DATE_PATTERN}[ T]\d\d:\d\d\z"), ":00Z")
        .when(text.rlike(rf"\A{_DATE_PATTERN}\z"), " 00:00:00Z")
    )
    return concat(text, default_suffix).try_cast("timestamp")

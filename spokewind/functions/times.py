"""Date and timestamp parsing and arithmetic.

Timestamps are in UTC and stored as ``timestamp_ntz``. Unlike ``date_trunc`` and ``unix_timestamp``,
these functions never convert to a zoned timestamp, so results do not depend on the session time
zone.

Parsers return null for any other format and for invalid dates or times. Those with a ``strict``
option fail the job instead when it is enabled.
"""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Monday first.
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MIN_TIMESTAMP = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_MICROSECOND = "INTERVAL 0.000001 SECOND"
_ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_COMPACT_TIME = r"\A(?!0000)(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)\z"


def parse_fractional_time(text: Column, strict: bool = False) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss.f`` timestamp with one to six fractional digits."""
    well_formed = text.rlike(rf"\A{_ISO_DATE} \d\d:\d\d:\d\d\.\d{{1,6}}\z")
    time = F.when(well_formed, text.try_cast("timestamp_ntz"))
    return _raise_if_unparsed(time, text) if strict else time


def parse_compact_time(text: Column, strict: bool = False) -> Column:
    """Parse a ``yyyyMMddHHmmss`` timestamp."""
    formatted = F.regexp_replace(text, _COMPACT_TIME, "$1-$2-$3 $4:$5:$6")
    time = F.when(text.rlike(_COMPACT_TIME), formatted.try_cast("timestamp_ntz"))
    return _raise_if_unparsed(time, text) if strict else time


def parse_iso_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date."""
    return F.when(text.rlike(rf"\A{_ISO_DATE}\z"), text.try_cast("date"))


def parse_epoch_millis(text: Column) -> Column:
    """Parse a string of 1 to 13 digits as milliseconds since the Unix epoch."""
    millis = F.when(text.rlike(r"\A\d{1,13}\z"), text.try_cast("bigint"))
    return F.expr(_EPOCH) + F.expr("INTERVAL 0.001 SECOND") * millis


def minutes(count: int) -> Column:
    """Return an interval of ``count`` minutes."""
    return F.expr(f"INTERVAL {count} MINUTE")


def interval_seconds(interval: Column) -> Column:
    """Convert an interval to seconds, including the fractional part."""
    return F.call_function("div", interval, F.expr(_MICROSECOND)) / 1e6


def start_of_day(time: Column) -> Column:
    """Truncate a timestamp to midnight."""
    return time.cast("date").cast("timestamp_ntz")


def period_number(time: Column, period_minutes: int) -> Column:
    """Return a timestamp's period index. Periods that evenly divide a day align with midnight."""
    return F.call_function(
        "div", time - F.expr(_MIN_TIMESTAMP), minutes(period_minutes)
    )


def period_start(period_index: Column, period_minutes: int) -> Column:
    """Return the start timestamp for a period index from :func:`period_number`."""
    return F.expr(_MIN_TIMESTAMP) + minutes(period_minutes) * period_index


def floor_time(time: Column, step_minutes: int) -> Column:
    """Round a timestamp down to a multiple of ``step_minutes``."""
    return period_start(period_number(time, step_minutes), step_minutes)


def ceil_time(time: Column, step_minutes: int) -> Column:
    """Round a timestamp up to a multiple of ``step_minutes``."""
    return floor_time(previous_microsecond(time + minutes(step_minutes)), step_minutes)


def previous_microsecond(time: Column) -> Column:
    """Subtract one microsecond, the smallest timestamp increment."""
    return time - F.expr(_MICROSECOND)


def weekday_name(date: Column) -> Column:
    """Return the full English name of the weekday."""
    return F.get(F.array(*map(F.lit, WEEKDAY_NAMES)), F.weekday(date))


def is_weekend(time: Column) -> Column:
    """Check whether a date or timestamp falls on a Saturday or Sunday."""
    return F.weekday(time.cast("date")) >= 5


def week_start(date: Column) -> Column:
    """Return the Monday of the date's week."""
    return F.date_sub(date, F.weekday(date))


def date_series(start: datetime.date, end: datetime.date) -> Column:
    """Return an array of dates from ``start`` (inclusive) to ``end`` (exclusive)."""
    if start >= end:
        return F.array().cast("array<date>")
    return F.sequence(F.lit(start), F.lit(end - datetime.timedelta(days=1)))


def _raise_if_unparsed(time: Column, text: Column) -> Column:
    return F.coalesce(
        time, F.raise_error(F.concat_ws(": ", F.lit("unreadable time"), text))
    )

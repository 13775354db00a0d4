"""Date and time arithmetic on timezone-naive timestamps.

`date_trunc`, `unix_micros` and Python datetime literals all apply the session time zone, which
shifts timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, floor, hour, lit, make_dt_interval, weekday

from playtally.functions.columns import as_column

_MIN_DATE = date(1, 1, 1)


def timestamp_literal(value: date) -> Column:
    """Build a `timestamp_ntz` literal from a naive datetime or a date (at midnight)."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def date_of(time: Column | str) -> Column:
    """Return the calendar date of `time`."""
    return as_column(time).cast("date")


def hour_start(time: Column | str) -> Column:
    """Truncate `time` to the hour."""
    return date_of(time).cast("timestamp_ntz") + make_dt_interval(hours=hour(time))


def week_start(time: Column | str) -> Column:
    """Return the Monday on or before `time`."""
    day = date_of(time)
    return date_sub(day, weekday(day))


def time_slot_index(time: Column | str, duration: timedelta) -> Column:
    """Return the index of the tumbling window containing `time`; `duration` is in whole seconds."""
    seconds = (as_column(time) - timestamp_literal(_MIN_DATE)).cast("long")
    return floor(seconds / duration.total_seconds())


def microseconds(interval: Column) -> Column:
    """Convert an interval to an exact number of microseconds."""
    return (interval.cast("decimal(18,6)") * 1_000_000).cast("long")

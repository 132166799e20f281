"""Wall-clock time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WALL_CLOCK_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"


def parse_wall_clock(text: Column) -> Column:
    """Parse text written exactly as ``yyyy-MM-dd HH:mm:ss`` into a ``timestamp_ntz``.

    Anything else (other separators, a date alone, an impossible date such as Feb 30, a second 60)
    gives null, so the caller can quarantine the row instead of failing the job.
    """
    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    stamp = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2),
                                     part(12, 2), part(15, 2), part(18, 2))
    return F.when(text.rlike(WALL_CLOCK_PATTERN), stamp)


def wall_clock_seconds(ts: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to ``ts`` read as a wall-clock time."""
    return (F.unix_date(F.to_date(ts)).cast("long") * 86400
            + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts))


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` on the wall clock; negative when end is earlier."""
    return wall_clock_seconds(end) - wall_clock_seconds(start)


def truncated_minutes(seconds: Column) -> Column:
    """Whole minutes, truncated toward zero: 59 s is 0, 119 s is 1 and -90 s is -1."""
    return ((seconds - seconds % 60) / 60).cast("long")


def wall_clock_hour(ts: Column) -> Column:
    """The start of the clock hour holding ``ts``, as a ``timestamp_ntz`` (no zone involved)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def week_start(ts: Column) -> Column:
    """The Monday of the week holding ``ts``, as a date."""
    day = F.to_date(ts)
    return F.date_sub(day, F.weekday(day))

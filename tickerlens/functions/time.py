"""Time expressions, all counted in UTC from the Unix epoch."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def floor_time(ts: Column | str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since the epoch."""
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    step = F.lit(seconds * MICROS)
    return F.timestamp_micros(us - F.pmod(us, step))


def add_seconds(ts: Column | str, seconds: int) -> Column:
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(us + F.lit(seconds * MICROS))


def next_boundary(ts: Column | str, seconds: int) -> Column:
    """The first multiple of ``seconds`` strictly after ``ts``."""
    return add_seconds(floor_time(ts, seconds), seconds)


def parse_seconds(duration: str | int) -> int:
    """'10 minutes', '1 hour', '90 seconds' or a number of seconds -> seconds."""
    if isinstance(duration, int):
        return duration
    units = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}
    number, unit = duration.strip().split()
    unit = unit.lower().rstrip("s")
    return int(float(number) * units[unit])


# "yyyy-MM-dd HH:mm:ss", the only accepted form of a feed timestamp.
FEED_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d$"


def parse_feed_time(s: Column | str) -> Column:
    """Read 'yyyy-MM-dd HH:mm:ss' as a UTC instant; NULL unless a real date-time.

    Read with an explicit UTC zone, so the result does not depend on the session
    time zone; impossible dates such as day 32 give NULL.
    """
    col = F.col(s) if isinstance(s, str) else s
    return F.when(col.rlike(FEED_TIME_PATTERN), F.concat(F.substring(col, 1, 19), F.lit("Z")).try_cast("timestamp"))


def wall_clock_as_utc(ts: Column | str) -> Column:
    """Interpret a zone-less (TIMESTAMP_NTZ) value as UTC, whatever the session zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp(F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.minute(col),
                            F.date_part(F.lit("SECOND"), col), F.lit("UTC"))

"""Time buckets and logged-time parsing.

Buckets are computed with integer arithmetic on epoch microseconds, so they are UTC
whatever the session time zone and stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000
DAY_SECONDS = 86_400

# English month abbreviations accepted in logged times.
MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"

# Logged time: day (1-2 digits) / month / 4-digit year : hour (1-2 digits) : mm : ss, a
# space and a +hhmm or -hhmm zone.
LOG_TIME_PATTERN = rf"^[0-9]{{1,2}}/({MONTHS})/[0-9]{{4}}:[0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}} [+\-][0-9]{{4}}$"
LOG_TIME_FORMAT = "d/MMM/yyyy:H:mm:ss Z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def floor_to(ts: Column | str, seconds: int) -> Column:
    """Floor a timestamp to a multiple of ``seconds`` since the epoch (UTC)."""
    us = F.unix_micros(_c(ts))
    step = F.lit(int(seconds) * MICROS)
    return F.timestamp_micros(us - F.pmod(us, step))


def bucket_number(ts: Column | str, seconds: int) -> Column:
    """Index of the ``seconds``-long bucket holding the timestamp."""
    return F.floor(F.unix_micros(_c(ts)) / F.lit(int(seconds) * MICROS)).cast("bigint")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    us = F.unix_micros(_c(ts))
    return F.date_from_unix_date(F.floor(us / F.lit(DAY_SECONDS * MICROS)).cast("int"))


def parse_log_time(time_text: Column | str) -> Column:
    """The logged time as a UTC instant; null unless it is a real date and time."""
    t = _c(time_text)
    return F.when(t.rlike(LOG_TIME_PATTERN), F.try_to_timestamp(t, F.lit(LOG_TIME_FORMAT)))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded toward negative infinity."""
    diff = F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))
    return F.floor(diff / F.lit(MICROS)).cast("bigint")

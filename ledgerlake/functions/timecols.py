"""Time columns that do not depend on the session time zone.

Window bounds are computed on epoch microseconds, so a 10-minute or one-day
window is aligned to UTC midnight whatever ``spark.sql.session.timeZone`` says,
and the key being grouped on is a plain ``bigint`` that hashes and compares
cheaply.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

_UNITS = {
    "millisecond": 1_000, "milliseconds": 1_000, "ms": 1_000,
    "second": MICROS_PER_SECOND, "seconds": MICROS_PER_SECOND, "s": MICROS_PER_SECOND,
    "minute": 60 * MICROS_PER_SECOND, "minutes": 60 * MICROS_PER_SECOND,
    "hour": 3_600 * MICROS_PER_SECOND, "hours": 3_600 * MICROS_PER_SECOND,
    "day": MICROS_PER_DAY, "days": MICROS_PER_DAY,
}


def duration_micros(duration: str | int) -> int:
    """Parse ``"10 minutes"``, ``"1 day"``, ``"7 days"`` (or pass microseconds through)."""
    if isinstance(duration, int):
        return duration
    match = re.fullmatch(r"\s*(\d+)\s*([a-zA-Z]+)\s*", duration)
    if not match or match.group(2).lower() not in _UNITS:
        raise ValueError(f"unsupported duration: {duration!r}")
    return int(match.group(1)) * _UNITS[match.group(2).lower()]


def floor_div(value: Column, size: int) -> Column:
    """``floor(value / size)`` for integers, exact: the dividend is first made a
    multiple of ``size`` (``pmod`` is never negative), so the division has no remainder."""
    return ((value - F.pmod(value, F.lit(size))) / F.lit(size)).cast("bigint")


def bucket_of(ts: Column, size_us: int) -> Column:
    """Index of the half-open window ``[k*size, (k+1)*size)`` holding ``ts``."""
    return floor_div(F.unix_micros(ts), size_us)


def bucket_start(bucket: Column, size_us: int) -> Column:
    """Start instant of window ``bucket``."""
    return F.timestamp_micros(bucket * F.lit(size_us))


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, as ``timestamp_ntz``."""
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / F.lit(MICROS_PER_SECOND)).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def local_wall_clock(ts: Column, zone: str) -> Column:
    """The wall-clock time of an instant in ``zone``, as ``timestamp_ntz``, in any session."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(ts))


def iso_instant(ts: Column) -> Column:
    """Format an instant as ISO-8601 in UTC with a ``Z`` suffix.

    The fraction has three digits, or six when the microseconds are not a whole
    number of milliseconds, and is left out when it is zero:
    ``2025-10-17T16:10:00Z``, ``2025-07-13T12:06:42.529Z``.
    """
    micros = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_SECOND))
    fraction = (
        F.when(micros == 0, F.lit(""))
        .when(micros % 1_000 == 0, F.concat(F.lit("."), F.lpad((micros / 1_000).cast("bigint").cast("string"), 3, "0")))
        .otherwise(F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    )
    seconds = F.translate(F.substring(utc_wall_clock(ts).cast("string"), 1, 19), " ", "T")
    return F.when(ts.isNotNull(), F.concat(seconds, fraction, F.lit("Z")))

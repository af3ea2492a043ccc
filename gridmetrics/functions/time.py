"""Business-time arithmetic on UTC instants.

The utility's business day is local time at a fixed offset (UTC+8, no daylight
saving). All conversions go through epoch microseconds, so results do not depend
on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET_HOURS = 8
HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_date(ts, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Local calendar date of an instant."""
    micros = F.unix_micros(_col(ts)) + F.lit(offset_hours * HOUR_US)
    return F.date_from_unix_date(F.floor(micros / F.lit(DAY_US)).cast("int"))


def local_hour(ts, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Local hour of day (0-23) of an instant."""
    hours = F.floor(F.unix_micros(_col(ts)) / F.lit(HOUR_US)) + F.lit(offset_hours)
    return F.pmod(hours, F.lit(24)).cast("int")


def utc_hour(ts) -> Column:
    return local_hour(ts, 0)


def local_midnight(day, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """The instant at which a local date begins."""
    micros = F.unix_date(_col(day)).cast("long") * F.lit(DAY_US) - F.lit(offset_hours * HOUR_US)
    return F.timestamp_micros(micros)


def elapsed(start, end, unit: str = "minute") -> Column:
    """Signed fractional minutes or hours from start to end; NULL if either is NULL."""
    per = {"second": 1_000_000, "minute": 60_000_000, "hour": HOUR_US}[unit]
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(float(per))


def hours_between(start, end) -> Column:
    return elapsed(start, end, "hour")

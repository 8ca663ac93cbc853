"""Zone-free time helpers.

Everything here is computed from epoch microseconds, so results never depend on the
session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

_WALL_CLOCK = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def parse_wall_clock(text: Column) -> Column:
    """Read 'yyyy-MM-dd HH:mm:ss' as TIMESTAMP_NTZ; anything else (or an invalid date) is NULL."""
    return F.when(text.rlike(_WALL_CLOCK), text.try_cast("timestamp_ntz"))


def format_wall_clock(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def epoch_millis_to_instant(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def offset_date(ts: Column, offset_hours: int) -> Column:
    """Calendar date of an instant at a fixed UTC offset (e.g. +8 for the database clock)."""
    shifted = F.unix_micros(ts) + F.lit(offset_hours * MICROS_PER_HOUR)
    return F.date_from_unix_date(F.floor(shifted / MICROS_PER_DAY).cast("int"))


def instant_micros(value: _dt.datetime) -> int:
    """Epoch microseconds of an aware datetime (naive values are taken as UTC)."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    delta = value - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def interval_index(ts: Column, origin_micros: int, length_micros: int) -> Column:
    """Whole intervals of ``length_micros`` between ``origin_micros`` and the instant (floor)."""
    return F.floor((F.unix_micros(ts) - F.lit(origin_micros)) / F.lit(length_micros)).cast("bigint")


def parse_duration_micros(text: str) -> int:
    """'10 minutes', '1 day', '30 seconds', '2 hours' -> microseconds."""
    amount, unit = text.strip().split(None, 1)
    unit = unit.lower().rstrip("s")
    scale = {"microsecond": 1, "millisecond": 1_000, "second": 1_000_000, "minute": 60_000_000,
             "hour": MICROS_PER_HOUR, "day": MICROS_PER_DAY, "week": 7 * MICROS_PER_DAY}[unit]
    return int(float(amount) * scale)

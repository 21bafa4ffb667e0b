"""UTC time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
MICROS_PER_MS = 1000
FIFTEEN_DAYS_MS = 15 * DAY_MS


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP column."""
    return F.unix_millis(ts)


def ms_to_timestamp(ms: Column) -> Column:
    """TIMESTAMP of epoch milliseconds."""
    return F.timestamp_millis(ms)


def utc_date_of_ms(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(ms / F.lit(DAY_MS)).cast("int"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a TIMESTAMP column."""
    return utc_date_of_ms(F.unix_millis(ts))


def floor_ms(ms: Column, bucket_ms: int) -> Column:
    """Start of the epoch-aligned bucket holding epoch milliseconds ``ms``."""
    return F.floor(ms / F.lit(bucket_ms)).cast("long") * F.lit(bucket_ms)


def utc_day_start(ts: Column) -> Column:
    """Midnight UTC of the day holding ``ts``, as a TIMESTAMP."""
    return F.timestamp_millis(floor_ms(F.unix_millis(ts), DAY_MS))


def utc_hour_of_day(ts: Column) -> Column:
    """Hour of the UTC day (0-23) of a TIMESTAMP column."""
    return F.pmod(F.floor(F.unix_millis(ts) / F.lit(3_600_000)), F.lit(24)).cast("int")


def utc_clock_text(ms: Column) -> Column:
    """UTC time of day of epoch milliseconds as ``HH:mm:ss`` (24-hour)."""
    secs = F.pmod(F.floor(ms / F.lit(1000)), F.lit(86_400))
    return F.format_string(
        "%02d:%02d:%02d",
        F.floor(secs / 3600).cast("int"),
        F.floor(F.pmod(secs, F.lit(3600)) / 60).cast("int"),
        F.pmod(secs, F.lit(60)).cast("int"),
    )


def utc_week_start(ts: Column) -> Column:
    """Monday of the UTC week holding ``ts``, as a DATE."""
    day = F.floor(F.unix_millis(ts) / F.lit(DAY_MS)).cast("int")
    # 1970-01-05, day 4 since the epoch, was a Monday.
    return F.date_from_unix_date(day - F.pmod(day - F.lit(4), F.lit(7)))


def parse_duration_ms(duration: str | int) -> int:
    """Milliseconds of ``"15 days"``, ``"1 second"``, ``"30 minutes"`` or an int."""
    if isinstance(duration, int):
        return duration
    amount, unit = duration.strip().split()
    unit = unit.lower().rstrip("s")
    scale = {
        "millisecond": 1,
        "ms": 1,
        "second": 1000,
        "minute": 60_000,
        "hour": 3_600_000,
        "day": DAY_MS,
        "week": 7 * DAY_MS,
    }[unit]
    return int(float(amount) * scale)

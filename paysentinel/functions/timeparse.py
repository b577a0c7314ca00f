"""Event-time parsing and epoch-aligned bucketing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instants accepted as event times: date, 'T', time to the second,
# an optional fraction of 1 to 6 digits, and an optional Z or +hh:mm / -hh:mm
# offset (no offset means UTC).
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
HAS_OFFSET = r"(Z|[+-]\d{2}:\d{2})\z"

MICROS_PER_SECOND = 1_000_000


def parse_iso_timestamp(text: Column) -> Column:
    """Read ISO-8601 text as its UTC instant; any other text (``nope``, ``12:30:00``) is null."""
    zoned = F.when(text.rlike(HAS_OFFSET), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_INSTANT), zoned.try_cast("timestamp"))


def bucket_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts`` (time-zone independent)."""
    size = seconds * MICROS_PER_SECOND
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(size)))


def bucket_end(ts: Column, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(bucket_start(ts, seconds)) + F.lit(seconds * MICROS_PER_SECOND))


def plus_seconds(ts: Column, seconds: float) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(int(round(seconds * MICROS_PER_SECOND))))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, fractional to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(86_400 * MICROS_PER_SECOND)).cast("int")
    return F.date_from_unix_date(days)

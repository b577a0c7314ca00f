"""Route each decoded payment to exactly one of invalid_schema, late_arrival or on_time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentinel.functions.contracts import INVALID, LATE, ON_TIME, PAYMENT, RecordContract

# Records older than this on arrival are late and go to the dead-letter output.
LATENESS_SECONDS = 120
# Event times further than this ahead of arrival are rejected by the streaming monitor.
MAX_FUTURE_SECONDS = 120


def route_column(
    contract: RecordContract = PAYMENT,
    lateness_seconds: float = LATENESS_SECONDS,
    clock: Column | None = None,
    max_future_seconds: float | None = None,
) -> Column:
    """The route of a decoded record.

    Invalid when a required member is null; otherwise late when the event time
    is strictly earlier than ``clock - lateness`` (exactly ``lateness`` old is
    on time); otherwise on time.  ``clock`` defaults to the broker append time
    ``ingest_ts``; pass ``current_timestamp()`` to judge by processing time.
    With ``max_future_seconds`` an event time further ahead of the clock is
    invalid too.  A record both invalid and late is invalid.
    """
    clock = F.col("ingest_ts") if clock is None else clock
    ts = F.col("event_timestamp")
    invalid = F.lit(False)
    for name in contract.required:
        invalid = invalid | F.col(name).isNull()
    if max_future_seconds is not None:
        invalid = invalid | (ts > F.timestamp_micros(F.unix_micros(clock) + F.lit(int(max_future_seconds * 1e6))))
    late = ts < F.timestamp_micros(F.unix_micros(clock) - F.lit(int(lateness_seconds * 1e6)))
    return F.when(invalid, F.lit(INVALID)).when(late, F.lit(LATE)).otherwise(F.lit(ON_TIME))


def with_route(decoded: DataFrame, **kwargs) -> DataFrame:
    return decoded.withColumn("route", route_column(**kwargs))


def on_time(routed: DataFrame) -> DataFrame:
    return routed.filter(F.col("route") == ON_TIME).drop("route")


def late(routed: DataFrame) -> DataFrame:
    return routed.filter(F.col("route") == LATE).drop("route")


def invalid(routed: DataFrame) -> DataFrame:
    return routed.filter(F.col("route") == INVALID).drop("route")


def valid(routed: DataFrame) -> DataFrame:
    return routed.filter(F.col("route") != INVALID).drop("route")


def dead_letters(routed: DataFrame) -> DataFrame:
    """Invalid and late records in one set, tagged with ``reason``.

    Because every record carries exactly one route, the union of the two
    reject streams is a single filter; no record can appear twice.
    """
    return routed.filter(F.col("route") != ON_TIME).withColumnRenamed("route", "reason")


def dead_letter_time(ts_col: str = "event_timestamp") -> Column:
    """Time a dead letter is counted at: its event time, or its arrival when that is unreadable."""
    return F.coalesce(F.col(ts_col), F.col("ingest_ts"))


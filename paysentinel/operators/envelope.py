"""Wrap dead letters as keyed messages for the dead-letter topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentinel.functions.contracts import PAYMENT
from paysentinel.functions.json_members import has_value, is_object, parse_payload

# Event times are written in UTC with all six fraction digits, so replays are exact.
ENVELOPE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def raw_payload_needed(raw_payload: Column) -> Column:
    """True when the decoded fields lose information the raw text holds.

    That is the case when the value is not a JSON object, or its amount or
    event_timestamp member is present with a value that could not be read.
    """
    parsed = parse_payload(raw_payload, PAYMENT)
    amount_lost = has_value(parsed.getField("amount")) & F.col("amount").isNull()
    time_lost = has_value(parsed.getField("event_timestamp")) & F.col("event_timestamp").isNull()
    return ~is_object(parsed) | amount_lost | time_lost


def envelope(dead: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Key = order_id (null when null); value = JSON of the non-null decoded fields and ``reason``.

    Null members are omitted; ``raw_payload`` is added when the decoded fields
    lose information (see ``raw_payload_needed``).
    """
    keep = ["kafka_partition", "kafka_offset"] if keep is None else keep
    body = [F.col(n) for n in PAYMENT.names] + [
        F.col("reason"),
        F.when(raw_payload_needed(F.col("raw_payload")), F.col("raw_payload")).alias("raw_payload"),
    ]
    value = F.to_json(
        F.struct(*body),
        {"timestampFormat": ENVELOPE_TIME_FORMAT, "timeZone": "UTC", "ignoreNullFields": "true"},
    )
    return dead.select(*keep, F.col("order_id").alias("key"), value.alias("value"))

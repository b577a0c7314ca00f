"""Small hand-built topic records for unit tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from paysentinel.functions.contracts import MESSAGE_SCHEMA

UTC = dt.timezone.utc
BASE_TIME = dt.datetime(2024, 1, 1, 0, 12, 0, 123456, tzinfo=UTC)

BASE_PAYMENT = {
    "event_id": "e1",
    "event_type": "payment_attempted",
    "event_timestamp": "2024-01-01T00:12:00.123456+00:00",
    "payment_id": "p1",
    "order_id": "o1",
    "amount": 42.5,
    "currency": "USD",
    "gateway": "stripe",
    "status": "success",
    "failure_reason": None,
}


def iso(t: dt.datetime) -> str:
    return t.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%S.%f+00:00")


def payment(**changes) -> dict:
    p = dict(BASE_PAYMENT)
    p.update(changes)
    return p


def messages(spark, records):
    """Records are (value, ingest_ts) pairs; value is a dict (JSON-encoded), raw text, or None."""
    rows = []
    for i, (value, ingest) in enumerate(records):
        if isinstance(value, dict):
            text = json.dumps(value)
        else:
            text = value
        raw = None if text is None else bytearray(text.encode("utf-8"))
        key = bytearray(value["order_id"].encode()) if isinstance(value, dict) and value.get("order_id") else None
        rows.append((i % 3, i, key, raw, ingest))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)

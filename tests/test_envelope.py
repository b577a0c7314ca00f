"""Dead-letter envelopes (values made up for the tests)."""

import datetime as dt
import json

from paysentinel.operators import routing
from paysentinel.operators.decode import decode_payments
from paysentinel.operators.envelope import envelope
from tests.rows import BASE_TIME, messages, payment


def envelopes(spark, records):
    dead = routing.dead_letters(routing.with_route(decode_payments(messages(spark, records))))
    return {(r.kafka_offset): (r.key, json.loads(r.value)) for r in envelope(dead).collect()}


def test_late_payment_envelope_keeps_microseconds_and_omits_nulls(spark):
    late_ingest = BASE_TIME + dt.timedelta(minutes=10)
    key, body = envelopes(spark, [(payment(), late_ingest)])[0]
    assert key == "o1"
    assert body["reason"] == "late_arrival"
    assert body["event_timestamp"] == "2024-01-01T00:12:00.123456Z"
    assert body["amount"] == 42.5
    assert "failure_reason" not in body and "raw_payload" not in body
    assert set(body) == {"event_id", "event_type", "event_timestamp", "payment_id", "order_id", "amount", "currency", "gateway", "status", "reason"}


def test_invalid_payloads_keep_their_raw_text_when_fields_are_lost(spark):
    four_fields = '{"event_id":"e2","event_type":"payment_attempted","event_timestamp":"2024-01-01T00:12:00+00:00","order_id":"o2"}'
    bad_amount = json.dumps(payment(amount="12.5"))
    out = envelopes(spark, [(four_fields, BASE_TIME), (bad_amount, BASE_TIME), ("[1,2]", BASE_TIME), (None, BASE_TIME)])
    key, body = out[0]
    assert key == "o2" and body["reason"] == "invalid_schema" and "raw_payload" not in body
    assert out[1][1]["raw_payload"] == bad_amount and "amount" not in out[1][1]
    assert out[2] == (None, {"reason": "invalid_schema", "raw_payload": "[1,2]"})
    assert out[3] == (None, {"reason": "invalid_schema"})

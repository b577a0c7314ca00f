"""Decoding and routing of single records, including malformed ones (values made up for the tests)."""

import datetime as dt
import decimal

import pytest

from paysentinel.operators import routing
from paysentinel.operators.decode import decode_payments
from tests.rows import BASE_TIME, UTC, iso, messages, payment


def decode_one(spark, value, ingest=BASE_TIME):
    return decode_payments(messages(spark, [(value, ingest)])).collect()[0]


def route_one(spark, value, ingest=BASE_TIME, **kw):
    return routing.with_route(decode_payments(messages(spark, [(value, ingest)])), **kw).collect()[0].route


def test_base_payment_decodes_exactly(spark):
    r = decode_one(spark, payment())
    assert r.event_id == "e1" and r.order_id == "o1" and r.gateway == "stripe"
    assert r.amount == decimal.Decimal("42.50")
    assert r.event_timestamp == dt.datetime(2024, 1, 1, 0, 12, 0, 123456)
    assert r.failure_reason is None
    assert r.raw_payload.startswith('{"event_id": "e1"')


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-01-01T00:12:00-03:00", dt.datetime(2024, 1, 1, 3, 12, 0)),
        ("2024-01-01T00:12:00Z", dt.datetime(2024, 1, 1, 0, 12, 0)),
        ("2024-01-01T00:12:00.5Z", dt.datetime(2024, 1, 1, 0, 12, 0, 500000)),
        ("2024-01-01T00:12:00.123+00:00", dt.datetime(2024, 1, 1, 0, 12, 0, 123000)),
        ("2024-01-01T00:12:00", dt.datetime(2024, 1, 1, 0, 12, 0)),
        ("nope", None),
        ("12:30:00", None),
        ("2024-02-30T00:00:00Z", None),
        ("2024-01-01T00:12:00.1234567Z", None),
    ],
)
def test_event_time_forms(spark, text, expected):
    assert decode_one(spark, payment(event_timestamp=text)).event_timestamp == expected


@pytest.mark.parametrize(
    "raw_amount, expected",
    [
        ('"abc"', None),
        ('"12.5"', None),
        ('"1,5"', None),
        ("NaN", None),
        ("Infinity", None),
        ("1e30", None),
        ("-3.5", decimal.Decimal("-3.50")),
        ("0.145", decimal.Decimal("0.15")),
        ("0.125", decimal.Decimal("0.13")),
        ("27200", decimal.Decimal("27200.00")),
    ],
)
def test_amount_forms(spark, raw_amount, expected):
    text = '{"event_id":"e1","order_id":"o1","amount":%s,"gateway":"stripe","status":"success"}' % raw_amount
    assert decode_one(spark, text).amount == expected


@pytest.mark.parametrize("text", ['{"event_id":"e1","order_id":"o', '[{"event_id":"e1"}]', "null", "", "   ", None, "{}", '"e1"', '{"event_id":"e1"},{}] junk', '{"event_id":"e1"},{}], {}'])
def test_unreadable_payloads_give_all_null_members(spark, text):
    r = decode_one(spark, text)
    assert all(getattr(r, f) is None for f in ("event_id", "order_id", "amount", "gateway", "status", "event_timestamp"))
    assert r.raw_payload == text
    assert route_one(spark, text) == "invalid_schema"


def test_wrong_json_types_read_as_null_and_text_is_kept_exactly(spark):
    r = decode_one(spark, payment(event_id=17, currency=" EUR", gateway="Stripe", status="SUCCESS", order_id="ö-1"))
    assert r.event_id is None
    assert (r.currency, r.gateway, r.status, r.order_id) == (" EUR", "Stripe", "SUCCESS", "ö-1")


def test_extra_and_nested_members_are_ignored(spark):
    r = decode_one(spark, payment(note="x", metadata={"deep": [1, 2]}, retry_count=3))
    assert r.event_id == "e1" and r.amount == decimal.Decimal("42.50")


def test_lateness_boundary_is_inclusive(spark):
    t = dt.datetime(2024, 1, 1, 0, 0, 0, tzinfo=UTC)
    at = t + dt.timedelta(seconds=120)
    assert route_one(spark, payment(event_timestamp=iso(t)), at) == "on_time"
    assert route_one(spark, payment(event_timestamp=iso(t)), at + dt.timedelta(microseconds=1)) == "late_arrival"


def test_invalid_wins_over_late(spark):
    old = BASE_TIME - dt.timedelta(minutes=10)
    assert route_one(spark, payment(gateway=None, event_timestamp=iso(old))) == "invalid_schema"


@pytest.mark.parametrize("field", ["event_id", "order_id", "amount", "gateway", "status", "event_timestamp"])
def test_each_required_member_null_is_invalid(spark, field):
    assert route_one(spark, payment(**{field: None})) == "invalid_schema"


def test_optional_oddities_stay_on_time(spark):
    value = payment(payment_id=None, amount=-5, status="pending", gateway="novapay", extra="x")
    assert route_one(spark, value) == "on_time"


def test_future_event_time_is_on_time_unless_max_future(spark):
    ahead = payment(event_timestamp=iso(BASE_TIME + dt.timedelta(days=1)))
    assert route_one(spark, ahead) == "on_time"
    assert route_one(spark, ahead, max_future_seconds=120) == "invalid_schema"


def test_every_record_gets_exactly_one_route(spark):
    recs = [(payment(event_id=f"e{i}", gateway=None if i % 4 == 0 else "paypal"), BASE_TIME + dt.timedelta(minutes=i % 7)) for i in range(40)]
    recs += [("{broken", BASE_TIME), (None, BASE_TIME)]
    routed = routing.with_route(decode_payments(messages(spark, recs)))
    counts = {r.route: r["count"] for r in routed.groupBy("route").count().collect()}
    assert sum(counts.values()) == len(recs)
    assert routing.dead_letters(routed).count() + routing.on_time(routed).count() == len(recs)


@pytest.mark.parametrize(
    "text, cause",
    [
        (None, "payload_missing"),
        ("", "payload_missing"),
        (" \t\n", "payload_missing"),
        ("[1]", "not_json_object"),
        ("null", "not_json_object"),
        ('{"event_id":"e1"', "not_json_object"),
        ("{}", "missing_event_id"),
        ('{"event_id":7}', "unreadable_event_id"),
        ('{"event_id":"e1","order_id":"o1","amount":"12.5"}', "unreadable_amount"),
        ('{"event_id":"e1","order_id":"o1","amount":1,"gateway":"stripe","status":"success","event_timestamp":"12:30:00"}', "unreadable_event_timestamp"),
        ('{"event_id":"e1","order_id":"o1","amount":1,"gateway":"stripe","status":"success","event_timestamp":null}', "missing_event_timestamp"),
    ],
)
def test_invalid_cause_is_the_first_failing_reason(spark, text, cause):
    from paysentinel.operators.reports import invalid_cause_breakdown

    inv = routing.invalid(routing.with_route(decode_payments(messages(spark, [(text, BASE_TIME)]))))
    assert [(r.cause, r.records) for r in invalid_cause_breakdown(inv).collect()] == [(cause, 1)]


def test_lateness_can_be_judged_against_any_clock_column(spark):
    from pyspark.sql import functions as F

    old = payment(event_timestamp=iso(BASE_TIME))
    df = decode_payments(messages(spark, [(old, BASE_TIME)]))
    by_arrival = routing.with_route(df).collect()[0].route
    by_processing = routing.with_route(df, clock=F.current_timestamp()).collect()[0].route
    assert (by_arrival, by_processing) == ("on_time", "late_arrival")

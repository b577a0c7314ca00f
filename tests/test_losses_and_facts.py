"""Fact table, lost orders, missing sales and alert triage on small made-up payments."""

import datetime as dt
import random
from decimal import Decimal

from paysentinel.operators import facts, losses
from paysentinel.plans.facts import build_payment_facts
from tests.rows import BASE_TIME

PAYMENT = "event_id string, event_timestamp timestamp, order_id string, gateway string, status string, amount decimal(18,2), currency string"


def at(seconds):
    return BASE_TIME + dt.timedelta(seconds=seconds)


def test_place_of_attempts_in_a_hot_order(spark):
    """Attempts on and across the borders of the pieces an order is cut into, with ties."""
    rng = random.Random(3)
    rows = [(f"e{i}", at(rng.randrange(0, 900, 7)), "hot" if i % 3 else f"o{i % 5}") for i in range(400)]
    payments = spark.createDataFrame(rows, "event_id string, event_timestamp timestamp, order_id string").selectExpr(
        "*", "'p' AS payment_id", "'stripe' AS gateway", "'success' AS status", "null AS failure_reason", "1.00BD AS amount", "'USD' AS currency", "'on_time' AS route"
    )
    orders = spark.createDataFrame([("hot", "c", BASE_TIME, Decimal(5), "USD"), ("unpaid", "c", BASE_TIME, Decimal(5), "USD")], "order_id string, customer_id string, event_timestamp timestamp, amount decimal(18,2), currency string")
    expected = {}
    for order in {r[2] for r in rows}:
        before = None
        for n, (time, event) in enumerate(sorted((r[1], r[0]) for r in rows if r[2] == order), 1):
            expected[event] = (n, None if before is None else (time - before).total_seconds(), "c" if order == "hot" else None)
            before = time
    found = facts.payment_facts(payments, orders).collect()
    assert len(found) == len(rows)
    assert {r.event_id: (r.attempt_no, r.seconds_since_previous, r.customer_id) for r in found} == expected


def test_rebuilt_fact_table_replaces_the_one_before(spark, sf0001, tmp_path):
    table = str(tmp_path / "facts")
    first = build_payment_facts(spark, sf0001, table).count()
    assert first > 0
    assert build_payment_facts(spark, sf0001, table).count() == first
    assert all("/event_date=" in f for f in build_payment_facts(spark, sf0001, table).inputFiles())


def test_orders_lost_in_an_incident(spark):
    payments = spark.createDataFrame(
        [
            ("1", at(10), "lost", "stripe", "failure", Decimal(5), "USD"),
            ("2", at(20), "lost", "stripe", "timeout", Decimal(9), "USD"),
            ("3", at(10), "paid elsewhere", "stripe", "failure", Decimal(7), "USD"),
            ("4", at(-900), "paid elsewhere", "paypal", "success", Decimal(7), "USD"),
            ("5", at(100), "after", "stripe", "failure", Decimal(1), "USD"),
            ("6", at(10), "no currency", "stripe", "timeout", Decimal(-2), None),
        ],
        PAYMENT,
    )
    incidents = spark.createDataFrame([(1, "stripe", at(0), at(100)), (2, "stripe", at(15), None), (2, "stripe", at(15), None), (3, "paypal", at(0), None)], "incident_id long, gateway string, started_at timestamp, ended_at timestamp")
    found = {(r.incident_id, r.currency): tuple(map(float, r[3:])) for r in losses.incident_revenue_loss(incidents, payments).collect()}
    assert found == {(1, "USD"): (2, 12, 1, 5), (1, None): (1, -2, 1, -2), (2, "USD"): (2, 10, 2, 10)}


def test_silent_gateway_falls_short(spark):
    rows = [(at(86_400 * day), g, n) for day, g, n in [(0, "stripe", 4), (1, "stripe", 8), (2, "paypal", 3), (3, "other", 1)]]
    latest = spark.createDataFrame(rows, "window_start timestamp, gateway string, successful_payments long")
    found = {((r.window_start - BASE_TIME.replace(tzinfo=None)).days, r.gateway): tuple(r[2:]) for r in losses.sales_shortfall(latest, ("stripe", "paypal"), days=2).collect()}
    assert found == {
        (1, "stripe"): (8, 1, 4.0, 2.0), (1, "paypal"): (0, 1, 0.0, None),
        (2, "stripe"): (0, 2, 6.0, 0.0), (2, "paypal"): (3, 2, 0.0, None),
        (3, "stripe"): (0, 2, 4.0, 0.0), (3, "paypal"): (0, 2, 1.5, 0.0),
    }


def test_one_retried_order_is_no_outage(spark):
    retried = [("r%d" % i, at(0), "retried", "stripe", "failure", Decimal(1), "USD") for i in range(5)]
    fine = [("f%d" % i, at(0), f"o{i}", "stripe", "success", Decimal(1), "USD") for i in range(5)]
    outage = [("d%d" % i, at(0), f"o{i // 2}", "paypal", "failure", Decimal(1), "USD") for i in range(6)]
    only = [("x", at(0), "x", "mercadopago", "failure", Decimal(1), "USD")]
    found = {r.gateway: tuple(r[2:]) for r in losses.alert_triage(spark.createDataFrame(retried + fine + outage + only, PAYMENT)).collect()}
    assert found == {
        "stripe": (5, 0.5, 1, "retried", 5, 0.0, False), "paypal": (6, 1.0, 3, "o0", 2, 1.0, True), "mercadopago": (1, 1.0, 1, "x", 1, None, False)
    }

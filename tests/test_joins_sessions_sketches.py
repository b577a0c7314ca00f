"""Reconciliation, sessions, sketches and whole-job behaviour on hand-built rows (made up for the tests)."""

import collections
import datetime as dt
import decimal
import random

import pytest
from pyspark.sql import functions as F

from paysentinel.operators import reconcile, reports, sketches
from paysentinel.plans import monitor_jobs
from paysentinel.session import configure

T0 = dt.datetime(2024, 1, 1, 0, 0)
D = decimal.Decimal


def _orders(spark, rows):
    return spark.createDataFrame(rows, "order_id string, event_id string, event_timestamp timestamp, amount decimal(18,2), currency string, customer_id string")


def _payments(spark, rows):
    return spark.createDataFrame(
        rows,
        "order_id string, kafka_partition int, kafka_offset bigint, event_timestamp timestamp, amount decimal(18,2), currency string, status string",
    )


def test_reconciliation_labels_and_bounds(spark):
    orders = _orders(spark, [
        ("o1", "oe1", T0, D("10.00"), "USD", "c1"),
        ("o2", "oe2", T0, D("10.00"), "USD", "c1"),
        ("o3", "oe3", T0, D("10.00"), "USD", "c2"),
    ])
    pays = _payments(spark, [
        ("o1", 0, 1, T0 + dt.timedelta(minutes=15), D("10.00"), "USD", "success"),
        ("o1", 0, 2, T0 + dt.timedelta(minutes=15, microseconds=1), D("10.00"), "USD", "success"),
        ("o2", 0, 3, T0 + dt.timedelta(minutes=1), D("10.00"), "usd", "success"),
        ("o2", 0, 4, T0 - dt.timedelta(seconds=1), D("10.00"), "USD", "failure"),
        ("zz", 0, 5, T0, D("1.00"), "USD", "success"),
    ])
    out = {(r.payment_offset, r.order_id): r.status for r in reconcile.reconcile(orders, pays).collect()}
    assert out == {(1, "o1"): "matched", (2, "o1"): "orphan", (3, "o2"): "mismatch", (4, "o2"): "orphan", (5, "zz"): "orphan", (None, "o3"): "unpaid"}


def test_latency_counts_attempts_before_first_success(spark):
    orders = _orders(spark, [("o1", "oe1", T0, D("1.00"), "USD", "c1")])
    pays = _payments(spark, [
        ("o1", 0, 1, T0 - dt.timedelta(minutes=1), D("1.00"), "USD", "failure"),
        ("o1", 0, 2, T0 + dt.timedelta(minutes=1), D("1.00"), "USD", "failure"),
        ("o1", 0, 3, T0 + dt.timedelta(minutes=2), D("1.00"), "USD", "timeout"),
        ("o1", 0, 4, T0 + dt.timedelta(minutes=40), D("1.00"), "USD", "success"),
        ("o1", 0, 5, T0 + dt.timedelta(minutes=50), D("1.00"), "USD", "success"),
    ])
    r = reconcile.order_payment_latency(orders, pays).collect()[0]
    assert r.first_success_ts == T0 + dt.timedelta(minutes=40)
    assert r.latency_seconds == 2400.0 and r.attempts_before == 2


def test_sessions_split_at_exactly_the_gap(spark):
    rows = [("o1", T0, "success", "stripe"), ("o1", T0 + dt.timedelta(minutes=29, seconds=59, microseconds=999999), "failure", "paypal"),
            ("o1", T0 + dt.timedelta(minutes=59, seconds=59, microseconds=999999), "failure", "paypal"),
            ("o2", T0, "failure", "stripe"), ("o2", T0, "failure", "stripe")]
    df = spark.createDataFrame(rows, "order_id string, event_timestamp timestamp, status string, gateway string")
    out = sorted((r.order_id, r.session_start, r.attempts, r.gateways) for r in reports.payment_attempt_sessions(df).collect())
    assert out == [
        ("o1", T0, 2, 2),
        ("o1", T0 + dt.timedelta(minutes=59, seconds=59, microseconds=999999), 1, 1),
        ("o2", T0, 2, 1),
    ]


def test_heavy_hitters_meet_their_bounds_with_one_key_holding_a_third(spark):
    rng = random.Random(7)
    keys = ["hot"] * 30000 + [f"k{rng.randrange(3000)}" for _ in range(55000)] + [f"w{i % 9}" for i in range(15000)]
    rng.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "order_id string").repartition(8)
    n = len(keys)
    truth = collections.Counter(keys)
    got = {r.order_id: r.records_estimate for r in sketches.heavy_hitters(df, "order_id", 0.01, 0.001).collect()}
    for k, c in truth.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.009 * n:
            assert k not in got
    for k, est in got.items():
        assert truth[k] - 0.001 * n <= est <= truth[k]


def test_quantile_estimates_are_within_one_percent_of_rank(spark):
    rng = random.Random(3)
    vals = [rng.lognormvariate(3, 1) for _ in range(20000)] + [5.0] * 2000
    df = spark.createDataFrame([("g", v) for v in vals], "gateway string, delay double")
    r = sketches.quantiles_by(df, ["gateway"], F.col("delay"), [0.5, 0.9, 0.99], ["p50", "p90", "p99"]).collect()[0]
    ordered = sorted(vals)
    for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
        lo = sum(1 for v in ordered if v < est) / len(ordered)
        hi = sum(1 for v in ordered if v <= est) / len(ordered)
        assert lo - 0.01 <= q <= hi + 0.01
    assert r.records == len(vals)


def test_distinct_customers_within_five_percent(spark):
    rows = [(f"o{i}", f"c{i % 2500}", T0 + dt.timedelta(seconds=i % 3600)) for i in range(12000)]
    df = spark.createDataFrame(rows, "order_id string, customer_id string, event_timestamp timestamp")
    r = sketches.distinct_customers_per_hour(df).collect()[0]
    assert r.orders == 12000 and abs(r.customers - 2500) <= 125


def test_conservation_check_fails_the_run_when_counts_differ(spark):
    left = spark.createDataFrame([(3,)], "v long")
    right = spark.createDataFrame([(4,)], "v long")
    with pytest.raises(Exception, match="conservation check demo failed"):
        monitor_jobs._check("demo", left, right).collect()
    assert monitor_jobs._check("same", left, left).collect()[0].holds is True


def test_backfill_rerun_replaces_its_outputs(spark, sf0001, tmp_path):
    out = str(tmp_path / "monitor")
    first = {r.route: r.records for r in monitor_jobs.backfill(spark, sf0001, out).collect()}
    sizes = [spark.read.parquet(f"{out}/{t}").count() for t in ("archive", "dead_letters", "gateway_metric_log", "dead_letter_metric_log")]
    again = {r.route: r.records for r in monitor_jobs.backfill(spark, sf0001, out).collect()}
    assert first == again
    assert sizes == [spark.read.parquet(f"{out}/{t}").count() for t in ("archive", "dead_letters", "gateway_metric_log", "dead_letter_metric_log")]
    assert sizes[0] == first["on_time"] and sizes[1] == first["late_arrival"] + first["invalid_schema"]


def test_checkout_latency_quantiles_are_within_rank_error(spark, sf001):
    from paysentinel.plans import orders as order_plans

    orders, payments = order_plans.reconciliation_inputs(spark, sf001)
    order_ts = {r.order_id: r.event_timestamp for r in orders.collect()}
    first = {}
    for p in payments.filter(F.col("status") == "success").collect():
        t0 = order_ts.get(p.order_id)
        if t0 is None or p.event_timestamp < t0:
            continue
        if p.order_id not in first or (p.event_timestamp, p.gateway) < first[p.order_id]:
            first[p.order_id] = (p.event_timestamp, p.gateway)
    groups = collections.defaultdict(list)
    for oid, (ts, gw) in first.items():
        t0 = order_ts[oid]
        groups[(t0.replace(minute=0, second=0, microsecond=0), gw)].append((ts - t0).total_seconds())
    out = reconcile.checkout_latency_quantiles(orders, payments).collect()
    assert {(r.hour_start, r.gateway): r.orders for r in out} == {k: len(v) for k, v in groups.items()}
    for r in out:
        values = sorted(groups[(r.hour_start, r.gateway)])
        for q, est in ((0.5, r.p50_seconds), (0.9, r.p90_seconds), (0.99, r.p99_seconds)):
            lo = sum(1 for v in values if v < est - 1e-9) / len(values)
            hi = sum(1 for v in values if v <= est + 1e-9) / len(values)
            assert lo - 0.01 <= q <= hi + 0.01
            assert any(abs(v - est) < 1e-6 for v in values)


def test_open_incident_after_the_last_payment_and_a_payment_in_the_far_future(spark):
    from pyspark.sql import functions as F

    from paysentinel.operators.incidents import gateway_failover_shift

    incidents = spark.sql(
        "select 1L incident_id, 'stripe' gateway, timestamp'2026-03-20 00:00:00Z' started_at, cast(null as timestamp) ended_at "
        "union all select 2L, 'stripe', timestamp'2026-03-09 10:00:00Z', null"
    )
    on_time = spark.sql(
        "select 'stripe' gateway, timestamp'2026-03-09 10:30:00Z' event_timestamp, timestamp'2026-03-09 10:30:01Z' ingest_ts "
        "union all select 'paypal', timestamp'9999-01-01 00:00:00Z', timestamp'2026-03-09 10:30:02Z'"
    )
    out = gateway_failover_shift(incidents, on_time)
    assert out.filter(F.col("incident_id") == 2).count() >= 1


def test_join_of_a_hot_order_is_split_under_an_aggregate(spark):
    configure(spark)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        at = F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") % 1000)
        order_id = F.when(F.col("id") % 2 == 0, "hot").otherwise(F.col("id").cast("string")).alias("order_id")
        paid = spark.range(0, 200_000, 1, 8).select(order_id, at.alias("event_timestamp"), F.lit("success").alias("status"))
        made = spark.range(0, 200_000, 1, 8).select(
            F.when(F.col("id") == 0, "hot").otherwise(F.col("id").cast("string")).alias("order_id"), F.lit("c").alias("customer_id"), F.timestamp_seconds(F.lit(1_700_000_000)).alias("event_timestamp")
        )
        latency = reconcile.order_payment_latency(made, paid)
        assert latency.count() == 100_001
        latency.collect()
        assert "skew=true" in latency._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)

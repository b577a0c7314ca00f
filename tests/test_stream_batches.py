"""Streaming jobs fed several micro-batches of hand-built records (values made up for the tests)."""

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from paysentinel.operators.metrics import window_metrics
from paysentinel.operators import routing
from paysentinel.operators.decode import decode_payments
from paysentinel.sources.streams import arrival_slices, message_file_stream
from paysentinel.sources.tables import read_messages
from paysentinel.streaming import monitor, orders, results, stateful
from tests.rows import UTC, iso, messages, payment

T0 = dt.datetime(2024, 1, 1, 12, 0, tzinfo=UTC)


def _land(spark, path, batches):
    """Write each list of (value, ingest_ts) records as its own file, in order."""
    offset = 0
    for records in batches:
        df = messages(spark, records).withColumn("kafka_offset", F.col("kafka_offset") + F.lit(offset))
        offset += len(records)
        df.coalesce(1).write.mode("append").parquet(path)
    return path


def _run_append(df, root):
    stateful.start_append(df, f"{root}/out", f"{root}/ckpt", monitor.BACKFILL, state_partitions=2).awaitTermination()
    return df.sparkSession.read.parquet(f"{root}/out")


def test_dedup_keeps_first_arrival_and_lets_a_much_later_repeat_through(spark):
    root = tempfile.mkdtemp(prefix="dedup-")
    p = payment(event_id="e1", event_timestamp=iso(T0))
    batches = [
        [(p, T0 + dt.timedelta(seconds=2)), (p, T0 + dt.timedelta(seconds=1))],
        [(p, T0 + dt.timedelta(seconds=30)), (payment(event_id="e2", event_timestamp=iso(T0 + dt.timedelta(minutes=30))), T0 + dt.timedelta(minutes=30))],
        [(payment(event_id="e1", event_timestamp=iso(T0 + dt.timedelta(minutes=45))), T0 + dt.timedelta(minutes=45))],
        # Closing record, far in the future, so every session can close.
        [(payment(event_id="close", event_timestamp="2100-01-01T00:00:00Z"), dt.datetime(2100, 1, 1, tzinfo=UTC))],
    ]
    landing = _land(spark, f"{root}/in", batches)
    routed = monitor.routed_stream(message_file_stream(spark, landing, max_files_per_trigger=1))
    out = _run_append(stateful.first_arrivals(routed), root).collect()
    got = sorted((r.event_id, r.ingest_ts) for r in out)
    assert got == [
        ("e1", dt.datetime(2024, 1, 1, 12, 0, 1)),
        ("e1", dt.datetime(2024, 1, 1, 12, 45)),
        ("e2", dt.datetime(2024, 1, 1, 12, 30)),
    ]


def test_closed_window_alerts_are_emitted_once(spark):
    root = tempfile.mkdtemp(prefix="alerts-")
    fails = [(payment(event_id=f"f{i}", status="failure", event_timestamp=iso(T0 + dt.timedelta(seconds=i))), T0 + dt.timedelta(seconds=i)) for i in range(3)]
    ok = [(payment(event_id=f"s{i}", event_timestamp=iso(T0 + dt.timedelta(minutes=6, seconds=i))), T0 + dt.timedelta(minutes=6, seconds=i)) for i in range(3)]
    later = [(payment(event_id="late-window", event_timestamp=iso(T0 + dt.timedelta(minutes=20))), T0 + dt.timedelta(minutes=20))]
    landing = _land(spark, f"{root}/in", [fails, ok, later])
    routed = monitor.routed_stream(message_file_stream(spark, landing, max_files_per_trigger=1))
    out = _run_append(stateful.closed_window_alerts(routed), root).collect()
    assert [(r.window_start, r.band, r.total_payments) for r in out] == [(dt.datetime(2024, 1, 1, 12, 0), "critical", 3)]


def _order(order_id, t, amount=10.0):
    return {
        "event_id": "oe-" + order_id, "event_type": "order_created", "event_timestamp": iso(t), "order_id": order_id,
        "customer_id": "c1", "amount": amount, "currency": "USD", "items_count": 1,
    }


def test_stream_join_emits_final_outcomes_only(spark):
    root = tempfile.mkdtemp(prefix="join-")
    o_batches = [
        [(_order("o1", T0), T0), (_order("o2", T0), T0), (_order("o3", T0, 11.0), T0)],
        [(_order("close-order", dt.datetime(2100, 1, 1, tzinfo=UTC)), dt.datetime(2100, 1, 1, tzinfo=UTC))],
    ]
    pays = [
        (payment(event_id="p1", order_id="o1", amount=10.0, event_timestamp=iso(T0 + dt.timedelta(minutes=5))), T0 + dt.timedelta(minutes=5)),
        (payment(event_id="p3", order_id="o3", amount=10.0, event_timestamp=iso(T0 + dt.timedelta(minutes=1))), T0 + dt.timedelta(minutes=1)),
        (payment(event_id="p9", order_id="o9", amount=10.0, event_timestamp=iso(T0 + dt.timedelta(minutes=2))), T0 + dt.timedelta(minutes=2)),
    ]
    p_batches = [pays, [(payment(event_id="close", order_id="close-payment", event_timestamp="2100-01-01T00:00:00Z"), dt.datetime(2100, 1, 1, tzinfo=UTC))]]
    o_path = _land(spark, f"{root}/orders", o_batches)
    p_path = _land(spark, f"{root}/payments", p_batches)
    routed = monitor.routed_stream(message_file_stream(spark, p_path, max_files_per_trigger=1))
    timely = orders.timely_orders(message_file_stream(spark, o_path, max_files_per_trigger=1))
    out = _run_append(orders.stream_reconcile(timely, routed), root).collect()
    got = sorted((r.order_id, r.status) for r in out)
    assert got == [("o1", "matched"), ("o2", "unpaid"), ("o3", "mismatch"), ("o9", "orphan")]


def test_first_arrival_of_an_order_is_joined_whatever_its_place_in_the_micro_batch(spark):
    root = tempfile.mkdtemp(prefix="first-order-")
    closing = dt.datetime(2100, 1, 1, tzinfo=UTC)
    versions = [(_order("o", T0, 10.0 + i), T0 + dt.timedelta(seconds=(i + 7) % 20)) for i in range(20)]
    again = [(_order("o", T0, 99.0), T0 + dt.timedelta(minutes=1))]
    o_path = _land(spark, f"{root}/orders", [versions, again, [(_order("close-order", closing), closing)]])
    paid = [(payment(event_id="p", order_id="o", amount=23.0, event_timestamp=iso(T0 + dt.timedelta(minutes=5))), T0 + dt.timedelta(minutes=5))]
    p_path = _land(spark, f"{root}/payments", [paid, [(payment(event_id="close", order_id="close-payment", event_timestamp=iso(closing)), closing)]])
    routed = monitor.routed_stream(message_file_stream(spark, p_path, max_files_per_trigger=1))
    timely = orders.timely_orders(message_file_stream(spark, o_path, max_files_per_trigger=1))
    out = _run_append(orders.stream_reconcile(timely, routed), root).collect()
    assert [(r.order_id, float(r.order_amount), r.status) for r in out] == [("o", 23.0, "matched")]


def test_orders_are_remembered_in_groups_until_the_watermark_passes(spark):
    """The stateful step is called for groups of orders, not for each order (orders made up for the test)."""
    root = tempfile.mkdtemp(prefix="order-groups-")
    closing = dt.datetime(2100, 1, 1, tzinfo=UTC)
    placed = [(_order(f"o{i % 3000}", T0, 10.0 + i // 3000), T0 + dt.timedelta(seconds=i // 3000)) for i in range(3500)]
    again = [(_order("o7", T0, 99.0), T0 + dt.timedelta(minutes=1))]
    o_path = _land(spark, f"{root}/orders", [placed, again, [(_order("close-order", closing), closing)]])
    timely = orders.timely_orders(message_file_stream(spark, o_path, max_files_per_trigger=1))
    query = stateful.start_append(timely, f"{root}/out", f"{root}/checkpoint", monitor.BACKFILL)
    query.awaitTermination()
    out = [(r.order_id, float(r.amount)) for r in spark.read.parquet(f"{root}/out").collect()]
    assert sorted(out) == sorted([(f"o{i}", 10.0) for i in range(3000)] + [("close-order", 10.0)])
    remembered = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
    assert 0 < remembered[0] <= orders.ORDER_GROUPS
    assert remembered[-1] == 1


def test_late_dead_letters_are_counted_after_current_invalid_batches(spark):
    root = tempfile.mkdtemp(prefix="dlq-")
    now = T0 + dt.timedelta(hours=1)
    invalid = [("{broken", now + dt.timedelta(seconds=i)) for i in range(3)]
    invalid2 = [(json.dumps({"event_id": "x"}), now + dt.timedelta(minutes=1, seconds=i)) for i in range(3)]
    late = [(payment(event_id="old", event_timestamp=iso(now - dt.timedelta(minutes=10))), now + dt.timedelta(minutes=2))]
    landing = _land(spark, f"{root}/in", [invalid, invalid2, late])
    layout = monitor.MonitorLayout(root)
    routed = monitor.routed_stream(message_file_stream(spark, landing, max_files_per_trigger=1))
    monitor.start_dead_letter_metrics(routed, layout, monitor.BACKFILL).awaitTermination()
    counts = {(r.reason, r.window_start): r.event_count for r in results.dead_letter_snapshot(spark, layout).collect()}
    assert counts[("late_arrival", dt.datetime(2024, 1, 1, 12, 50))] == 1
    assert sum(v for (reason, _), v in counts.items() if reason == "invalid_schema") == 6


def test_gateway_metrics_stream_over_many_micro_batches_equals_the_batch_metrics(spark, sf0001):
    root = tempfile.mkdtemp(prefix="gm-")
    landing = f"{root}/in"
    slices = arrival_slices(read_messages(spark, sf0001), 6)
    for i in range(6):
        slices.filter(F.col("slice") == i).drop("slice").coalesce(1).write.mode("append").parquet(landing)
    layout = monitor.MonitorLayout(root)
    routed = monitor.routed_stream(message_file_stream(spark, landing, max_files_per_trigger=1))
    monitor.start_gateway_metrics(routed, layout, monitor.BACKFILL).awaitTermination()
    streamed = sorted(tuple(r) for r in results.gateway_snapshot(spark, layout).collect())
    batch_routed = routing.with_route(decode_payments(read_messages(spark, sf0001)), max_future_seconds=120)
    expected = sorted(tuple(r) for r in window_metrics(routing.on_time(batch_routed)).collect())
    assert streamed == expected
    log = spark.read.parquet(layout.gateway_changelog)
    assert log.select("batch_id").distinct().count() > 1


def test_fanout_application_stops_every_query_when_one_output_fails(spark):
    import pytest

    root = tempfile.mkdtemp(prefix="fanout-")
    records = [(payment(event_id=f"e{i}", event_timestamp=iso(T0)), T0) for i in range(5)] + [("{broken", T0)]
    landing = _land(spark, f"{root}/in", [records])
    blocked = f"{root}/not-a-folder"
    with open(blocked, "w") as fh:
        fh.write("a file where the dead-letter folder should be")
    layout = monitor.MonitorLayout(f"{root}/app")
    messages = message_file_stream(spark, landing)
    from paysentinel.streaming import fanout

    with pytest.raises(Exception):
        fanout.run_monitor(spark, messages, layout, {"processingTime": "1 second"}, target=blocked)
    assert spark.streams.active == []

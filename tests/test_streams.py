"""The streaming monitor, replayed over the landed topics, equals its batch definition."""

import pytest

from paysentinel.plans import reference_sql as ref
from paysentinel.plans import streams
from tests.compare import assert_same_rows

CASES = {
    "payment_archive_stream": (streams.payment_archive_stream, ref.PAYMENT_ARCHIVE_STREAM_SQL),
    "gateway_metrics_stream": (streams.gateway_metrics_stream, ref.GATEWAY_METRICS_STREAM_SQL),
    "dead_letter_metrics_stream": (streams.dead_letter_metrics_stream, ref.DEAD_LETTER_METRICS_STREAM_SQL),
    "order_ingest_stream": (streams.order_ingest_stream, ref.ORDER_INGEST_STREAM_SQL),
    "monitor_stream_fanout": (streams.monitor_stream_fanout, ref.MONITOR_STREAM_FANOUT_SQL),
    "stream_restart_recovery": (streams.stream_restart_recovery, ref.STREAM_RESTART_RECOVERY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_reference_sql(spark, sf001, name):
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, sf001), sf001, sql)


def test_dead_letter_stream_sends_every_reject(spark, sf001):
    """Every invalid or late record (with the 2-minute future rule) leaves as exactly one keyed message."""
    out = streams.dead_letter_stream(spark, sf001)
    from tests.compare import duck_rows

    _, expected = duck_rows(sf001, ref.MONITOR_STREAM_FANOUT_SQL)
    rejects = sum(n for route, n in expected if route != "on_time")
    assert out.count() == rejects
    assert out.select("kafka_partition", "kafka_offset").distinct().count() == rejects


@pytest.mark.parametrize("name", ["payment_archive_stream", "gateway_metrics_stream", "dead_letter_metrics_stream", "order_ingest_stream", "monitor_stream_fanout"])
def test_stream_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    """The copy of the tables with nulls, repeated rows and repeated keys."""
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, odd_dir), odd_dir, sql)

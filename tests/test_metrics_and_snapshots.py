"""Windowed metrics, changelog snapshots, series and bands on hand-built rows (made up for the tests)."""

import datetime as dt
import decimal

from pyspark.sql import Row
from pyspark.sql import functions as F

from paysentinel.operators import alerts, metrics, routing, snapshot
from paysentinel.operators.decode import decode_payments
from tests.rows import UTC, iso, messages, payment

T0 = dt.datetime(2024, 1, 1, 0, 0, 0, tzinfo=UTC)


def on_time(spark, values):
    recs = [(v, dt.datetime.fromisoformat(v["event_timestamp"])) for v in values]
    return routing.on_time(routing.with_route(decode_payments(messages(spark, recs))))


def test_counts_rate_and_exact_amounts(spark):
    rows = [payment(event_id="a", status="success"), payment(event_id="b", status="failure"), payment(event_id="c", status="timeout")]
    rows += [payment(event_id=f"x{i}", amount=99.99, status="success", gateway="paypal") for i in range(10)]
    out = {r.gateway: r for r in metrics.window_metrics(on_time(spark, rows)).collect()}
    s = out["stripe"]
    assert (s.total_payments, s.successful_payments, s.failed_payments) == (3, 1, 1)
    assert abs(s.failure_rate - 1 / 3) < 1e-12
    assert out["paypal"].total_amount == 999.9


def test_window_boundaries_are_half_open(spark):
    a = payment(event_id="a", event_timestamp=iso(T0 + dt.timedelta(minutes=4, seconds=59, microseconds=999999)))
    b = payment(event_id="b", event_timestamp=iso(T0 + dt.timedelta(minutes=5)))
    starts = sorted(r.window_start for r in metrics.window_metrics(on_time(spark, [a, b])).collect())
    assert starts == [dt.datetime(2024, 1, 1, 0, 0), dt.datetime(2024, 1, 1, 0, 5)]


def test_sliding_windows_equal_sums_of_two_panes(spark):
    vals = [payment(event_id=f"e{i}", event_timestamp=iso(T0 + dt.timedelta(minutes=3 * i)), status="failure" if i % 3 == 0 else "success") for i in range(20)]
    df = on_time(spark, vals)
    five = {(r.window_start, r.gateway): r for r in metrics.window_metrics(df).collect()}
    for r in metrics.sliding_window_metrics(df, 600, 300).collect():
        parts = [five.get((r.window_start + dt.timedelta(minutes=m), r.gateway)) for m in (0, 5)]
        parts = [p for p in parts if p]
        assert r.total_payments == sum(p.total_payments for p in parts)
        assert r.failed_payments == sum(p.failed_payments for p in parts)
        assert r.window_end - r.window_start == dt.timedelta(minutes=10)


def _log_row(**kw):
    base = dict(
        gateway="stripe", total_payments=10, successful_payments=8, failed_payments=2, total_amount=100.0,
        avg_amount=10.0, failure_rate=0.2, window_start=dt.datetime(2024, 1, 1, 0, 0),
        window_end=dt.datetime(2024, 1, 1, 0, 5), _loaded_at=dt.datetime(2024, 1, 1, 0, 6), batch_id=6,
    )
    base.update(kw)
    return Row(**base)


def test_newest_version_breaks_equal_stamps_by_batch_and_ignores_copies(spark):
    rows = [
        _log_row(total_payments=5, batch_id=6),
        _log_row(total_payments=7, batch_id=9),
        _log_row(total_payments=7, batch_id=9),
        _log_row(total_payments=3, batch_id=2, _loaded_at=dt.datetime(2024, 1, 1, 0, 5)),
    ]
    out = snapshot.newest_version(spark.createDataFrame(rows), snapshot.GATEWAY_KEY).collect()
    assert len(out) == 1 and out[0].total_payments == 7 and out[0].batch_id == 9


def test_series_keeps_windows_with_only_unknown_gateways(spark):
    rows = [
        _log_row(gateway="novapay", window_start=dt.datetime(2024, 1, 1, 0, 30), window_end=dt.datetime(2024, 1, 1, 0, 35), _loaded_at=dt.datetime(2024, 1, 1, 0, 40)),
        _log_row(gateway="stripe", window_start=dt.datetime(2024, 1, 1, 0, 25), failure_rate=0.9, _loaded_at=dt.datetime(2024, 1, 1, 0, 30)),
        _log_row(gateway="stripe", window_start=dt.datetime(2024, 1, 1, 0, 5), window_end=dt.datetime(2024, 1, 1, 0, 10)),
    ]
    out = snapshot.gateway_series(spark.createDataFrame(rows), "failure_rate").collect()
    assert [r.window_start for r in out] == [dt.datetime(2024, 1, 1, 0, 25), dt.datetime(2024, 1, 1, 0, 30)]
    assert (out[1].stripe, out[1].paypal, out[1].mercadopago) == (None, None, None)
    assert out[0].stripe == 0.9 and out[0].paypal is None


def test_band_boundaries(spark):
    rows = [_log_row(window_start=dt.datetime(2024, 1, 1, 0, 5 * i), failure_rate=r) for i, r in enumerate([0.29, 0.3, 0.49, 0.5, 1.0])]
    bands = [r.band for r in alerts.failure_bands(spark.createDataFrame(rows)).orderBy("window_start").collect()]
    assert bands == ["ok", "warning", "warning", "critical", "critical"]
    hits = alerts.failure_alerts(spark.createDataFrame(rows), min_payments=11).count()
    assert hits == 0


def _series(spark, rates, gateway="stripe", gaps=()):
    rows, t = [], dt.datetime(2024, 1, 1)
    for i, r in enumerate(rates):
        if i in gaps:
            t += dt.timedelta(minutes=5)
        rows.append(_log_row(gateway=gateway, window_start=t, window_end=t + dt.timedelta(minutes=5), failure_rate=r))
        t += dt.timedelta(minutes=5)
    return spark.createDataFrame(rows)


def test_ewma_and_cusum_match_a_direct_loop(spark):
    rates = [0.1, 0.5, 0.9, 0.2, 0.8, 0.8, 0.8, 0.0, 0.3]
    df = _series(spark, rates, gaps={4})
    ewma = [r.ewma for r in alerts.failure_rate_ewma(df).orderBy("window_start").collect()]
    expect, e = [], None
    for x in rates:
        e = x if e is None else 0.3 * x + 0.7 * e
        expect.append(e)
    assert all(abs(a - b) < 1e-12 for a, b in zip(ewma, expect))
    cus = alerts.failure_rate_cusum(df).orderBy("window_start").collect()
    s, exp = 0.0, []
    for x in rates:
        c = max(0.0, s + x - 0.2)
        exp.append((c, c > 0.5))
        s = 0.0 if c > 0.5 else c
    assert [(round(r.cusum, 12), r.alarm) for r in cus] == [(round(c, 12), a) for c, a in exp]


def test_episodes_split_on_gaps_and_ok_windows(spark):
    bands = alerts.failure_bands(_series(spark, [0.6, 0.4, 0.1, 0.35, 0.36, 0.9], gaps={5}))
    eps = alerts.failure_episodes(bands).orderBy("episode_start").collect()
    assert [(e.windows, e.critical) for e in eps] == [(2, True), (2, False), (1, True)]


def test_zscore_uses_only_the_previous_hour(spark):
    rates = [0.1, 0.2, 0.3, 0.4] + [0.1] * 12 + [0.9]
    out = alerts.failure_rate_zscore(_series(spark, rates)).orderBy("window_start").collect()
    assert out[0].baseline_n == 0 and out[0].baseline_mean is None and out[0].z is None
    assert out[2].baseline_n == 2 and out[2].z is None
    last = out[-1]
    assert last.baseline_n == 12 and last.z is None
    prev = out[3]
    mean = (0.1 + 0.2 + 0.3) / 3
    std = (sum((x - mean) ** 2 for x in (0.1, 0.2, 0.3)) / 3) ** 0.5
    assert abs(prev.z - (0.4 - mean) / std) < 1e-9


def test_upsert_is_order_insensitive_and_idempotent(spark):
    rows = [
        _log_row(total_payments=n, _loaded_at=dt.datetime(2024, 1, 1, 0, m), batch_id=m, window_start=dt.datetime(2024, 1, 1, 0, 5 * k))
        for k in range(3)
        for n, m in [(1, 6), (4, 9), (2, 7)]
    ]
    df = spark.createDataFrame(rows)
    parts = [df.filter(F.col("batch_id") == b) for b in (6, 7, 9)]
    expected = sorted(tuple(r) for r in snapshot.newest_version(df, snapshot.GATEWAY_KEY).collect())
    for order in ([0, 1, 2], [2, 0, 1], [1, 2, 2, 0, 0]):
        current = None
        for i in order:
            current = snapshot.merge_into_snapshot(current, parts[i], snapshot.GATEWAY_KEY)
        assert sorted(tuple(r) for r in current.collect()) == expected


def test_decimal_total_is_exact_before_the_double(spark):
    vals = [payment(event_id=f"d{i}", amount=0.1) for i in range(3)]
    out = metrics.window_metrics(on_time(spark, vals), amount_as_double=False).collect()[0]
    assert out.total_amount == decimal.Decimal("0.30")

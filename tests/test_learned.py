"""Learned jobs meet their quality bounds on held-out data."""

import math

from pyspark.sql import functions as F

from paysentinel.operators import models
from paysentinel.plans import learned, metrics, payments
from paysentinel.sources.tables import read_incidents


def _auc(pairs):
    """Area under the ROC curve from (score, label) pairs, by ranks (ties share the mean rank)."""
    pairs = sorted(pairs)
    ranks, i = [0.0] * len(pairs), 0
    while i < len(pairs):
        j = i
        while j + 1 < len(pairs) and pairs[j + 1][0] == pairs[i][0]:
            j += 1
        for k in range(i, j + 1):
            ranks[k] = (i + j) / 2 + 1
        i = j + 1
    pos = sum(1 for _, y in pairs if y == 1)
    neg = len(pairs) - pos
    return (sum(r for r, (_, y) in zip(ranks, pairs) if y == 1) - pos * (pos + 1) / 2) / (pos * neg)


def test_outage_scores_rank_incident_windows_first(spark, sf001):
    folder = sf001
    scores = learned.outage_detector(spark, folder)
    known = F.col("gateway").isin("stripe", "paypal", "mercadopago")
    windows = metrics.gateway_metrics_5min(spark, folder).filter(known).select("window_start", "window_end", "gateway", "total_payments", "failure_rate")
    labelled = models.incident_labels(windows, read_incidents(spark, folder)).drop("failure_rate")
    rows = scores.join(labelled, ["window_start", "gateway"]).filter(F.col("total_payments") >= 20).collect()
    assert all(0.0 <= r.score <= 1.0 for r in rows)
    assert {r.label for r in rows} == {0.0, 1.0}
    assert _auc([(r.score, int(r.label)) for r in rows]) >= 0.9
    assert scores.count() == windows.count()


def test_failure_model_beats_the_base_rate(spark, sf001):
    scored = learned.payment_failure_model(spark, sf001)
    rows = payments.payments_deduplicated(spark, sf001).select(
        "kafka_partition", "kafka_offset", "event_timestamp", (F.col("status") == "failure").cast("int").alias("y")
    )
    cutoff = learned.instant(metrics.REPORT_DAY, learned.HOLDOUT_HOUR)
    train = rows.filter(F.col("event_timestamp") < cutoff).collect()
    base = sum(r.y for r in train) / len(train)
    test = scored.join(rows, ["kafka_partition", "kafka_offset"]).collect()
    assert len(test) == rows.filter(F.col("event_timestamp") >= cutoff).count()

    def loss(p, y):
        p = min(max(p, 1e-15), 1 - 1e-15)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))

    model_loss = sum(loss(r.p_failure, r.y) for r in test) / len(test)
    base_loss = sum(loss(base, r.y) for r in test) / len(test)
    assert model_loss <= 0.95 * base_loss


def test_forecast_covers_the_next_hour_for_every_gateway(spark, sf001):
    out = learned.failure_rate_forecast(spark, sf001).collect()
    gateways = {r.gateway for r in out}
    assert len(out) == 12 * len(gateways)
    assert all(0.0 <= r.forecast_rate <= 1.0 for r in out)
    assert {r.step for r in out} == set(range(1, 13))


def test_forecast_beats_naive_baselines_on_held_out_hours(spark, sf001):
    from paysentinel.plans import serving

    latest = serving.gateway_metrics_latest(spark, sf001).filter(F.col("gateway").isin("stripe", "paypal", "mercadopago"))
    actual = {(r.gateway, r.window_start): r.failure_rate for r in latest.collect()}
    errors = {"forecast": [], "last": [], "mean": []}
    for cut in ["2026-03-09 23:00:00", "2026-03-09 12:00:00", "2026-03-08 06:00:00", "2026-03-06 18:00:00"]:
        history = latest.filter(F.col("window_start") < F.lit(cut).cast("timestamp"))
        rows = history.collect()
        by_gw = {}
        for r in rows:
            by_gw.setdefault(r.gateway, []).append((r.window_start, r.failure_rate))
        for f in models.failure_rate_forecast(history).collect():
            key = (f.gateway, f.window_start)
            if key not in actual:
                continue
            series = sorted(by_gw[f.gateway])
            errors["forecast"].append(abs(f.forecast_rate - actual[key]))
            errors["last"].append(abs(series[-1][1] - actual[key]))
            errors["mean"].append(abs(sum(v for _, v in series) / len(series) - actual[key]))
    mae = {k: sum(v) / len(v) for k, v in errors.items()}
    assert len(errors["forecast"]) > 100
    assert mae["forecast"] < mae["last"] and mae["forecast"] <= mae["mean"]

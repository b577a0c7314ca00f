"""Score alerts and payments against the operators' incident log.

The incident log is a small operator-kept table.  It is broadcast only after
its size is checked (``small_side``); past the limit the joins fall back to
ordinary shuffle joins keyed by gateway.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysentinel.functions.timeparse import seconds_between

# Largest incident log that is broadcast to every task.
BROADCAST_INCIDENT_ROWS = 100_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_INCIDENT_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows (checked with a bounded count)."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def overlaps(start: Column, end: Column, inc_start: Column, inc_end: Column) -> Column:
    """[start, end) intersects [inc_start, inc_end); a null inc_end means the incident is still open."""
    return (start < F.coalesce(inc_end, F.lit("9999-12-31 00:00:00").cast("timestamp"))) & (end > inc_start)


def _alert_incident_pairs(incidents: DataFrame, alerts: DataFrame) -> DataFrame:
    inc = small_side(incidents.select("incident_id", F.col("gateway").alias("_ig"), "started_at", "ended_at", "detected_at"))
    a = alerts.select("gateway", "window_start", "window_end")
    cond = (F.col("gateway") == F.col("_ig")) & overlaps(
        F.col("window_start"), F.col("window_end"), F.col("started_at"), F.col("ended_at")
    )
    return a.join(inc, cond, "inner")


def incident_alert_lead(incidents: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per incident: overlapping alerts, the first one's start and its lead over detection."""
    pairs = _alert_incident_pairs(incidents, alerts)
    per_incident = pairs.groupBy("incident_id").agg(
        F.count(F.lit(1)).alias("alert_windows"),
        F.min(F.struct("window_start", "window_end")).alias("_first"),
    )
    base = incidents.select("incident_id", "gateway", "detected_at")
    joined = base.join(per_incident, "incident_id", "left")
    return joined.select(
        "incident_id",
        "gateway",
        F.coalesce(F.col("alert_windows"), F.lit(0)).cast("long").alias("alert_windows"),
        F.col("_first.window_start").alias("first_alert_start"),
        seconds_between(F.col("detected_at"), F.col("_first.window_end")).alias("lead_seconds"),
    )


def alert_incident_match(incidents: DataFrame, alerts: DataFrame) -> DataFrame:
    """Precision and recall of the alerts against the incident log, per gateway."""
    pairs = _alert_incident_pairs(incidents, alerts)
    true_alerts = pairs.select("gateway", "window_start").distinct().groupBy("gateway").agg(
        F.count(F.lit(1)).alias("true_alerts")
    )
    caught = pairs.select(F.col("_ig").alias("gateway"), "incident_id").distinct().groupBy("gateway").agg(
        F.count(F.lit(1)).alias("caught")
    )
    n_alerts = alerts.groupBy("gateway").agg(F.count(F.lit(1)).alias("alerts"))
    n_incidents = incidents.groupBy("gateway").agg(F.count(F.lit(1)).alias("incidents"))
    joined = (
        n_alerts.join(n_incidents, "gateway", "full_outer")
        .join(true_alerts, "gateway", "left")
        .join(caught, "gateway", "left")
    )
    z = F.lit(0).cast("long")
    alerts_n = F.coalesce(F.col("alerts"), z)
    inc_n = F.coalesce(F.col("incidents"), z)
    true_n = F.coalesce(F.col("true_alerts"), z)
    caught_n = F.coalesce(F.col("caught"), z)
    return joined.select(
        "gateway",
        alerts_n.alias("alerts"),
        true_n.alias("true_alerts"),
        inc_n.alias("incidents"),
        caught_n.alias("caught"),
        F.when(alerts_n > 0, true_n / alerts_n).alias("precision"),
        F.when(inc_n > 0, caught_n / inc_n).alias("recall"),
    )


def gateway_incident_impact(incidents: DataFrame, on_time: DataFrame) -> DataFrame:
    """Payments touched by each incident, their failure rate, and the gateway's rate outside incidents.

    The payments are never shuffled for the join: the checked-small incident
    log is broadcast, each payment meets only its gateway's incidents, and
    the counts are partial aggregates.
    """
    inc = small_side(incidents.select("incident_id", F.col("gateway").alias("_ig"), "started_at", "ended_at"))
    p = on_time.select("gateway", "event_timestamp", (F.col("status") == "failure").alias("_failed"))
    during = (F.col("gateway") == F.col("_ig")) & (F.col("event_timestamp") >= F.col("started_at")) & (
        F.col("event_timestamp") < F.coalesce(F.col("ended_at"), F.lit("9999-12-31 00:00:00").cast("timestamp"))
    )
    touched = p.join(inc, during, "inner").groupBy("incident_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("_failed")).alias("failures")
    )
    outside = p.join(inc, during, "left_anti").groupBy("gateway").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("_failed")).alias("_f")
    )
    base = incidents.select("incident_id", "gateway")
    joined = base.join(touched, "incident_id", "left").join(outside, "gateway", "left")
    attempts = F.coalesce(F.col("attempts"), F.lit(0)).cast("long")
    failures = F.coalesce(F.col("failures"), F.lit(0)).cast("long")
    return joined.select(
        "incident_id",
        "gateway",
        attempts.alias("attempts"),
        failures.alias("failures"),
        F.when(attempts > 0, failures / attempts).alias("failure_rate"),
        F.when(F.col("_n") > 0, F.col("_f") / F.col("_n")).alias("baseline_rate"),
    )


def _hour_buckets(start: Column, end: Column) -> Column:
    """Epoch-aligned hour starts (microseconds) covering [start, end)."""
    hour = F.lit(3600 * 1_000_000)
    first = F.unix_micros(start) - F.pmod(F.unix_micros(start), hour)
    last = F.unix_micros(end) - F.lit(1)
    return F.sequence(first, last - F.pmod(last, hour), hour)


def gateway_failover_shift(incidents: DataFrame, on_time: DataFrame, lookback_seconds: int = 3600) -> DataFrame:
    """How each gateway's share of payments moved during each incident, against the hour before it.

    Per incident and gateway: payments in ``[started_at - lookback, started_at)``
    and in ``[started_at, ended_at)`` (open incidents run to the last payment, or end as they start if that was before),
    each gateway's share of all payments in both spans, and the change.  The
    time-range join is an equi-join on hour buckets: the (checked-small)
    incident spans are cut into hours, so each payment meets only the
    incidents around its own hour.
    """
    # A payment stamped far in the future must not stretch an open incident over years of hours.
    latest = F.timestamp_micros(F.unix_micros(F.max("ingest_ts")) + F.lit(2 * 86_400 * 1_000_000))
    last_ts = on_time.agg(F.least(F.max("event_timestamp"), latest)).scalar()
    spans = incidents.select(
        "incident_id",
        F.col("gateway").alias("incident_gateway"),
        F.timestamp_micros(F.unix_micros("started_at") - F.lit(lookback_seconds * 1_000_000)).alias("_from"),
        "started_at",
        F.greatest("started_at", F.coalesce(F.col("ended_at"), F.timestamp_micros(F.unix_micros(last_ts) + F.lit(1)))).alias("_to"),
    )
    buckets = small_side(spans.select("*", F.explode(_hour_buckets(F.col("_from"), F.col("_to"))).alias("_hour")))
    p = on_time.select(
        "gateway",
        "event_timestamp",
        (F.unix_micros("event_timestamp") - F.pmod(F.unix_micros("event_timestamp"), F.lit(3600 * 1_000_000))).alias("_hour"),
    )
    hits = p.join(buckets, "_hour").filter((F.col("event_timestamp") >= F.col("_from")) & (F.col("event_timestamp") < F.col("_to")))
    during = F.col("event_timestamp") >= F.col("started_at")
    counts = hits.groupBy("incident_id", "incident_gateway", "gateway").agg(
        F.count_if(~during).alias("payments_before"), F.count_if(during).alias("payments_during")
    )
    per_incident = Window.partitionBy("incident_id")
    before_total = F.sum("payments_before").over(per_incident)
    during_total = F.sum("payments_during").over(per_incident)
    share_before = F.when(before_total > 0, F.col("payments_before") / before_total)
    share_during = F.when(during_total > 0, F.col("payments_during") / during_total)
    return counts.select(
        "incident_id",
        "incident_gateway",
        "gateway",
        "payments_before",
        "payments_during",
        share_before.alias("share_before"),
        share_during.alias("share_during"),
        (share_during - share_before).alias("share_shift"),
    )

"""Data-quality, traffic and incident reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentinel.operators import incidents as inc
from paysentinel.operators import reports as rep
from paysentinel.operators import sketches
from paysentinel.plans import metrics as metric_plans
from paysentinel.plans import payments as pay
from paysentinel.plans import serving
from paysentinel.session import materialize
from paysentinel.sources.tables import read_incidents


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Event ids delivered more than once, with delivery counts and spread."""
    return rep.duplicate_deliveries(pay.decoded(spark, folder))


def top_retry_orders(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The orders with the most distinct payment attempts."""
    valid = materialize(pay.payments_valid(spark, folder).select("order_id", "event_id", "status", "gateway", "event_timestamp"))
    return rep.top_retry_orders(valid, k)


def order_attempt_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: attempts by status, first and last attempt, last status and gateway."""
    return rep.order_attempt_history(pay.payments_deduplicated(spark, folder))


def invalid_cause_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid records counted by the first reason they fail."""
    return rep.invalid_cause_breakdown(pay.payments_invalid(spark, folder))


def unexpected_payload_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level payload member names outside the payment contract (schema drift)."""
    return rep.unexpected_payload_keys(pay.decoded(spark, folder))


def unknown_value_report(spark: SparkSession, folder: str) -> DataFrame:
    """Status, gateway and currency values outside their vocabularies among valid payments."""
    return rep.unknown_value_report(pay.payments_valid(spark, folder))


def future_dated_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Valid payments stamped more than two minutes ahead of their arrival."""
    return rep.future_dated(pay.payments_valid(spark, folder))


def payment_id_reuse(spark: SparkSession, folder: str) -> DataFrame:
    """Payment ids seen under two or more event ids."""
    valid = materialize(pay.payments_valid(spark, folder).select("payment_id", "event_id", "order_id", "event_timestamp"))
    return rep.payment_id_reuse(valid)


def partition_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition and arrival hour: records by route and the worst arrival delay."""
    return rep.partition_lateness(pay.payment_routes(spark, folder))


def rejection_rate_5min(spark: SparkSession, folder: str) -> DataFrame:
    """Share of records rejected as invalid or late per 5-minute window."""
    return rep.rejection_rate(pay.payment_routes(spark, folder))


def failure_reason_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Failed on-time payments per window, gateway and failure reason, with shares."""
    return rep.failure_reason_breakdown(pay.payments_on_time(spark, folder))


def gateway_volume_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each gateway's share of payments and amount per 5-minute window."""
    return rep.gateway_volume_share(metric_plans.gateway_metrics_5min(spark, folder))


def gateway_silence_windows(spark: SparkSession, folder: str, day: dt.date = metric_plans.REPORT_DAY) -> DataFrame:
    """Windows of the payment day (by default the day holding the most payments) where a known gateway is silent."""
    return rep.silence_windows(metric_plans.gateway_metrics_5min(spark, folder), spark, day)


def gateway_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The current 5-minute snapshot rolled up per UTC day and gateway."""
    return rep.gateway_daily_summary(serving.gateway_metrics_latest(spark, folder))


def payment_attempt_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's attempts grouped into sessions split by 30 minutes of inactivity."""
    return rep.payment_attempt_sessions(pay.payments_deduplicated(spark, folder))


def arrival_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated 50th, 90th and 99th percentile of arrival delay per gateway."""
    return sketches.arrival_delay_quantiles(pay.payments_valid(spark, folder))


def amount_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated amount percentiles per gateway and currency among on-time payments."""
    return sketches.amount_quantiles(pay.payments_on_time(spark, folder))


def hot_orders_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids carrying at least 1% of all payment records, from bounded-memory summaries."""
    decoded = pay.decoded(spark, folder).filter(F.col("order_id").isNotNull())
    return sketches.heavy_hitters(decoded, "order_id", phi=0.01, epsilon=0.001)


def incident_alert_lead(spark: SparkSession, folder: str) -> DataFrame:
    """Per incident: overlapping alerts, the first one and its lead over detection."""
    return inc.incident_alert_lead(read_incidents(spark, folder), serving.failure_alerts(spark, folder))


def alert_incident_match(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall of the failure alerts against the incident log, per gateway."""
    return inc.alert_incident_match(read_incidents(spark, folder), serving.failure_alerts(spark, folder))


def gateway_incident_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Payments each incident touched, their failure rate and the gateway's rate outside incidents."""
    on_time = materialize(pay.payments_on_time(spark, folder).select("gateway", "event_timestamp", "status"))
    return inc.gateway_incident_impact(read_incidents(spark, folder), on_time)


def gateway_failover_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Per incident, each gateway's share of on-time payments during it against the hour before."""
    on_time = materialize(pay.payments_on_time(spark, folder).select("gateway", "event_timestamp", "ingest_ts"))
    return inc.gateway_failover_shift(read_incidents(spark, folder), on_time)

"""Learned monitor jobs: outage scoring, failure prediction and rate forecasting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from paysentinel.operators import models
from paysentinel.plans.metrics import REPORT_DAY, gateway_metrics_5min
from paysentinel.plans.payments import payments_deduplicated
from paysentinel.plans.serving import gateway_metrics_latest
from paysentinel.session import materialize
from paysentinel.sources.tables import read_incidents

# The failure model trains on the payment day up to this hour and scores the rest of it.
HOLDOUT_HOUR = 18


def instant(day: dt.date, hour: int = 0) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(hour), dt.timezone.utc)


def outage_detector(spark: SparkSession, folder: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Score each gateway window of the payments for being part of an outage.

    Trains on the logged windows before ``day``, labelled by incident overlap.
    """
    # The history is read by the labels, the scaler and the fit: reduce the log once.
    return models.outage_detector(
        materialize(gateway_metrics_latest(spark, folder), "metric_history"), read_incidents(spark, folder), gateway_metrics_5min(spark, folder), instant(day)
    )


def payment_failure_model(spark: SparkSession, folder: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Train on the payments before 18:00 UTC of ``day`` and score each later payment's failure probability."""
    columns = ["kafka_partition", "kafka_offset", "event_timestamp", "order_id", "payment_id", "gateway", "currency", "amount", "status"]
    # Fitting reads the rows several times (indexers, encoder, optimizer, scoring): decode them once.
    return models.payment_failure_model(materialize(payments_deduplicated(spark, folder).select(*columns)), instant(day, HOLDOUT_HOUR))


def failure_rate_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each gateway's failure rate for the hour after the log ends."""
    return models.failure_rate_forecast(gateway_metrics_latest(spark, folder))

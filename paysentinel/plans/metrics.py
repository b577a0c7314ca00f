"""Windowed metric jobs over the on-time payments and the dead letters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentinel.operators import changelog, metrics
from paysentinel.plans.payments import dead_letters, payments_on_time

#: Day of payments that daily jobs report on unless they are given another.
REPORT_DAY = dt.date(2026, 3, 9)


def gateway_metrics_5min(spark: SparkSession, folder: str) -> DataFrame:
    """Payments, successes, failures, amount, mean amount and failure rate per 5 minutes and gateway."""
    return metrics.window_metrics(payments_on_time(spark, folder), metrics.FIVE_MINUTES)


def gateway_metrics_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """The six gateway metrics over one-hour event-time windows."""
    return metrics.window_metrics(payments_on_time(spark, folder), metrics.ONE_HOUR)


def gateway_metrics_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """The six gateway metrics over 10-minute windows starting every 5 minutes."""
    return metrics.sliding_window_metrics(payments_on_time(spark, folder), 600, 300)


def gateway_currency_metrics_5min(spark: SparkSession, folder: str) -> DataFrame:
    """Gateway metrics split by currency, so amounts are summed within one currency; exact decimal total."""
    m = metrics.window_metrics(
        payments_on_time(spark, folder), metrics.FIVE_MINUTES, ["gateway", "currency"], amount_as_double=False
    )
    return m.select(
        "window_start",
        "gateway",
        "currency",
        "total_payments",
        "successful_payments",
        "failed_payments",
        F.col("total_amount").cast("decimal(38,2)").alias("total_amount"),
        "avg_amount",
        "failure_rate",
    )


def dead_letter_metrics_5min(spark: SparkSession, folder: str) -> DataFrame:
    """Dead letters per 5-minute window (event time, else arrival time) and reason."""
    return metrics.dead_letter_counts(dead_letters(spark, folder), metrics.FIVE_MINUTES)


def gateway_metrics_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """The gateway metrics replayed as a per-minute micro-batch changelog of cumulative versions."""
    return changelog.gateway_changelog(payments_on_time(spark, folder))


def dead_letter_metrics_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """The dead-letter counts replayed as a per-minute micro-batch changelog."""
    return changelog.dead_letter_changelog(dead_letters(spark, folder))

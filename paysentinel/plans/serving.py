"""Dashboard jobs over the stored metric changelogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysentinel.operators import alerts, snapshot
from paysentinel.session import configure
from paysentinel.sources.tables import read_dead_letter_log, read_gateway_log


def gateway_log(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_gateway_log(spark, folder)


def dead_letter_log(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_dead_letter_log(spark, folder)


def gateway_metrics_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of each (window, gateway) in the stored gateway changelog."""
    latest = snapshot.newest_version(gateway_log(spark, folder), snapshot.GATEWAY_KEY)
    return latest.select(
        "window_start",
        "window_end",
        "gateway",
        "total_payments",
        "successful_payments",
        "failed_payments",
        "total_amount",
        "avg_amount",
        "failure_rate",
        "_loaded_at",
        "batch_id",
    )


def dead_letter_metrics_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of each (window, reason) in the stored dead-letter changelog."""
    latest = snapshot.newest_version(dead_letter_log(spark, folder), snapshot.DEAD_LETTER_KEY)
    return latest.select("window_start", "window_end", "reason", "event_count", "_loaded_at", "batch_id")


def metrics_lookback(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Changelog rows of windows starting within 30 minutes before ``as_of`` (default: the last load)."""
    return snapshot.lookback(gateway_log(spark, folder), as_of)


def series_failure_rate(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Dashboard series of failure rate per recent window, one column per known gateway."""
    return snapshot.gateway_series(gateway_log(spark, folder), "failure_rate", as_of)


def series_amount(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Dashboard series of amount processed per recent window, one column per known gateway."""
    return snapshot.gateway_series(gateway_log(spark, folder), "total_amount", as_of)


def series_payments(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Dashboard series of payment counts per recent window, one column per known gateway."""
    return snapshot.gateway_series(gateway_log(spark, folder), "total_payments", as_of)


def series_dead_letters(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Dashboard series of dead-letter counts per recent window, one column per reason."""
    return snapshot.dead_letter_series(dead_letter_log(spark, folder), as_of)


def failure_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Each current gateway window banded ok, warning or critical by its failure rate."""
    return alerts.failure_bands(gateway_metrics_latest(spark, folder))


def failure_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Current gateway windows in the warning or critical band."""
    return alerts.failure_alerts(gateway_metrics_latest(spark, folder))


def failure_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive non-ok windows per gateway, merged into episodes."""
    return alerts.failure_episodes(failure_bands(spark, folder))


def failure_rate_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Each window's failure rate scored against the same gateway's previous hour."""
    return alerts.failure_rate_zscore(gateway_metrics_latest(spark, folder))


def failure_rate_ewma(spark: SparkSession, folder: str) -> DataFrame:
    """Exponentially weighted moving average of each gateway's failure rate."""
    return alerts.failure_rate_ewma(gateway_metrics_latest(spark, folder))


def failure_rate_cusum(spark: SparkSession, folder: str) -> DataFrame:
    """One-sided CUSUM change detector on each gateway's failure rate, reset after each alarm."""
    return alerts.failure_rate_cusum(gateway_metrics_latest(spark, folder))

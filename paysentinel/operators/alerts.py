"""Failure bands, alerts and change detectors over the gateway snapshot."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysentinel.functions.bands import CRITICAL, CRITICAL_RATE, WARNING, WARNING_RATE, failure_band
from paysentinel.functions.timeparse import MICROS_PER_SECOND

BAND_COLUMNS = ["window_start", "window_end", "gateway", "total_payments", "failed_payments", "failure_rate", "band"]


def failure_bands(latest: DataFrame, warning: float = WARNING_RATE, critical: float = CRITICAL_RATE) -> DataFrame:
    return latest.select(
        "window_start",
        "window_end",
        "gateway",
        "total_payments",
        "failed_payments",
        "failure_rate",
        failure_band(F.col("failure_rate"), warning, critical).alias("band"),
    )


def failure_alerts(
    latest: DataFrame, warning: float = WARNING_RATE, critical: float = CRITICAL_RATE, min_payments: int = 1
) -> DataFrame:
    """Windows whose newest failure rate is at least ``warning`` and that hold ``min_payments`` rows."""
    hits = latest.filter((F.col("failure_rate") >= F.lit(warning)) & (F.col("total_payments") >= F.lit(min_payments)))
    band = F.when(F.col("failure_rate") >= F.lit(critical), F.lit(CRITICAL)).otherwise(F.lit(WARNING))
    return hits.select(
        "window_start", "window_end", "gateway", "total_payments", "failed_payments", "failure_rate", band.alias("band")
    )


def failure_episodes(bands: DataFrame, step_seconds: int = 300) -> DataFrame:
    """Merge runs of consecutive non-ok windows per gateway into episodes.

    Gaps-and-islands: among non-ok windows, ``window index - row number`` is
    constant exactly along a run of windows ``step`` apart.  The ranking window
    is partitioned by gateway and sees one row per window, not per payment.
    """
    hot = bands.filter(F.col("band") != "ok")
    index = F.floor(F.unix_micros("window_start") / F.lit(step_seconds * MICROS_PER_SECOND))
    order = Window.partitionBy("gateway").orderBy("window_start")
    islands = hot.withColumn("_island", index - F.row_number().over(order))
    return islands.groupBy("gateway", "_island").agg(
        F.min("window_start").alias("episode_start"),
        F.max("window_end").alias("episode_end"),
        F.count(F.lit(1)).alias("windows"),
        F.max("failure_rate").alias("worst_rate"),
        F.sum("total_payments").alias("payments"),
        F.sum("failed_payments").alias("failed"),
        F.max(F.col("band") == "critical").alias("critical"),
    ).drop("_island")


def failure_rate_zscore(latest: DataFrame, baseline_seconds: int = 3600, min_baseline: int = 3) -> DataFrame:
    """Z-score of each window's rate against the same gateway's windows in the preceding hour."""
    t = F.unix_micros("window_start")
    frame = (
        Window.partitionBy("gateway")
        .orderBy(t)
        .rangeBetween(-baseline_seconds * MICROS_PER_SECOND, -1)
    )
    scored = latest.select(
        "window_start",
        "gateway",
        "failure_rate",
        F.count("failure_rate").over(frame).alias("baseline_n"),
        F.avg("failure_rate").over(frame).alias("baseline_mean"),
        F.stddev_pop("failure_rate").over(frame).alias("baseline_std"),
    )
    z = F.when(
        (F.col("baseline_n") >= F.lit(min_baseline)) & (F.col("baseline_std") != 0),
        (F.col("failure_rate") - F.col("baseline_mean")) / F.col("baseline_std"),
    )
    return scored.select(
        "window_start",
        "gateway",
        "failure_rate",
        "baseline_n",
        F.when(F.col("baseline_n") > 0, F.col("baseline_mean")).alias("baseline_mean"),
        F.when(F.col("baseline_n") > 0, F.col("baseline_std")).alias("baseline_std"),
        z.alias("z"),
    )


def _ewma_group(alpha: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("window_start")
        pdf["ewma"] = pdf["failure_rate"].ewm(alpha=alpha, adjust=False).mean()
        return pdf[["window_start", "gateway", "failure_rate", "ewma"]]

    return run


def failure_rate_ewma(latest: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Exponentially weighted moving average of each gateway's rate over successive windows.

    The recurrence is sequential along time, so it runs per gateway in
    pandas; a group is one gateway's window history (one row per 5 minutes),
    which grows with the time span covered, not with payment volume.
    """
    rows = latest.select("window_start", "gateway", "failure_rate")
    return rows.groupBy("gateway").applyInPandas(
        _ewma_group(alpha), "window_start timestamp, gateway string, failure_rate double, ewma double"
    )


def _cusum_group(target: float, slack: float, threshold: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("window_start")
        s = 0.0
        sums, alarms = [], []
        for rate in pdf["failure_rate"].to_numpy():
            c = max(0.0, s + rate - target - slack)
            alarm = c > threshold
            sums.append(c)
            alarms.append(alarm)
            s = 0.0 if alarm else c
        pdf["cusum"] = sums
        pdf["alarm"] = alarms
        return pdf[["window_start", "gateway", "failure_rate", "cusum", "alarm"]]

    return run


def failure_rate_cusum(latest: DataFrame, target: float = 0.15, slack: float = 0.05, threshold: float = 0.5) -> DataFrame:
    """One-sided CUSUM of each gateway's rate that resets after every alarm."""
    rows = latest.select("window_start", "gateway", "failure_rate")
    return rows.groupBy("gateway").applyInPandas(
        _cusum_group(target, slack, threshold),
        "window_start timestamp, gateway string, failure_rate double, cusum double, alarm boolean",
    )

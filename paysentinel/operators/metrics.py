"""Windowed gateway metrics and dead-letter counts.

All measures are algebraic (counts and an exact decimal sum), so Spark
computes them with a partial aggregate in each map task and shuffles only one
row per (window, key) and task: a hot gateway costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentinel.functions.timeparse import MICROS_PER_SECOND, bucket_start

FIVE_MINUTES = 300
ONE_HOUR = 3600

METRIC_COLUMNS = [
    "total_payments",
    "successful_payments",
    "failed_payments",
    "total_amount",
    "avg_amount",
    "failure_rate",
]


def partial_measures() -> list[Column]:
    """Additive pieces of the six metrics."""
    return [
        F.count(F.lit(1)).alias("total_payments"),
        F.count_if(F.col("status") == "success").alias("successful_payments"),
        F.count_if(F.col("status") == "failure").alias("failed_payments"),
        F.sum("amount").alias("amount_sum"),
    ]


def merge_measures() -> list[Column]:
    """Re-aggregate additive pieces (for sliding windows and rollups)."""
    return [
        F.sum("total_payments").alias("total_payments"),
        F.sum("successful_payments").alias("successful_payments"),
        F.sum("failed_payments").alias("failed_payments"),
        F.sum("amount_sum").alias("amount_sum"),
    ]


def finish_measures(amount_as_double: bool = True) -> list[Column]:
    """The six published metrics from the additive pieces.

    The amount is summed exactly in decimal, then converted to double, and the
    mean and rate divide after the aggregate.
    """
    total = F.col("amount_sum").cast("double") if amount_as_double else F.col("amount_sum")
    return [
        F.col("total_payments"),
        F.col("successful_payments"),
        F.col("failed_payments"),
        total.alias("total_amount"),
        F.try_divide(F.col("amount_sum").cast("double"), F.col("total_payments").cast("double")).alias("avg_amount"),
        F.try_divide(F.col("failed_payments").cast("double"), F.col("total_payments").cast("double")).alias(
            "failure_rate"
        ),
    ]


def window_bounds(ts: Column, seconds: int) -> list[Column]:
    start = bucket_start(ts, seconds)
    return [
        start.alias("window_start"),
        F.timestamp_micros(F.unix_micros(start) + F.lit(seconds * MICROS_PER_SECOND)).alias("window_end"),
    ]


def windowed_pieces(payments: DataFrame, seconds: int, keys: list[str]) -> DataFrame:
    """Additive pieces per epoch-aligned event-time window and ``keys``."""
    framed = payments.select(*window_bounds(F.col("event_timestamp"), seconds), *keys, "status", "amount")
    return framed.groupBy("window_start", "window_end", *keys).agg(*partial_measures())


def window_metrics(
    payments: DataFrame, seconds: int = FIVE_MINUTES, keys: list[str] | None = None, amount_as_double: bool = True
) -> DataFrame:
    """The six gateway metrics per tumbling window and key; empty groups give no row."""
    keys = ["gateway"] if keys is None else keys
    pieces = windowed_pieces(payments, seconds, keys)
    return pieces.select("window_start", "window_end", *keys, *finish_measures(amount_as_double))


def sliding_window_metrics(
    payments: DataFrame, size_seconds: int = 600, slide_seconds: int = FIVE_MINUTES, keys: list[str] | None = None
) -> DataFrame:
    """The six metrics over windows of ``size`` starting at every ``slide`` boundary.

    Rows are first reduced to one row per slide-sized pane and key; each pane
    then feeds the ``size / slide`` windows that contain it.  The fan-out
    happens after the reduction, so its cost does not grow with the data.
    """
    if size_seconds % slide_seconds:
        raise ValueError("window size must be a multiple of the slide")
    keys = ["gateway"] if keys is None else keys
    panes = windowed_pieces(payments, slide_seconds, keys)
    n = size_seconds // slide_seconds
    offsets = F.array(*[F.lit(i * slide_seconds * MICROS_PER_SECOND) for i in range(n)])
    spread = panes.select(
        F.explode(offsets).alias("_offset"),
        "window_start",
        *keys,
        "total_payments",
        "successful_payments",
        "failed_payments",
        "amount_sum",
    ).withColumn("window_start", F.timestamp_micros(F.unix_micros("window_start") - F.col("_offset")))
    merged = spread.groupBy("window_start", *keys).agg(*merge_measures())
    return merged.select(
        "window_start",
        F.timestamp_micros(F.unix_micros("window_start") + F.lit(size_seconds * MICROS_PER_SECOND)).alias(
            "window_end"
        ),
        *keys,
        *finish_measures(),
    )


def dead_letter_counts(dead: DataFrame, seconds: int = FIVE_MINUTES, time_col: Column | None = None) -> DataFrame:
    """Dead letters per window and reason, placed at event time or, when unreadable, arrival time."""
    ts = F.coalesce(F.col("event_timestamp"), F.col("ingest_ts")) if time_col is None else time_col
    framed = dead.select(*window_bounds(ts, seconds), "reason")
    return framed.groupBy("window_start", "window_end", "reason").agg(F.count(F.lit(1)).alias("event_count"))

"""Replay metrics as a micro-batch changelog.

A streaming aggregate in update mode emits, at each trigger, the cumulative
totals of the keys that changed.  In batch the same table is rebuilt from the
landed records: each record belongs to the load bucket holding its arrival
time, the pieces are reduced per (key, bucket), and a running sum per key
turns them into cumulative versions.  The running window sees at most one
row per bucket of a key, never the raw records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysentinel.functions.timeparse import MICROS_PER_SECOND, bucket_start
from paysentinel.operators.metrics import FIVE_MINUTES, finish_measures, partial_measures, window_bounds

TRIGGER_SECONDS = 60


def load_stamps(bucket_col: str, trigger_seconds: int) -> list:
    """``_loaded_at`` (end of the load bucket) and ``batch_id`` (that end in whole minutes)."""
    loaded = F.timestamp_micros(F.unix_micros(bucket_col) + F.lit(trigger_seconds * MICROS_PER_SECOND))
    batch = F.floor(F.unix_micros(loaded) / F.lit(60 * MICROS_PER_SECOND)).cast("long")
    return [loaded.alias("_loaded_at"), batch.alias("batch_id")]


def gateway_changelog(
    on_time: DataFrame, seconds: int = FIVE_MINUTES, trigger_seconds: int = TRIGGER_SECONDS, keys: list[str] | None = None
) -> DataFrame:
    """Cumulative gateway metrics per (window, key) for every load bucket that changed it.

    ``_loaded_at`` is the bucket's end and ``batch_id`` that end in whole
    minutes since the epoch.
    """
    keys = ["gateway"] if keys is None else keys
    framed = on_time.select(
        *window_bounds(F.col("event_timestamp"), seconds),
        *keys,
        bucket_start(F.col("ingest_ts"), trigger_seconds).alias("_bucket"),
        "status",
        "amount",
    )
    pieces = framed.groupBy("window_start", "window_end", *keys, "_bucket").agg(*partial_measures())
    running = Window.partitionBy("window_start", *keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative = pieces.select(
        "window_start",
        "window_end",
        *keys,
        "_bucket",
        *[F.sum(c).over(running).alias(c) for c in ("total_payments", "successful_payments", "failed_payments", "amount_sum")],
    )
    return cumulative.select(
        "window_start", "window_end", *keys, *finish_measures(), *load_stamps("_bucket", trigger_seconds)
    )


def dead_letter_changelog(dead: DataFrame, seconds: int = FIVE_MINUTES, trigger_seconds: int = TRIGGER_SECONDS) -> DataFrame:
    """Cumulative dead-letter counts per (window, reason) for every load bucket that changed it."""
    ts = F.coalesce(F.col("event_timestamp"), F.col("ingest_ts"))
    framed = dead.select(
        *window_bounds(ts, seconds), "reason", bucket_start(F.col("ingest_ts"), trigger_seconds).alias("_bucket")
    )
    pieces = framed.groupBy("window_start", "window_end", "reason", "_bucket").agg(F.count(F.lit(1)).alias("n"))
    running = Window.partitionBy("window_start", "reason").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return pieces.select(
        "window_start",
        "window_end",
        "reason",
        F.sum("n").over(running).alias("event_count"),
        *load_stamps("_bucket", trigger_seconds),
    )

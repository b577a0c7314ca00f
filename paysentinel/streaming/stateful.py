"""Append-only stateful streams: first-arrival deduplication and closed-window alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentinel.functions.bands import CRITICAL, CRITICAL_RATE, WARNING, WARNING_RATE
from paysentinel.functions.contracts import ON_TIME
from paysentinel.operators.metrics import finish_measures
from paysentinel.session import ROCKSDB_STATE_STORE, start_with_state_partitions
from paysentinel.streaming.monitor import GATEWAY_DELAY, gateway_aggregate

DEDUP_DELAY = dt.timedelta(minutes=10)


def first_arrivals(routed: DataFrame, delay: dt.timedelta = DEDUP_DELAY) -> DataFrame:
    """One row per event_id among on-time records: the least (ingest_ts, kafka_partition, kafka_offset).

    Deliveries of an event id are gathered into a session window on arrival
    time with gap ``delay``; the session's minimum is emitted once the
    watermark passes its end, and its state is then dropped.  Sessions are
    merged inside each task before the shuffle, so an event id redelivered a
    huge number of times reaches the state store as a few partial rows.  A
    repeat arriving more than ``delay`` after the previous delivery opens a new
    session and survives as a second row; emitted rows are never withdrawn.
    """
    on_time = routed.filter(F.col("route") == ON_TIME).drop("route", "_count_ts")
    order = ["ingest_ts", "kafka_partition", "kafka_offset"]
    rest = [c for c in on_time.columns if c not in order and c != "event_id"]
    seconds = int(delay.total_seconds())
    sessions = (
        on_time.withColumn("_arrival", F.col("ingest_ts"))
        .withWatermark("_arrival", f"{seconds} seconds")
        .groupBy("event_id", F.session_window("_arrival", f"{seconds} seconds"))
        .agg(F.min(F.struct(*order, *rest)).alias("_first"))
    )
    return sessions.select(*[F.col(f"_first.{c}").alias(c) if c != "event_id" else F.col("event_id") for c in on_time.columns])


def closed_window_alerts(
    routed: DataFrame,
    warning: float = WARNING_RATE,
    critical: float = CRITICAL_RATE,
    min_payments: int = 1,
    delay: str = GATEWAY_DELAY,
) -> DataFrame:
    """One alert per gateway window whose final failure rate is at least ``warning``.

    The window aggregate runs in append mode: a window is emitted once, when
    the watermark passes its end plus ``delay``, so alerts are never repeated
    or withdrawn.
    """
    final = gateway_aggregate(routed, delay).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "gateway", *finish_measures()
    )
    hits = final.filter((F.col("failure_rate") >= F.lit(warning)) & (F.col("total_payments") >= F.lit(min_payments)))
    band = F.when(F.col("failure_rate") >= F.lit(critical), F.lit(CRITICAL)).otherwise(F.lit(WARNING))
    return hits.select(
        "window_start", "window_end", "gateway", "total_payments", "failed_payments", "failure_rate", band.alias("band")
    )


def start_append(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict,
    state_partitions: int | None = None,
    state_store: str | None = ROCKSDB_STATE_STORE,
):
    """Append a stream to Parquet exactly once (file sink with its own commit log).

    ``state_partitions`` sizes the state store of a stateful stream (default:
    the cluster's parallelism) and ``state_store`` picks its provider (default
    RocksDB, for keyed state that grows with traffic); both are fixed by the
    first start of a checkpoint.
    """
    spark = df.sparkSession
    parts = state_partitions or spark.sparkContext.defaultParallelism
    writer = (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger)
    )
    return start_with_state_partitions(spark, parts, writer.start, state_store)

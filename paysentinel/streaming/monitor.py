"""The streaming payment monitor: archive, dead letters and both metric changelogs.

Every job starts from a stream of topic records (broker or replayed files),
decodes and routes it with the batch operators, and keeps its own
checkpoint.  Routing in the stream adds the ``max_future`` rule: an event
time more than 2 minutes ahead of arrival is rejected as invalid, so a single
mis-stamped record cannot drag an event-time watermark forward and make the
aggregates drop good rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysentinel.functions.contracts import ON_TIME
from paysentinel.functions.timeparse import MICROS_PER_SECOND, utc_date
from paysentinel.operators import routing
from paysentinel.operators.decode import decode_payments
from paysentinel.operators.envelope import envelope
from paysentinel.operators.metrics import finish_measures, partial_measures
from paysentinel.session import start_with_state_partitions
from paysentinel.sources.sinks import changelog_writer, keyed_message_writer

TRIGGER = {"processingTime": "60 seconds"}
BACKFILL = {"availableNow": True}
# Event-time delay of the gateway aggregate: lateness bound plus max_future.
GATEWAY_DELAY = "4 minutes"
# Dead letters include records hours old; their counts keep windows open a day.
DEAD_LETTER_DELAY = "24 hours"
WINDOW = "5 minutes"
# State of the metric aggregates is one row per open window and key: a few tasks suffice.
METRIC_STATE_PARTITIONS = 8


@dataclass(frozen=True)
class MonitorLayout:
    """Where one deployment of the monitor keeps its outputs and checkpoints."""

    root: str

    @property
    def archive(self) -> str:
        return f"{self.root}/archive"

    @property
    def dead_letters(self) -> str:
        return f"{self.root}/dead_letters"

    @property
    def gateway_changelog(self) -> str:
        return f"{self.root}/gateway_metric_log"

    @property
    def dead_letter_changelog(self) -> str:
        return f"{self.root}/dead_letter_metric_log"

    def checkpoint(self, job: str) -> str:
        return f"{self.root}/checkpoints/{job}"


def routed_stream(
    messages: DataFrame, max_future_seconds: float = routing.MAX_FUTURE_SECONDS, spread: int | None = None
) -> DataFrame:
    """Decode and route a stream of payment records, with the stream's ``max_future`` rule.

    ``spread`` redistributes each micro-batch round-robin over that many tasks
    before decoding, for sources whose micro-batches arrive in few splits
    (a replayed export stored as large files); broker sources get the same
    effect from ``minPartitions``.
    """
    if spread:
        messages = messages.repartition(spread)
    routed = routing.with_route(decode_payments(messages), max_future_seconds=max_future_seconds)
    future = F.col("event_timestamp") > F.timestamp_micros(
        F.unix_micros("ingest_ts") + F.lit(int(max_future_seconds * MICROS_PER_SECOND))
    )
    # Dead letters are counted at event time unless it is unreadable or was rejected as future.
    count_ts = F.when(F.col("event_timestamp").isNull() | future, F.col("ingest_ts")).otherwise(F.col("event_timestamp"))
    return routed.withColumn("_count_ts", count_ts)


def _start(writer, trigger: dict, checkpoint: str, name: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint).trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def start_archive(routed: DataFrame, layout: MonitorLayout, trigger: dict = TRIGGER, name: str | None = None) -> StreamingQuery:
    """Append on-time payments to Parquet partitioned by event date, exactly once (file sink + checkpoint)."""
    rows = routed.filter(F.col("route") == ON_TIME).drop("route", "_count_ts")
    rows = rows.withColumn("event_date", utc_date(F.col("event_timestamp")))
    writer = rows.writeStream.format("parquet").option("path", layout.archive).partitionBy("event_date").outputMode("append")
    return _start(writer, trigger, layout.checkpoint("archive"), name)


def start_dead_letters(
    routed: DataFrame, layout: MonitorLayout, target=None, trigger: dict | None = None, name: str | None = None
) -> StreamingQuery:
    """Send every invalid or late record as a keyed JSON envelope, before any aggregate can drop it.

    ``target`` is a ``KafkaTopic`` or a folder; the folder transport keeps the
    record position and reason beside key and value.  With no trigger the
    query runs micro-batches back to back, so late rows leave as they arrive.
    """
    dead = routing.dead_letters(routed.drop("_count_ts"))
    messages = envelope(dead, keep=["kafka_partition", "kafka_offset", "reason"])
    writer = messages.writeStream.foreachBatch(keyed_message_writer(target or layout.dead_letters)).outputMode("append")
    writer = writer.option("checkpointLocation", layout.checkpoint("dead_letters"))
    if trigger:
        writer = writer.trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def finish_gateway(batch: DataFrame) -> DataFrame:
    return batch.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "gateway",
        *finish_measures(),
    )


def gateway_aggregate(routed: DataFrame, delay: str = GATEWAY_DELAY) -> DataFrame:
    on_time = routed.filter(F.col("route") == ON_TIME)
    return (
        on_time.withWatermark("event_timestamp", delay)
        .groupBy(F.window("event_timestamp", WINDOW), "gateway")
        .agg(*partial_measures())
    )


def start_gateway_metrics(
    routed: DataFrame,
    layout: MonitorLayout,
    trigger: dict = TRIGGER,
    delay: str = GATEWAY_DELAY,
    name: str | None = None,
    state_partitions: int | None = METRIC_STATE_PARTITIONS,
) -> StreamingQuery:
    """Keep 5-minute gateway metrics in state; append each micro-batch's changed windows to the changelog."""
    writer = gateway_aggregate(routed, delay).writeStream.outputMode("update").foreachBatch(
        changelog_writer(layout.gateway_changelog, finish_gateway)
    )
    return start_with_state_partitions(
        routed.sparkSession, state_partitions, lambda: _start(writer, trigger, layout.checkpoint("gateway_metrics"), name)
    )


def finish_dead_letters(batch: DataFrame) -> DataFrame:
    return batch.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "reason",
        F.col("event_count"),
    )


def dead_letter_aggregate(routed: DataFrame, delay: str = DEAD_LETTER_DELAY) -> DataFrame:
    dead = routed.filter(F.col("route") != ON_TIME).withColumnRenamed("route", "reason")
    return (
        dead.withWatermark("_count_ts", delay)
        .groupBy(F.window("_count_ts", WINDOW), "reason")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )


def start_dead_letter_metrics(
    routed: DataFrame,
    layout: MonitorLayout,
    trigger: dict = TRIGGER,
    delay: str = DEAD_LETTER_DELAY,
    name: str | None = None,
    state_partitions: int | None = METRIC_STATE_PARTITIONS,
) -> StreamingQuery:
    """Count dead letters per 5-minute window and reason; append changed counts to the changelog."""
    writer = dead_letter_aggregate(routed, delay).writeStream.outputMode("update").foreachBatch(
        changelog_writer(layout.dead_letter_changelog, finish_dead_letters)
    )
    return start_with_state_partitions(
        routed.sparkSession, state_partitions, lambda: _start(writer, trigger, layout.checkpoint("dead_letter_metrics"), name)
    )


ARCHIVE_COLUMNS = [
    "kafka_partition",
    "kafka_offset",
    "ingest_ts",
    "raw_payload",
    "event_id",
    "event_type",
    "event_timestamp",
    "payment_id",
    "order_id",
    "amount",
    "currency",
    "gateway",
    "status",
    "failure_reason",
    "event_date",
]

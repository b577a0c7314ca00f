"""Append both metric changelogs to named warehouse tables, from which dashboards read."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysentinel.operators.snapshot import DEAD_LETTER_KEY, GATEWAY_KEY, newest_version
from paysentinel.session import start_with_state_partitions
from paysentinel.sources.warehouse import WriteRows
from paysentinel.streaming import monitor

PAYMENT_METRICS, DEAD_LETTER_METRICS = "payment_metrics_5min", "dlq_metrics_5min"


def batch_appender(write: WriteRows, table: str, finish):
    """A ``foreachBatch`` function that hands a micro-batch's changed keys to ``write``; an empty one writes nothing."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if not batch.isEmpty():
                stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
                write(table, finish(batch).withColumns({"_loaded_at": F.current_timestamp(), "writer": F.lit(stream), "batch_id": F.lit(batch_id).cast("long")}))
        finally:
            batch.unpersist()

    return run


def start_warehouse_metrics(routed: DataFrame, write: WriteRows, checkpoints: str, trigger: dict = monitor.TRIGGER) -> list[StreamingQuery]:
    """Start the two metric streams; each resumes from its own folder under ``checkpoints``."""
    jobs = [
        (PAYMENT_METRICS, monitor.gateway_aggregate(routed), monitor.finish_gateway),
        (DEAD_LETTER_METRICS, monitor.dead_letter_aggregate(routed), monitor.finish_dead_letters),
    ]

    def start(table, aggregate, finish):
        writer = aggregate.writeStream.outputMode("update").foreachBatch(batch_appender(write, table, finish))
        return writer.option("checkpointLocation", f"{checkpoints}/{table}").trigger(**trigger).start()

    return [start_with_state_partitions(routed.sparkSession, monitor.METRIC_STATE_PARTITIONS, lambda job=job: start(*job)) for job in jobs]


def newest_metrics(payment_metrics: DataFrame, dead_letter_metrics: DataFrame) -> DataFrame:
    """The newest version of each key of both tables, in one set of columns."""
    payments = newest_version(payment_metrics, GATEWAY_KEY).select(
        F.lit(PAYMENT_METRICS).alias("target"), "window_start", "window_end", F.col("gateway").alias("member"), F.col("total_payments").alias("events"), "failed_payments", "total_amount"
    )
    dead = newest_version(dead_letter_metrics, DEAD_LETTER_KEY).select(
        F.lit(DEAD_LETTER_METRICS).alias("target"), "window_start", "window_end", F.col("reason").alias("member"), F.col("event_count").alias("events"),
        F.lit(None).cast("long").alias("failed_payments"), F.lit(None).cast("double").alias("total_amount"),
    )
    return payments.unionByName(dead)

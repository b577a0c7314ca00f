"""Run the streaming monitor over a landed payments topic and return its outputs.

Each function replays ``payment_messages`` of ``folder`` through one
streaming job (process-all-available trigger, as for a backfill), in a fresh
deployment folder under the cluster's ``spark.checkpoint.dir``, and reads the
job's output back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from paysentinel.session import configure, new_job_dir
from paysentinel.sources.streams import message_file_stream, table_stream
from paysentinel.sources.tables import PAYMENT_MESSAGES, read_messages
from paysentinel.sources.warehouse import catalog_tables
from paysentinel.streaming import compaction, monitor, results, warehouse


def _deploy(spark: SparkSession, folder: str, job: str):
    configure(spark)
    layout = monitor.MonitorLayout(new_job_dir(spark, job))
    spread = spark.sparkContext.defaultParallelism
    routed = monitor.routed_stream(table_stream(spark, folder, PAYMENT_MESSAGES), spread=spread)
    return layout, routed


def payment_archive_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the archive stream: on-time payments to event-date partitioned Parquet, exactly once."""
    layout, routed = _deploy(spark, folder, "payment_archive_stream")
    monitor.start_archive(routed, layout, monitor.BACKFILL).awaitTermination()
    return results.archive(spark, layout)


def payment_archive_compaction(spark: SparkSession, folder: str, batches: int = 6) -> DataFrame:
    """Archive the topic in several micro-batches by arrival time, merge the small files they leave, and read the archive back.

    Each micro-batch takes a file for every core, as decoding is CPU-heavy and a small file is read by one task.
    """
    configure(spark)
    files = spark.sparkContext.defaultParallelism
    layout = monitor.MonitorLayout(new_job_dir(spark, "payment_archive_compaction"))
    landed, compacted = f"{layout.root}/landed", f"{layout.root}/compacted_archive"
    read_messages(spark, folder).repartitionByRange(batches * files, "ingest_ts").write.parquet(landed)
    topic = message_file_stream(spark, landed, max_files_per_trigger=files)
    monitor.start_archive(monitor.routed_stream(topic), layout, monitor.BACKFILL).awaitTermination()
    compaction.compact_archive(spark, layout.archive, compacted)
    return compaction.read_compacted_archive(spark, layout.archive, compacted)


def dead_letter_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the dead-letter stream: every invalid or late record as a keyed envelope."""
    layout, routed = _deploy(spark, folder, "dead_letter_stream")
    monitor.start_dead_letters(routed, layout, trigger=monitor.BACKFILL).awaitTermination()
    return results.dead_letters(spark, layout)


def gateway_metrics_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the gateway metrics stream and return the newest version of each window and gateway."""
    layout, routed = _deploy(spark, folder, "gateway_metrics_stream")
    monitor.start_gateway_metrics(routed, layout, monitor.BACKFILL).awaitTermination()
    return results.gateway_snapshot(spark, layout)


def dead_letter_metrics_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the dead-letter count stream and return the newest count of each window and reason."""
    layout, routed = _deploy(spark, folder, "dead_letter_metrics_stream")
    monitor.start_dead_letter_metrics(routed, layout, monitor.BACKFILL).awaitTermination()
    return results.dead_letter_snapshot(spark, layout)


def metrics_warehouse_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Replay both metric streams into the tables of a fresh catalog database; the newest version of each key."""
    layout, routed = _deploy(spark, folder, "metrics_warehouse_stream")
    database = f"metrics_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{layout.root}/warehouse'")
    for query in warehouse.start_warehouse_metrics(routed, catalog_tables(database), f"{layout.root}/checkpoints", monitor.BACKFILL):
        query.awaitTermination()
    return warehouse.newest_metrics(spark.table(f"{database}.{warehouse.PAYMENT_METRICS}"), spark.table(f"{database}.{warehouse.DEAD_LETTER_METRICS}"))


def order_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the orders topic: archive usable orders by event date, quarantine the rest."""
    from paysentinel.sources.tables import ORDER_MESSAGES
    from paysentinel.streaming.orders import ORDER_ARCHIVE_COLUMNS, start_order_ingest

    configure(spark)
    root = new_job_dir(spark, "order_ingest_stream")
    stream = table_stream(spark, folder, ORDER_MESSAGES)
    start_order_ingest(stream, f"{root}/archive", f"{root}/quarantine", f"{root}/checkpoint", monitor.BACKFILL).awaitTermination()
    archive = spark.read.parquet(f"{root}/archive")
    return archive.withColumn("event_date", archive["event_date"].cast("date")).select(*ORDER_ARCHIVE_COLUMNS)


def monitor_stream_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Run router, archive, dead letters and both metric streams as one application; count records per route."""
    from paysentinel.streaming.fanout import route_counts, run_monitor

    configure(spark)
    layout = monitor.MonitorLayout(new_job_dir(spark, "monitor_stream_fanout"))
    run_monitor(spark, table_stream(spark, folder, PAYMENT_MESSAGES), layout, monitor.BACKFILL)
    return route_counts(spark, layout)


def stream_restart_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Stop and resume the four monitor queries from their checkpoints; count each output's final rows."""
    from paysentinel.sources.tables import read_messages
    from paysentinel.streaming.recovery import run_drill

    configure(spark)
    layout = monitor.MonitorLayout(new_job_dir(spark, "stream_restart_recovery"))
    return run_drill(spark, read_messages(spark, folder), layout)

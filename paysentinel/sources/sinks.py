"""Sinks of the monitor: keyed dead-letter messages and metric changelogs.

Both are written from ``foreachBatch`` and keyed by the micro-batch id, so a
micro-batch replayed after a failure overwrites its own output instead of
adding to it (dynamic partition overwrite of ``batch_id``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class KafkaTopic:
    """A broker topic to publish keyed messages to (at least once)."""

    bootstrap_servers: str
    topic: str


def overwrite_batch(
    df: DataFrame,
    path: str,
    batch_id: int,
    partition_by: tuple[str, ...] = (),
    file_format: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    """Write one micro-batch's rows so that rewriting the same batch replaces them.

    Rows go to partitions ``(*partition_by, batch_id)`` with dynamic partition
    overwrite: a replayed batch overwrites exactly the partitions it wrote.
    ``file_format`` and ``options`` select any file-based table format.
    """
    writer = (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.format(file_format)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "batch_id")
    )
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(path)


def publish_keyed(df: DataFrame, target, batch_id: int) -> None:
    """Publish ``key``/``value`` rows: to a broker topic, or to a Parquet folder per micro-batch.

    On the broker the dead-letter reason also travels as a ``reason`` header.
    """
    if isinstance(target, KafkaTopic):
        headers = (
            F.array(F.struct(F.lit("reason").alias("key"), F.col("reason").cast("binary").alias("value")))
            if "reason" in df.columns
            else F.lit(None).cast("array<struct<key:string,value:binary>>")
        )
        (
            df.select(F.col("key").cast("string"), F.col("value").cast("string"), headers.alias("headers"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", target.bootstrap_servers)
            .option("topic", target.topic)
            .option("includeHeaders", "true")
            .save()
        )
    else:
        overwrite_batch(df, target, batch_id)


def keyed_message_writer(target):
    """A ``foreachBatch`` function that skips empty micro-batches and publishes the rest."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if not batch.isEmpty():
                publish_keyed(batch, target, batch_id)
        finally:
            batch.unpersist()

    return write


def changelog_writer(path: str, finish, file_format: str = "parquet", options: dict[str, str] | None = None):
    """A ``foreachBatch`` function appending a micro-batch's changed keys to a changelog.

    ``finish`` turns the aggregate rows into published columns.  Rows are
    stamped with ``_loaded_at`` (the load time) and ``batch_id``; an empty
    micro-batch writes nothing; a replayed micro-batch replaces its rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if not batch.isEmpty():
                stamped = finish(batch).withColumn("_loaded_at", F.current_timestamp())
                overwrite_batch(stamped, path, batch_id, file_format=file_format, options=options)
        finally:
            batch.unpersist()

    return write

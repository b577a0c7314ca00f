"""Streaming sources of topic records.

In production the monitor reads the broker (``kafka_message_stream``).  A
landed export of a topic -- Parquet files of kafka_partition, kafka_offset,
key, value, ingest_ts -- can be replayed through the same jobs as a file
stream (``message_file_stream``, ``table_stream``); ``arrival_slices`` cuts an
export into spans of arrival time, to deliver it step by step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentinel.functions.contracts import MESSAGE_SCHEMA


def kafka_message_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    options: dict[str, str] | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Subscribe to ``topic`` from an explicit start position, as topic-record columns.

    ``starting_offsets`` is ``earliest``, ``latest`` or a per-partition offsets
    JSON; pass the same value to every query that must start together.  The
    broker's record timestamp becomes ``ingest_ts``.  Decoding is CPU-bound,
    so each micro-batch is split into at least ``min_partitions`` tasks
    (default: the cluster's parallelism), whatever the topic's partition count.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
        .option("minPartitions", str(min_partitions or spark.sparkContext.defaultParallelism))
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        "key",
        "value",
        F.col("timestamp").alias("ingest_ts"),
    )


def message_file_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, file_glob: str | None = None
) -> DataFrame:
    """Replay landed topic records (Parquet files in folder ``path``) as a stream, with the fixed record schema.

    ``file_glob`` restricts the stream to matching file names in the folder.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(path)


def table_stream(spark: SparkSession, folder: str, table: str, max_bytes: int = 16 << 30) -> DataFrame:
    """Replay one landed table ``<folder>/<table>.parquet``, a file or a folder of files, as a stream.

    A micro-batch takes files of about ``max_bytes`` together, so that a long
    history is worked through in bounded steps.
    """
    # As a pattern, the path may name a single file as well as a folder.
    return spark.readStream.schema(MESSAGE_SCHEMA).option("maxBytesPerTrigger", max_bytes).parquet(f"{folder.rstrip('/')}/{table}.parque[t]")


def arrival_slices(messages: DataFrame, n: int) -> DataFrame:
    """``messages`` with ``slice``: which of ``n`` equally long spans of ``ingest_ts``, counted from 0, a record falls in."""
    bounds = messages.agg(F.min("ingest_ts").alias("lo"), F.max("ingest_ts").alias("hi"))
    lo = bounds.select(F.unix_micros("lo")).scalar()
    hi = bounds.select(F.unix_micros("hi")).scalar()
    width = (hi - lo + F.lit(1)) / F.lit(n)
    slice_ = F.floor((F.unix_micros("ingest_ts") - lo) / width).cast("int")
    return messages.select("kafka_partition", "kafka_offset", "key", "value", "ingest_ts", F.least(slice_, F.lit(n - 1)).alias("slice"))

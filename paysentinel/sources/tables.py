"""Batch readers of the monitor's tables.

Tables live in one folder as ``<name>.parquet``.  Readers select only the
columns a query needs, so the Parquet scan prunes the rest, and cast
timestamps to ``timestamp`` (instants) so event-time operators accept them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PAYMENT_MESSAGES = "payment_messages"
ORDER_MESSAGES = "order_messages"
GATEWAY_METRIC_LOG = "gateway_metric_log"
DEAD_LETTER_METRIC_LOG = "dead_letter_metric_log"
GATEWAY_INCIDENTS = "gateway_incidents"

GATEWAY_LOG_COLUMNS = [
    "gateway",
    "total_payments",
    "successful_payments",
    "failed_payments",
    "total_amount",
    "avg_amount",
    "failure_rate",
    "window_start",
    "window_end",
    "_loaded_at",
    "batch_id",
]
DEAD_LETTER_LOG_COLUMNS = ["reason", "event_count", "window_start", "window_end", "_loaded_at", "batch_id"]
INCIDENT_COLUMNS = ["incident_id", "gateway", "started_at", "ended_at", "detected_at", "severity", "summary"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _as_instants(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*[F.col(c).cast("timestamp").alias(c) if c in columns else F.col(c) for c in df.columns])


#: A table scanned in fewer splits than this holds about a gigabyte at most.
SMALL_TABLE_SPLITS = 8


def spread_for_decode(df: DataFrame) -> DataFrame:
    """Deal a small export stored as a few row groups over the cores, as decoding is CPU-heavy.

    Larger tables are decoded where they are scanned; their payloads are never shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(cores, SMALL_TABLE_SPLITS):
        return df.repartition(cores)
    return df


def read_messages(spark: SparkSession, folder: str, name: str = PAYMENT_MESSAGES) -> DataFrame:
    """A landed topic: kafka_partition, kafka_offset, key, value, ingest_ts."""
    df = read_table(spark, folder, name).select("kafka_partition", "kafka_offset", "key", "value", "ingest_ts")
    return spread_for_decode(_as_instants(df, ["ingest_ts"]))


def read_gateway_log(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, folder, GATEWAY_METRIC_LOG).select(*GATEWAY_LOG_COLUMNS)
    return _as_instants(df, ["window_start", "window_end", "_loaded_at"])


def read_dead_letter_log(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, folder, DEAD_LETTER_METRIC_LOG).select(*DEAD_LETTER_LOG_COLUMNS)
    return _as_instants(df, ["window_start", "window_end", "_loaded_at"])


def read_incidents(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, folder, GATEWAY_INCIDENTS).select(*INCIDENT_COLUMNS)
    return _as_instants(df, ["started_at", "ended_at", "detected_at"])

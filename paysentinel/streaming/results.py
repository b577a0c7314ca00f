"""Read the monitor's outputs back as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentinel.operators.snapshot import DEAD_LETTER_KEY, GATEWAY_KEY, newest_version
from paysentinel.streaming.monitor import ARCHIVE_COLUMNS, MonitorLayout

GATEWAY_COLUMNS = [
    "window_start",
    "window_end",
    "gateway",
    "total_payments",
    "successful_payments",
    "failed_payments",
    "total_amount",
    "avg_amount",
    "failure_rate",
]
DEAD_LETTER_COLUMNS = ["window_start", "window_end", "reason", "event_count"]


def archive(spark: SparkSession, layout: MonitorLayout) -> DataFrame:
    df = spark.read.option("basePath", layout.archive).parquet(layout.archive)
    return df.withColumn("event_date", F.col("event_date").cast("date")).select(*ARCHIVE_COLUMNS)


def dead_letters(spark: SparkSession, layout: MonitorLayout) -> DataFrame:
    return spark.read.parquet(layout.dead_letters).select("kafka_partition", "kafka_offset", "reason", "key", "value")


def gateway_snapshot(spark: SparkSession, layout: MonitorLayout) -> DataFrame:
    log = spark.read.parquet(layout.gateway_changelog)
    return newest_version(log, GATEWAY_KEY).select(*GATEWAY_COLUMNS)


def dead_letter_snapshot(spark: SparkSession, layout: MonitorLayout) -> DataFrame:
    log = spark.read.parquet(layout.dead_letter_changelog)
    return newest_version(log, DEAD_LETTER_KEY).select(*DEAD_LETTER_COLUMNS)

"""Merge the small files of the payment archive into few large ones, beside the stream that writes them.

The archive stream keeps its own log of the files that it wrote, so its folder
is left as it is.  Merged dates go to a second folder, and a published list says which
files they replace.  A reader takes the merged dates, and from the stream's
folder only files that are not on the list.  Once the list names them, storage retention may remove the small files.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentinel.sources.generations import current_generation, publish_generation, read_generation

#: Columns of the archive; stated, so that no small file has to be opened to learn them.
ARCHIVE_SCHEMA = (
    "kafka_partition int, kafka_offset long, ingest_ts timestamp, raw_payload string, event_id string, event_type string, event_timestamp timestamp, "
    "payment_id string, order_id string, amount decimal(18,2), currency string, gateway string, status string, failure_reason string, event_date date"
)
#: A line per small file: its date, its path, and the folder that holds the date's merged rows, this file's among them.
MERGED_SCHEMA = "event_date date, file string, folder string"


def _merged_files(spark: SparkSession, compacted: str) -> DataFrame:
    """The published list of merged files, empty before the first run."""
    if current_generation(spark, f"{compacted}/merged_files") is None:
        return spark.createDataFrame([], MERGED_SCHEMA)
    return read_generation(spark, f"{compacted}/merged_files")


def _read(spark: SparkSession, base: str, paths: list[str]) -> DataFrame:
    """Rows of some files or folders below ``base``, partitioned by event_date; merged dates also lie in a folder for their run."""
    return spark.read.schema(ARCHIVE_SCHEMA).option("basePath", base).parquet(*paths).drop("run")


def _new_files(spark: SparkSession, archive: str, merged: DataFrame) -> list[str]:
    """Files that the stream has committed and that no merged date holds.

    Names only, which Spark's own reader keeps on the driver too.
    """
    known = {r.file for r in merged.select("file").collect()}
    return [f for f in map(unquote, spark.read.schema(ARCHIVE_SCHEMA).parquet(archive).inputFiles()) if f not in known]


def compact_archive(spark: SparkSession, archive: str, compacted: str) -> int:
    """Merge every date of ``archive`` that gained files since the last run; the number of files merged.

    A date's new files are merged with its rows in ``compacted``, written to a
    folder of this run, and take effect when the list of merged files is published.  A run that
    fails before that changes nothing for readers, and dates without new files are not touched.
    """
    merged = _merged_files(spark, compacted)
    files = _new_files(spark, archive, merged)
    if not files:
        return 0
    folder = f"run={uuid.uuid4().hex}"
    dated = F.regexp_extract("file", "/event_date=([^/]+)/", 1).cast("date")
    new = spark.createDataFrame([(f,) for f in files], "file string").select(dated.alias("event_date"), "file", F.lit(folder).alias("folder"))
    days = [r.event_date for r in new.select("event_date").distinct().collect()]
    rows = _read(spark, archive, files)
    earlier = merged.filter(F.col("event_date").isin(days))
    held = _dates(earlier, compacted)
    if held:
        rows = rows.unionByName(_read(spark, f"{compacted}/data", held))
    rows.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(f"{compacted}/data/{folder}")
    listed = merged.withColumn("folder", F.when(F.col("event_date").isin(days), F.lit(folder)).otherwise(F.col("folder"))).unionByName(new)
    publish_generation(listed, f"{compacted}/merged_files")
    return len(files)


def _dates(merged: DataFrame, compacted: str) -> list[str]:
    """Folders of the merged dates on a list, one for each date."""
    return [f"{compacted}/data/{r.folder}/event_date={r.event_date}" for r in merged.select("folder", "event_date").distinct().collect()]


def read_compacted_archive(spark: SparkSession, archive: str, compacted: str) -> DataFrame:
    """The whole archive: merged dates, and the files that the stream added since."""
    merged = _merged_files(spark, compacted)
    dates, files = _dates(merged, compacted), _new_files(spark, archive, merged)
    parts = [_read(spark, base, paths) for base, paths in ((f"{compacted}/data", dates), (archive, files)) if paths]
    if not parts:
        return spark.createDataFrame([], ARCHIVE_SCHEMA)
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

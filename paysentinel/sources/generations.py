"""Tables replaced as a whole: each version is a folder of its own, and readers take the newest complete one.

A run that fails leaves a folder without the mark of success, which is never
read, so the version before it stays in place.  Older versions are left to the storage's own retention.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PREFIX = "generation="


def path_exists(spark: SparkSession, path: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def _folders(spark: SparkSession, root: str) -> list[tuple[int, str, bool]]:
    """Number, path and completeness of every version under ``root``, in order."""
    path_of = spark._jvm.org.apache.hadoop.fs.Path
    path = path_of(root)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = [s.getPath() for s in fs.listStatus(path) if s.getPath().getName().startswith(PREFIX)]
    return sorted((int(p.getName()[len(PREFIX) :]), p.toString(), fs.exists(path_of(p, "_SUCCESS"))) for p in found)


def current_generation(spark: SparkSession, root: str) -> str | None:
    """Path of the newest complete version, or None."""
    return next((path for _, path, complete in reversed(_folders(spark, root)) if complete), None)


def read_generation(spark: SparkSession, root: str) -> DataFrame:
    path = current_generation(spark, root)
    if path is None:
        raise FileNotFoundError(f"no complete version of the table under {root}")
    return spark.read.parquet(path)


def publish_generation(df: DataFrame, root: str, partition_by: str | None = None) -> str:
    """Write ``df`` as the next version, in few large files (of each value of ``partition_by``); readers see it once it is complete.

    Of two runs that publish at the same time, one fails as its folder exists.
    """
    number = max((n for n, _, _ in _folders(df.sparkSession, root)), default=-1) + 1
    path = f"{root.rstrip('/')}/{PREFIX}{number:06d}"
    if partition_by:
        df.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(path)
    else:
        df.hint("rebalance").write.parquet(path)
    return path

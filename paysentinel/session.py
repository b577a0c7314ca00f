"""Session settings and the shared work folder used by jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every monitor query relies on.

    Timestamps are instants; dates, hours and text renderings are taken in UTC.
    Adaptive execution coalesces small shuffles and splits skewed join
    partitions (one order id can carry a large share of all payments).
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # An aggregate by the join's key would else keep a skewed join whole; the added shuffle carries partial aggregates only.
    spark.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    # Streaming session windows (first-arrival deduplication) merge sessions
    # inside each task before the shuffle, so a much-redelivered key arrives
    # at its state store as a few partial sessions.
    spark.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named in ``spark.checkpoint.dir``.

    Where the setting is unset, a folder under the session's warehouse
    directory (``spark.sql.warehouse.dir``) is used and recorded in the
    session, so later jobs of the session agree.  On a cluster that needs a
    warehouse on shared storage: with a local one, this raises ValueError.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        on_one_machine = spark.sparkContext.master.split("[")[0] == "local"
        if not on_one_machine and warehouse.startswith(("file:", "/")):
            raise ValueError(f"Set {CHECKPOINT_DIR_KEY} to a folder that the driver and all executors share")
        root = f"{warehouse.rstrip('/')}/_paysentinel_checkpoints"
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    return root.rstrip("/")


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/paysentinel/{job}/{uuid.uuid4().hex}"


def materialize(df, name: str = "staged"):
    """Compute ``df`` once into a Parquet table in the shared checkpoint folder and read it back.

    Used where a job reads the same decoded records along several branches:
    the records are decoded once, the staged copy is compressed and columnar,
    and a lost executor is recovered from the table instead of by decoding
    the topic again.
    """
    spark = df.sparkSession
    path = new_job_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


# State store kept on local disk per task and checkpointed incrementally;
# suited to large keyed state (deduplication, the order-payment join).
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_with_state_partitions(spark: SparkSession, partitions: int | None, start, provider: str | None = None):
    """Start a stateful streaming query with ``partitions`` state-store partitions.

    A query fixes its state partition count (``spark.sql.shuffle.partitions``)
    and state store provider in its checkpoint when it first starts; sizing
    the partitions to the state keeps a small aggregate from running hundreds
    of near-empty tasks per trigger, and ``provider`` (for example
    ``ROCKSDB_STATE_STORE``) keeps large state off the JVM heap.  The
    session's own settings are restored once the query has started.
    """
    settings = {}
    if partitions:
        settings["spark.sql.shuffle.partitions"] = str(partitions)
    if provider:
        settings["spark.sql.streaming.stateStore.providerClass"] = provider
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        return start()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)

"""Recovery drill: stop the monitor at arbitrary points and resume it from its checkpoints.

The landed topic is delivered in legs, in order of arrival.  The four monitor
queries run to the end of each leg and stop, and the last micro-batch of each
query is made to look
interrupted mid-write (its commit marker is removed from the query's own
checkpoint, created by this drill) so that the restart replays it.  The final
outputs must equal one uninterrupted run: the file sink ignores the replayed
batch's files, and the changelog writers overwrite their own batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentinel.sources.streams import arrival_slices, message_file_stream
from paysentinel.streaming import monitor, results

JOBS = ("archive", "dead_letters", "gateway_metrics", "dead_letter_metrics")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _drop_last_commit(spark: SparkSession, checkpoint: str) -> None:
    """Remove the newest commit marker of a checkpoint this drill created, forcing that batch to replay."""
    fs, commits = _fs(spark, f"{checkpoint}/commits")
    if not fs.exists(commits):
        return
    done = [s.getPath() for s in fs.listStatus(commits) if s.getPath().getName().isdigit()]
    if done:
        newest = max(done, key=lambda p: int(p.getName()))
        fs.delete(newest, False)


def _leg(spark: SparkSession, landing: str, layout: monitor.MonitorLayout) -> None:
    messages = message_file_stream(spark, landing)
    routed = monitor.routed_stream(messages)
    starts = {
        "archive": lambda: monitor.start_archive(routed, layout, monitor.BACKFILL),
        "dead_letters": lambda: monitor.start_dead_letters(routed, layout, trigger=monitor.BACKFILL),
        "gateway_metrics": lambda: monitor.start_gateway_metrics(routed, layout, monitor.BACKFILL),
        "dead_letter_metrics": lambda: monitor.start_dead_letter_metrics(routed, layout, monitor.BACKFILL),
    }
    running = [starts[job]() for job in JOBS]
    try:
        for q in running:
            q.awaitTermination()
    finally:
        for q in running:
            if q.isActive:
                q.stop()


def run_drill(spark: SparkSession, messages: DataFrame, layout: monitor.MonitorLayout, legs: int = 4) -> DataFrame:
    """Replay ``messages`` in ``legs`` steps with a stop and a restart between them; return output row counts."""
    slices = arrival_slices(messages, legs)
    landing = f"{layout.root}/landing"
    for leg in range(legs):
        slices.filter(F.col("slice") == leg).drop("slice").write.mode("append").parquet(landing)
        _leg(spark, landing, layout)
        if leg + 1 < legs:
            for job in JOBS:
                _drop_last_commit(spark, layout.checkpoint(job))
    counts = [
        ("archive", results.archive(spark, layout)),
        ("dead_letters", results.dead_letters(spark, layout)),
        ("gateway_metrics", results.gateway_snapshot(spark, layout)),
        ("dead_letter_metrics", results.dead_letter_snapshot(spark, layout)),
    ]
    frames = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows") for name, df in counts]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out

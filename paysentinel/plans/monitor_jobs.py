"""Whole-monitor batch jobs: conservation check, backfill, and snapshot upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentinel.functions.timeparse import utc_date
from paysentinel.operators import changelog, metrics, routing, snapshot
from paysentinel.operators.envelope import envelope
from paysentinel.plans.payments import routed
from paysentinel.plans.serving import dead_letter_log, gateway_log
from paysentinel.functions.contracts import ON_TIME
from paysentinel.session import configure, materialize, new_job_dir
from paysentinel.sources.generations import path_exists
from paysentinel.sources.tables import read_messages


def _check(name: str, left: DataFrame, right: DataFrame) -> DataFrame:
    """One check row from two one-value frames, without a join: union the sides and pivot them."""
    sides = left.select(F.lit("left").alias("side"), F.col("v").cast("long").alias("v")).unionByName(
        right.select(F.lit("right").alias("side"), F.col("v").cast("long").alias("v"))
    )
    row = sides.agg(
        F.coalesce(F.sum(F.when(F.col("side") == "left", F.col("v"))), F.lit(0)).cast("long").alias("left"),
        F.coalesce(F.sum(F.when(F.col("side") == "right", F.col("v"))), F.lit(0)).cast("long").alias("right"),
    )
    holds = F.when(F.col("left") == F.col("right"), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit(f"conservation check {name} failed: "), F.col("left").cast("string"), F.lit(" <> "), F.col("right").cast("string")))
    )
    return row.select(F.lit(name).alias("check"), "left", "right", holds.alias("holds"))


def route_conservation(spark: SparkSession, folder: str) -> DataFrame:
    """Check that no payment record is lost or counted twice between input, routes, archive and metrics.

    Evaluating the result fails the run (``raise_error``) when a check does not hold.
    """
    configure(spark)
    columns = ["route", "event_timestamp", "ingest_ts", "gateway", "status", "amount"]
    r = materialize(routed(spark, folder).select(*columns))
    on_time = routing.on_time(r)
    dead = routing.dead_letters(r)
    records = read_messages(spark, folder).agg(F.count(F.lit(1)).alias("v"))
    by_route = r.groupBy("route").agg(F.count(F.lit(1)).alias("n")).agg(F.sum("n").alias("v"))
    on_time_n = on_time.agg(F.count(F.lit(1)).alias("v"))
    gateway_total = metrics.window_metrics(on_time).agg(F.sum("total_payments").alias("v"))
    dead_n = dead.agg(F.count(F.lit(1)).alias("v"))
    dead_total = metrics.dead_letter_counts(dead).agg(F.sum("event_count").alias("v"))
    return (
        _check("records_vs_routes", records, by_route)
        .unionByName(_check("on_time_vs_gateway_totals", on_time_n, gateway_total))
        .unionByName(_check("dead_letters_vs_counts", dead_n, dead_total))
    )


def backfill(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Run the monitor in batch over the landed payments topic and write its four outputs under ``out``.

    Records are decoded and routed once and staged as a Parquet table under
    ``out`` (columnar, on shared storage, so it survives executor loss); the
    archive, the dead letters and both changelogs are then written from the
    staged table, each reading only the columns it needs.  Every output is
    written in overwrite mode, so a rerun replaces earlier output.  Returns
    the number of records per route.
    """
    configure(spark)
    staged_path = f"{out}/_routed"
    routed(spark, folder).write.mode("overwrite").partitionBy("route").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    on_time = routing.on_time(staged.filter(F.col("route") == ON_TIME))
    dead = routing.dead_letters(staged.filter(F.col("route") != ON_TIME))
    (
        on_time.withColumn("event_date", utc_date(F.col("event_timestamp")))
        .write.mode("overwrite")
        .partitionBy("event_date")
        .parquet(f"{out}/archive")
    )
    envelope(dead, keep=["kafka_partition", "kafka_offset", "reason"]).write.mode("overwrite").parquet(f"{out}/dead_letters")
    changelog.gateway_changelog(on_time).write.mode("overwrite").parquet(f"{out}/gateway_metric_log")
    changelog.dead_letter_changelog(dead).write.mode("overwrite").parquet(f"{out}/dead_letter_metric_log")
    return staged.groupBy("route").agg(F.count(F.lit(1)).alias("records"))


def payment_monitor_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Batch run of the whole monitor into a fresh folder; records per route."""
    return backfill(spark, folder, new_job_dir(spark, "payment_monitor_backfill"))


def upsert(changes: DataFrame, key: list[str], target: str) -> None:
    """Merge ``changes`` into the keyed snapshot table at ``target``, which is partitioned by window day.

    Only the days whose windows changed are read, merged (newest version per key)
    and overwritten; the files of all other days stay as they are.  The merged rows are
    staged first, since they replace rows of the table they are made from.
    """
    spark = changes.sparkSession
    changes = changes.withColumn("window_day", utc_date(F.col("window_start")))
    current = None
    if path_exists(spark, target):
        days = [r[0] for r in changes.select("window_day").distinct().collect()]
        current = spark.read.parquet(target).filter(F.col("window_day").isin(days))
    merged = materialize(snapshot.merge_into_snapshot(current, changes, key), "snapshot_days")
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("window_day").parquet(target)


def upsert_by_load_day(changes: DataFrame, key: list[str], target: str) -> DataFrame:
    """Apply a changelog to the snapshot table at ``target`` one load day at a time; the table afterwards.

    Any split, order or repetition of the batches gives the same snapshot (see ``snapshot.merge_into_snapshot``).
    """
    days = [r[0] for r in changes.select(utc_date(F.col("_loaded_at")).alias("d")).distinct().orderBy("d").collect()]
    for day in days:
        upsert(changes.filter(utc_date(F.col("_loaded_at")) == F.lit(day)), key, target)
    return changes.sparkSession.read.parquet(target) if days else changes


def metrics_snapshot_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the gateway changelog day by day to a keyed snapshot table; the final snapshot."""
    log = gateway_log(spark, folder)
    out = upsert_by_load_day(log, snapshot.GATEWAY_KEY, new_job_dir(spark, "metrics_snapshot_upsert"))
    return out.select(
        "window_start", "window_end", "gateway", "total_payments", "successful_payments", "failed_payments",
        "total_amount", "avg_amount", "failure_rate", "_loaded_at", "batch_id",
    )


def dead_letter_snapshot_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the dead-letter changelog day by day to a keyed snapshot table; the final snapshot."""
    log = dead_letter_log(spark, folder)
    out = upsert_by_load_day(log, snapshot.DEAD_LETTER_KEY, new_job_dir(spark, "dead_letter_snapshot_upsert"))
    return out.select("window_start", "window_end", "reason", "event_count", "_loaded_at", "batch_id")


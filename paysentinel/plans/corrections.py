"""Jobs that correct what the live monitor has written: restated windows, replayed dead letters, compacted changelogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentinel.functions.contracts import ON_TIME
from paysentinel.functions.timeparse import utc_date
from paysentinel.operators import changelog, routing, snapshot
from paysentinel.operators.compaction import without_unchanged_versions
from paysentinel.operators.envelope import envelope
from paysentinel.operators.replay import not_yet_in, replay_rejected
from paysentinel.operators.restatement import new_versions, restated_windows
from paysentinel.plans.payments import routed
from paysentinel.plans.serving import dead_letter_log, gateway_log
from paysentinel.session import materialize, new_job_dir
from paysentinel.sources.generations import publish_generation, read_generation


def restate_changelog(restated: DataFrame, log: str) -> None:
    """Append the restated windows to the gateway changelog at ``log`` as newest versions; once they are there, nothing."""
    spark = restated.sparkSession
    # Staged, as the rows are chosen by reading the table that they are written to.
    materialize(new_versions(restated, spark.read.parquet(log)), "restated").write.mode("append").parquet(log)


def late_payment_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Restate every window that late payments belong to, and append it to the gateway changelog built from the same records."""
    columns = ["route", "event_timestamp", "ingest_ts", "gateway", "status", "amount"]
    records = materialize(routed(spark, folder).select(*columns), "routed")
    log = new_job_dir(spark, "late_payment_restatement")
    changelog.gateway_changelog(routing.on_time(records)).write.parquet(log)
    restated = materialize(restated_windows(records), "restated_windows")
    restate_changelog(restated, log)
    return restated


def apply_replay(dead_letters: DataFrame, archive: str, republished: str) -> DataFrame:
    """Replay rejected payments into the outputs of a batch run of the monitor.

    Recovered on-time payments are added to ``archive`` and records rejected again
    are published to ``republished`` with their new reason; each only if it is not
    there yet, so a second replay adds nothing.  Dead letters that stay unreadable are left where they are.
    Returns the replayed records.
    """
    spark = dead_letters.sparkSession
    replayed = materialize(replay_rejected(dead_letters), "replayed")
    good = replayed.filter(F.col("route") == ON_TIME).drop("route").withColumn("event_date", utc_date(F.col("event_timestamp")))
    materialize(not_yet_in(good, spark.read.parquet(archive)), "recovered").write.mode("append").partitionBy("event_date").parquet(archive)
    rejected = envelope(routing.dead_letters(replayed), keep=["kafka_partition", "kafka_offset", "reason"])
    rejected.limit(0).write.mode("append").parquet(republished)
    materialize(not_yet_in(rejected, spark.read.schema(rejected.schema).parquet(republished)), "rejected_again").write.mode("append").parquet(republished)
    return replayed


def dead_letter_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the payments of ``folder``, then replay the rejected ones with amounts also read from texts."""
    records = materialize(routed(spark, folder), "routed")
    out = new_job_dir(spark, "dead_letter_replay")
    routing.on_time(records).withColumn("event_date", utc_date(F.col("event_timestamp"))).write.partitionBy("event_date").parquet(f"{out}/archive")
    return apply_replay(routing.dead_letters(records), f"{out}/archive", f"{out}/dead_letters").drop("raw_payload")


def compact_changelogs(gateway: DataFrame, dead_letters: DataFrame, root: str) -> None:
    """Publish both changelogs without unchanged versions, each as a new version of its table under ``root``."""
    publish_generation(without_unchanged_versions(gateway, snapshot.GATEWAY_KEY), f"{root}/gateway_metric_log")
    publish_generation(without_unchanged_versions(dead_letters, snapshot.DEAD_LETTER_KEY), f"{root}/dead_letter_metric_log")


def metric_changelog_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact both metric changelogs; the gateway changelog as it reads afterwards."""
    root = new_job_dir(spark, "metric_changelog_compaction")
    compact_changelogs(gateway_log(spark, folder), dead_letter_log(spark, folder), root)
    return read_generation(spark, f"{root}/gateway_metric_log")

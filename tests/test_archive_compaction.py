"""Merging the archive's small files changes no row, touches only dates with new files, and lets the stream go on (records made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paysentinel.plans import streams
from paysentinel.sources.streams import message_file_stream
from paysentinel.streaming import compaction, monitor
from tests.rows import UTC, iso, messages, payment

DAY = dt.datetime(2024, 1, 1, 12, 0, tzinfo=UTC)


def land(spark, path, names, day, offset):
    """One file with a payment for each name."""
    records = [(payment(event_id=n, event_timestamp=iso(day)), day) for n in names]
    messages(spark, records).withColumn("kafka_offset", F.col("kafka_offset") + offset).coalesce(1).write.mode("append").parquet(path)


def test_compaction_beside_a_running_stream(spark, tmp_path, monkeypatch):
    landed, merged = str(tmp_path / "landed files"), str(tmp_path / "merged")
    layout = monitor.MonitorLayout(str(tmp_path / "monitor"))

    def archive():
        monitor.start_archive(monitor.routed_stream(message_file_stream(spark, landed, max_files_per_trigger=1)), layout, monitor.BACKFILL).awaitTermination()

    def compact():
        return compaction.compact_archive(spark, layout.archive, merged)

    def names():
        return sorted(r.event_id for r in compaction.read_compacted_archive(spark, layout.archive, merged).collect())

    def files():
        return {p: p.stat().st_mtime_ns for p in (tmp_path / "merged").rglob("*.parquet")}

    next_day = DAY + dt.timedelta(days=1)
    for i, (name, day) in enumerate([("a", DAY), ("b", DAY), ("c", DAY), ("d", next_day), ("e", next_day)]):
        land(spark, landed, [name], day, 10 * i)
    archive()
    assert names() == list("abcde")
    assert compact() == 5
    assert names() == list("abcde")
    assert len(compaction.read_compacted_archive(spark, layout.archive, merged).inputFiles()) == 2

    before = files()
    assert compact() == 0
    assert files() == before

    land(spark, landed, ["f", "f"], next_day, 100)
    archive()
    assert names() == list("abcdeff")

    with monkeypatch.context() as m:
        m.setattr(compaction, "publish_generation", lambda *_: pytest.fail("stopped before the list was published"))
        with pytest.raises(pytest.fail.Exception):
            compact()
    assert names() == list("abcdeff")

    # The stream's small files are no longer needed for merged dates.
    assert compact() == 1
    assert names() == list("abcdeff")
    current = compaction.read_compacted_archive(spark, layout.archive, merged).inputFiles()
    assert len(current) == 2 and len([f for f in current if f.removeprefix("file://") in map(str, before)]) == 1


def test_empty_archive(spark, tmp_path):
    layout = monitor.MonitorLayout(str(tmp_path / "monitor"))
    landed = str(tmp_path / "landed")
    land(spark, landed, [], DAY, 0)
    monitor.start_archive(monitor.routed_stream(message_file_stream(spark, landed)), layout, monitor.BACKFILL).awaitTermination()
    assert compaction.compact_archive(spark, layout.archive, str(tmp_path / "merged")) == 0
    assert compaction.read_compacted_archive(spark, layout.archive, str(tmp_path / "merged")).count() == 0


def test_every_micro_batch_of_the_archive_is_read_by_several_tasks(spark, tmp_path, monkeypatch):
    arrivals = [DAY + dt.timedelta(seconds=i) for i in range(400)]
    messages(spark, [(payment(event_id=f"e{i}", event_timestamp=iso(t)), t) for i, t in enumerate(arrivals)]).write.parquet(str(tmp_path / "payment_messages.parquet"))
    root = str(tmp_path / "job")
    monkeypatch.setattr(streams, "new_job_dir", lambda *_: root)
    archived = streams.payment_archive_compaction(spark, str(tmp_path), batches=2)
    assert sorted(r.event_id for r in archived.collect()) == sorted(f"e{i}" for i in range(400))
    batches = [log.read_text().count('"path"') for log in (tmp_path / "job" / "archive" / "_spark_metadata").glob("[0-9]*")]
    assert len(batches) == 2 and min(batches) > 1

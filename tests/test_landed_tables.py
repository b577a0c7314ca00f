"""Streams over tables stored as one file or as a folder, and payloads that are nearly JSON."""

import os

import pytest
from pyspark.sql import functions as F

from paysentinel.functions.contracts import PAYMENT
from paysentinel.functions.json_members import parse_payload
from paysentinel.functions.timeparse import parse_iso_timestamp
from paysentinel.plans import streams
from paysentinel.sources.streams import table_stream


@pytest.fixture(scope="module")
def as_folder(spark, sf0001, tmp_path_factory):
    folder = tmp_path_factory.mktemp("landed")
    for name in ("payment_messages", "order_messages"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "job",
    [streams.payment_archive_stream, streams.dead_letter_stream, streams.order_ingest_stream, streams.monitor_stream_fanout],
)
def test_file_and_folder_give_equal_results(spark, sf0001, as_folder, job):
    def rows(folder):
        out = job(spark, folder)
        return sorted(map(str, out.select(*[c for c in out.columns if c not in ("_loaded_at", "batch_id")]).collect()))

    one = rows(sf0001)
    assert one and rows(as_folder) == one


def test_folder_is_read_in_several_micro_batches(spark, as_folder, tmp_path):
    query = (
        table_stream(spark, as_folder, "payment_messages", max_bytes=1)
        .writeStream.format("parquet")
        .option("checkpointLocation", str(tmp_path / "state"))
        .trigger(availableNow=True)
        .start(str(tmp_path / "out"))
    )
    query.awaitTermination()
    assert len([p for p in os.listdir(tmp_path / "state" / "commits") if p.isdigit()]) > 1
    assert spark.read.parquet(str(tmp_path / "out")).count() == spark.read.parquet(f"{as_folder}/payment_messages.parquet").count()


def test_only_one_strict_json_object_is_read(spark):
    # Payloads made up for this test.
    good = '{"event_id": "e1"}'
    texts = [good, good + " ", good + " junk", good + good, good + "," + good, "{'event_id': 'e1'}", "[" + good + "]", good + "]", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", parse_payload(F.col("t"), PAYMENT).isNotNull().alias("ok"))
    assert [r.i for r in rows.orderBy("i").collect() if r.ok] == [0, 1]


def test_time_with_a_trailing_newline_is_no_time(spark):
    rows = spark.createDataFrame([("2026-03-09T12:00:00Z",), ("2026-03-09T12:00:00Z\n",), ("2026-03-09T12:00:00\n",)], "t string")
    assert [r.ok for r in rows.select(parse_iso_timestamp(F.col("t")).isNotNull().alias("ok")).collect()] == [True, False, False]

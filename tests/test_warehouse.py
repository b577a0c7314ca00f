"""Metric tables in a warehouse: replayed micro-batches leave no second copy."""

import uuid

import pytest

from paysentinel.sources.streams import message_file_stream
from paysentinel.sources.tables import read_messages
from paysentinel.sources.warehouse import append_only, catalog_tables
from paysentinel.streaming import monitor, warehouse


def append_to_folder(root):
    def append(table, rows):
        rows.write.mode("append").parquet(f"{root}/{table}")

    def read(spark, table):
        return spark.read.parquet(f"{root}/{table}") if (root / table).exists() else None

    return append, read


@pytest.fixture(params=["catalog", "append only"])
def target(request, spark, tmp_path):
    """A write function and a reader of what it wrote."""
    if request.param == "catalog":
        name = f"test_{uuid.uuid4().hex}"
        spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path / 'db'}'")
        return catalog_tables(name), lambda table: spark.table(f"{name}.{table}")
    append, read = append_to_folder(tmp_path)
    return append_only(append, read, ["window_start", "gateway", "reason"]), lambda table: spark.read.parquet(str(tmp_path / table))


def test_replayed_batch_changes_nothing(spark, target):
    write, read = target

    def batch(writer, number, values):
        rows = [(writer, number, g, v) for g, v in values.items()]
        return spark.createDataFrame(rows, "writer string, batch_id long, gateway string, n int")

    write("metrics", batch("one", 0, {"a": 1, None: 2}))
    write("metrics", batch("one", 1, {"a": 3}))
    write("metrics", batch("two", 0, {"a": 4}))
    expected = sorted([("one", 0, "a", 1), ("one", 0, None, 2), ("one", 1, "a", 3), ("two", 0, "a", 4)], key=repr)
    for _ in range(2):
        assert sorted(map(tuple, read("metrics").select("writer", "batch_id", "gateway", "n").collect()), key=repr) == expected
        write("metrics", batch("one", 0, {"a": 1, None: 2}))


def test_stream_resumes_and_a_new_checkpoint_is_another_writer(spark, sf0001, target, tmp_path):
    write, read = target
    landed = str(tmp_path / "landed")
    halves = read_messages(spark, sf0001).coalesce(1).randomSplit([0.5, 0.5], seed=1)

    def run(checkpoints):
        routed = monitor.routed_stream(message_file_stream(spark, landed))
        for query in warehouse.start_warehouse_metrics(routed, write, str(tmp_path / checkpoints), monitor.BACKFILL):
            query.awaitTermination()

    def newest():
        found = warehouse.newest_metrics(read(warehouse.PAYMENT_METRICS), read(warehouse.DEAD_LETTER_METRICS))
        return sorted(map(tuple, found.collect()), key=repr)

    halves[0].write.parquet(landed)
    run("first")
    halves[1].write.mode("append").parquet(landed)
    run("first")
    run("first")
    rows = read(warehouse.PAYMENT_METRICS).count()
    assert read(warehouse.PAYMENT_METRICS).select("writer").distinct().count() == 1
    run("second")
    assert read(warehouse.PAYMENT_METRICS).select("writer").distinct().count() == 2
    assert read(warehouse.PAYMENT_METRICS).count() > rows
    # Loaded last and from all records at once, these are what the whole topic gives.
    assert len(newest()) == len({(r[0], r[1], r[3]) for r in newest()})
    total = sum(r[4] for r in newest())
    assert total == read_messages(spark, sf0001).count()

"""Run the whole monitor as one application over a single read of the payments topic.

A router query reads the topic once, from one explicit start position,
decodes and routes every record and commits the routed rows to a Parquet
landing (exactly once).  The archive, the dead letters and both metric
changelogs are four queries over that landing, each with its own
checkpoint, so they all see the same records from the same position.  The
application stops as soon as any of its queries fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysentinel.streaming import monitor
from paysentinel.streaming.stateful import start_append


def routed_landing(layout: monitor.MonitorLayout) -> str:
    return f"{layout.root}/routed"


def start_router(messages: DataFrame, layout: monitor.MonitorLayout, trigger: dict) -> StreamingQuery:
    routed = monitor.routed_stream(messages)
    return start_append(routed, routed_landing(layout), layout.checkpoint("router"), trigger)


def start_outputs(spark: SparkSession, layout: monitor.MonitorLayout, schema, trigger: dict, target=None) -> list[StreamingQuery]:
    routed = spark.readStream.schema(schema).parquet(routed_landing(layout))
    return [
        monitor.start_archive(routed, layout, trigger),
        monitor.start_dead_letters(routed, layout, target, trigger),
        monitor.start_gateway_metrics(routed, layout, trigger),
        monitor.start_dead_letter_metrics(routed, layout, trigger),
    ]


def _stop_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        if q.isActive:
            q.stop()


def run_monitor(
    spark: SparkSession, messages: DataFrame, layout: monitor.MonitorLayout, trigger: dict = monitor.TRIGGER, target=None
) -> None:
    """Start the router and the four outputs; return when one ends, stopping the rest.

    With the process-all-available trigger the router drains the topic first
    and the outputs then drain the landing, so the call returns once every
    output has caught up.
    """
    schema = monitor.routed_stream(messages).schema
    if trigger.get("availableNow"):
        start_router(messages, layout, trigger).awaitTermination()
        outputs = start_outputs(spark, layout, schema, trigger, target)
        try:
            for q in outputs:
                q.awaitTermination()
        finally:
            _stop_all(outputs)
        return
    spark.streams.resetTerminated()
    queries = [start_router(messages, layout, trigger)] + start_outputs(spark, layout, schema, trigger, target)
    try:
        # Other queries of the session may end meanwhile; wait until one of ours does.
        while all(q.isActive for q in queries):
            spark.streams.awaitAnyTermination()
            spark.streams.resetTerminated()
        failed = [q.exception() for q in queries if q.exception() is not None]
        if failed:
            raise failed[0]
    finally:
        _stop_all(queries)


def route_counts(spark: SparkSession, layout: monitor.MonitorLayout) -> DataFrame:
    routed = spark.read.parquet(routed_landing(layout))
    return routed.groupBy("route").agg(F.count(F.lit(1)).alias("records"))

"""Decoding, routing and dead-letter jobs over the landed payments topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysentinel.operators import routing
from paysentinel.operators.decode import decode_payments
from paysentinel.operators.dedup import first_arrival
from paysentinel.operators.envelope import envelope
from paysentinel.session import configure
from paysentinel.sources.tables import read_messages


def decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Every payment record decoded against the fixed ten-member payment contract."""
    configure(spark)
    return decode_payments(read_messages(spark, folder))


def routed(spark: SparkSession, folder: str, **route_options) -> DataFrame:
    """Decoded payments with their route, judging lateness against the broker append time."""
    return routing.with_route(decoded(spark, folder), **route_options)


def payment_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's route (invalid_schema, late_arrival or on_time) with its position, arrival and event time."""
    return routed(spark, folder).select("kafka_partition", "kafka_offset", "ingest_ts", "event_timestamp", "route")


def payments_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded payments whose required members are all present, on time or late."""
    return routing.valid(routed(spark, folder))


def payments_invalid(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded payments missing a required member, including unreadable payloads, times and amounts."""
    return routing.invalid(routed(spark, folder))


def payments_on_time(spark: SparkSession, folder: str) -> DataFrame:
    """Valid payments no more than 120 s older than their arrival; they feed the archive and the metrics."""
    return routing.on_time(routed(spark, folder))


def payments_late(spark: SparkSession, folder: str) -> DataFrame:
    """Valid payments more than 120 s older than their arrival, bound for the dead-letter output."""
    return routing.late(routed(spark, folder))


def dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid and late payments in one set, tagged with their reason."""
    return routing.dead_letters(routed(spark, folder))


def dead_letter_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Dead letters as keyed messages: order id as key, JSON of the decoded members and reason as value."""
    return envelope(dead_letters(spark, folder))


def payments_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """The first arrival of each event id among on-time payments."""
    return first_arrival(payments_on_time(spark, folder), "event_id")

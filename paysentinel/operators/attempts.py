"""Consecutive payment attempts of an order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysentinel.functions.timeparse import bucket_start

FAILED = ("failure", "timeout")
PIECE_SECONDS = 60


def with_next_attempt(payments: DataFrame, columns: list[str], piece_seconds: int = PIECE_SECONDS) -> DataFrame:
    """``order_id``, ``attempt`` and ``next``: the ``columns`` of every attempt and of the one right after it.

    Attempts go by event_timestamp, then event_id; ``next`` is null for an order's last one.  An order is cut into pieces of
    ``piece_seconds``.  Ranking stays inside a piece, and only one row per piece is ranked along the
    whole order, so that an order retried all day is never gathered in one task.
    """
    attempt = F.struct("event_timestamp", "event_id", *[c for c in columns if c not in ("event_timestamp", "event_id")])
    pieces = payments.select("order_id", bucket_start(F.col("event_timestamp"), piece_seconds).alias("piece"), attempt.alias("attempt"))
    inside = Window.partitionBy("order_id", "piece").orderBy("attempt")
    followed = pieces.select("order_id", "attempt", F.lead("attempt").over(inside).alias("next")).filter("next is not null")
    ends = pieces.groupBy("order_id", "piece").agg(F.min("attempt").alias("first"), F.max("attempt").alias("last"))
    along = Window.partitionBy("order_id").orderBy("piece")
    return followed.unionByName(ends.select("order_id", F.col("last").alias("attempt"), F.lead("first").over(along).alias("next")))


def retry_recovery(deduplicated: DataFrame) -> DataFrame:
    """How often the attempt after a failed one succeeded, by gateway, failure reason and gateway tried next.

    ``deduplicated`` has one row per event_id.  An attempt without a next one counts as not recovered, with a null next_gateway.
    """
    pairs = with_next_attempt(deduplicated, ["gateway", "status", "failure_reason"]).filter(F.col("attempt.status").isin(*FAILED))
    counts = pairs.groupBy(F.col("attempt.gateway").alias("gateway"), F.col("attempt.failure_reason").alias("failure_reason"), F.col("next.gateway").alias("next_gateway")).agg(
        F.count("*").alias("attempts"), F.count_if(F.col("next.status") == "success").alias("recovered")
    )
    return counts.withColumn("recovery_rate", F.col("recovered") / F.col("attempts"))


def order_pieces(payments: DataFrame, piece_seconds: int = PIECE_SECONDS) -> DataFrame:
    """One row per order and piece of ``piece_seconds`` with an attempt: attempts of the order before it, and the time of the last of them."""
    pieces = payments.groupBy("order_id", bucket_start(F.col("event_timestamp"), piece_seconds).alias("piece")).agg(
        F.count("*").alias("n"), F.max("event_timestamp").alias("last")
    )
    along = Window.partitionBy("order_id").orderBy("piece")
    before = F.coalesce(F.sum("n").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return pieces.select("order_id", "piece", before.alias("attempts_before"), F.lag("last").over(along).alias("last_before"))


def with_position(payments: DataFrame, pieces: DataFrame, piece_seconds: int = PIECE_SECONDS) -> DataFrame:
    """``payments`` with ``attempt_no``, counted from 1 within the order, and ``previous_timestamp``, that of the attempt before.

    Attempts go by event_timestamp, then event_id.  ``pieces`` comes from ``order_pieces`` and may carry more columns of the order.
    """
    inside = Window.partitionBy("order_id", "piece").orderBy("event_timestamp", "event_id")
    ranked = payments.withColumn("piece", bucket_start(F.col("event_timestamp"), piece_seconds)).select(
        "*", F.row_number().over(inside).alias("rank"), F.lag("event_timestamp").over(inside).alias("previous")
    )
    return (
        ranked.join(pieces, ["order_id", "piece"])
        .withColumn("attempt_no", F.col("attempts_before") + F.col("rank"))
        .withColumn("previous_timestamp", F.coalesce("previous", "last_before"))
        .drop("piece", "rank", "previous", "attempts_before", "last_before")
    )

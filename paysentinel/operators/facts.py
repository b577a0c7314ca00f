"""The payment fact table: each payment once, with its order and its place among the order's attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentinel.functions.contracts import LATE
from paysentinel.functions.timeparse import seconds_between, utc_date
from paysentinel.operators.attempts import PIECE_SECONDS, order_pieces, with_position

PAYMENT_COLUMNS = ["event_id", "event_timestamp", "payment_id", "order_id", "gateway", "status", "failure_reason", "amount", "currency", "route"]
FACT_COLUMNS = [
    "event_id", "event_date", "event_timestamp", "late", "payment_id", "order_id", "gateway", "status", "failure_reason", "amount", "currency",
    "customer_id", "order_ts", "order_amount", "order_currency", "attempt_no", "seconds_since_previous",
]


def payment_facts(payments: DataFrame, orders: DataFrame, piece_seconds: int = PIECE_SECONDS) -> DataFrame:
    """``payments`` (one row per event_id) with the columns of their order in ``orders`` (one row per order_id).

    ``payments`` is read twice.  Orders are joined to the minutes in which they were
    paid, and payments only to their own minute, so an order with very many payments is spread over many tasks.
    """
    order = orders.select(
        "order_id", "customer_id", F.col("event_timestamp").alias("order_ts"), F.col("amount").alias("order_amount"), F.col("currency").alias("order_currency")
    )
    pieces = order_pieces(payments, piece_seconds).join(order, "order_id", "left")
    placed = with_position(payments, pieces, piece_seconds)
    return (
        placed.withColumn("event_date", utc_date(F.col("event_timestamp")))
        .withColumn("late", F.col("route") == LATE)
        .withColumn("seconds_since_previous", seconds_between(F.col("event_timestamp"), F.col("previous_timestamp")))
        .select(*FACT_COLUMNS)
    )

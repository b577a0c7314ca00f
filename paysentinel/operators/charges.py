"""Successful payments as charges: those beyond the first of an order, and what gateways owe without them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentinel.functions.contracts import LATE
from paysentinel.functions.timeparse import utc_date
from paysentinel.operators.dedup import first_arrival

CHARGE_COLUMNS = ["event_id", "order_id", "payment_id", "event_timestamp", "gateway", "status", "amount", "currency", "route"]


def charges(valid_routed: DataFrame) -> DataFrame:
    """Payments that took money, one row per event_id: the first delivery, if its status is success and its amount above 0.

    A redelivered event is no second charge, so deliveries are reduced before the status is looked at.
    """
    narrow = valid_routed.select("ingest_ts", "kafka_partition", "kafka_offset", *CHARGE_COLUMNS)
    first = first_arrival(narrow, "event_id").select(*CHARGE_COLUMNS)
    return first.filter((F.col("status") == "success") & (F.col("amount") > 0))


def first_charge_per_order(charged: DataFrame) -> DataFrame:
    """``order_id`` and the event_id of its earliest charge, for orders charged more than once."""
    earliest = F.min(F.struct("event_timestamp", "event_id"))["event_id"]
    return charged.groupBy("order_id").agg(earliest.alias("first_event_id"), F.count("*").alias("n")).filter("n > 1").drop("n")


def double_charges(charged: DataFrame) -> DataFrame:
    """Every charge of an order but its earliest, with the event_id of that one.

    ``charged`` is read twice.  The second side has one row per order, so an order
    with very many charges can be split over tasks in the join.
    """
    repeated = charged.join(first_charge_per_order(charged), "order_id").filter("event_id != first_event_id")
    return repeated.select("order_id", "event_id", "payment_id", "event_timestamp", "gateway", "amount", "currency", "first_event_id")


def expected_settlement(charged: DataFrame) -> DataFrame:
    """Per day, gateway and currency: charges, refunds of double charges, and what remains to be paid out.

    A refund is booked under the date, gateway and currency of the charge it returns.
    """
    marked = charged.join(first_charge_per_order(charged), "order_id", "left").withColumn("refund", F.coalesce(F.col("event_id") != F.col("first_event_id"), F.lit(False)))
    sums = marked.groupBy(utc_date(F.col("event_timestamp")).alias("event_date"), "gateway", "currency").agg(
        F.count("*").alias("charges"),
        F.sum("amount").alias("gross_amount"),
        F.count_if(F.col("route") == LATE).alias("late_charges"),
        F.count_if("refund").alias("refunds"),
        F.sum(F.when(F.col("refund"), F.col("amount")).otherwise(F.lit(0).cast("decimal(18,2)"))).alias("refund_amount"),
    )
    return sums.withColumn("net_amount", (F.col("gross_amount") - F.col("refund_amount")).cast("decimal(28,2)"))

"""Order decoding and order-to-payment jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentinel.operators import reconcile as rec
from paysentinel.operators.decode import decode_orders, first_valid_order_per_id
from paysentinel.operators.sketches import distinct_customers_per_hour
from paysentinel.plans.payments import payments_deduplicated, payments_on_time
from paysentinel.session import configure, materialize
from paysentinel.sources.tables import ORDER_MESSAGES, read_messages


def orders_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Every order record decoded against the eight-member order contract, with ``valid``."""
    configure(spark)
    return decode_orders(read_messages(spark, folder, ORDER_MESSAGES))


def first_orders(spark: SparkSession, folder: str) -> DataFrame:
    return first_valid_order_per_id(orders_decoded(spark, folder))


ORDER_COLUMNS = ["order_id", "event_id", "event_timestamp", "amount", "currency", "customer_id"]
PAYMENT_COLUMNS = ["order_id", "kafka_partition", "kafka_offset", "event_timestamp", "amount", "currency", "status", "gateway"]


def reconciliation_inputs(spark: SparkSession, folder: str):
    """First valid order per id and on-time payments, each decoded once and checkpointed (both are read twice)."""
    orders = materialize(first_orders(spark, folder).select(*ORDER_COLUMNS))
    payments = materialize(payments_on_time(spark, folder).select(*PAYMENT_COLUMNS))
    return orders, payments


def order_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Orders paired with on-time payments made within 15 minutes: matched, mismatch, unpaid, orphan."""
    return rec.reconcile(*reconciliation_inputs(spark, folder))


def reconciliation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Reconciliation outcomes per hour and status with amount totals."""
    return rec.reconciliation_summary(order_reconciliation(spark, folder))


def order_payment_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Time from each paid order to its first successful payment and the attempts before it."""
    return rec.order_payment_latency(*reconciliation_inputs(spark, folder))


def customer_payment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: orders, paid orders, payment attempts and failures."""
    return rec.customer_payment_summary(first_orders(spark, folder), payments_deduplicated(spark, folder))


def top_customers(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The customers placing the most distinct orders."""
    decoded = orders_decoded(spark, folder)
    return rec.top_customers(decoded.filter(F.col("valid")), first_valid_order_per_id(decoded), k)


def distinct_customers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct orders and estimated distinct customers per hour."""
    return distinct_customers_per_hour(orders_decoded(spark, folder).filter(F.col("valid")))


def checkout_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of order-to-first-success time per gateway and order hour."""
    return rec.checkout_latency_quantiles(*reconciliation_inputs(spark, folder))

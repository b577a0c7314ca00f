"""Order-to-payment reconciliation.

Orders are unique per order_id (first arrival); payments are many per order
(retries, redeliveries) and one order id can carry a large share of all
payments.  Every join here therefore streams the payments side against a
side with one row per order_id: the shuffle join buffers at most one order
per key, adaptive execution can split a skewed payments partition, and
per-order results are reduced with partial aggregates before any further
shuffle.  No full outer join buffers a hot key from both sides.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentinel.functions.timeparse import MICROS_PER_SECOND, seconds_between

WITHIN = dt.timedelta(minutes=15)

MATCHED, MISMATCH, UNPAID, ORPHAN = "matched", "mismatch", "unpaid", "orphan"

RECONCILIATION_COLUMNS = [
    "order_id",
    "order_event_id",
    "order_ts",
    "payment_partition",
    "payment_offset",
    "payment_ts",
    "order_amount",
    "payment_amount",
    "order_currency",
    "payment_currency",
    "status",
]


def _orders_side(orders: DataFrame) -> DataFrame:
    return orders.select(
        "order_id",
        F.col("event_id").alias("order_event_id"),
        F.col("event_timestamp").alias("order_ts"),
        F.col("amount").alias("order_amount"),
        F.col("currency").alias("order_currency"),
    )


def _payments_side(payments: DataFrame) -> DataFrame:
    return payments.select(
        "order_id",
        F.col("kafka_partition").alias("payment_partition"),
        F.col("kafka_offset").alias("payment_offset"),
        F.col("event_timestamp").alias("payment_ts"),
        F.col("amount").alias("payment_amount"),
        F.col("currency").alias("payment_currency"),
    )


def reconcile(orders: DataFrame, payments: DataFrame, within: dt.timedelta = WITHIN) -> DataFrame:
    """Pair orders with payments of the same order_id made 0 to ``within`` after the order.

    ``orders`` must hold one row per order_id.  A pair is ``matched`` when
    amount and currency are equal, else ``mismatch``; an order without a pair
    is ``unpaid``; a payment without a pair is ``orphan``.
    """
    o = _orders_side(orders)
    p = _payments_side(payments)
    bound = F.lit(int(within.total_seconds() * MICROS_PER_SECOND))
    lag = F.unix_micros("payment_ts") - F.unix_micros("order_ts")
    joined = p.join(o, "order_id", "left")
    paired = F.col("order_event_id").isNotNull() & (lag >= 0) & (lag <= bound)
    same = (F.col("order_amount") == F.col("payment_amount")) & (F.col("order_currency") == F.col("payment_currency"))
    status = F.when(~paired, F.lit(ORPHAN)).when(same, F.lit(MATCHED)).otherwise(F.lit(MISMATCH))
    payment_rows = joined.select(
        "order_id",
        F.when(paired, F.col("order_event_id")).alias("order_event_id"),
        F.when(paired, F.col("order_ts")).alias("order_ts"),
        "payment_partition",
        "payment_offset",
        "payment_ts",
        F.when(paired, F.col("order_amount")).alias("order_amount"),
        "payment_amount",
        F.when(paired, F.col("order_currency")).alias("order_currency"),
        "payment_currency",
        status.alias("status"),
    )
    paid_ids = payment_rows.filter(F.col("status") != ORPHAN).groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"))
    unpaid = o.join(paid_ids, "order_id", "left_anti").select(
        "order_id",
        "order_event_id",
        "order_ts",
        F.lit(None).cast("int").alias("payment_partition"),
        F.lit(None).cast("long").alias("payment_offset"),
        F.lit(None).cast("timestamp").alias("payment_ts"),
        "order_amount",
        F.lit(None).cast("decimal(18,2)").alias("payment_amount"),
        "order_currency",
        F.lit(None).cast("string").alias("payment_currency"),
        F.lit(UNPAID).alias("status"),
    )
    return payment_rows.unionByName(unpaid)


def reconciliation_summary(recon: DataFrame) -> DataFrame:
    """Outcomes per hour of order time (payment time for orphans) and status, with amount totals."""
    ts = F.coalesce(F.col("order_ts"), F.col("payment_ts"))
    us = F.unix_micros(ts)
    hour = F.timestamp_micros(us - F.pmod(us, F.lit(3600 * MICROS_PER_SECOND)))
    return (
        recon.select(hour.alias("hour_start"), "status", "order_amount", "payment_amount")
        .groupBy("hour_start", "status")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("order_amount").cast("decimal(38,2)").alias("order_amount_total"),
            F.sum("payment_amount").cast("decimal(38,2)").alias("payment_amount_total"),
        )
    )


def order_payment_latency(orders: DataFrame, on_time: DataFrame) -> DataFrame:
    """Per paid order: time from the order to its first successful payment and the attempts before it.

    Two joins of the payments against one-row-per-order sides: the first finds
    each order's first success at or after the order, the second counts the
    attempts between the order and that success.
    """
    o = orders.select("order_id", "customer_id", F.col("event_timestamp").alias("order_ts"))
    p = on_time.select("order_id", F.col("event_timestamp").alias("ts"), "status")
    after = p.join(o, "order_id").filter(F.col("ts") >= F.col("order_ts"))
    first = (
        after.filter(F.col("status") == "success")
        .groupBy("order_id")
        .agg(F.min("ts").alias("first_success_ts"))
    )
    bounds = o.join(first, "order_id")
    before = (
        p.join(bounds.select("order_id", "order_ts", "first_success_ts"), "order_id")
        .filter((F.col("ts") >= F.col("order_ts")) & (F.col("ts") < F.col("first_success_ts")))
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("attempts_before"))
    )
    return bounds.join(before, "order_id", "left").select(
        "order_id",
        "customer_id",
        "order_ts",
        "first_success_ts",
        seconds_between(F.col("first_success_ts"), F.col("order_ts")).alias("latency_seconds"),
        F.coalesce(F.col("attempts_before"), F.lit(0)).cast("long").alias("attempts_before"),
    )


def customer_payment_summary(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per customer: orders, paid orders, payment attempts and failures, first and last order time.

    Payments are reduced to one row per order_id before the join, so a retry
    storm on one order becomes a single row.
    """
    per_order = payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == "failure").alias("failed"),
        F.max(F.col("status") == "success").alias("paid"),
    )
    o = orders.select("order_id", "customer_id", "event_timestamp")
    joined = o.join(per_order, "order_id", "left")
    return joined.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.coalesce(F.col("paid"), F.lit(False))).alias("paid_orders"),
        F.coalesce(F.sum("attempts"), F.lit(0)).cast("long").alias("attempts"),
        F.coalesce(F.sum("failed"), F.lit(0)).cast("long").alias("failed_attempts"),
        F.min("event_timestamp").alias("first_order_ts"),
        F.max("event_timestamp").alias("last_order_ts"),
    )


def top_customers(valid_orders: DataFrame, first_orders: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with the most distinct orders, with items summed over one row per order."""
    distinct_orders = (
        valid_orders.select("customer_id", "order_id").distinct().groupBy("customer_id").agg(
            F.count(F.lit(1)).alias("orders")
        )
    )
    items = first_orders.groupBy("customer_id").agg(
        F.coalesce(F.sum("items_count"), F.lit(0)).cast("long").alias("items")
    )
    ranked = distinct_orders.join(items, "customer_id", "left").select(
        "customer_id", "orders", F.coalesce(F.col("items"), F.lit(0)).cast("long").alias("items")
    )
    top = ranked.orderBy(F.col("orders").desc(), F.col("customer_id").asc()).limit(k)
    return top_k_ranked(top, [F.col("orders").desc(), F.col("customer_id").asc()]).select(
        "rank", "customer_id", "orders", "items"
    )


def top_k_ranked(top: DataFrame, order) -> DataFrame:
    """Number an already-limited top-k result 1..k in ``order`` (k rows, one small task)."""
    from pyspark.sql import Window

    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def checkout_latency_quantiles(orders: DataFrame, on_time: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Percentiles of time from order to first successful payment, per gateway of that payment and hour of the order.

    The first success per order is a partial aggregate (``min`` of a struct of
    time and gateway) over payments joined to one-row-per-order orders; the
    percentiles are Spark's approximate quantile sketch (rank error
    ``1 / accuracy``), so no order group or hour is gathered whole.
    """
    o = orders.select("order_id", F.col("event_timestamp").alias("order_ts"))
    p = on_time.filter(F.col("status") == "success").select("order_id", F.col("event_timestamp").alias("ts"), "gateway")
    first = (
        p.join(o, "order_id")
        .filter(F.col("ts") >= F.col("order_ts"))
        .groupBy("order_id", "order_ts")
        .agg(F.min(F.struct("ts", "gateway")).alias("_first"))
    )
    us = F.unix_micros("order_ts")
    rows = first.select(
        F.timestamp_micros(us - F.pmod(us, F.lit(3600 * MICROS_PER_SECOND))).alias("hour_start"),
        F.col("_first.gateway").alias("gateway"),
        seconds_between(F.col("_first.ts"), F.col("order_ts")).alias("latency"),
    )
    qs = F.percentile_approx("latency", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("hour_start", "gateway").agg(F.count(F.lit(1)).alias("orders"), qs.alias("_q"))
    return agg.select(
        "hour_start",
        "gateway",
        "orders",
        F.col("_q")[0].alias("p50_seconds"),
        F.col("_q")[1].alias("p90_seconds"),
        F.col("_q")[2].alias("p99_seconds"),
    )

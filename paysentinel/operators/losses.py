"""Sales lost to gateway trouble: orders never paid after an incident, and payments that never arrived."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentinel.functions.bands import WARNING_RATE
from paysentinel.functions.contracts import KNOWN_GATEWAYS
from paysentinel.functions.timeparse import MICROS_PER_SECOND, bucket_start
from paysentinel.operators.attempts import FAILED
from paysentinel.operators.incidents import small_side
from paysentinel.operators.metrics import FIVE_MINUTES

DAY_MICROS = 86_400 * MICROS_PER_SECOND


def incident_revenue_loss(incidents: DataFrame, payments: DataFrame) -> DataFrame:
    """Per incident and currency: orders with a failed payment during it, and those of them that were never paid.

    ``payments`` has one row per event_id and is read twice.  An order counts once
    per incident, with the amount and currency of its first failure there; it is
    lost if no payment of it succeeded at any gateway or time.  Payments are reduced
    to one row per incident and order before they meet the paid orders, so an
    order retried all day is one row in that join.
    """
    spans = small_side(incidents.select("incident_id", F.col("gateway").alias("_gateway"), "started_at", "ended_at").distinct())
    during = (
        (F.col("gateway") == F.col("_gateway"))
        & (F.col("event_timestamp") >= F.col("started_at"))
        & (F.col("ended_at").isNull() | (F.col("event_timestamp") < F.col("ended_at")))
    )
    affected = (
        payments.filter(F.col("status").isin(*FAILED))
        .join(spans, during)
        .groupBy("incident_id", "gateway", "order_id")
        .agg(F.min(F.struct("event_timestamp", "event_id", "amount", "currency")).alias("_first"))
    )
    paid = payments.filter(F.col("status") == "success").select("order_id").distinct().withColumn("_paid", F.lit(True))
    orders = affected.join(paid, "order_id", "left").select(
        "incident_id", "gateway", F.col("_first.currency").alias("currency"), F.col("_first.amount").alias("amount"), F.col("_paid").isNull().alias("lost")
    )
    return orders.groupBy("incident_id", "gateway", "currency").agg(
        F.count("*").alias("affected_orders"),
        F.sum("amount").alias("affected_amount"),
        F.count_if("lost").alias("lost_orders"),
        F.sum(F.when(F.col("lost"), F.col("amount")).otherwise(F.lit(0).cast("decimal(18,2)"))).alias("lost_amount"),
    )


def sales_shortfall(latest: DataFrame, gateways: Sequence[str] = KNOWN_GATEWAYS, days: int = 7) -> DataFrame:
    """Successful payments of every window and gateway against the median of the same time on the ``days`` before.

    ``latest`` has one row per window and gateway.  Every window that any gateway
    reported has a row for each of ``gateways``, 0 where it was silent, if at
    least one of the days before has that window too.  Each window is sent
    to the days that compare with it, so the log meets itself in one aggregate instead of a join.
    """
    sales = [F.coalesce(F.sum(F.when(F.col("gateway") == g, F.col("successful_payments"))), F.lit(0)).alias(f"sales_{i}") for i, g in enumerate(gateways)]
    windows = latest.filter(F.col("window_start").isNotNull()).groupBy("window_start").agg(*sales)
    per_gateway = F.array(*[F.struct(F.lit(g).alias("gateway"), F.col(f"sales_{i}").alias("sales")) for i, g in enumerate(gateways)])
    rows = windows.select("window_start", F.inline(per_gateway)).withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(days))))
    compared = rows.select(F.timestamp_micros(F.unix_micros("window_start") + F.col("day") * F.lit(DAY_MICROS)).alias("window_start"), "gateway", "day", "sales")
    before = F.when(F.col("day") > 0, F.col("sales"))
    found = compared.groupBy("window_start", "gateway").agg(
        F.max(F.when(F.col("day") == 0, F.col("sales"))).alias("successful_payments"),
        F.count(before).alias("compared_days"),
        F.median(before).alias("expected"),
    )
    return found.filter("successful_payments is not null and compared_days > 0").withColumn("ratio", F.try_divide(F.col("successful_payments").cast("double"), F.col("expected")))


def alert_triage(on_time: DataFrame, warning: float = WARNING_RATE, seconds: int = FIVE_MINUTES) -> DataFrame:
    """Windows with a failure rate of at least ``warning``, and whether it stays there without the order that fails most.

    One client that retries one order can push a gateway's rate up; an outage
    also fails the orders of others.  Payments are counted per order first, so
    such an order is one row by the time a window is put together.
    """
    window = bucket_start(F.col("event_timestamp"), seconds).alias("window_start")
    orders = on_time.groupBy(window, "gateway", "order_id").agg(F.count("*").alias("n"), F.count_if(F.col("status") == "failure").alias("failed"))
    most = F.min(F.when(F.col("failed") > 0, F.struct((-F.col("failed")).alias("rank"), "order_id", "n", "failed")))
    windows = orders.groupBy("window_start", "gateway").agg(
        F.sum("n").alias("n"), F.sum("failed").alias("failed_payments"), F.count_if(F.col("failed") > 0).alias("failing_orders"), most.alias("top")
    )
    rate = F.col("failed_payments") / F.col("n")
    without_top = F.try_divide((F.col("failed_payments") - F.col("top.failed")).cast("double"), (F.col("n") - F.col("top.n")).cast("double"))
    return windows.filter(rate >= warning).select(
        "window_start",
        "gateway",
        "failed_payments",
        rate.alias("failure_rate"),
        "failing_orders",
        F.col("top.order_id").alias("top_order_id"),
        F.col("top.failed").alias("top_order_failures"),
        without_top.alias("rate_without_top"),
        F.coalesce(without_top >= warning, F.lit(False)).alias("widespread"),
    )

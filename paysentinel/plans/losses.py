"""Jobs that put a figure on gateway trouble: lost orders, missing sales, and alerts worth a call."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentinel.functions.contracts import INVALID
from paysentinel.operators import losses
from paysentinel.operators.dedup import ARRIVAL_ORDER, first_arrival
from paysentinel.plans.payments import payments_on_time, routed
from paysentinel.plans.serving import gateway_metrics_latest
from paysentinel.session import materialize
from paysentinel.sources.tables import read_incidents


def first_deliveries(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """``columns`` of every valid payment once, on time or late, staged as jobs read them more than once."""
    valid = routed(spark, folder).filter(F.col("route") != INVALID)
    return materialize(first_arrival(valid.select(*ARRIVAL_ORDER, *columns)).select(*columns), "payments")


def incident_revenue_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose payment failed during each incident, and what those never paid at all were worth."""
    payments = first_deliveries(spark, folder, ["event_id", "event_timestamp", "order_id", "gateway", "status", "amount", "currency"])
    return losses.incident_revenue_loss(read_incidents(spark, folder), payments)


def gateway_sales_shortfall(spark: SparkSession, folder: str) -> DataFrame:
    """Each gateway's successful payments against the same time on the seven days before."""
    return losses.sales_shortfall(gateway_metrics_latest(spark, folder))


def alert_triage(spark: SparkSession, folder: str) -> DataFrame:
    """Failing gateway windows, told apart by whether one order or many orders fail."""
    return losses.alert_triage(payments_on_time(spark, folder))

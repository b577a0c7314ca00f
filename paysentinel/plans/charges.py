"""Jobs over successful charges and retries of failed ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentinel.functions.contracts import INVALID
from paysentinel.operators import attempts, charges
from paysentinel.plans.payments import payments_deduplicated, routed
from paysentinel.session import materialize


def charged_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Every charge once, staged because an order's first charge is looked up in the same rows."""
    return materialize(charges.charges(routed(spark, folder).filter(F.col("route") != INVALID)), "charges")


def double_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Every successful payment beyond the first of its order, to be refunded."""
    return charges.double_charges(charged_payments(spark, folder))


def expected_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """What each gateway owes per day and currency once double charges are refunded."""
    return charges.expected_settlement(charged_payments(spark, folder))


def retry_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """How often the next attempt rescues a failed payment, by gateway, reason and gateway tried next."""
    columns = ["order_id", "event_id", "event_timestamp", "gateway", "status", "failure_reason"]
    return attempts.retry_recovery(materialize(payments_deduplicated(spark, folder).select(*columns), "attempts"))

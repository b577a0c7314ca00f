"""The table that analysts query: every payment with its order and its place among the order's attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysentinel.operators import facts
from paysentinel.plans.losses import first_deliveries
from paysentinel.plans.orders import first_orders
from paysentinel.session import new_job_dir
from paysentinel.sources.generations import publish_generation, read_generation


def build_payment_facts(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Write the fact table of the topics in ``folder`` as the next version of ``table``, partitioned by event_date.

    A rerun replaces what readers see; until it is complete they read the version before it.
    """
    payments = first_deliveries(spark, folder, facts.PAYMENT_COLUMNS)
    publish_generation(facts.payment_facts(payments, first_orders(spark, folder)), table, partition_by="event_date")
    return read_generation(spark, table).select(*facts.FACT_COLUMNS)


def payment_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Every payment once with order, customer, attempt number and time since the attempt before, as written to a fresh table."""
    return build_payment_facts(spark, folder, new_job_dir(spark, "payment_facts"))

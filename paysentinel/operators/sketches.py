"""Bounded-memory estimates: quantiles, distinct counts and heavy hitters."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentinel.functions.timeparse import bucket_start, seconds_between
from paysentinel.session import materialize

# Rank accuracy of the quantile sketch: relative rank error is 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def quantiles_by(df: DataFrame, keys: list[str], value, probabilities: list[float], names: list[str]) -> DataFrame:
    """Exact counts and approximate quantiles (Greenwald-Khanna style sketch) per key."""
    qs = F.percentile_approx(value, probabilities, QUANTILE_ACCURACY)
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("records"), qs.alias("_q"))
    return agg.select(*keys, "records", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def arrival_delay_quantiles(valid: DataFrame) -> DataFrame:
    delay = seconds_between(F.col("ingest_ts"), F.col("event_timestamp")).alias("delay")
    return quantiles_by(valid.select("gateway", delay), ["gateway"], F.col("delay"), [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def amount_quantiles(on_time: DataFrame) -> DataFrame:
    rows = on_time.select("gateway", "currency", F.col("amount").cast("double").alias("amount"))
    return quantiles_by(rows, ["gateway", "currency"], F.col("amount"), [0.5, 0.95, 0.99], ["p50", "p95", "p99"])


def distinct_customers_per_hour(valid_orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact distinct orders and HyperLogLog++ distinct customers per hour, capped at the order count.

    Two aggregates joined on the hour: mixed in one, each (hour, order) pair would carry a sketch of its own.
    """
    hourly = materialize(valid_orders.select(bucket_start(F.col("event_timestamp"), 3600).alias("hour_start"), "order_id", "customer_id"), "hourly_orders")
    orders = hourly.select("hour_start", "order_id").distinct().groupBy("hour_start").agg(F.count("order_id").alias("orders"))
    customers = hourly.groupBy("hour_start").agg(F.approx_count_distinct("customer_id", rsd).alias("_c"))
    return orders.join(customers, "hour_start").select("hour_start", "orders", F.least("_c", "orders").alias("customers"))


def _misra_gries(capacity: int, key: str):
    """Per partition: a Misra-Gries summary of at most ``capacity`` counters plus the partition's row count.

    Batches are folded in with the mergeable-summary rule: add the batch's
    counts to the counters, and when more than ``capacity`` remain subtract
    the (capacity+1)-th largest count and drop counters that fall to zero.
    Each count is then at most its true count and at least the true count
    minus n / (capacity + 1).
    """

    def run(batches):
        counters = pd.Series(dtype="int64")
        n = 0
        for pdf in batches:
            keys = pdf[key].dropna()
            n += len(keys)
            if keys.empty:
                continue
            counters = counters.add(keys.value_counts(), fill_value=0).astype("int64")
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({key: counters.index.astype(object), "count": counters.to_numpy(dtype="int64"), "n": 0})
        yield pd.concat([out, pd.DataFrame({key: [None], "count": [0], "n": [n]})], ignore_index=True)

    return run


def heavy_hitters(df: DataFrame, key: str, phi: float = 0.01, epsilon: float = 0.001) -> DataFrame:
    """Keys carrying at least ``phi`` of all rows, found in one pass with bounded memory.

    Each task keeps a Misra-Gries summary of ``ceil(1/epsilon)`` counters;
    the summaries (a few thousand rows per task, whatever the data size) are
    merged by summing counters and subtracting the (k+1)-th largest sum.
    Every key with at least ``phi * N`` rows is reported, none with fewer
    than ``(phi - epsilon) * N``, and each estimate lies between the true
    count minus ``epsilon * N`` and the true count.
    """
    capacity = math.ceil(1.0 / epsilon)
    schema = f"{key} string, count long, n long"
    # The summaries are read three times (total, merge, cut): compute them once.
    summaries = materialize(df.select(key).mapInPandas(_misra_gries(capacity, key), schema))
    total = summaries.agg(F.sum("n")).scalar()
    merged = summaries.filter(F.col(key).isNotNull()).groupBy(key).agg(F.sum("count").alias("count"))
    kth = merged.orderBy(F.col("count").desc()).limit(capacity + 1)
    cut = kth.agg(F.when(F.count(F.lit(1)) > capacity, F.min("count")).otherwise(F.lit(0))).scalar()
    estimate = (F.col("count") - cut).alias("records_estimate")
    return merged.select(key, estimate).filter(
        (F.col("records_estimate") > 0) & (F.col("records_estimate") >= F.lit(phi - epsilon) * total)
    )

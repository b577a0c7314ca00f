"""Data-quality and traffic reports over decoded and routed payments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysentinel.functions.contracts import (
    INVALID,
    KNOWN_CURRENCIES,
    KNOWN_GATEWAYS,
    KNOWN_STATUSES,
    LATE,
    ON_TIME,
    PAYMENT,
)
from paysentinel.functions.json_members import has_value, is_object, object_member_names, parse_payload
from paysentinel.functions.timeparse import MICROS_PER_SECOND, bucket_start, seconds_between, utc_date
from paysentinel.operators.metrics import FIVE_MINUTES, window_bounds


def _repeated_keys(df: DataFrame, key: str, other: str) -> DataFrame:
    """Keys that occur with at least two distinct ``other`` values.

    ``min`` and ``max`` per key are partial aggregates; they differ exactly
    when two distinct values occur, so the exact distinct counts later run
    only over the (small) set of repeated keys.
    """
    return (
        df.groupBy(key)
        .agg(F.min(other).alias("_lo"), F.max(other).alias("_hi"))
        .filter(F.col("_lo") != F.col("_hi"))
        .select(key)
    )


def duplicate_deliveries(decoded: DataFrame) -> DataFrame:
    """Event ids delivered in more than one record, with delivery counts and spread.

    All measures are partial aggregates and none keeps a list, so an event id
    sent with any number of payloads stays small.  Payloads are compared by
    their SHA-256 digest, so the shuffle carries 32 bytes per record instead
    of the payload text (up to tens of kilobytes).
    """
    rows = decoded.filter(F.col("event_id").isNotNull()).select(
        "event_id", F.unhex(F.sha2(F.col("raw_payload"), 256)).alias("_digest"), "ingest_ts", "kafka_partition"
    )
    per_event = rows.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("_digest").alias("distinct_payloads"),
        F.min("ingest_ts").alias("first_ingest_ts"),
        F.max("ingest_ts").alias("last_ingest_ts"),
        F.count_distinct("kafka_partition").alias("partitions"),
    )
    return per_event.filter(F.col("deliveries") > 1)


def top_retry_orders(valid: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` orders with the most distinct payment attempts (event ids)."""
    per_event = valid.groupBy("order_id", "event_id").agg(
        F.max(F.col("status") == "failure").alias("_failed"),
        F.min("event_timestamp").alias("_first"),
        F.max("event_timestamp").alias("_last"),
    )
    per_order = per_event.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("_failed")).alias("failures"),
        F.min("_first").alias("first_ts"),
        F.max("_last").alias("last_ts"),
    )
    gateways = valid.select("order_id", "gateway").distinct().groupBy("order_id").agg(
        F.count(F.lit(1)).alias("gateways")
    )
    order = [F.col("attempts").desc(), F.col("order_id").asc()]
    top = per_order.orderBy(*order).limit(k)
    ranked = top.join(gateways, "order_id", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(*order)).cast("int")
    )
    return ranked.select("rank", "order_id", "attempts", "failures", "gateways", "first_ts", "last_ts")


def order_attempt_history(deduplicated: DataFrame) -> DataFrame:
    """Per order: attempts by status, first and last attempt time, last status and gateway."""
    last = F.max(F.struct("event_timestamp", "event_id", "status", "gateway"))
    return deduplicated.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == "success").alias("successes"),
        F.count_if(F.col("status") == "failure").alias("failures"),
        F.count_if(F.col("status") == "timeout").alias("timeouts"),
        F.min("event_timestamp").alias("first_ts"),
        F.max("event_timestamp").alias("last_ts"),
        last.alias("_last"),
    ).select(
        "order_id",
        "attempts",
        "successes",
        "failures",
        "timeouts",
        "first_ts",
        "last_ts",
        F.col("_last.status").alias("last_status"),
        F.col("_last.gateway").alias("last_gateway"),
        (F.col("successes") >= 1).alias("paid"),
    )


def invalid_cause(raw_payload: Column) -> Column:
    """The first reason an invalid record fails, from its raw text and decoded members."""
    parsed = parse_payload(raw_payload, PAYMENT)
    blank = raw_payload.rlike(r"^\s*$")
    cause = F.when(raw_payload.isNull() | blank, F.lit("payload_missing")).when(
        ~is_object(parsed), F.lit("not_json_object")
    )
    for name in PAYMENT.required:
        lost = F.col(name).isNull()
        present = has_value(parsed.getField(name))
        cause = cause.when(lost & present, F.lit(f"unreadable_{name}")).when(lost, F.lit(f"missing_{name}"))
    return cause


def invalid_cause_breakdown(invalid: DataFrame) -> DataFrame:
    return (
        invalid.select(invalid_cause(F.col("raw_payload")).alias("cause"))
        .groupBy("cause")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def unexpected_payload_keys(decoded: DataFrame) -> DataFrame:
    """Top-level member names outside the payment contract, with record counts and first/last arrival."""
    names = F.array_distinct(object_member_names(F.col("raw_payload")))
    members = decoded.select(F.explode(names).alias("member"), "ingest_ts")
    return (
        members.filter(~F.col("member").isin(*PAYMENT.names))
        .groupBy("member")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("ingest_ts").alias("first_ingest_ts"),
            F.max("ingest_ts").alias("last_ingest_ts"),
        )
    )


def unknown_value_report(
    valid: DataFrame,
    statuses=KNOWN_STATUSES,
    gateways=KNOWN_GATEWAYS,
    currencies=KNOWN_CURRENCIES,
) -> DataFrame:
    """Values of status, gateway and currency outside their vocabularies (exact text; null currency reported)."""
    vocab = {"status": statuses, "gateway": gateways, "currency": currencies}
    cells = F.explode(
        F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in vocab])
    ).alias("cell")
    long = valid.select(cells).select("cell.field", "cell.value")
    unknown = F.lit(False)
    for field, known in vocab.items():
        unknown = unknown | ((F.col("field") == field) & (F.col("value").isNull() | ~F.col("value").isin(*known)))
    return long.filter(unknown).groupBy("field", "value").agg(F.count(F.lit(1)).alias("records"))


def future_dated(valid: DataFrame, max_future: dt.timedelta = dt.timedelta(minutes=2)) -> DataFrame:
    limit = F.timestamp_micros(F.unix_micros("ingest_ts") + F.lit(int(max_future.total_seconds() * MICROS_PER_SECOND)))
    return valid.filter(F.col("event_timestamp") > limit).select(
        "kafka_partition",
        "kafka_offset",
        "ingest_ts",
        "event_timestamp",
        seconds_between(F.col("event_timestamp"), F.col("ingest_ts")).alias("ahead_seconds"),
        "order_id",
        "gateway",
    )


def payment_id_reuse(valid: DataFrame) -> DataFrame:
    """Payment ids seen under two or more distinct event ids."""
    rows = valid.filter(F.col("payment_id").isNotNull()).select("payment_id", "event_id", "order_id", "event_timestamp")
    reused = rows.join(_repeated_keys(rows, "payment_id", "event_id"), "payment_id", "left_semi")
    return reused.groupBy("payment_id").agg(
        F.count_distinct("event_id").alias("event_ids"),
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("records"),
        F.min("event_timestamp").alias("first_ts"),
        F.max("event_timestamp").alias("last_ts"),
    )


def route_counts() -> list[Column]:
    """Records and records per route, as aggregate columns."""
    return [
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("route") == ON_TIME).alias("on_time"),
        F.count_if(F.col("route") == LATE).alias("late"),
        F.count_if(F.col("route") == INVALID).alias("invalid"),
    ]


def partition_lateness(routes: DataFrame) -> DataFrame:
    """Per topic partition and hour of arrival: records by route and the worst arrival delay."""
    delay = seconds_between(F.col("ingest_ts"), F.col("event_timestamp"))
    return (
        routes.select("kafka_partition", bucket_start(F.col("ingest_ts"), 3600).alias("hour_start"), "route", delay.alias("_d"))
        .groupBy("kafka_partition", "hour_start")
        .agg(*route_counts(), F.max("_d").alias("max_delay_seconds"))
    )


def rejection_rate(routes: DataFrame, seconds: int = FIVE_MINUTES) -> DataFrame:
    """Share of records rejected as invalid or late per window of event time (arrival time when unreadable)."""
    ts = F.coalesce(F.col("event_timestamp"), F.col("ingest_ts"))
    counted = (
        routes.select(*window_bounds(ts, seconds), "route")
        .groupBy("window_start", "window_end")
        .agg(*route_counts())
    )
    return counted.withColumn(
        "rejection_rate", F.try_divide((F.col("late") + F.col("invalid")).cast("double"), F.col("records").cast("double"))
    )


def failure_reason_breakdown(on_time: DataFrame, seconds: int = FIVE_MINUTES) -> DataFrame:
    """Failed on-time payments per window, gateway and failure reason, with each reason's share."""
    failed = on_time.filter(F.col("status") == "failure")
    counted = (
        failed.select(bucket_start(F.col("event_timestamp"), seconds).alias("window_start"), "gateway", "failure_reason", "amount")
        .groupBy("window_start", "gateway", "failure_reason")
        .agg(F.count(F.lit(1)).alias("failures"), F.sum("amount").cast("decimal(38,2)").alias("amount"))
    )
    per_group = Window.partitionBy("window_start", "gateway")
    return counted.withColumn("share", F.col("failures") / F.sum("failures").over(per_group))


def gateway_volume_share(gateway_metrics: DataFrame) -> DataFrame:
    """Each gateway's share of the window's payments and amount (currencies mixed, as in the metrics)."""
    per_window = Window.partitionBy("window_start")
    return gateway_metrics.select(
        "window_start",
        "gateway",
        "total_payments",
        F.try_divide(F.col("total_payments").cast("double"), F.sum("total_payments").over(per_window).cast("double")).alias(
            "payment_share"
        ),
        F.try_divide(F.col("total_amount"), F.sum("total_amount").over(per_window)).alias("amount_share"),
    )


def silence_windows(
    gateway_metrics: DataFrame, spark, day: dt.date, gateways=KNOWN_GATEWAYS, seconds: int = FIVE_MINUTES
) -> DataFrame:
    """Windows of ``day`` in which a listed gateway has no metrics row at all.

    The grid of the day's windows times the listed gateways comes from the
    parameters (288 x 3 rows for a day of 5-minute windows), never from the rows.
    """
    start_us = F.lit(int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp()) * MICROS_PER_SECOND)
    n = 86_400 // seconds
    grid = spark.range(n).select(
        F.timestamp_micros(start_us + F.col("id") * F.lit(seconds * MICROS_PER_SECOND)).alias("window_start"),
        F.explode(F.array(*[F.lit(g) for g in gateways])).alias("gateway"),
    )
    seen = gateway_metrics.select("window_start", "gateway")
    return grid.join(seen, ["window_start", "gateway"], "left_anti")


def gateway_daily_summary(latest: DataFrame, critical: float = 0.5) -> DataFrame:
    """Roll the 5-minute snapshot up to one row per UTC day and gateway."""
    return (
        latest.groupBy(utc_date(F.col("window_start")).alias("day"), "gateway")
        .agg(
            F.count(F.lit(1)).alias("windows"),
            F.sum("total_payments").alias("total_payments"),
            F.sum("successful_payments").alias("successful_payments"),
            F.sum("failed_payments").alias("failed_payments"),
            F.sum("total_amount").alias("total_amount"),
            F.max("failure_rate").alias("worst_rate"),
            F.count_if(F.col("failure_rate") >= F.lit(critical)).alias("critical_windows"),
        )
        .select(
            "day",
            "gateway",
            "windows",
            "total_payments",
            "successful_payments",
            "failed_payments",
            "total_amount",
            F.try_divide(F.col("failed_payments").cast("double"), F.col("total_payments").cast("double")).alias(
                "failure_rate"
            ),
            "worst_rate",
            "critical_windows",
        )
    )


def payment_attempt_sessions(deduplicated: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Group each order's attempts into sessions split by at least ``gap`` of inactivity.

    Two levels, so that no order is ever gathered whole into one task:

    1. attempts are reduced per (order, minute) with partial aggregates; all
       attempts of one minute belong to one session because the gap is longer
       than a minute;
    2. the minute pieces of an order (at most one per active minute) are
       ordered by time and a new session starts where a piece begins at least
       ``gap`` after the previous piece's last attempt.

    Attempts with equal event times always share a session.
    """
    piece_seconds = 60
    gap_us = int(gap.total_seconds() * MICROS_PER_SECOND)
    if gap_us < piece_seconds * MICROS_PER_SECOND:
        raise ValueError("the session gap must be at least one minute")
    pieces = (
        deduplicated.select(
            "order_id", bucket_start(F.col("event_timestamp"), piece_seconds).alias("_minute"), "event_timestamp", "status", "gateway"
        )
        .groupBy("order_id", "_minute")
        .agg(
            F.min("event_timestamp").alias("_first"),
            F.max("event_timestamp").alias("_last"),
            F.count(F.lit(1)).alias("_n"),
            F.count_if(F.col("status") == "success").alias("_ok"),
            F.collect_set("gateway").alias("_gws"),
        )
    )
    order = Window.partitionBy("order_id").orderBy("_minute")
    prev_last = F.lag("_last").over(order)
    starts = F.when(prev_last.isNull() | (F.unix_micros("_first") - F.unix_micros(prev_last) >= F.lit(gap_us)), 1).otherwise(0)
    marked = pieces.withColumn("_start", starts).withColumn(
        "_session", F.sum("_start").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    sessions = marked.groupBy("order_id", "_session").agg(
        F.min("_first").alias("session_start"),
        F.max("_last").alias("_last"),
        F.sum("_n").alias("attempts"),
        F.sum("_ok").alias("successes"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_gws")))).cast("long").alias("gateways"),
    )
    return sessions.select(
        "order_id",
        "session_start",
        F.timestamp_micros(F.unix_micros("_last") + F.lit(gap_us)).alias("session_end"),
        F.col("attempts").cast("long").alias("attempts"),
        F.col("successes").cast("long").alias("successes"),
        "gateways",
        (F.col("successes") >= 1).alias("succeeded"),
    )

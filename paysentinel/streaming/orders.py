"""Streaming jobs over the orders topic and the order-payment join."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from paysentinel.functions.contracts import ON_TIME
from paysentinel.functions.timeparse import MICROS_PER_SECOND, utc_date
from paysentinel.operators.decode import decode_orders
from paysentinel.operators.dedup import ARRIVAL_ORDER
from paysentinel.operators.reconcile import MATCHED, MISMATCH, ORPHAN, RECONCILIATION_COLUMNS, UNPAID, WITHIN
from paysentinel.sources.sinks import overwrite_batch

ORDER_ARCHIVE_COLUMNS = [
    "kafka_partition",
    "kafka_offset",
    "ingest_ts",
    "event_id",
    "event_type",
    "event_timestamp",
    "order_id",
    "customer_id",
    "amount",
    "currency",
    "items_count",
    "event_date",
]
TIMELY_ORDER_COLUMNS = [*ARRIVAL_ORDER, "order_id", "event_id", "event_timestamp", "amount", "currency"]
# Orders arriving later than this after their event time are left out of the stream join.
ORDER_LATENESS = dt.timedelta(minutes=30)
PAYMENT_DELAY = "4 minutes"
# Orders are remembered in this many groups by the hash of their id.
ORDER_GROUPS = 1024
ORDER_GROUP = "_order_group"


class FirstArrivals(StatefulProcessor):
    """Per order the record that arrived first, also where several arrive in one micro-batch.

    A group holds many orders, so that each is a row of a frame rather than a call of its own.
    """

    def __init__(self, remembered: dt.timedelta) -> None:
        self.remembered_ms = int(remembered.total_seconds() * 1000)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.seen = handle.getValueState("seen", "order_ids array<string>, until_ms array<bigint>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        first = _first_per_order(pd.concat([_first_per_order(batch) for batch in rows]))
        order_ids, until_ms = self._remembered()
        new = first[~first["order_id"].isin(order_ids)]
        if new.empty:
            return
        event_ms = new["event_timestamp"].astype("datetime64[ms]").astype("int64")
        self._remember(order_ids + new["order_id"].tolist(), until_ms + (event_ms + self.remembered_ms).tolist())
        yield new[TIMELY_ORDER_COLUMNS]

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        now = timerValues.getCurrentWatermarkInMs()
        kept = [(order_id, until) for order_id, until in zip(*self._remembered()) if until > now]
        self._remember([order_id for order_id, _ in kept], [until for _, until in kept])
        yield from ()

    def _remembered(self) -> tuple[list[str], list[int]]:
        order_ids, until_ms = self.seen.get() or ([], [])
        return list(order_ids), list(until_ms)

    def _remember(self, order_ids: list[str], until_ms: list[int]) -> None:
        """Keep these orders, and come back when the first of them may be forgotten."""
        if order_ids:
            self.seen.update((order_ids, until_ms))
            self.handle.registerTimer(min(until_ms))
        else:
            self.seen.clear()

    def close(self) -> None:
        pass


def _first_per_order(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.sort_values(ARRIVAL_ORDER).drop_duplicates("order_id")


def start_order_ingest(orders_stream: DataFrame, archive: str, quarantine: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Archive usable orders by event date and quarantine the rest with their raw payload.

    One query reads the topic once; each micro-batch writes both outputs keyed
    by its batch id, so a replayed batch replaces what it wrote: every record
    lands exactly once.
    """
    decoded = decode_orders(orders_stream)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if batch.isEmpty():
                return
            good = batch.filter(F.col("valid")).withColumn("event_date", utc_date(F.col("event_timestamp")))
            overwrite_batch(good.select(*ORDER_ARCHIVE_COLUMNS), archive, batch_id, ("event_date",))
            bad = batch.filter(~F.col("valid")).select("kafka_partition", "kafka_offset", "ingest_ts", "raw_payload")
            overwrite_batch(bad, quarantine, batch_id)
        finally:
            batch.unpersist()

    return (
        decoded.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def timely_orders(orders_stream: DataFrame, lateness: dt.timedelta = ORDER_LATENESS) -> DataFrame:
    """Valid orders that arrive within ``lateness`` of their event time, first arrival per order_id.

    An order's id is remembered until the watermark has passed its event time by ``lateness``.
    """
    decoded = decode_orders(orders_stream).filter(F.col("valid"))
    limit = F.timestamp_micros(F.unix_micros("event_timestamp") + F.lit(int(lateness.total_seconds() * MICROS_PER_SECOND)))
    timely = decoded.filter(F.col("ingest_ts") <= limit).select(*TIMELY_ORDER_COLUMNS)
    delay = f"{int(lateness.total_seconds())} seconds"
    return (
        timely.withWatermark("event_timestamp", delay)
        .withColumn(ORDER_GROUP, F.pmod(F.hash("order_id"), F.lit(ORDER_GROUPS)))
        .groupBy(ORDER_GROUP)
        .transformWithStateInPandas(FirstArrivals(lateness), timely.schema, "Append", "eventTime", eventTimeColumnName="event_timestamp")
    )


def stream_reconcile(
    orders: DataFrame, routed_payments: DataFrame, within: dt.timedelta = WITHIN, payment_delay: str = PAYMENT_DELAY
) -> DataFrame:
    """Stream-stream full outer join of orders and on-time payments, final outcomes only.

    The join is keyed by order_id with a time bound on both sides, so state
    is evicted once the watermarks pass it; unmatched orders and payments are
    emitted (as unpaid and orphan) only when no pairing can happen any more,
    and no row is ever withdrawn.
    """
    o = orders.select(
        F.col("order_id").alias("o_order_id"),
        F.col("event_id").alias("order_event_id"),
        F.col("event_timestamp").alias("order_ts"),
        F.col("amount").alias("order_amount"),
        F.col("currency").alias("order_currency"),
    )
    p = (
        routed_payments.filter(F.col("route") == ON_TIME)
        .withWatermark("event_timestamp", payment_delay)
        .select(
            F.col("order_id").alias("p_order_id"),
            F.col("kafka_partition").alias("payment_partition"),
            F.col("kafka_offset").alias("payment_offset"),
            F.col("event_timestamp").alias("payment_ts"),
            F.col("amount").alias("payment_amount"),
            F.col("currency").alias("payment_currency"),
        )
    )
    seconds = int(within.total_seconds())
    cond = F.expr(
        f"o_order_id = p_order_id AND payment_ts >= order_ts AND payment_ts <= order_ts + INTERVAL {seconds} SECONDS"
    )
    joined = o.join(p, cond, "full_outer")
    status = (
        F.when(F.col("payment_offset").isNull(), F.lit(UNPAID))
        .when(F.col("order_event_id").isNull(), F.lit(ORPHAN))
        .when(
            (F.col("order_amount") == F.col("payment_amount")) & (F.col("order_currency") == F.col("payment_currency")),
            F.lit(MATCHED),
        )
        .otherwise(F.lit(MISMATCH))
    )
    out = joined.select(
        F.coalesce(F.col("o_order_id"), F.col("p_order_id")).alias("order_id"),
        "order_event_id",
        "order_ts",
        "payment_partition",
        "payment_offset",
        "payment_ts",
        "order_amount",
        "payment_amount",
        "order_currency",
        "payment_currency",
        status.alias("status"),
    )
    return out.select(*RECONCILIATION_COLUMNS)

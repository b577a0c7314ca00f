"""Decode landed topic records into typed event rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentinel.functions.contracts import ORDER, PAYMENT, RecordContract
from paysentinel.functions.json_members import parse_payload, read_member
from paysentinel.functions.timeparse import parse_iso_timestamp

POSITION = ["kafka_partition", "kafka_offset", "ingest_ts"]


def decode_records(messages: DataFrame, contract: RecordContract, keep: list[str] | None = None) -> DataFrame:
    """One row per record: position, ``raw_payload`` and one typed column per contract member.

    ``raw_payload`` is the value as UTF-8 text (null for a null value).  The
    payload is parsed once; members are read by kind (see ``contracts``).
    Redeliveries stay separate rows.  ``keep`` lists extra message columns.
    """
    keep = keep or []
    raw = F.col("value").cast("string")
    staged = messages.select(*POSITION, *keep, raw.alias("raw_payload"))
    # The parse sits in a generator (one output row per input row) so that the
    # optimizer cannot inline it into every filter and projection that reads a
    # member: each payload is parsed exactly once.
    once = F.inline(F.array(F.struct(parse_payload(F.col("raw_payload"), contract).alias("_p"))))
    parsed = staged.select("*", once)
    # Members are read in a second generator for the same reason: filters on
    # them (routing, validity) then compare plain columns instead of
    # re-reading every member.
    # Timestamps are read as text here and parsed in a third step, so the
    # text is taken from the variant once rather than once per use.
    def stage(name: str, kind: str):
        if kind == "timestamp":
            return read_member(F.col("_p"), name, "text").alias(name)
        return read_member(F.col("_p"), name, kind).alias(name)

    members = F.inline(F.array(F.struct(*[stage(n, k) for n, k in contract.fields])))
    texts = parsed.select(*POSITION, *keep, "raw_payload", members)
    times = [n for n, k in contract.fields if k == "timestamp"]
    if not times:
        return texts
    parsed_times = F.inline(F.array(F.struct(*[parse_iso_timestamp(F.col(n)).alias(f"_t_{n}") for n in times])))
    out = texts.select("*", parsed_times)
    return out.select(*[F.col(f"_t_{c}").alias(c) if c in times else F.col(c) for c in texts.columns])


def decode_payments(messages: DataFrame) -> DataFrame:
    return decode_records(messages, PAYMENT)


def required_present(contract: RecordContract) -> Column:
    cond = F.lit(True)
    for name in contract.required:
        cond = cond & F.col(name).isNotNull()
    return cond


def decode_orders(messages: DataFrame) -> DataFrame:
    """Decoded orders plus ``valid``: every required order member is present."""
    return decode_records(messages, ORDER).withColumn("valid", required_present(ORDER))


def first_valid_order_per_id(orders_decoded: DataFrame) -> DataFrame:
    """One valid order per order_id: the first arrival (least ingest_ts, partition, offset).

    ``min`` over a struct is a partial aggregate, so a customer or order id
    that carries many redeliveries is reduced before the shuffle.
    """
    cols = [c for c in orders_decoded.columns if c not in ("order_id",)]
    ordered = ["ingest_ts", "kafka_partition", "kafka_offset"] + [c for c in cols if c not in POSITION]
    return (
        orders_decoded.filter(F.col("valid"))
        .groupBy("order_id")
        .agg(F.min(F.struct(*ordered)).alias("_first"))
        .select("order_id", "_first.*")
    )

"""Drop broker redeliveries: keep the first arrival of each key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARRIVAL_ORDER = ["ingest_ts", "kafka_partition", "kafka_offset"]


def first_arrival(df: DataFrame, key: str = "event_id", order: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the least (ingest_ts, kafka_partition, kafka_offset), all columns kept.

    Written as ``min(struct(...))`` per key rather than a ranking window: the
    minimum is a partial aggregate, so even a key delivered millions of times
    is reduced inside each map task and never gathered into one task.
    """
    order = order or ARRIVAL_ORDER
    rest = [c for c in df.columns if c not in order and c != key]
    return (
        df.groupBy(key)
        .agg(F.min(F.struct(*order, *rest)).alias("_first"))
        .select(*[F.col(f"_first.{c}").alias(c) if c != key else F.col(key) for c in df.columns])
    )

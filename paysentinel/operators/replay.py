"""Decode rejected payments again under a corrected contract and route those that became readable."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentinel.functions.contracts import INVALID, PAYMENT, RecordContract
from paysentinel.operators.decode import POSITION, decode_records
from paysentinel.operators.routing import with_route

#: The payment contract with amounts also read from a text that is a JSON number.
AMOUNTS_AS_TEXT = replace(PAYMENT, fields=tuple((name, "money_or_text" if name == "amount" else kind) for name, kind in PAYMENT.fields))


def replay_rejected(dead_letters: DataFrame, contract: RecordContract = AMOUNTS_AS_TEXT, corrected: str = "amount") -> DataFrame:
    """Rejected payments whose member ``corrected`` was unreadable and now is read: position, payload, members and new route.

    ``dead_letters`` has the position, ``raw_payload``, ``corrected`` and reason of each.  Records are judged by
    their first arrival time, so the time of the replay makes nothing late; one that still lacks another member is
    rejected again.
    """
    rejected = dead_letters.filter((F.col("reason") == INVALID) & F.col(corrected).isNull())
    decoded = decode_records(rejected.select(*POSITION, F.col("raw_payload").alias("value")), contract)
    return with_route(decoded.filter(F.col(corrected).isNotNull()), contract=contract).select(*POSITION, "raw_payload", *contract.names, "route")


def not_yet_in(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """The rows whose topic position ``existing`` does not have, so that adding them again adds nothing."""
    return rows.join(existing.select("kafka_partition", "kafka_offset").distinct(), ["kafka_partition", "kafka_offset"], "left_anti").select(*rows.columns)

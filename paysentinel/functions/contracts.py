"""Fixed record contracts of the payments and orders topics.

A contract names each member of the JSON object, the kind it is read as, and
the members a record needs to be usable.  Kinds:

* ``text``      a JSON string, kept exactly (case, spaces, Unicode);
* ``money``     a JSON number, rounded half up to 2 decimals, as decimal(18,2);
* ``money_or_text`` as ``money``, or a JSON string that is a JSON number as a whole;
* ``integer``   a JSON integer that fits a 32-bit int;
* ``timestamp`` ISO-8601 text read as its UTC instant.

A member that is absent, JSON null or of another JSON type reads as null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

KIND_TYPES = {
    "text": T.StringType(),
    "money": T.DecimalType(18, 2),
    "money_or_text": T.DecimalType(18, 2),
    "integer": T.IntegerType(),
    "timestamp": T.TimestampType(),
}


@dataclass(frozen=True)
class RecordContract:
    name: str
    fields: tuple[tuple[str, str], ...]
    required: tuple[str, ...]

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.fields]

    def kind(self, name: str) -> str:
        return dict(self.fields)[name]

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, KIND_TYPES[k], True) for n, k in self.fields])


# Payment event members, in the order the producer writes them.
PAYMENT = RecordContract(
    name="payment",
    fields=(
        ("event_id", "text"),
        ("event_type", "text"),
        ("event_timestamp", "timestamp"),
        ("payment_id", "text"),
        ("order_id", "text"),
        ("amount", "money"),
        ("currency", "text"),
        ("gateway", "text"),
        ("status", "text"),
        ("failure_reason", "text"),
    ),
    # Members a payment needs to be routed anywhere but the dead-letter output.
    required=("event_id", "order_id", "amount", "gateway", "status", "event_timestamp"),
)

# Order event members.
ORDER = RecordContract(
    name="order",
    fields=(
        ("event_id", "text"),
        ("event_type", "text"),
        ("event_timestamp", "timestamp"),
        ("order_id", "text"),
        ("customer_id", "text"),
        ("amount", "money"),
        ("currency", "text"),
        ("items_count", "integer"),
    ),
    required=("event_id", "order_id", "customer_id", "amount", "currency", "event_timestamp"),
)

# Columns of a landed topic record: partition and offset identify it,
# ingest_ts is the broker's append time.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType(), True),
        T.StructField("kafka_offset", T.LongType(), True),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("ingest_ts", T.TimestampType(), True),
    ]
)

# Known vocabularies of the payment enumerations, compared exactly.
KNOWN_STATUSES = ("success", "failure", "timeout")
KNOWN_GATEWAYS = ("stripe", "paypal", "mercadopago")
KNOWN_CURRENCIES = ("USD", "CLP", "EUR")

# Dead-letter reasons and the on-time route.
INVALID = "invalid_schema"
LATE = "late_arrival"
ON_TIME = "on_time"
DEAD_LETTER_REASONS = (INVALID, LATE)

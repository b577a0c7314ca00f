"""Type-aware reading of JSON members.

The payload is parsed once with ``from_json`` into a struct whose fields are
``VARIANT``: each member keeps its JSON type, so a number sent as a string,
a string sent as a number or a nested object can be told apart and read as
null, and numbers keep their exact decimal digits.  Text that is not exactly
one JSON object gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysentinel.functions.contracts import RecordContract
from paysentinel.functions.timeparse import parse_iso_timestamp

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
FLOAT_TYPES = ("DOUBLE", "FLOAT")
JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


#: JSON as the standard has it: names and texts stand in double quotes.
STRICT = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}


#: Member of the object that is put behind a payload to see where the payload ends.
END = "_end"


def payload_schema(contract: RecordContract) -> T.StructType:
    return T.StructType([T.StructField(n, T.VariantType(), True) for n in contract.names])


def _only_value(text: Column, schema: T.DataType, take) -> Column:
    """The one JSON value that ``text`` consists of, as ``take`` reads it from a parsed array; null for anything else.

    The parser stops after the first value.  As the first of two array members,
    with an object behind it, text after the value is a syntax error or changes
    the number of members.  Text with a bracket could close that array itself, with an
    object of its own in second place; the one put there therefore holds the text's digest, which no text contains.
    ``take`` gets the array and that digest.  The array is bound to a lambda so that it is parsed once.
    """
    digest = F.when(F.contains(text, F.lit("]")), F.sha2(text, 256)).otherwise(F.lit(""))
    array = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{END}":"'), digest, F.lit('"}]')), schema, STRICT)
    return F.get(F.transform(F.array(array), lambda a: take(a, digest)), F.lit(0))


def parse_payload(text: Column, contract: RecordContract) -> Column:
    """Parse payload text into a struct of variant members; null when it is not exactly one JSON object."""
    schema = T.ArrayType(payload_schema(contract).add(END, T.StringType()))
    return _only_value(text, schema, lambda a, end: F.when((F.size(a) == 2) & (F.get(a, F.lit(1)).getField(END) == end), F.get(a, F.lit(0))))


def is_object(parsed: Column) -> Column:
    """True when the payload was a JSON object (empty, blank and null values are not)."""
    return parsed.isNotNull()


def json_type(member: Column) -> Column:
    """The JSON type of a variant member: STRING, BIGINT, DECIMAL(p,s), DOUBLE, VOID, OBJECT<..>."""
    return F.schema_of_variant(member)


def has_value(member: Column) -> Column:
    """Present with a non-null JSON value."""
    return member.isNotNull() & ~F.is_variant_null(member)


def read_text(member: Column) -> Column:
    return F.when(json_type(member) == "STRING", F.variant_get(member, "$", "string"))


def read_money(member: Column) -> Column:
    """A JSON number rounded half up to 2 decimals; NaN, infinities and overflow give null."""
    t = json_type(member)
    numeric = t.isin(*INTEGER_TYPES, *FLOAT_TYPES) | t.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(member, "$", "decimal(18,2)"))


def read_money_or_text(member: Column) -> Column:
    """As ``read_money``, and also a JSON number sent as a string, without any other text or white space."""
    text = read_text(member)
    return F.coalesce(read_money(member), F.when(text.rlike(JSON_NUMBER), text.try_cast("decimal(18,2)")))


def read_integer(member: Column) -> Column:
    return F.when(json_type(member).isin(*INTEGER_TYPES), F.try_variant_get(member, "$", "int"))


def read_timestamp(member: Column) -> Column:
    return parse_iso_timestamp(read_text(member))


READERS = {
    "text": read_text,
    "money": read_money,
    "money_or_text": read_money_or_text,
    "integer": read_integer,
    "timestamp": read_timestamp,
}


def read_member(parsed: Column, name: str, kind: str) -> Column:
    return READERS[kind](parsed.getField(name))


def object_member_names(text: Column) -> Column:
    """Top-level member names of a JSON object payload (null when not an object)."""

    def names(a: Column, end: Column) -> Column:
        only = (F.try_variant_get(a, f"$[1].{END}", "string") == end) & F.try_variant_get(a, "$[2]", "variant").isNull()
        return F.when(only, F.map_keys(F.try_variant_get(a, "$[0]", "map<string,variant>")))

    return _only_value(text, T.VariantType(), names)

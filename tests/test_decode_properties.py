"""The decoder agrees with a direct Python reading of randomly built payloads (made up for the test)."""

import datetime as dt
import decimal
import json
import re

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from paysentinel.functions.contracts import PAYMENT
from paysentinel.operators.decode import decode_payments
from tests.rows import BASE_TIME, messages

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")

texts = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=8)
numbers = st.one_of(
    st.integers(min_value=-(10**20), max_value=10**20).map(str),
    st.decimals(min_value=-10**17, max_value=10**17, places=3, allow_nan=False, allow_infinity=False).map(str),
    st.sampled_from(["1e30", "1.5e2", "-0.005", "0.125", "NaN", "Infinity"]),
)
times = st.sampled_from(
    [
        "2026-03-09T13:29:13.959767+00:00",
        "2026-03-09T13:29:13-03:00",
        "2026-03-09T13:29:13Z",
        "2026-03-09T13:29:13.5Z",
        "2026-03-09T13:29:13",
        "2026-03-09",
        "12:30:00",
        "nope",
        "2026-02-30T00:00:00Z",
        "2026-03-09T13:29:13.1234567Z",
    ]
)
member = st.one_of(
    st.just(None),
    texts.map(json.dumps),
    numbers,
    st.sampled_from(["true", "false", "null", "{}", "[1]", '{"a": 1}']),
    times.map(json.dumps),
)
payload = st.lists(st.tuples(st.sampled_from(PAYMENT.names), member), max_size=12).map(
    lambda kvs: "{" + ",".join(f'"{k}":{v}' for k, v in dict(kvs).items() if v is not None) + "}"
)


NON_FINITE = object()
ABSENT = object()


def expected_member(value, kind: str):
    """Read one member from the value Python's JSON parser produced."""
    if value is ABSENT or value is None:
        return None
    if kind == "text":
        return value if isinstance(value, str) else None
    if kind == "money":
        if value is NON_FINITE or isinstance(value, bool) or not isinstance(value, (int, decimal.Decimal)):
            return None
        value = decimal.Decimal(value)
        if abs(value) >= decimal.Decimal("1e16"):
            return None
        with decimal.localcontext() as ctx:
            ctx.prec = 60
            q = value.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
        return q if abs(q) < decimal.Decimal("1e16") else None
    if kind == "timestamp":
        if not isinstance(value, str) or not ISO.match(value):
            return None
        text = value if re.search(r"(Z|[+-]\d{2}:\d{2})$", value) else value + "Z"
        try:
            parsed = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
        except ValueError:
            return None
        return parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
    raise AssertionError(kind)


@settings(
    max_examples=8,
    deadline=None,
    phases=[Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow],
)
@given(st.lists(payload, min_size=50, max_size=120))
def test_decoder_matches_python_reading(spark, payloads):
    rows = decode_payments(messages(spark, [(p, BASE_TIME) for p in payloads])).orderBy("kafka_offset").collect()
    assert len(rows) == len(payloads)
    for text, row in zip(payloads, rows):
        obj = json.loads(text, parse_float=decimal.Decimal, parse_constant=lambda c: NON_FINITE)
        for name, kind in PAYMENT.fields:
            want = expected_member(obj.get(name, ABSENT), kind)
            got = getattr(row, name)
            assert got == want, (text, name, got, want)

"""Secret scan: credential patterns, and strings whose characters look random.

Built-in column expressions only.  Positions of matches follow from the text
between them: ``split`` and ``regexp_extract_all`` with one pattern give the
pieces and the matches in order, so running lengths are the offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentinel.llm.tables import read_documents, text_or_empty

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"
#: Strings that may be keys: one run of the characters of encoded data, long enough to judge.
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Least entropy, in bits a character, of some window, by the characters that the candidate is made of.
#: Random text reaches about 3.4 (digits and a-f), 3.8 (letters of one case and digits) and 4.1 (both cases).
MIN_ENTROPY = {"hex": 2.9, "single": 3.5, "mixed": 3.7}
#: Candidates that look random but are none: identifiers, paths, documented examples and placeholders.
ALLOWED = (
    # Names of pages and files: words and short numbers with separators between them.
    r"(?i)^[-_/=]*([a-z]+[0-9]{0,2}|[0-9]{1,8})([-_/=]+([a-z]+[0-9]{0,2}|[0-9]{1,8}))+[-_/=]*$|"
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|example|sample|placeholder|changeme|dummy|"
    r"(.)\1{5}|^sha(1|256|384|512)-|0123456789|abcdefghij"
)


KINDS = ["assign", "access", "hex", "entropy"]
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Numbers summed up together (see ``running_totals``).
CHUNK = 256
NO_SPANS = "cast(array() as array<struct<kind:string,start:int,end:int,value:string>>)"


def running_totals(numbers: F.Column) -> F.Column:
    """The sum of the numbers up to each place.

    Appending to an array copies it, so sums are taken within chunks first and the
    sums of the chunks before are added: long arrays don't cost their length squared.
    """
    chunks = F.transform(F.sequence(F.lit(0), F.floor(F.size(numbers) / CHUNK).cast("int")), lambda c: F.slice(numbers, c * CHUNK + 1, F.lit(CHUNK)))
    none = F.expr("cast(array() as array<int>)")

    def append(sums, n):
        return F.concat(sums, F.array(F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0)) + n))

    def joined(inner):
        before = F.aggregate(inner, F.array(F.lit(0)), lambda sums, chunk: append(sums, F.coalesce(F.try_element_at(chunk, F.lit(-1)), F.lit(0))))
        return F.flatten(F.zip_with(inner, F.slice(before, F.lit(1), F.size(inner)), lambda chunk, start: F.transform(chunk, lambda n: n + start)))

    return _bound(F.transform(chunks, lambda chunk: F.aggregate(chunk, none, append)), joined)


def _bound(value: F.Column, use) -> F.Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def match_spans(text: F.Column, pattern: str, kind: str, valid=None) -> F.Column:
    """Spans of the leftmost non-overlapping matches of ``pattern``: kind, start, end (code points, end exclusive), value."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.split(text, pattern, -1)

    def spans(x):
        ends = running_totals(F.zip_with(x["found"], F.slice(x["pieces"], F.lit(1), F.size(x["found"])), lambda value, piece: F.length(value) + F.length(piece)))
        return F.zip_with(
            x["found"],
            ends,
            lambda value, end: F.struct(F.lit(kind).alias("kind"), (end - F.length(value)).alias("start"), end.alias("end"), value.alias("value")),
        )

    all_spans = _bound(F.struct(found.alias("found"), pieces.alias("pieces")), spans)
    return F.when(F.regexp_like(text, F.lit(pattern)), F.filter(all_spans, valid) if valid else all_spans).otherwise(F.expr(NO_SPANS))


def greatest_window_entropy(value: str, size: int = WINDOW) -> str:
    """SQL for the greatest Shannon entropy, in bits a character, over the windows of ``size`` characters of ``value``.

    A window's entropy is log2(size) - sum(c * log2(c)) / size over the counts
    c of its characters.  Moving on by one character changes two counts, so
    the running state holds the counts and that sum.  0 for a shorter value.
    """

    def weight(count: str) -> str:
        return f"if({count} > 1, {count} * log2({count}), 0D)"

    enters, leaves = "p.enters", "p.leaves"
    gained = f"{weight(f's.counts[{enters}] + 1')} - {weight(f's.counts[{enters}]')}"
    lost = f"if({leaves} < 0, 0D, {weight(f's.counts[greatest({leaves}, 0)]')} - {weight(f's.counts[greatest({leaves}, 0)] - 1')})"
    total = f"if({enters} = {leaves}, s.total, s.total + {gained} - {lost})"
    counts = f"if({enters} = {leaves}, s.counts, transform(s.counts, (c, k) -> c + int(k = {enters}) - int(k = {leaves})))"
    codes = f"transform(filter(split({value}, ''), c -> c != ''), c -> instr('{ALPHABET}', c))"
    pairs = f"transform({codes}, (c, i) -> named_struct('enters', c, 'i', i))"
    moves = f"zip_with({pairs}, concat(array_repeat(-1, {size}), slice({codes}, 1, greatest(length({value}) - {size}, 0))), (a, b) -> named_struct('enters', a.enters, 'leaves', b, 'i', a.i))"
    return (
        f"aggregate(filter({moves}, p -> p.enters is not null), "
        f"named_struct('counts', array_repeat(0, {len(ALPHABET) + 1}), 'total', 0D, 'least', double('infinity')), "
        f"(s, p) -> named_struct('counts', {counts}, 'total', {total}, 'least', if(p.i >= {size - 1}, least(s.least, {total}), s.least)), "
        f"s -> greatest(log2({size}) - s.least / {size}, 0D))"
    )


def looks_random(value: str) -> str:
    """SQL that holds for a candidate with both letters and digits, not on the allow-list, with a window of high entropy for its characters."""
    least = f"case when {value} rlike '^[0-9a-fA-F-]+$' then {MIN_ENTROPY['hex']} when {value} rlike '[a-z]' and {value} rlike '[A-Z]' then {MIN_ENTROPY['mixed']} else {MIN_ENTROPY['single']} end"
    return f"{value} rlike '[0-9]' and {value} rlike '[A-Za-z]' and not {value} rlike r'{ALLOWED}' and {greatest_window_entropy(value)} >= {least}"


def span_list(spans: str, kinds: list[str] = KINDS) -> F.Column:
    """``kind:start:end`` of each span by start, then kind as listed, joined by commas; empty without spans."""
    listed = ",".join(f"'{k}'" for k in kinds)
    ordered = f"array_sort(transform({spans}, x -> named_struct('start', x.start, 'rank', array_position(array({listed}), x.kind), 'end', x.end, 'kind', x.kind)))"
    return F.expr(f"array_join(transform({ordered}, x -> concat(x.kind, ':', x.start, ':', x.end)), ',')")


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` and ``added``: arrays of spans (kind, start, end, value), one row per document.

    ``base`` holds assigned passwords and tokens, access keys and long
    hexadecimal strings; ``added`` holds random-looking strings that no base
    span overlaps.  A null or empty text has neither.
    """
    text = text_or_empty()
    base = F.concat(
        match_spans(text, ASSIGN, "assign", lambda x: F.length(F.regexp_extract(x["value"], ASSIGN, 1)) >= 8),
        match_spans(text, ACCESS, "access"),
        match_spans(text, HEX, "hex"),
    )
    free = "not exists(base, b -> b.start < x.end and x.start < b.end)"
    return (
        docs.select("doc_id", base.alias("base"), match_spans(text, CANDIDATE, "entropy").alias("candidates"))
        .withColumn("added", F.expr(f"filter(candidates, x -> {free} and {looks_random('x.value')})"))
        .drop("candidates")
    )


def secrets_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets of each kind, the digest of the pattern matches, and all spans with random-looking strings."""
    found = scan_secrets(read_documents(spark, folder))
    count = {f"n_{k}": F.expr(f"cast(size(filter(base, x -> x.kind = '{k}')) as bigint)") for k in KINDS[:3]}
    return found.select(
        "doc_id",
        *[c.alias(n) for n, c in count.items()],
        F.sha2(span_list("base"), 256).alias("base_sha256"),
        span_list("concat(base, added)").alias("spans"),
        F.size("added").cast("long").alias("n_entropy"),
    )

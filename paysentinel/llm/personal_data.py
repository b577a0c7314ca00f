"""Personal data in texts, also when it is disguised, with positions in the original text.

Plain patterns are matched on the text as it is.  A second search runs on a
normalised copy, in which look-alike characters, spelled digits and written-out
"at" and "dot" are put back; every change keeps its place, so a match there maps back
to the characters of the source.
"""

from __future__ import annotations

import re
import string
import unicodedata
from bisect import bisect_right
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentinel.llm.tables import read_documents

KINDS = ["email", "ip", "card", "phone"]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Letters of other scripts that look like Latin ones.
LOOKALIKES = dict(
    zip(
        "АВЕКМНОРСТХУаеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧαορν",
        "ABEKMHOPCTXYaeopcyxijsdqwABEZHIKMNOPTYXaopv",
        strict=True,
    )
)
#: Digit words in English, German, French and Spanish.
DIGIT_WORDS = {
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4", "fünf": "5", "sechs": "6", "sieben": "7", "acht": "8", "neun": "9",
    "zéro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4", "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4", "cinco": "5", "seis": "6", "siete": "7", "ocho": "8", "nueve": "9",
}
_DIGIT = "|".join(sorted(DIGIT_WORDS, key=len, reverse=True))
_AT = "at|arroba|arobase|ät"
_DOT = "dot|punkt|point|punto"
#: Last labels that make a bare "point" one of a host name; English has it in "at some point in", so not every word will do.
_TOP = "com|org|net|edu|gov|info|io|co|eu|de|fr|es|uk|us|ch|lu|ca|mc|nl|mx"
_BARE_DOT = rf"\s+(?:(?:dot|punkt|punto)\s+(?=[a-z0-9-])|(?:{_DOT})\s+(?=(?:[a-z0-9-]+\s+(?:{_DOT})\s+)*(?:{_TOP})\b))"
#: A host name with plain dots, or with dots written as words; its last label has letters only, so "at 5 dot 30" is none.
_HOST = r"[a-z0-9-]+(?:(?:\.|\s+(?:dot|punkt|punto)\s+)[a-z0-9-]+)*(?:\.|\s+(?:dot|punkt|punto)\s+)[a-z]{2,}(?!\w)"
_POINT_HOST = rf"(?:[a-z0-9-]+\s+(?:{_DOT})\s+)+(?:{_TOP})\b"
#: Spaces before a bracket, looked at from the first one only, so that a long run of them is read once.
_SPACES = r"(?:(?<!\s)\s+)?"
#: What a disguise is written as, and what it stands for.  A bare "at" counts only before a host name, plain or with a written-out dot.
_DISGUISES = re.compile(
    rf"""(?P<hidden>[\xad​-‍⁠﻿]+)
    |(?P<at>{_SPACES}[\[({{<]\s*(?:{_AT}|@)\s*[\])}}>]\s*|&\#64;|&commat;|(?<!\s)\s+(?:{_AT})\s+(?={_HOST}|{_POINT_HOST}|[a-z0-9-]+(?:\s*[\[({{<]\s*(?:{_DOT}|\.)\s*[\])}}>]|&\#46;|&period;)))
    |(?P<dot>{_SPACES}[\[({{<]\s*(?:{_DOT}|\.)\s*[\])}}>]\s*|&\#46;|&period;|(?<=[a-z0-9]){_BARE_DOT}|(?<=[0-9])\s+point\s+(?=[0-9]))
    |(?P<digits>(?<!\w)(?:plus[\s,-]+)?(?:(?:{_DIGIT}|[0-9]+)[\s,.-]+)*(?:{_DIGIT}|[0-9]+)(?!\w))""",
    re.IGNORECASE | re.VERBOSE,
)
_BEYOND_LATIN = re.compile("[\u0250-\U0010ffff]")
_HIDDEN = re.compile("[\xad\u200b-\u200d\u2060\ufeff]")
_NO_POINTS = str.maketrans(dict.fromkeys(string.punctuation, " "))
_SIGNS = [
    re.compile(rf"[\[({{<]\s*(?:{_AT}|{_DOT}|[@.])\s*[\])}}>]|&(?:#64|#46|commat|period);", re.IGNORECASE),
    re.compile(rf"\s(?:(?:{_DOT})\s+[a-z0-9-]|(?:{_AT})\s+{_HOST}|plus[\s,-]+[0-9])", re.IGNORECASE),
]
#: A digit word beside another one or a number.
_SPELLED = re.compile(rf"(?<!\w)(?:(?:{_DIGIT})[\s,.-]+(?:[0-9]|(?:{_DIGIT})(?!\w))|[0-9]+[\s,.-]+(?:{_DIGIT})(?!\w))", re.IGNORECASE)


@cache
def _plain_characters() -> dict[int, str]:
    """Characters that stand for one ASCII character: full-width and styled forms, digits of all scripts, look-alikes."""
    table = {ord(k): v for k, v in LOOKALIKES.items()}
    for c in range(0x250, 0x20000):
        plain = unicodedata.normalize("NFKC", chr(c))
        if len(plain) == 1 and "!" <= plain <= "~":
            table[c] = plain
        elif (digit := unicodedata.decimal(chr(c), None)) is not None:
            table[c] = str(digit)
    return table


def _luhn(digits: str) -> bool:
    double = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(double)) % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """Emails, IPv4 addresses, card and phone numbers written plainly: (kind, start, end), by kind, then start."""
    spans, end = [], 0
    for at in re.finditer("@", text):
        local = at.start()
        while local > end and text[local - 1] in _LOCAL:
            local -= 1
        if local < at.start() and (domain := _DOMAIN.match(text, at.end())):
            end = domain.end()
            spans.append(("email", local, end))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m.group().split(".")):
            spans.append(("ip", *m.span()))
    for kind, pattern, least, most in (("card", _CARD, 13, 19), ("phone", _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m.group())
            if least <= len(digits) <= most and (kind == "phone" or _luhn(digits)):
                spans.append((kind, *m.span()))
    return spans


def _digits(text: str, before: str) -> str:
    """A run of digit words and digits as one number; a spoken number of phone length gets the plus it lacks.

    A run without digit words stays, and so does one that holds a plainly
    written identifier, as in a sentence that goes on with "one" after it.
    """
    plus, run = re.match(r"plus\b", text, re.IGNORECASE), re.sub(r"(?i)^plus", "", text)
    parts = re.split(r"[\s,.-]+", run.strip(" ,.-\t\n"))
    spelled = sum(not p[:1].isdigit() for p in parts)
    if not (spelled or plus) or plain_spans(before + text):
        return text
    digits = "".join(p if p[:1].isdigit() else DIGIT_WORDS.get(p.lower(), "") for p in parts)
    spoken = spelled >= 3 and len(digits) >= 9 and not (len(digits) >= 13 and _luhn(digits))
    return ("+" if plus or spoken else "") + digits


def may_be_disguised(text: str) -> bool:
    """Whether a cheap look finds a sign of a disguise; most texts have none and are not normalised."""
    if _BEYOND_LATIN.search(text) and not _plain_characters().keys().isdisjoint(map(ord, set(text))) or _HIDDEN.search(text):
        return True
    if any(sign.search(text) for sign in _SIGNS):
        return True
    words = text.lower().translate(_NO_POINTS).split()
    return not DIGIT_WORDS.keys().isdisjoint(words) and bool(_SPELLED.search(text))


def normalise(text: str) -> tuple[str, list[int], list[tuple[int, int, int]]]:
    """The text with its disguises undone, and where each changed or copied stretch came from.

    Returns the normalised text, the starts of its stretches, and for each the
    start and end in the source and 1 where it was copied character by character.
    """
    plain = text.translate(_plain_characters())
    pieces, starts, sources, size, last = [], [], [], 0, 0

    def add(piece: str, start: int, end: int, copied: int) -> None:
        nonlocal size
        if piece:
            pieces.append(piece)
            starts.append(size)
            sources.append((start, end, copied))
            size += len(piece)

    for m in _DISGUISES.finditer(plain):
        new = {"hidden": "", "at": "@", "dot": "."}.get(m.lastgroup)
        new = _digits(m.group(), plain[max(m.start() - 1, 0) : m.start()]) if new is None else new
        if new != m.group():
            add(plain[last : m.start()], last, m.start(), 1)
            add(new, *m.span(), 0)
            last = m.end()
    add(plain[last:], last, len(plain), 1)
    return "".join(pieces), starts, sources


def disguised_spans(text: str) -> list[tuple[str, int, int]]:
    """Identifiers that only show in the normalised text, as (kind, start, end) of the source."""
    if not may_be_disguised(text):
        return []
    plain, starts, sources = normalise(text)
    if plain == text:
        return []

    def source(at: int, last: bool) -> int:
        k = bisect_right(starts, at) - 1
        start, end, copied = sources[k]
        return start + at - starts[k] + last if copied else (end if last else start)

    return [(kind, source(a, False), source(b - 1, True)) for kind, a, b in plain_spans(plain)]


def personal_spans(text: str | None) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Plainly written spans, and the disguised ones that none of them covers; a null text has none."""
    base = plain_spans(text or "")
    plain = {kind: [(start, end) for k, start, end in base if k == kind] for kind in KINDS}

    def covered(kind: str, start: int, end: int) -> bool:
        before = bisect_right(plain[kind], start, key=lambda span: span[0])  # spans of a kind never overlap
        return before > 0 and end <= plain[kind][before - 1][1]

    return base, [s for s in disguised_spans(text or "") if not covered(*s)]


SPAN = "struct<kind:string,start:int,end:int>"


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` and ``added``: arrays of (kind, start, end), one row per document.

    Positions are code points with an exclusive end.  ``base`` holds plainly
    written identifiers, ``added`` those behind a disguise.  Each document is
    searched whole and on its own, so the job is one pass without a shuffle.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def search(batches):
        for batch in batches:
            found = [personal_spans(t) for t in batch.column(1).to_pylist()]
            columns = [[[dict(zip(("kind", "start", "end"), s, strict=True)) for s in f[k]] for f in found] for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, kind) for c in columns)], names=["doc_id", "base", "added"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(search, f"doc_id long, base array<{SPAN}>, added array<{SPAN}>")


def _listed(spans: str) -> F.Column:
    """``kind:start:end`` by kind as listed, then start, joined by commas."""
    rank = f"array_position(array({','.join(repr(k) for k in KINDS)}), x.kind)"
    ordered = f"array_sort(transform({spans}, x -> named_struct('rank', {rank}, 'start', x.start, 'end', x.end, 'kind', x.kind)))"
    return F.expr(f"array_join(transform({ordered}, x -> concat(x.kind, ':', x.start, ':', x.end)), ',')")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many plainly written identifiers of each kind, their digest, and all spans with the disguised ones."""
    found = find_personal_data(read_documents(spark, folder))
    counts = [F.expr(f"cast(size(filter(base, x -> x.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("concat(base, added)").alias("spans"), F.size("added").cast("long").alias("n_disguised")
    )

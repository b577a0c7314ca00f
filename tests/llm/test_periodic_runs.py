"""Periodic runs and the grammar behind them, against plain comparisons word by word."""

import re

import numpy as np
import pytest

from paysentinel.llm.grammar import Grammar
from paysentinel.llm.periodic_runs import collapse_periodic_runs, periodic_run_report
from paysentinel.llm.words import mix


def common(values, i, j, step):
    n = 0
    while 0 <= i < len(values) and 0 <= j < len(values) and values[i] == values[j]:
        i, j, n = i + step, j + step, n + 1
    return n


@pytest.mark.parametrize("seed", range(8))
def test_extensions_read_from_the_grammar(seed):
    rng = np.random.default_rng(seed)
    values = [1000]
    for text in range(3):
        words = rng.integers(0, 3, rng.integers(1, 50))
        values += [*np.resize(words[: rng.integers(1, 9)] if text else words, 40), 1001 + text]
    grammar = Grammar(mix(np.array(values, np.uint64) + np.uint64(1 << 40)))
    i, j = (x.ravel() for x in np.meshgrid(*[np.arange(len(values))] * 2))
    i, j = i[i != j], j[i != j]
    for step in (1, -1):
        assert grammar.extensions(i, j, step).tolist() == [common(values, a, b, step) for a, b in zip(i, j)]


def runs_of(words, min_words=24, min_repeats=3):
    found = {}
    for period in range(1, len(words) // min_repeats + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            if i > start and length >= max(min_words, min_repeats * period):
                found.setdefault((start, length), period)
            i += i == start
    return sorted((start, period, length) for (start, length), period in found.items())


def test_runs_and_collapsed_texts(spark, docs, texts):
    a, b = "river stone light".split(), "seven maple quiet north early sugar table window".split()
    made = {
        100: " ".join(["start", *a * 8, "river", *b * 4, "end"]),
        101: " ".join((a * 3 + b) * 4 + ["stop"]),
        102: " ".join(b * 3),
        103: " ".join(b * 3)[:-1],
        104: "x " * 23,
        105: "x\n" * 24,
    }
    rows = spark.createDataFrame(list(made.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in collapse_periodic_runs(docs.select("doc_id", "text").unionByName(rows)).collect()}
    assert found.keys() == (texts | made).keys()
    for i, text in (texts | made).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_of(words)
        gone = {k for start, period, length in runs for k in range(start + period, start + length)}
        assert [(r.start, r.period, r.length) for r in found[i].runs] == runs
        assert found[i].n_words == len(words)
        assert found[i].collapsed_text == " ".join(x for k, x in enumerate(words) if k not in gone)
    assert len(found[100].runs) == 2 and len(found[102].runs) == 1 and not found[103].runs and not found[104].runs


def test_report_names_the_most_repetitive_run(spark):
    text = " ".join(["a b c"] * 9 + ["x"] + ["d e"] * 13 + ["y"] + ["f g"] * 13)
    rows = spark.createDataFrame([(1, text), (None, None), (2, ""), (2, "")], "doc_id long, text string")
    found = sorted(periodic_run_report(rows).collect(), key=repr)
    best = next(r for r in found if r.doc_id == 1)
    assert (best.n_runs, best.start, best.length, best.period, best.exponent_milli) == (3, 28, 26, 2, 13000)
    others = [r for r in found if r.doc_id != 1]
    assert len(others) == 3 and all(r.n_runs == 0 and r.start is None and r.runs_sha256 == r.collapsed_sha256 for r in others)
    assert periodic_run_report(rows.limit(0)).count() == 0

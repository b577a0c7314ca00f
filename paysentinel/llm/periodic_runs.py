"""Periodic runs: stretches of a text that say the same few words over and over.

Places on a grid are compared with the place one period further on.  The grid
widens with the period, so a text of n words has about n log n places to look at and yet every run
is met.  A run-length grammar of the words then tells exactly how far the agreement reaches
to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentinel.llm import words as w
from paysentinel.llm.grammar import Grammar

#: A run has at least this many words ...
MIN_WORDS = 24
#: ... and says its period at least so many times.
MIN_REPEATS = 3
#: Grid places compared at once.
PLACES = 1 << 20

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _grid(lengths: np.ndarray, min_words: int, min_repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text number, word number and period of every place to look at, for texts of the given lengths.

    In a run of period q, at least max(min_words - q, (min_repeats - 1) * q)
    neighbouring words equal the word q further on; a grid of that width meets one of them.
    """
    texts = np.flatnonzero(lengths >= min_words)
    periods = lengths[texts] // min_repeats
    text, period = np.repeat(texts, periods), w.ragged(np.ones(len(texts), np.int64), periods)
    width = np.maximum(min_words - period, (min_repeats - 1) * period)
    places = -((period - lengths[text]) // width)
    ends = np.cumsum(places)
    first = 0
    while first < len(text):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] - places[first] + PLACES, "right")))
        part = slice(first, last)
        step = w.ragged(np.zeros(last - first, np.int64), places[part])
        yield np.repeat(text[part], places[part]), step * np.repeat(width[part], places[part]), np.repeat(period[part], places[part])
        first = last


def find_runs(block: w.Words, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """Start (counted in the whole block), length and smallest period of every run, by start, then period."""
    text_of_word = block.text_of_word()
    place = np.arange(len(text_of_word)) + text_of_word + 1
    # A symbol of its own before, between and behind the texts ends every comparison there.
    symbols = w.mix(np.arange(1, len(place) + len(block.bounds) + 1, dtype=np.uint64))
    symbols[place] = block.hashes
    grammar, found = None, [np.zeros((0, 3), np.int64)]
    for text, at, period in _grid(np.diff(block.bounds), min_words, min_repeats):
        grammar = grammar or Grammar(symbols)
        at = at + block.bounds[text]
        right = grammar.extensions(place[at], place[at] + period)
        agree = right > 0
        at, period, right = at[agree], period[agree], right[agree]
        left = grammar.extensions(place[at] - 1, place[at] - 1 + period, -1)
        length = left + right + period
        long = length >= np.maximum(min_words, min_repeats * period)
        found.append(np.unique(np.stack([at - left, length, period], 1)[long], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # A run also has every multiple of its period; the smallest one comes first.
    smallest = np.concatenate([[True], (np.diff(runs[:, :2], axis=0) != 0).any(1)])[: len(runs)]
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(min_words: int, min_repeats: int):
    def run(batches):
        for batch in batches:
            for block in w.word_blocks(batch.column(1)):
                runs = find_runs(block, min_words, min_repeats)
                start, length, period = runs.T
                change = np.zeros(len(block.hashes) + 1, np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, start + length, -1)
                offsets = np.searchsorted(start, block.bounds).astype(np.int32)
                start = start - block.bounds[np.searchsorted(block.bounds, start, "right") - 1]
                items = pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(period)], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(block.first, len(block.bounds) - 1),
                        pa.array(np.diff(block.bounds).astype(np.int64)),
                        pa.ListArray.from_arrays(pa.array(offsets), items),
                        w.joined_words(block, np.cumsum(change)[:-1] == 0),
                    ],
                    names=["doc_id", "n_words", "runs", "collapsed_text"],
                )

    return run


def collapse_periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed_text``, one row per row of ``docs`` (doc_id, text).

    A run is a stretch of at least ``min_words`` consecutive words in which each word
    equals the one ``period`` words before, ``period`` being the smallest such number
    and said at least ``min_repeats`` times; it reaches as far as that holds to both sides.
    Runs come by start, then period, with word numbers from 0.
    ``collapsed_text`` keeps only the first period of every run, and joins the words by single spaces.
    A null, empty or blank text has no words and no runs; a null doc_id stays null, and repeated rows are
    judged one by one.  Nothing is shuffled, and a text is worked on as a whole.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_collapse(min_words, min_repeats), f"doc_id long, n_words long, runs {RUNS}, collapsed_text string")


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the run that says its period most often, and digests of all runs and of the collapsed text.

    Of equally repetitive runs the one that starts first counts, then the one of the smallest period.
    """
    most = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("repeats"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return (
        collapse_periodic_runs(docs)
        .withColumn("most", most)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "most.start",
            "most.length",
            "most.period",
            F.expr("1000 * most.length div most.period").alias("exponent_milli"),
            F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
            F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
        )
    )

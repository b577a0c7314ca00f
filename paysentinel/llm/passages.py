"""Substring deduplication: passages of many words that also stand earlier in the corpus.

A window is represented by the smallest hash among its short word sequences, and
neighbouring windows with one representative form a stretch.  Equal windows have
equal representatives, so only stretches whose representative occurs elsewhere go on.
Of stretches that are equal as a whole, all but the first are repeated in full, and
only that first one can still differ from others: its windows are compared one by
one, in a grouped minimum that finds where each first stands.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentinel.llm import words as w
from paysentinel.llm.tables import read_documents, staged

WINDOW = 20
#: Words in the short sequences that represent a window.
SHORT = 8
_PLACE = np.uint64((1 << 20) - 1)


def _least_of(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest value of every ``size`` consecutive ones."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def _representatives(size: int):
    """Stretches of windows that one short sequence represents: its hash, that of all words, the document, the first window and how many.

    Hashes carry the place of their sequence in the low bits, and the leftmost of equal
    ones represents a window; equal windows thus never share a stretch.  Where places
    start again from zero, each window is a stretch of its own.
    """

    def run(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for block in w.word_blocks(batch.column(1)):
                start, text = w.windows(block, size)
                if not len(start):
                    continue
                at = np.arange(len(block.hashes) - SHORT + 1)
                short = w.sequence_hashes(block.hashes, at, at + SHORT)
                least = _least_of((short & ~_PLACE) | (at.astype(np.uint64) & _PLACE), size - SHORT + 1)[start]
                restart = start >> 20 != (start + size) >> 20
                first = np.flatnonzero(np.concatenate([[True], (np.diff(least) != 0) | (np.diff(text) != 0) | restart[:-1]]))
                counts = np.diff(np.append(first, len(start)))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array((least[first] >> np.uint64(20)).astype(np.int64)),
                        pa.array(w.sequence_hashes(block.hashes, start[first], start[first] + counts - 1 + size).view(np.int64)),
                        pa.array(ids[block.first + text[first]]),
                        pa.array((start[first] - block.bounds[text[first]]).astype(np.int32)),
                        pa.array(counts.astype(np.int32)),
                    ],
                    names=["least", "whole", "doc_id", "at", "n"],
                )

    return run


def _window_hashes(size: int):
    """Hash and place of every window in the listed stretches of a document."""

    def run(batches):
        for batch in batches:
            ids, stretches = batch.column(0).to_numpy(), batch.column(2)
            bounds = stretches.offsets.to_numpy()
            at, n = (stretches.flatten().field(k).to_numpy() for k in (0, 1))
            bounds = bounds - bounds[0]
            for block in w.word_blocks(batch.column(1)):
                rows = np.arange(block.first, block.first + len(block.bounds) - 1)
                own = slice(bounds[rows[0]], bounds[rows[-1] + 1])
                text = np.repeat(np.arange(len(rows)), np.diff(bounds[rows[0] : rows[-1] + 2]))
                place = w.ragged(at[own].astype(np.int64), n[own].astype(np.int64))
                text = np.repeat(text, n[own])
                start = place + block.bounds[text]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(w.sequence_hashes(block.hashes, start, start + size).view(np.int64)), pa.array(ids[rows[text]]), pa.array(place.astype(np.int32))], names=["window", "doc_id", "at"]
                )

    return run


def repeated_windows(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """``doc_id`` and ``repeated``: its stretches (at, n) of n windows from word ``at`` on that also start earlier.

    Earlier means in a document of smaller doc_id, or before in the same one.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    place = F.struct("doc_id", "at")
    stretches = staged(texts.mapInArrow(_representatives(size), "least long, whole long, doc_id long, at int, n int"), "window_stretches")
    shared = stretches.groupBy("least").agg(F.count("*").alias("times")).filter("times > 1").select("least")
    stretches = staged(stretches.join(shared, "least"), "shared_stretches")

    kinds = staged(stretches.groupBy("least", "whole").agg(F.min(F.struct("doc_id", "at", "n")).alias("first"), F.count("*").alias("times")), "stretch_kinds")
    copied = kinds.filter("times > 1").select("least", "whole", F.struct("first.doc_id", "first.at").alias("first"))
    copies = stretches.join(copied, ["least", "whole"]).filter(place != F.col("first")).select("doc_id", "at", "n")

    several = kinds.groupBy("least").agg(F.count("*").alias("kinds")).filter("kinds > 1").select("least")
    open_ = kinds.join(several, "least").select("first.*").groupBy("doc_id").agg(F.collect_list(F.struct("at", "n")).alias("stretches"))
    windows = staged(texts.join(open_, "doc_id").select("doc_id", "text", "stretches").mapInArrow(_window_hashes(size), "window long, doc_id long, at int"), "window_hashes")
    first = windows.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("times")).filter("times > 1").select("window", "first")
    later = windows.join(first, "window").filter(place != F.col("first")).select("doc_id", "at", F.lit(1).alias("n"))
    return copies.unionByName(later).groupBy("doc_id").agg(F.collect_list(F.struct("at", "n")).alias("repeated"))


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``left_text``, one row per document.

    Each word that lies in a window of ``size`` words which also starts
    earlier is removed; windows are judged on the texts as given.
    ``left_text`` holds the other words, joined by single spaces.  A null text has no words.
    """
    found = repeated_windows(docs, size)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def run(batches):
        for batch in batches:
            total, removed, left = [], [], []
            for text, repeated in zip(batch.column(1), batch.column(2), strict=True):
                words = (text.as_py() or "").encode().split()
                total.append(len(words))
                if repeated.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    at, n = (repeated.values.field(k).to_numpy() for k in (0, 1))
                    np.add.at(change, at, 1)
                    np.add.at(change, at + n - 1 + size, -1)
                    kept = np.flatnonzero(np.cumsum(change)[:-1] == 0)
                    removed.append(len(words) - len(kept))
                    words = [words[i] for i in kept]
                else:
                    removed.append(0)
                left.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(left, pa.string())], names=["doc_id", "n_words", "n_removed", "left_text"])

    return texts.join(found, "doc_id", "left").select("doc_id", "text", "repeated").mapInArrow(run, "doc_id long, n_words long, n_removed long, left_text string")


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many stand in passages of 20 words found earlier, and the digest of what is left."""
    return remove_repeated_passages(read_documents(spark, folder)).select("doc_id", "n_words", "n_removed", F.sha2("left_text", 256).alias("kept_sha256"))

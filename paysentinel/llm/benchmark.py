"""Benchmark decontamination: find short test items inside long documents.

Each item is sketched by MinHash: under each of a number of permutations, the
smallest of its word shingles.  An item contained in a document to a share t
has each of these shingles in the document with probability t, so a document
that holds none of them cannot hold the item; how long the document is does
not matter.  Items are partitioned by size, and a document only meets the
partitions whose items are small enough to fit in it.  Hits are verified on all shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentinel.llm import words as w
from paysentinel.llm.tables import read_documents
from paysentinel.session import materialize
from paysentinel.sources.tables import read_table

SHINGLE = 5
MIN_CONTAINMENT = 0.8
#: Permutations; an item contained to 0.8 escapes all of them with probability 0.2 ** 24, about 2e-17.
PERMUTATIONS = 24
#: Items searched in one pass over the documents: at most this many are sent to the executors at once.
ITEMS_A_PASS = 20_000
#: Characters of these items, about; the driver and every executor hold the index of one pass at a time.
CHARACTERS_A_PASS = 50_000_000

_SEEDS = np.random.default_rng(7).integers(0, 1 << 63, PERMUTATIONS, dtype=np.uint64)
_FLAG_BITS = np.uint64((1 << 22) - 1)


class ItemIndex:
    """Sketches and full shingle sets of some items."""

    def __init__(self, ids: list[int], texts: list[str]) -> None:
        self.ids = np.asarray(ids, np.int64)
        self.sets, short = [np.zeros(0, np.uint64)] * len(texts), {}
        for block in w.word_blocks(pa.array(texts, pa.large_string()), fold_case=True):
            values, text = w.shingles(block, SHINGLE)
            for i, n in enumerate(np.diff(block.bounds)):
                self.sets[block.first + i] = np.unique(values[text == i])
                if 0 < n < SHINGLE:
                    short.setdefault(int(n), []).append((self.sets[block.first + i][0], block.first + i))
        #: Items shorter than a shingle, by their number of words: the hash of the whole item, sorted, and the item.
        self.short = {n: np.sort(np.array(pairs, dtype=[("key", np.uint64), ("item", np.int64)])) for n, pairs in short.items()}
        sizes = np.array([len(s) for s in self.sets])
        #: Size partition of each item: items of 2**p up to 2**(p+1) - 1 shingles.
        self.partition = np.floor(np.log2(np.maximum(sizes, 1))).astype(int)
        sketch = [(s[np.argmin(w.mix(s ^ seed))], i) for i, s in enumerate(self.sets) if len(s) for seed in _SEEDS]
        pairs = np.unique(np.array(sketch, dtype=[("key", np.uint64), ("item", np.int64)]))
        self.keys, self.items = pairs["key"].copy(), pairs["item"].copy()
        self.flags = np.zeros(int(_FLAG_BITS) + 1, bool)
        self.flags[self.keys & _FLAG_BITS] = True

    def search(self, block: w.Words) -> Iterator[tuple[int, int, int, int]]:
        """(text number, item, shared shingles, item's shingles) of every item contained in a text of the block."""
        yield from self._search_short(block)
        values, text = w.shingles(block, SHINGLE)
        hits = np.flatnonzero(self.flags[values & _FLAG_BITS])
        hits = hits[np.isin(values[hits], self.keys)]
        order = np.argsort(text[hits], kind="stable")
        hits = hits[order]
        for part in np.split(hits, np.flatnonzero(np.diff(text[hits])) + 1) if len(hits) else []:
            i = text[part[0]]
            own = np.unique(values[text == i])
            low, high = np.searchsorted(self.keys, values[part], "left"), np.searchsorted(self.keys, values[part], "right")
            candidates = np.unique(np.concatenate([self.items[a:b] for a, b in zip(low, high, strict=True)]))
            fits = MIN_CONTAINMENT * 2.0 ** self.partition[candidates] <= len(own)
            for item in candidates[fits]:
                shared = int(np.isin(self.sets[item], own).sum())
                if shared >= MIN_CONTAINMENT * len(self.sets[item]):
                    yield block.first + int(i), int(self.ids[item]), shared, len(self.sets[item])

    def _search_short(self, block: w.Words) -> Iterator[tuple[int, int, int, int]]:
        """The items shorter than a shingle, which a text contains when their words stand in it one after the other."""
        for size, pairs in self.short.items():
            start, text = w.windows(block, size)
            values = w.sequence_hashes(block.hashes, start, start + size)
            hits = np.flatnonzero(self.flags[values & _FLAG_BITS])
            hits = hits[np.isin(values[hits], pairs["key"])]
            found = np.unique(np.array(list(zip(text[hits], values[hits], strict=True)), dtype=[("text", np.int64), ("key", np.uint64)]))
            low, high = (np.searchsorted(pairs["key"], found["key"], side) for side in ("left", "right"))
            for i, a, b in zip(found["text"], low, high, strict=True):
                for item in pairs["item"][a:b]:
                    yield block.first + int(i), int(self.ids[item]), 1, 1


def find_contained_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Items (item_id, text) of which at least 0.8 of the five-word shingles stand in a document.

    Returns doc_id, item_id, n_shared, n_shingles, containment, one row per
    pair.  Words are compared without regard to the case of A-Z.  An item of
    fewer than five words is one shingle, found wherever its words follow
    each other, so a one-word item is in every document with that word; null or empty texts and items match nothing, and an item that is
    stored twice is reported once.  Items are searched in blocks of bounded
    size, each in one pass over the documents without any shuffle; of several blocks, one is done before the next is indexed.
    """
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string").alias("text")).filter("item_id is not null and text is not null").distinct()
    n, characters = items.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    passes = max(1, -(-n // ITEMS_A_PASS), -(-characters // CHARACTERS_A_PASS))
    if passes == 1:
        return _search(docs, _shared_index(items))
    out = None
    for k in range(passes):
        index = _shared_index(items.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k))
        found = materialize(_search(docs, index), "contained_items")
        index.destroy()
        out = found if out is None else out.unionByName(found)
    return out


def _shared_index(items: DataFrame) -> Broadcast[ItemIndex]:
    rows = items.collect()
    return items.sparkSession.sparkContext.broadcast(ItemIndex([r.item_id for r in rows], [r.text for r in rows]))


def _search(docs: DataFrame, index: Broadcast[ItemIndex]) -> DataFrame:
    def search(batches):
        for batch in batches:
            ids = batch.column(0).to_pylist()
            found = {}
            for block in w.word_blocks(batch.column(1), fold_case=True):
                for doc, item, shared, size in index.value.search(block):
                    found[ids[doc], item] = max(found.get((ids[doc], item), (0, 1)), (shared, size))
            pairs = [(d, i, n, m, n / m) for (d, i), (n, m) in found.items()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*pairs) if pairs else [[]] * 5, TYPES, strict=True)], names=NAMES)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        search, "doc_id long, item_id long, n_shared long, n_shingles long, containment double"
    )


NAMES = ["doc_id", "item_id", "n_shared", "n_shingles", "containment"]
TYPES = [pa.int64()] * 4 + [pa.float64()]


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the share of it that was found."""
    return find_contained_items(read_documents(spark, folder), read_table(spark, folder, "benchmark"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no item, in the columns they came with."""
    return docs.join(find_contained_items(docs, items).select("doc_id").distinct(), "doc_id", "left_anti")

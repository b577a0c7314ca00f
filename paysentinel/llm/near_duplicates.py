"""Near duplicates: circulant MinHash, banding, and exact Jaccard verification.

Documents with the same shingle set are one node from the start.  Nodes that agree in a
band of their signatures meet in a bucket.  A bucket is never expanded into all its
pairs: its members are first compared with a few pivots, which joins most groups.
Where members are still apart, blocks of them are compared inside a task on their full
shingle sets, and only as many links come out as it takes to connect what belongs together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentinel.llm import words as w
from paysentinel.llm.components import connected_components
from paysentinel.llm.tables import read_documents, staged

#: Bands of rows: a pair of similarity s shares no band with probability (1 - s**5) ** 25, which is 4e-7 at 0.85 and 5e-5 at 0.8.
BANDS, ROWS = 25, 5
PIVOTS = 3
#: Members of a bucket, and shingles in their sets, that one task compares with each other or with as many others.
BLOCK, BLOCK_SHINGLES = 512, 1 << 20
#: Cells of the document-by-shingle table that are filled at once.
CELLS = 1 << 22

_SHIFTS = np.arange(BANDS * ROWS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def signatures(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """MinHash signatures of shingle sets that lie one after the other, a column each.

    The shingle hashes are the first permutation.  The second one is a fixed
    scrambling of the circle of 64-bit integers, and coordinate k reads it
    shifted k steps round, so no further permutations are needed.
    """
    out = np.empty((BANDS * ROWS, len(starts)), np.uint64)
    for k, shift in enumerate(_SHIFTS):
        x = values + shift
        x ^= x >> np.uint64(31)
        x *= np.uint64(0xD6E8FEB86659FD93)
        x ^= x >> np.uint64(32)
        x *= np.uint64(0xA0761D6478BD642F)
        out[k] = np.minimum.reduceat(x, starts)
    return out


def _features(size: int):
    """Per document: shingle count, two fingerprints of the set and band keys."""

    def run(batches):
        for batch in batches:
            n = len(batch)
            count, one, two = np.zeros(n, np.int64), np.zeros(n, np.uint64), np.zeros(n, np.uint64)
            bands = np.zeros((n, BANDS), np.uint64)
            for block in w.word_blocks(batch.column(1), fold_case=True):
                values, text = w.shingles(block, size)
                if not len(values):
                    continue
                order = np.lexsort((values, text))
                values, text = values[order], text[order]
                new = np.concatenate([[True], (np.diff(values) != 0) | (np.diff(text) != 0)])
                values, text = values[new], text[new]
                starts = np.flatnonzero(np.concatenate([[True], np.diff(text) != 0]))
                doc = block.first + text[starts]
                count[doc] = np.diff(np.append(starts, len(text)))
                one[doc], two[doc] = np.add.reduceat(values, starts), np.add.reduceat(w.mix(values), starts)
                signature = signatures(values, starts)
                for band in range(BANDS):
                    key = np.full(len(starts), band, np.uint64)
                    for row in signature[band * ROWS : (band + 1) * ROWS]:
                        key = w.mix(key + row)
                    bands[doc, band] = key
            has = count > 0
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(count),
                    pa.array(one.view(np.int64)),
                    pa.array(two.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(has * BANDS)]).astype(np.int32)), pa.array(bands[has].view(np.int64).ravel())),
                ],
                names=["doc_id", "n_shingles", "one", "two", "bands"],
            )

    return run


def _shingle_sets(size: int):
    def run(batches):
        for batch in batches:
            for block in w.word_blocks(batch.column(1), fold_case=True):
                values, text = w.shingles(block, size)
                sets = [np.unique(v) for v in np.split(values[np.argsort(text, kind="stable")], np.cumsum(np.bincount(text, minlength=len(block.bounds) - 1))[:-1])]
                ids = batch.column(0).slice(block.first, len(sets))
                yield pa.RecordBatch.from_arrays([ids, pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], names=["node", "shingles"])

    return run


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are at least ``percent`` per cent similar."""
    first = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    second = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    shared = F.size(F.array_intersect("left", "right"))
    return (
        pairs.join(first, "a").join(second, "b").select("a", "b", shared.alias("n"), (F.size("left") + F.size("right") - shared).alias("m")).filter(100 * F.col("n") >= percent * F.col("m")).select("a", "b")
    )


def _shared_shingles(sets: pa.ListArray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many shingles each set of ``left`` shares with each one of ``right``."""
    values = sets.flatten().to_numpy()
    row = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())
    _, shingle, times = np.unique(values, return_inverse=True, return_counts=True)
    common = times > 1
    row, shingle = row[common[shingle]], (np.cumsum(common) - 1)[shingle[common[shingle]]]
    order = np.argsort(shingle, kind="stable")
    row, shingle = row[order], shingle[order]
    shared = np.zeros((len(left), len(right)), np.float32)
    columns = int(common.sum())
    width = max(1, min(columns, CELLS // len(sets)))
    for first in range(0, columns, width):
        part = slice(*np.searchsorted(shingle, [first, first + width]))
        has = np.zeros((len(sets), width), np.float32)
        has[row[part], shingle[part] - first] = 1
        shared += has[left] @ has[right].T
    return shared.astype(np.int64)


def _connecting(a: np.ndarray, b: np.ndarray) -> list[int]:
    """Places of the pairs (a, b) that are enough to connect all that the pairs connect."""
    parent, chosen = {}, []

    def root(x):
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    for k, (x, y) in enumerate(zip(a.tolist(), b.tolist())):
        x, y = root(x), root(y)
        if x != y:
            parent[x] = y
            chosen.append(k)
    return chosen


def _compare_blocks(percent: int):
    """Links between different components in one block of a bucket, or across two: enough to connect all of them."""

    def run(rows: pa.Table) -> pa.Table:
        node, component, own = (rows[c].to_numpy() for c in ("node", "component", "own"))
        left, right = (np.flatnonzero(own == rows[side][0].as_py()) for side in ("i", "j"))
        sets = rows["shingles"].combine_chunks()
        size = sets.value_lengths().to_numpy().astype(np.int64)
        shared = _shared_shingles(sets, left, right)
        near = (100 * shared >= percent * (size[left][:, None] + size[right] - shared)) & (component[left][:, None] != component[right])
        a, b = np.nonzero(near)
        a, b = left[a], right[b]
        links = _connecting(component[a], component[b])
        a, b = node[a[links]], node[b[links]]
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return run


def _dealt_in_blocks(placed: DataFrame) -> DataFrame:
    """Members of the buckets that hold several components, once for each comparison (bucket, i, j) of blocks ``i`` and ``j`` they take part in.

    The members of a bucket's largest component need no comparison with each other, so they only
    meet blocks of the other members.  A bucket with the same members as another one is left out.
    """
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK, F.col("size") / BLOCK_SHINGLES)).cast("int")
    parts = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"), F.bit_xor(F.xxhash64("node")).alias("members"))
    parts = parts.select("bucket", "members", F.struct("n", "component", "size").alias("part"))
    open_ = parts.groupBy("bucket").agg(F.count("*").alias("parts"), F.max("part").alias("main"), F.sum("part.n").alias("all"), F.sum("part.size").alias("all_size"), F.bit_xor("members").alias("members"))
    others = open_.filter("parts > 1").dropDuplicates(["all", "members"]).select("bucket", "main", (F.col("all") - F.col("main.n")).alias("n"), (F.col("all_size") - F.col("main.size")).alias("size"))
    counted = others.select("bucket", F.col("main.component").alias("main"), blocks.alias("others"), "main.n", "main.size").select("bucket", "main", "others", blocks.alias("mains"))
    in_main = F.col("component") == F.col("main")
    own = F.when(in_main, F.col("others") + F.pmod(F.xxhash64("node"), "mains")).otherwise(F.pmod(F.xxhash64("node"), "others")).cast("int")
    met = F.when(in_main, F.col("others")).otherwise(F.col("others") + F.col("mains"))
    dealt = placed.join(counted, "bucket").select("bucket", "node", "component", own.alias("own"), F.explode(F.sequence(F.lit(0), met - 1)).alias("other"))
    return dealt.select("bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "component", "own")


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Documents are linked when their sets of ``shingle``-word shingles, without
    regard to the case of A-Z, are at least ``percent`` per cent similar.  A
    component is everything that links reach; it is named by its smallest
    doc_id, and that document is the one kept.  A text of fewer words is one
    shingle; null, empty and blank texts are linked with nothing and kept.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    features = staged(texts.mapInArrow(_features(shingle), "doc_id long, n_shingles long, one long, two long, bands array<long>"), "signatures")
    key = ["n_shingles", "one", "two"]
    classes = staged(features.filter("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("node")), "equal_sets")

    members = features.join(classes.select(F.col("node").alias("doc_id")), "doc_id").select(F.col("doc_id").alias("node"), "n_shingles", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n"), *[F.min(F.struct(F.xxhash64("node", F.lit(k)), "node"))["node"].alias(f"p{k}") for k in range(PIVOTS)]).filter("n > 1")
    buckets = staged(members.join(shared, "bucket"), "buckets")
    nodes = buckets.select("node").distinct()
    sets = staged(texts.join(nodes, texts.doc_id == nodes.node, "left_semi").mapInArrow(_shingle_sets(shingle), "node long, shingles array<long>"), "shingle_sets")

    pivots = buckets.select("node", F.explode(F.array(*[f"p{k}" for k in range(PIVOTS)])).alias("pivot")).filter("node != pivot")
    pairs = pivots.select(F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).distinct()
    links = staged(_confirm(pairs, sets, percent), "links")
    component = connected_components(links)

    placed = staged(buckets.select("bucket", "node", "n_shingles").join(component, "node", "left").withColumn("component", F.coalesce("component", "node")), "placed")
    compared = _dealt_in_blocks(placed).join(sets, "node").groupBy("bucket", "i", "j").applyInArrow(_compare_blocks(percent), "a long, b long")
    found = staged(compared.distinct(), "links")
    component = connected_components(links.unionByName(found))

    named = classes.join(component, "node", "left").select(*key, F.coalesce("component", "node").alias("component_id"))
    return features.select("doc_id", *key).join(named, key, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept")
    )


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document, by three-word shingles and a similarity of 0.85."""
    return near_duplicates(read_documents(spark, folder), shingle=3, percent=85)


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of every near-duplicate class, in the columns they came with; one without a doc_id is kept, as no class can name it."""
    kept = near_duplicates(docs).filter("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").unionByName(docs.filter("doc_id is null"))

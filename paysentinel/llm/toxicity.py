"""Toxicity scores from character n-grams.

A word is the bag of its character n-grams, whose vectors are averaged; a
window of a few words is the average of its words, and a linear softmax turns it into
a probability.  A document is as toxic as its worst window, so a few
words count the same in a note and in a book.  Vectors and softmax are
learned together; a misspelling the training never saw still shares most of its
n-grams with the word it hides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentinel.llm import words as w
from paysentinel.llm.tables import read_documents
from paysentinel.sources.tables import read_table

NGRAMS = (3, 4, 5)
BUCKETS = 1 << 18
DIMENSIONS = 8
WINDOW = 5
#: The model is fitted on at most this many documents of each label.
SAMPLE_PER_LABEL = 2000
THRESHOLD = 0.7

#: Words are runs of letters and digits, with the signs that stand in for letters; bytes over 127 belong to letters.
_BETWEEN = np.array([c < 128 and not (chr(c).isalnum() or chr(c) in "@$") for c in range(256)])
_OPEN, _CLOSE = np.uint8(60), np.uint8(62)


def lowered(block: w.Words) -> np.ndarray:
    upper = (block.data >= 65) & (block.data <= 90)
    return block.data + upper.astype(np.uint8) * np.uint8(32)


def ngram_buckets(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the n-grams of each word, boundaries included, and the number of the word each belongs to."""
    lengths = ends - starts + 2
    begins = np.cumsum(lengths) - lengths
    letters = np.full(int(lengths.sum()), _OPEN)
    letters[begins + lengths - 1] = _CLOSE
    inner = w.ragged(begins + 1, lengths - 2)
    letters[inner] = data[w.ragged(starts, lengths - 2)]
    buckets, owners = [], []
    for n in NGRAMS:
        counts = np.maximum(lengths - n + 1, 0)
        at = w.ragged(begins, counts)
        code = np.full(len(at), n, np.uint64)
        for k in range(n):
            code = (code << np.uint64(8)) | letters[at + k]
        buckets.append(w.mix(code) % np.uint64(BUCKETS))
        owners.append(np.repeat(np.arange(len(starts)), counts))
    return np.concatenate(buckets).astype(np.int64), np.concatenate(owners)


def distinct_words(block: w.Words) -> tuple[np.ndarray, np.ndarray]:
    """A place where each distinct word of the block stands, and for each word the number of its distinct one."""
    _, first, number = np.unique(block.hashes, return_index=True, return_inverse=True)
    return first, number


class ToxicityModel:
    """``weights``: what each n-gram adds to the log-odds, the product of its vector and the softmax; ``bias``."""

    def __init__(self, weights: np.ndarray, bias: float) -> None:
        self.weights, self.bias = weights.astype(np.float32), float(bias)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of the label for every text, taken whole; a text without words gets that of neutral ones."""
        margins = np.zeros(len(texts))
        for block in w.word_blocks(texts, fold_case=True, separators=_BETWEEN):
            if not len(block.starts):
                continue
            first, number = distinct_words(block)
            bucket, owner = ngram_buckets(lowered(block), block.starts[first], block.ends[first])
            value = np.bincount(owner, self.weights[bucket], len(first)) / np.maximum(np.bincount(owner, minlength=len(first)), 1)
            start, end, text = text_windows(block)
            total = np.concatenate([[0.0], np.cumsum(value[number])])
            mean = (total[end] - total[start]) / WINDOW
            worst = np.full(len(block.bounds) - 1, -np.inf)
            np.maximum.at(worst, text, mean)
            margins[block.first : block.first + len(worst)] = np.where(np.isfinite(worst), worst, 0.0)
        return 1 / (1 + np.exp(-np.clip(margins + self.bias, -50, 50)))


def text_windows(block: w.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and text number of all windows; a text shorter than a window is one, filled up with neutral words."""
    start, text = w.windows(block, WINDOW)
    n = np.diff(block.bounds)
    short = np.flatnonzero((n > 0) & (n < WINDOW))
    return np.concatenate([start, block.bounds[short]]), np.concatenate([start + WINDOW, block.bounds[short + 1]]), np.concatenate([text, short])


def fit(texts: list[str], labels: np.ndarray, rounds: int = 150, rate: float = 1.0, seed: int = 0) -> ToxicityModel:
    """Fit n-gram vectors and softmax together, by gradient steps with per-parameter rates (Adagrad).

    The first third of the rounds averages whole documents, which finds the
    telling words; then each document is represented by its worst window, as when scoring.
    Both labels weigh the same.  With one label only, every text gets that label's side of 0.5.
    """
    labels = np.asarray(labels, float)
    if not len(labels) or labels.min() == labels.max():
        return ToxicityModel(np.zeros(BUCKETS), 0.0 if not len(labels) else 2.0 * (2 * labels[0] - 1))
    spots, owners, numbers, edges, hashes, at = [], [], [], [], [], 0
    for block in w.word_blocks(pa.array(texts, pa.large_string()), fold_case=True, separators=_BETWEEN):
        first, number = distinct_words(block)
        bucket, owner = ngram_buckets(lowered(block), block.starts[first], block.ends[first])
        start, end, text = text_windows(block)
        spots.append(bucket.astype(np.int32))
        owners.append((owner + at).astype(np.int32))
        hashes.append(block.hashes[first])
        numbers.append(number + at)
        edges.append((start + sum(map(len, numbers[:-1])), end + sum(map(len, numbers[:-1])), text + block.first))
        at += len(first)
    # One entry for each distinct word of the sample.
    _, place, same = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    bucket, owner, word = np.concatenate(spots), np.concatenate(owners), same[np.concatenate(numbers)]
    del spots, owners, numbers, hashes
    keep = np.zeros(at, bool)
    keep[place] = True
    chosen = keep[owner]
    bucket, owner = bucket[chosen], same[owner[chosen]]
    del chosen, same
    start, end, text = (np.concatenate(x) for x in zip(*edges, strict=True))
    by_text = np.argsort(text, kind="stable")
    start, end, text = start[by_text], end[by_text], text[by_text]
    first_window = np.flatnonzero(np.concatenate([[True], np.diff(text) > 0]))
    windows_of = np.diff(np.append(first_window, len(text)))
    order = np.argsort(owner, kind="stable")
    bucket, owner, n = bucket[order], owner[order], len(place)
    grams = np.maximum(np.bincount(owner, minlength=n), 1)
    used, bucket = np.unique(bucket, return_inverse=True)

    rng = np.random.default_rng(seed)
    vectors, softmax, bias = np.zeros((len(used), DIMENSIONS)), rng.normal(0, 1, DIMENSIONS), 0.0
    seen_v, seen_s, seen_b = np.full((len(used), DIMENSIONS), 1e-8), np.full(DIMENSIONS, 1e-8), 1e-8
    weight = np.where(labels > 0, 0.5 / labels.sum(), 0.5 / (len(labels) - labels.sum()))
    doc_of_word = np.zeros(len(word), int)
    doc_of_word[start] = text
    doc_of_word = np.maximum.accumulate(doc_of_word)
    sizes = np.maximum(np.bincount(doc_of_word, minlength=len(labels)), 1)

    for k in range(rounds):
        value = np.bincount(owner, (vectors @ softmax)[bucket], n) / grams
        if k < rounds // 3:
            pairs_doc, pairs_word, share = doc_of_word, word, 1 / np.sqrt(sizes[doc_of_word])
        else:
            total = np.concatenate([[0.0], np.cumsum(value[word])])
            own = total[end] - total[start]
            best = np.flatnonzero(own == np.repeat(np.maximum.reduceat(own, first_window), windows_of))
            top = best[np.concatenate([[True], np.diff(text[best]) > 0])]
            lengths = end[top] - start[top]
            pairs_doc, pairs_word, share = np.repeat(text[top], lengths), word[w.ragged(start[top], lengths)], 1 / WINDOW
        margin = np.bincount(pairs_doc, share * value[pairs_word], len(labels)) + bias
        error = (1 / (1 + np.exp(-np.clip(margin, -50, 50))) - labels) * weight
        per_word = np.bincount(pairs_word, share * error[pairs_doc], n) / grams
        by_bucket = np.bincount(bucket, per_word[owner], len(used))
        step, step_s, step_b = by_bucket[:, None] * softmax, by_bucket @ vectors, error.sum()
        seen_v += step**2
        seen_s += step_s**2
        seen_b += step_b**2
        vectors -= rate * step / np.sqrt(seen_v)
        softmax -= 0.1 * rate * step_s / np.sqrt(seen_s)
        bias -= 0.1 * rate * step_b / np.sqrt(seen_b)
    slope, shift = calibrate(margin, labels, weight)
    weights = np.zeros(BUCKETS)
    weights[used] = slope * (vectors @ softmax)
    return ToxicityModel(weights, slope * bias + shift)


def calibrate(margin: np.ndarray, labels: np.ndarray, weight: np.ndarray, steps: int = 25) -> tuple[float, float]:
    """Slope and shift that turn margins into log-odds, by Newton steps on the logistic loss with a slight pull to slope 0."""
    inputs, line = np.stack([margin, np.ones_like(margin)], 1), np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(inputs @ line, -50, 50)))
        gradient = inputs.T @ (weight * (p - labels)) + np.array([1e-3, 0]) * line
        line = line - np.linalg.solve((inputs * (weight * p * (1 - p))[:, None]).T @ inputs + 1e-3 * np.eye(2), gradient)
    return float(line[0]), float(line[1])



def held_out() -> F.Column:
    """A third of the documents, by a checksum of the id, never used for fitting."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> DataFrame:
    """At most ``per_label`` documents of each label (text, toxic), picked by a hash of the id among those not held out."""
    known = labels.filter(F.col("toxic").isin(0, 1) & ~held_out()).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    order = F.xxhash64("doc_id")
    ids = [known.filter(F.col("toxic") == k).orderBy(order, "doc_id").limit(per_label) for k in (0, 1)]
    picked = F.broadcast(ids[0].unionByName(ids[1]))  # two times per_label rows
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).filter("text is not null").join(picked, "doc_id").select("text", "toxic")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every document, null and empty texts included."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.scores(batch.column(1)))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model fitted on the labelled ones that are not held out."""
    docs = read_documents(spark, folder)
    sample = labelled_sample(docs, read_table(spark, folder, "labels")).toPandas().sort_values(["toxic", "text"])
    model = fit(sample["text"].tolist(), sample["toxic"].to_numpy())
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

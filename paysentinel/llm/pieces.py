"""SentencePiece encoding and decoding in numpy.

A text is cut before every run of spaces, since no piece crosses one, and
between characters that no piece has side by side, so that a text without spaces also falls into short words.  The
distinct words of a batch are grouped by length, and the words of one length
advance through a Viterbi search together: at each character, hashes of the
substrings that end there are looked up among the sorted piece keys, and the
best allowed piece is stored as a backpointer.

A merge vocabulary (BPE) splits a word the way its merges run, highest score
first.  In the search this is a rule on neighbours: a piece may follow
another only if no merge across their border would have come first.  Exactly
one path obeys the rule, and it is the merges' own result.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentinel.llm import words as w
from paysentinel.llm.tables import read_documents

SPACE = 0x2581
MODEL_FILE = "piece_bpe_32k.model"
_CACHE_BITS = 20
_FLAG_BITS = np.uint64((1 << 20) - 1)


class Vocabulary:
    """Pieces and scores of a merge vocabulary with byte fallback, ready for batched search."""

    def __init__(self, pieces: list[str], scores: list[float], byte_ids: list[int]) -> None:
        """``pieces`` holds the text of each id, or an empty string for control, unknown and byte ids."""
        self.pieces = pieces
        self.byte_ids = np.asarray(byte_ids, np.int64)
        self.score = {p: s for p, s in zip(pieces, scores, strict=True) if p}
        spines = {p: self._edges(p) for p in self.score}
        ids = [i for i, p in enumerate(pieces) if p and spines[p] is not None]
        self.left_spine = {i: spines[pieces[i]][0] for i in ids}
        self.right_spine = {i: spines[pieces[i]][1] for i in ids}
        codes = np.frombuffer("".join(pieces[i] for i in ids).encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(pieces[i]) for i in ids])
        keys = w.sequence_hashes(w.mix(codes.astype(np.uint64) + np.uint64(1)), ends - [len(pieces[i]) for i in ids], ends)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.asarray(ids, np.int64)[order]
        self.flags = np.zeros(int(_FLAG_BITS) + 1, bool)
        self.flags[self.keys & _FLAG_BITS] = True
        self.longest = max(map(len, self.score))
        #: Hashes of all neighbouring characters within pieces; a pair that is missing here is never merged.
        self.neighbours = np.zeros(int(_FLAG_BITS) + 1, bool)
        inner = np.ones(len(codes), bool)
        inner[ends - 1] = False
        self.neighbours[self._pair_hashes(codes)[inner[:-1]]] = True
        self.pair_keys = np.full(1 << _CACHE_BITS, -1, np.int64)
        self.pair_allowed = np.zeros(1 << _CACHE_BITS, bool)
        text = [p.replace(chr(SPACE), " ").encode() for p in pieces]
        for value, i in enumerate(byte_ids):
            text[i] = bytes([value])
        self.piece_bytes = np.frombuffer(b"".join(text), np.uint8)
        self.piece_sizes = np.array([len(t) for t in text])
        self.piece_starts = np.cumsum(self.piece_sizes) - self.piece_sizes

    @staticmethod
    def _pair_hashes(codes: np.ndarray) -> np.ndarray:
        """A hash of every character and the one after it."""
        return w.mix((codes[:-1].astype(np.uint64) << np.uint64(21)) + codes[1:]) & _FLAG_BITS

    def _merges(self, word: str) -> list[tuple[str, float, str, str]]:
        """The merges that run on ``word``, in order: result, score, left and right part; the last results are what is left."""
        parts, merges = list(word), []
        while True:
            best = max(((self.score.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))), default=(-np.inf, 0))
            if best[0] == -np.inf:
                return merges
            i = -best[1]
            merges.append((parts[i] + parts[i + 1], best[0], parts[i], parts[i + 1]))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _edges(self, piece: str):
        """Parts of ``piece`` that stood at its left and right edge while it was merged, each with the score that ended it.

        None for a piece that its own merges do not build; it never occurs in a result.
        """
        merges = self._merges(piece)
        if len(piece) > 1 and (not merges or merges[-1][0] != piece):
            return None
        left, right, a, b = [(piece, -np.inf)], [(piece, -np.inf)], piece, piece
        for made, score, x, y in reversed(merges):
            if made == a:
                left.append((x, score))
                a = x
            if made == b:
                right.append((y, score))
                b = y
        return left, right

    def _may_follow(self, first: int, second: int) -> bool:
        """Whether merges leave ``first`` and ``second`` side by side.

        They do not if an edge part of each would have merged with the other
        before either was used up within its own piece; of equal scores the leftmost merge runs first.
        """
        for x, until_x in self.right_spine[first]:
            for y, until_y in self.left_spine[second]:
                score = self.score.get(x + y)
                if score is not None and score > until_x and score >= until_y:
                    return False
        return True

    def may_follow(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        pairs = first * len(self.pieces) + second
        slots = (w.mix(pairs.astype(np.uint64)) >> np.uint64(64 - _CACHE_BITS)).astype(np.int64)
        missing = self.pair_keys[slots] != pairs
        if not missing.any():
            return self.pair_allowed[slots]
        allowed = self.pair_allowed[slots]
        new, back = np.unique(pairs[missing], return_inverse=True)
        found = np.array([self._may_follow(*divmod(int(p), len(self.pieces))) for p in new])
        allowed[missing] = found[back]
        at = (w.mix(new.astype(np.uint64)) >> np.uint64(64 - _CACHE_BITS)).astype(np.int64)
        _, once = np.unique(at, return_index=True)
        self.pair_keys[at[once]], self.pair_allowed[at[once]] = new[once], found[once]
        return allowed

    def _search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpointers of words of one length, a row of characters each: the id of the piece that ends at every place, and its size.

        The id is -2 for a character outside the vocabulary.
        """
        n, length = words.shape
        up, down = w.POWERS.get(length + 1)
        total = np.zeros((length + 1, n), np.uint64)
        np.cumsum(w.mix(words.T.astype(np.uint64) + np.uint64(1)) * up[:length, None], axis=0, out=total[1:])
        longest = min(self.longest, length)
        if n == 1:
            return self._search_one(total[:, 0], down, longest)
        best = np.full((length + 1, n), -1, np.int64)
        sizes = np.zeros((length + 1, n), np.int64)
        # candidates[k][i]: the words that have a piece of k + 1 characters from character i on, and that piece.
        candidates = []
        for size in range(1, longest + 1):
            start, word, piece = self._probe((total[size:] - total[:-size]) * down[: length - size + 1, None])
            if size == 1:
                single = np.full((length, n), -2, np.int64)
                single[start, word] = piece
                candidates.append([(np.arange(n), row) for row in single])
            else:
                edges = np.searchsorted(start, np.arange(length - size + 2))
                candidates.append([(word[i:j], piece[i:j]) for i, j in zip(edges[:-1], edges[1:], strict=True)])
        for end in range(1, length + 1):
            unsplit = n
            for size in range(min(longest, end), 0, -1):
                rows, here = candidates[size - 1][end - size]
                if not len(rows):
                    continue
                free = sizes[end, rows] == 0
                if end > size:
                    free &= sizes[end - size, rows] > 0
                rows, here = rows[free], here[free]
                if not len(rows):
                    continue
                if end > size:
                    before = best[end - size, rows]
                    known = np.flatnonzero((before >= 0) & (here >= 0))
                    fits = np.ones(len(rows), bool)
                    fits[known] = self.may_follow(before[known], here[known])
                    rows, here = rows[fits], here[fits]
                best[end, rows], sizes[end, rows] = here, size
                unsplit -= len(rows)
                if not unsplit:
                    break
        return best.T, sizes.T

    def _probe(self, sums: np.ndarray) -> tuple[np.ndarray, ...]:
        """Where substrings, given by their hash sums, are pieces: their indexes along each axis, and the piece."""
        key = w.mix(sums)
        at = np.nonzero(self.flags[key & _FLAG_BITS])
        key = key[at]
        place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        found = self.keys[place] == key
        return *(i[found] for i in at), self.ids[place[found]]

    def _search_one(self, total: np.ndarray, down: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
        """``_search`` for a word that has no other of its length to advance with, as very long ones mostly are.

        All substrings are still looked up together; then one place after the other takes its piece.
        """
        length = len(total) - 1
        ends, sizes, pieces = [np.arange(1, length + 1)], [np.ones(length, np.int64)], [np.full(length, -2)]
        for size in range(1, longest + 1):
            start, piece = self._probe((total[size:] - total[:-size]) * down[: length - size + 1])
            if size == 1:
                pieces[0][start] = piece
                continue
            ends.append(start + size)
            sizes.append(np.full(len(start), size))
            pieces.append(piece)
        ends, sizes, pieces = map(np.concatenate, (ends, sizes, pieces))
        order = np.lexsort((-sizes, ends))
        best, taken, allowed = [-1] * (length + 1), [0] * (length + 1), {}
        for end, size, piece in zip(ends[order].tolist(), sizes[order].tolist(), pieces[order].tolist(), strict=True):
            start = end - size
            if taken[end] or (start and not taken[start]):
                continue
            pair = best[start], piece
            if min(pair) >= 0:
                if pair not in allowed:
                    allowed[pair] = self._may_follow(*pair)
                if not allowed[pair]:
                    continue
            best[end], taken[end] = piece, size
        return np.array([best]), np.array([taken])

    def split(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of one length, one word after the other, and how many each word has."""
        best, sizes = self._search(words)
        n, length = words.shape
        taken = np.zeros((n, length), bool)
        at = np.full(n, length)
        rows = np.arange(n)
        while len(rows):
            taken[rows, at[rows] - 1] = True
            at[rows] -= sizes[rows, at[rows]]
            rows = rows[at[rows] > 0]
        row, place = np.nonzero(taken)
        ids = best[row, place + 1]
        unknown = np.flatnonzero(ids == -2)
        if not len(unknown):
            return ids, np.bincount(row, minlength=n)
        utf8 = [chr(c).encode("utf-8", "replace") for c in words[row[unknown], place[unknown]]]
        repeat = np.ones(len(ids), np.int64)
        repeat[unknown] = [len(b) for b in utf8]
        spread = np.repeat(ids, repeat)
        spread[spread == -2] = self.byte_ids[np.frombuffer(b"".join(utf8), np.uint8)]
        return spread, np.bincount(np.repeat(row, repeat), minlength=n)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and where each text begins and ends among them; a null or empty text has none."""
        marked = [chr(SPACE) + t.replace(" ", chr(SPACE)) if t else "" for t in texts]
        sizes = np.array([len(t) for t in marked], np.int64)
        if not sizes.sum():
            return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
        codes = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32)
        space = codes == SPACE
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        begins[1:] |= ~self.neighbours[self._pair_hashes(codes)]
        text_starts = np.cumsum(sizes) - sizes
        begins[text_starts[sizes > 0]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(codes))
        _, first, number = np.unique(w.sequence_hashes(w.mix(codes.astype(np.uint64) + np.uint64(1)), starts, ends), return_index=True, return_inverse=True)
        lengths = ends[first] - starts[first]
        ids, counts, order = [], [], []
        by_length = np.argsort(lengths, kind="stable")
        for group in np.split(by_length, np.flatnonzero(np.diff(lengths[by_length])) + 1):
            found, n = self.split(codes[starts[first[group]][:, None] + np.arange(lengths[group[0]])])
            ids.append(found)
            counts.append(n)
            order.append(group)
        ids, order = np.concatenate(ids), np.concatenate(order)
        count, at = np.zeros(len(first), np.int64), np.zeros(len(first), np.int64)
        flat = np.concatenate(counts)
        count[order], at[order] = flat, np.cumsum(flat) - flat
        out = ids[w.ragged(at[number], count[number])]
        token_ends = np.concatenate([[0], np.cumsum(count[number])])
        return out, token_ends[np.searchsorted(starts, np.append(text_starts, len(codes)))]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """Texts of id sequences; ids without text are skipped and broken UTF-8 gives replacement characters."""
        sizes = self.piece_sizes[ids]
        data = self.piece_bytes[w.ragged(self.piece_starts[ids], sizes)].tobytes()
        edges = np.concatenate([[0], np.cumsum(sizes)])[bounds]
        return [data[a:b].removeprefix(b" ").decode("utf-8", "replace") for a, b in zip(edges[:-1], edges[1:], strict=True)]


def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece merge model (``.model`` file) with byte fallback."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.vocab_size())
    special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i) for i in ids]
    pieces = ["" if s else model.id_to_piece(i) for i, s in zip(ids, special, strict=True)]
    return Vocabulary(pieces, [model.get_score(i) for i in ids], [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id``, ``token_ids``, ``n_tokens`` and ``decoded``, one row per document.

    ``decoded`` is the text that the ids stand for.  It equals the text, except
    that a literal U+2581, which the format uses for spaces, comes back as a
    space.  A null or empty text has no ids and decodes to an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches):
        for batch in batches:
            texts = batch.column(1).to_pylist()
            ids, bounds = shared.value.encode(texts)
            tokens = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), tokens, pa.array(np.diff(bounds)), pa.array(shared.value.decode(ids, bounds), pa.string())],
                names=["doc_id", "token_ids", "n_tokens", "decoded"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, token_ids array<int>, n_tokens long, decoded string"
    )


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document as piece ids and back; ``tokenizers`` is the folder of the model file (default: TOKENIZER_DIR)."""
    return encode_texts(read_documents(spark, folder), load_vocabulary(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL_FILE)))

"""Vectorised words of a column of texts: positions and 64-bit hashes, without a Python object per word.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return.  Those separators are single ASCII bytes, so
the UTF-8 buffer of an Arrow column can be cut as it is.  Texts are worked on
in blocks of about a megabyte, which keeps memory flat whatever a batch holds;
a longer text forms a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
_BYTE_KEYS = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED_KEYS = _BYTE_KEYS.copy()
_FOLDED_KEYS[65:91] = _BYTE_KEYS[97:123]


@dataclass
class Words:
    """Words of consecutive texts ``first`` .. ``first + len(bounds) - 2`` of a column.

    Word ``w`` is ``data[starts[w]:ends[w]]``; text ``i`` of the block has the
    words ``bounds[i]`` up to ``bounds[i + 1]`` and the bytes ``offsets[i]`` up to ``offsets[i + 1]``.
    """

    first: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit integers."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, as long as the longest block so far."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = powers(BASE, n), powers(INVERSE, n)
        return self.up, self.down


POWERS = _Powers()


def sequence_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run ``values[start:end]``; equal runs get equal hashes wherever they stand."""
    up, down = POWERS.get(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets and UTF-8 bytes of a string column; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return ends, np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)


def word_blocks(column: pa.Array, fold_case: bool = False, separators: np.ndarray = _SEPARATOR) -> Iterator[Words]:
    """The words of every text of ``column``, block by block.

    ``fold_case`` hashes A-Z as a-z; ``separators`` marks the bytes between words.
    """
    offsets, data = text_buffers(column)
    keys = _FOLDED_KEYS if fold_case else _BYTE_KEYS
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        last = min(last, n)
        own = offsets[first : last + 1] - offsets[first]
        block = data[offsets[first] : offsets[last]]
        inside = np.zeros(len(block) + 2, bool)
        np.logical_not(separators[block], out=inside[1:-1])
        begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        edges = own[1:-1]
        edges = edges[(edges > 0) & (edges < len(block))]  # a word never reaches into the next text
        begins[edges] = inside[1:-1][edges]
        stops[edges - 1] = inside[1:-1][edges - 1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        yield Words(first, block, own, starts, ends, np.searchsorted(starts, own), sequence_hashes(keys[block], starts, ends))
        first = last


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of runs of given lengths, one run after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) - np.repeat(before - starts, lengths)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start word and text number of every run of ``size`` consecutive words inside one text."""
    last = words.bounds[1:] - size
    counts = np.maximum(last - words.bounds[:-1] + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    return ragged(words.bounds[:-1], counts), text


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word shingles of each text and their text numbers.

    A text with at least one but fewer than ``size`` words has its whole
    sequence as one shingle; a text without words has none.
    """
    start, text = windows(words, size)
    n = np.diff(words.bounds)
    short = np.flatnonzero((n > 0) & (n < size))
    start = np.concatenate([start, words.bounds[short]])
    end = np.concatenate([start[: len(text)] + size, words.bounds[short + 1]])
    return sequence_hashes(words.hashes, start, end), np.concatenate([text, short])


def joined_words(words: Words, kept: np.ndarray) -> pa.Array:
    """The words marked in ``kept`` of every text, joined by single spaces."""
    chosen = np.flatnonzero(kept)
    text = words.text_of_word()[chosen]
    spaced = np.concatenate([[False], text[1:] == text[:-1]])[: len(chosen)]
    starts, lengths = words.starts[chosen] - spaced, words.ends[chosen] - words.starts[chosen] + spaced
    data = words.data[ragged(starts, lengths)]
    data[(np.cumsum(lengths) - lengths)[spaced]] = 32
    per_text = np.bincount(text, lengths, len(words.bounds) - 1).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(per_text)]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(per_text), [None, pa.py_buffer(offsets), pa.py_buffer(data)])

"""Run-length grammar of a sequence by recompression, and common extensions read from it.

Levels alternate between two kinds.  A block level writes each maximal run of one
symbol as a single symbol.  A pair level splits the symbols in two halves and
joins every neighbouring pair (first half, second half).  What becomes of a symbol
depends on the symbol and its neighbours only, so equal stretches get equal
symbols but for a few at their ends.  Two places are compared by climbing the levels while their
symbols agree and coming down again where they first differ: a bounded number of
steps a level, done for all queries at once.

Symbols are 64-bit hashes of what they stand for.
"""

from __future__ import annotations

import numpy as np

from paysentinel.llm.words import mix

_REPEAT, _PAIR = np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB)


def _second_half(symbols: np.ndarray, pair_round: int) -> np.ndarray:
    """Which symbols may only end a pair: a random half of them, another one in every round."""
    return (mix(symbols + np.uint64(pair_round)) & np.uint64(1)).astype(bool)


class Grammar:
    """Grammar of ``symbols``, in which texts are kept apart by symbols that occur once.

    The first and the last symbol must occur once too, so that no extension leaves the sequence.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.symbols, self.starts, self.parents = [symbols], [], []
        #: Of each level: the number of its pair round, or None for a block level.
        self.rounds: list[int | None] = []
        pair_round = 0
        while len(symbols) > 1:
            repeated = np.concatenate([[False], symbols[1:] == symbols[:-1]])
            if repeated.any():
                starts = np.flatnonzero(~repeated)
                counts = np.diff(np.append(starts, len(symbols))).astype(np.uint64)
                symbols = np.where(counts > 1, mix(symbols[starts] * _REPEAT + counts), symbols[starts])
                self._add(symbols, starts, ~repeated, None)
            second = _second_half(symbols, pair_round)
            joined = np.concatenate([[False], second[1:] & ~second[:-1], [False]])
            if joined.any():
                starts = np.flatnonzero(~joined[:-1])
                left, right = symbols[starts], symbols[np.minimum(starts + 1, len(symbols) - 1)]
                symbols = np.where(joined[starts + 1], mix(left * _PAIR + right), left)
                self._add(symbols, starts, ~joined[:-1], pair_round)
            pair_round += 1

    def _add(self, symbols: np.ndarray, starts: np.ndarray, first: np.ndarray, pair_round: int | None) -> None:
        self.symbols.append(symbols)
        self.starts.append(np.append(starts, len(first)).astype(np.int32))
        self.parents.append((np.cumsum(first) - 1).astype(np.int32))
        self.rounds.append(pair_round)

    def _left_in_block(self, level: int, at: np.ndarray, step: int) -> np.ndarray:
        """Symbols from ``at`` on, itself included, to the end of its run in the direction of ``step``."""
        parent = self.parents[level][at]
        return self.starts[level][parent + 1] - at if step > 0 else at - self.starts[level][parent] + 1

    def extensions(self, i: np.ndarray, j: np.ndarray, step: int = 1) -> np.ndarray:
        """For each k, how many symbols from ``i[k]`` on equal those from ``j[k]`` on, going right (1) or left (-1).

        The places of a pair must differ.
        """
        x, y = i.astype(np.int64), j.astype(np.int64)
        stopped: list[np.ndarray] = []
        climbing = np.arange(len(x))
        for level in range(len(self.starts)):
            a, b = x[climbing], y[climbing]
            same = self.symbols[level][a] == self.symbols[level][b]
            stopped.append(climbing[~same])
            climbing, a, b = climbing[same], a[same], b[same]
            if self.rounds[level] is None:
                n, m = self._left_in_block(level, a, step), self._left_in_block(level, b, step)
                a, b = a + step * np.minimum(n, m), b + step * np.minimum(n, m)
                uneven = n != m
                x[climbing], y[climbing] = a, b
                stopped[level] = np.concatenate([stopped[level], climbing[uneven]])
                climbing, a, b = climbing[~uneven], a[~uneven], b[~uneven]
            else:
                # Seen from the side it comes from, such a symbol may stand inside a pair; the next one never does.
                inner = _second_half(self.symbols[level][a], self.rounds[level]) == (step > 0)
                a, b = a + step * inner, b + step * inner
            x[climbing], y[climbing] = self.parents[level][a], self.parents[level][b]
        falling = climbing
        for level in range(len(self.starts) - 1, -1, -1):
            starts, edge = self.starts[level], 0 if step > 0 else 1
            a, b = starts[x[falling] + edge].astype(np.int64) - edge, starts[y[falling] + edge].astype(np.int64) - edge
            same = self.symbols[level][a] == self.symbols[level][b]
            if self.rounds[level] is None:
                same = same * np.minimum(self._left_in_block(level, a, step), self._left_in_block(level, b, step))
            x[falling], y[falling] = a + step * same, b + step * same
            falling = np.concatenate([falling, stopped[level]])
        return (x - i) * step

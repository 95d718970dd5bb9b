"""Words of many texts at once, as arrays of 64-bit codes."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

from feedgate.llm.common import mix64

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
STEP = 1 << 16
IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
BYTE_CODES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


@lru_cache(maxsize=4)
def _power_table(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _powers(base: int, at: np.ndarray) -> np.ndarray:
    """``base`` to the power of each of ``at``, from two small tables whatever the length of a text."""
    steps = _power_table(pow(base, STEP, 1 << 64), STEP)
    return _power_table(base, STEP)[at % STEP] * steps[at // STEP]


def _first_powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n - 1``."""
    steps = _power_table(pow(base, STEP, 1 << 64), STEP)[:-(-n // STEP)]
    return np.multiply.outer(steps, _power_table(base, STEP)).reshape(-1)[:n]


class Words:
    """The words of a slice of texts as 64-bit codes, all texts in one array.

    A run of values is hashed as a polynomial modulo 2^64, taken as the difference
    of two running sums, so a window of any length costs the same. ``stops`` tells
    which bytes part words (ASCII white space); ``fold`` maps bytes first.
    """

    def __init__(self, texts: pa.Array, stops: np.ndarray = IS_SPACE, fold: np.ndarray | None = None):
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        data = data if fold is None else fold[data]
        edges = (offsets - offsets[0]).astype(np.int64)
        word = np.zeros(len(data) + 1, bool)
        word[:-1] = ~stops[data]
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        last[:-1] &= ~word[1:]
        inner = edges[1:-1][(edges[1:-1] > 0) & (edges[1:-1] < len(data))]
        first[inner] = word[inner]
        last[inner - 1] = word[inner - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.data, self.edges, self.starts, self.ends = data, edges, starts, ends
        self.bounds = np.searchsorted(starts, edges)
        self.codes = mix64(self._runs(BYTE_CODES[data], starts, ends) + (ends - starts).astype(np.uint64))

    @staticmethod
    def _runs(values: np.ndarray, starts, ends) -> np.ndarray:
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _first_powers(BASE, len(values)), out=sums[1:])
        return (sums[ends] - sums[starts]) * _powers(INVERSE, starts)

    def grams(self, n: int) -> np.ndarray:
        """A code for each run of ``n`` words; runs over the end of a text have no meaning."""
        count = max(0, len(self.codes) - n + 1)
        at = np.arange(count)
        return mix64(self._runs(self.codes, at, at + n))

    def owners(self) -> np.ndarray:
        """For each word, the number of its text within the slice."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def counts(self, marked: np.ndarray) -> np.ndarray:
        """Per text, how many of its bytes (or words, by the length of ``marked``) are marked."""
        edges = self.edges if len(marked) == len(self.data) else self.bounds
        return np.diff(np.concatenate(([0], np.cumsum(marked)))[edges])

    def repeated(self, n: int) -> np.ndarray:
        """Which words lie in a run of ``n`` words that occurs twice or more in their own text."""
        owner, covered = self.owners(), np.zeros(len(self.codes) + 1, np.int64)
        count = max(0, len(owner) - n + 1)
        at = np.flatnonzero(owner[:count] == owner[len(owner) - count:])
        key = mix64(self.grams(n)[at] + owner[at].astype(np.uint64) * np.uint64(INVERSE))
        order = np.argsort(key)
        same = key[order][1:] == key[order][:-1]
        twice = np.zeros(len(at), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        np.add.at(covered, at[twice], 1)
        np.add.at(covered, at[twice] + n, -1)
        return np.cumsum(covered[:-1]) > 0

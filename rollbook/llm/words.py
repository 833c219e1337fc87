"""Words, word windows and their 64-bit codes, for whole Arrow batches at once.

A word is a run of bytes other than blank and U+0009 to U+000D.  The codes of
all words in a batch come from a handful of numpy passes over the batch's own
text buffer, so nothing here loops over words in Python.  Codes are
polynomial hashes followed by a bijective mixing step: equal words always get
equal codes, and different ones collide with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

WHITE = np.zeros(256, dtype=bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

#: Odd multipliers, so that they have inverses modulo 2**64.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD1342543DE82EF95
#: Bytes of text whose powers are held at once.
BLOCK = 1 << 19


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BYTE_BASE**i and BYTE_BASE**-i modulo 2**64 for i below ``size``."""
    out = []
    for base in (BYTE_BASE, pow(BYTE_BASE, -1, 1 << 64)):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def mix(codes: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit codes evenly; one-to-one for a given seed."""
    x = codes + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x2545F4914F6CDD1D) % (1 << 64))
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class Words:
    """The words of a batch of texts.

    ``start`` and ``end`` are byte positions in ``data``; the words of text i
    are those from ``first[i]`` up to ``first[i + 1]``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = data
        white = WHITE[data]
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[offsets] = True
        before = np.ones(len(data), dtype=bool)
        before[1:] = white[:-1]
        self.start = np.flatnonzero(~white & (before | edge[:-1]))
        after = np.ones(len(data), dtype=bool)
        after[:-1] = white[1:]
        self.end = np.flatnonzero(~white & (after | edge[1:])) + 1
        self.first = np.searchsorted(self.start, offsets)

    def codes(self) -> np.ndarray:
        """A 64-bit code for every word."""
        out = np.empty(len(self.start), dtype=np.uint64)
        at = 0
        while at < len(out):
            low = self.start[at]
            to = max(at + 1, int(np.searchsorted(self.end, low + BLOCK, side="right")))
            size = int(self.end[to - 1] - low)
            power, inverse = _powers(BLOCK if size <= BLOCK else 1 << size.bit_length())
            total = np.zeros(size + 1, dtype=np.uint64)
            np.cumsum((self.data[low : low + size].astype(np.uint64) + np.uint64(1)) * power[:size], out=total[1:])
            a, b = self.start[at:to] - low, self.end[at:to] - low
            out[at:to] = (total[b] - total[a]) * inverse[a]
            at = to
        return mix(out)

    def owners(self) -> np.ndarray:
        """The number of the text that each word stands in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def window_codes(codes: np.ndarray, width: int) -> np.ndarray:
    """Codes of all runs of ``width`` consecutive words, the batch taken as one text."""
    if len(codes) < width:
        return np.empty(0, dtype=np.uint64)
    done, size, part, step = None, 0, codes, 1
    while width:
        if width & 1:
            done = part if done is None else _joined(done, size, part, step)
            size += step
        width >>= 1
        if width:
            part = _joined(part, step, part, step)
            step *= 2
    return mix(done)


def _joined(left: np.ndarray, size: int, right: np.ndarray, more: int) -> np.ndarray:
    n = min(len(left), len(right) - size)
    return left[:n] * np.uint64(pow(WORD_BASE, more, 1 << 64)) + right[size : size + n]


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, code) of every run of ``width`` words inside one text.

    A text with fewer words than that has one shingle: all its words.
    """
    codes, owner = words.codes(), words.owners()
    found = window_codes(codes, width)
    inside = owner[: len(found)] == owner[width - 1 :] if len(found) else np.empty(0, dtype=bool)
    rows, found = owner[: len(found)][inside], found[inside]
    count = np.diff(words.first)
    short = np.flatnonzero((count > 0) & (count < width))
    if len(short):
        own = [window_codes(codes[words.first[i] : words.first[i + 1]], int(count[i]))[0] for i in short]
        rows, found = np.concatenate([rows, short]), np.concatenate([found, np.array(own, dtype=np.uint64)])
        order = np.argsort(rows, kind="stable")
        rows, found = rows[order], found[order]
    return rows, found


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text begins; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.empty(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        _, at = text_buffer(batch.column(text))
        low = 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(at, at[low] + size, side="right")) - 1)
            yield batch.slice(low, high - low)
            low = high

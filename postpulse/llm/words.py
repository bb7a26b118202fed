"""Word boundaries and word hashes of whole Arrow text batches, without a
Python loop over words.

A word is a maximal run of bytes other than space and the control characters
from tab to carriage return. Null texts count as empty. Hashes are 64-bit
polynomials of the word's bytes, read off one running sum per slice, so their
cost is a few vector operations per byte whatever the words look like.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; bounds the arrays made from them.
SLICE_BYTES = 1 << 20

_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_U64 = (1 << 64) - 1

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (a bijection)."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x81DADEF4BC2DD44D)
    x ^= x >> np.uint64(33)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@lru_cache(maxsize=2)
def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, at least n + 1."""
    size = SLICE_BYTES + 1
    while size < n + 1:
        size *= 2
    return _power_tables(size)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and where each begins (one more
    offset than texts)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``most`` bytes each; a longer text is a range alone."""
    lo, n = 0, len(offsets) - 1
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + most, "right")) - 1)
        yield lo, min(hi, n)
        lo = hi


@dataclass
class Words:
    """Words of a run of texts: byte spans, and the words before each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        up, down = power_tables(len(self.data))
        run = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * up[: len(self.data)], out=run[1:])
        return mix((run[self.ends] - run[self.starts]) * down[self.starts])


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words of the texts that lie end to end in ``data``."""
    solid = np.zeros(len(data) + 2, bool)
    np.logical_not(_SPACES[data], out=solid[1:-1])
    begins = solid[1:-1] & ~solid[:-2]
    closes = solid[1:-1] & ~solid[2:]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = solid[edges + 1]
    tails = offsets[1:][np.diff(offsets) > 0] - 1
    closes[tails] = solid[tails + 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


def text_words(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, int, Words]]:
    """(first row, end row, words) for slices of a batch of texts; ``lower``
    folds A-Z before hashing."""
    data, offsets = text_buffer(texts)
    for lo, hi in slices(offsets):
        part = data[offsets[lo] : offsets[hi]]
        yield lo, hi, split_words(LOWER[part] if lower else part, offsets[lo : hi + 1] - offsets[lo])


def shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every run of ``width`` words within one text. A text with
    fewer words, but at least one, has its whole word sequence as one shingle."""
    h, counts = words.hashes(), words.counts
    factor = [np.uint64(pow(_BASE, 2 * k + 3, 1 << 64)) for k in range(width)]
    total = np.zeros(max(0, len(h) - width + 1), np.uint64)
    for k in range(width):
        total += h[k : k + len(total)] * factor[k]
    rows = words.rows
    inside = rows[: len(total)] == rows[width - 1 : width - 1 + len(total)] if len(total) else np.zeros(0, bool)
    out_rows, out = rows[: len(total)][inside], total[inside]
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in range(width - 1):
            has = counts[short] > k
            whole[has] += h[words.first[short[has]] + k] * factor[k]
        out_rows = np.concatenate([out_rows, short])
        out = np.concatenate([out, whole + counts[short].astype(np.uint64)])
    return out_rows, mix(out)


def distinct_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of each text's set of shingles, sorted by row and hash."""
    rows, h = shingle_hashes(words, width)
    order = np.lexsort((h, rows))
    rows, h = rows[order], h[order]
    fresh = np.ones(len(h), bool)
    fresh[1:] = (rows[1:] != rows[:-1]) | (h[1:] != h[:-1])
    return rows[fresh], h[fresh]

"""Vectorized work on the UTF-8 bytes of Arrow string columns.

Everything here runs inside Spark tasks on slices of a few megabytes, so a
task's memory does not depend on how long its texts are or how many it has
(one text longer than a slice is a slice of its own).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

# The six ASCII white-space characters: tab, line feed, vertical tab, form
# feed, carriage return and space.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True

# Everything but ASCII letters and the bytes of non-ASCII characters.
NOT_A_LETTER = np.ones(256, dtype=bool)
NOT_A_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class Texts:
    """Some rows of a batch: text i is data[offsets[i]:offsets[i + 1]]."""

    first: int
    offsets: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words in order; text i has the words from bounds[i] up to bounds[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column's texts in runs of about ``limit`` bytes; a null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, n + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, side="right")) - 1)
        j = min(j, n)
        yield Texts(i, offsets[i:j + 1] - offsets[i], data[offsets[i]:offsets[j]])
        i = j
    pa.default_memory_pool().release_unused()  # workers idle between stages, and would keep it


def words(texts: Texts, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Maximal runs of non-separator bytes; a word never crosses two texts."""
    data, offsets = texts.data, texts.offsets
    if not data.size:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(len(offsets), np.int64))
    gap = separators[data]
    edge = np.zeros(data.size + 1, dtype=bool)
    edge[offsets] = True
    before = edge[:-1].copy()
    before[1:] |= gap[:-1]
    after = edge[1:].copy()
    after[:-1] |= gap[1:]
    starts = np.flatnonzero(before & ~gap)
    ends = np.flatnonzero(after & ~gap) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (every output bit depends on every input bit)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LOW_BITS = 12


@lru_cache(maxsize=4)
def _power_tables(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i for i below 2**_LOW_BITS, and base**(i << _LOW_BITS) up to n; a worker keeps these, so they are small."""

    def powers(of: int, count: int) -> np.ndarray:
        p = np.full(count, of, dtype=np.uint64)
        p[0] = 1
        return np.cumprod(p, dtype=np.uint64)

    return powers(base, 1 << _LOW_BITS), powers(pow(base, 1 << _LOW_BITS, 1 << 64), (n >> _LOW_BITS) + 1)


def word_hashes(texts: Texts, found: Words) -> np.ndarray:
    """A 64-bit hash of each word, with A-Z lower-cased.

    A word's hash is a difference of prefix sums over the whole slice, shifted
    back to position 0, so no word is touched on its own.
    """
    if not len(found.starts):
        return np.zeros(0, np.uint64)
    size = 1 << int(texts.data.size).bit_length()
    sums = np.zeros(texts.data.size + 1, dtype=np.uint64)
    low, high = _power_tables(_STEP, size)
    values = _BYTE_VALUES[LOWER[texts.data]]
    values *= np.multiply.outer(high, low).ravel()[:len(values)]
    np.cumsum(values, out=sums[1:])
    low, high = _power_tables(_STEP_INVERSE, size)
    raw = (sums[found.ends] - sums[found.starts]) * low[found.starts & (len(low) - 1)] * high[found.starts >> _LOW_BITS]
    return mix(raw + (found.ends - found.starts).astype(np.uint64))


def owners(bounds: np.ndarray) -> np.ndarray:
    """The index of the text that each word belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each text's word values (0 for a text without words)."""
    total = np.zeros((len(values) + 1, *values.shape[1:]))
    np.cumsum(values, axis=0, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]

"""Feature hashing: 32-bit MurmurHash3 (x86 variant) of a term's UTF-8 bytes.

Spark's own ``hash`` is seeded with 42 and mixes string tails differently
from the published algorithm, so the standard hash is computed here, in
place, once per distinct term of an Arrow batch.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_C1 = 0xCC9E2D51
_C2 = 0x1B873593
_MASK = 0xFFFFFFFF


def _rotl(x: int, r: int) -> int:
    return ((x << r) | (x >> (32 - r))) & _MASK


def murmur3_32(data: bytes, seed: int = 0) -> int:
    """MurmurHash3_x86_32 as a signed 32-bit integer."""
    h = seed & _MASK
    n_blocks = len(data) // 4
    for i in range(n_blocks):
        k = int.from_bytes(data[4 * i: 4 * i + 4], "little")
        k = (k * _C1) & _MASK
        k = _rotl(k, 15)
        k = (k * _C2) & _MASK
        h ^= k
        h = _rotl(h, 13)
        h = (h * 5 + 0xE6546B64) & _MASK
    tail = data[4 * n_blocks:]
    k = 0
    if len(tail) >= 3:
        k ^= tail[2] << 16
    if len(tail) >= 2:
        k ^= tail[1] << 8
    if len(tail) >= 1:
        k ^= tail[0]
        k = (k * _C1) & _MASK
        k = _rotl(k, 15)
        k = (k * _C2) & _MASK
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & _MASK
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & _MASK
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def bucket_of(term: str, n_buckets: int) -> int:
    """|h| mod n, with |h| taken over the integers (|-2^31| = 2^31)."""
    return abs(murmur3_32(term.encode("utf-8"))) % n_buckets


def murmur3_bucket(term: Column, n_buckets: int) -> Column:
    """Bucket of each term (null for null)."""

    @F.pandas_udf("int")
    def _bucket(terms: pd.Series) -> pd.Series:
        return terms.map({t: bucket_of(t, n_buckets) for t in terms.dropna().unique()}).astype("Int32")

    return _bucket(term)

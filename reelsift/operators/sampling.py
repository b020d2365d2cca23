"""Seeded exact-size samples and holdout splits that ignore partitioning.

Every row gets a 64-bit hash of (seed, salt, id). The sample is the n rows
with the smallest hashes, so it depends only on the seed and the ids, never on
how the data is split into tasks.

Finding the n-th smallest hash is done without a global sort: rows are
counted per bucket of the top 16 hash bits (at most 65,536 small counts come
back), the bucket holding the boundary is found from the running total, and
only the rows of that one bucket are ranked. Everything else is one filter.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 16


def rank_hash(id_col: str, seed: int, salt: str) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), F.col(id_col))


def _bucket(h: Column) -> Column:
    # Top bits as an unsigned number: buckets follow unsigned hash order.
    return F.shiftrightunsigned(h, 64 - BUCKET_BITS).cast("int")


def _unsigned_key(h: Column) -> Column:
    # Flip the sign bit so signed comparison follows unsigned hash order.
    return h.bitwiseXOR(F.lit(-(1 << 63)))


def first_by_hash(df: DataFrame, n, id_col: str, seed: int, salt: str) -> Column | None:
    """A boolean Column that is true for exactly the n rows of lowest hash.

    ``n`` is a count, or a function of the row count giving one. ``df`` must
    hold each id once. Returns None when n covers every row. Runs two small
    jobs: bucket counts, then the boundary inside one bucket.
    """
    h = rank_hash(id_col, seed, salt)
    keyed = df.select(F.col(id_col), _bucket(h).alias("_b"), _unsigned_key(h).alias("_k"))
    counts = sorted((r["_b"], r["count"]) for r in keyed.groupBy("_b").count().collect())
    total = sum(c for _, c in counts)
    if callable(n):
        n = n(total)
    if n >= total:
        return None
    if n <= 0:
        return F.lit(False)
    running = 0
    boundary, remaining = None, None
    for b, c in counts:
        if running + c >= n:
            boundary, remaining = b, n - running
            break
        running += c
    last = (
        keyed.where(F.col("_b") == boundary)
        .orderBy("_k", id_col)
        .limit(remaining)
        .agg(F.max(F.struct("_k", id_col)).alias("m"))
        .collect()[0]["m"]
    )
    bucket = _bucket(h)
    key = F.struct(_unsigned_key(h).alias("_k"), F.col(id_col).alias(id_col))
    boundary_key = F.struct(F.lit(last["_k"]).alias("_k"), F.lit(last[id_col]).cast("long").alias(id_col))
    return (bucket < boundary) | ((bucket == boundary) & (key <= boundary_key))


def exact_sample(df: DataFrame, n: int | None, id_col: str = "review_id", seed: int = 42) -> DataFrame:
    """Exactly n rows (all rows if n is None, <= 0 or at least the row count).

    ``df`` must hold each id once; every id has the same chance.
    """
    if n is None or n <= 0:
        return df
    keep = first_by_hash(df, n, id_col, seed, "sample")
    return df if keep is None else df.where(keep)


def holdout_split(df: DataFrame, fraction: float, id_col: str = "review_id", seed: int = 42) -> DataFrame:
    """Adds ``split``: exactly ceil(fraction * n) rows 'test', the rest 'train'.

    No holdout unless 0 < fraction < 1. Unstratified; ``df`` holds each id once.
    """
    if not (fraction is not None and 0 < fraction < 1):
        return df.withColumn("split", F.lit("train"))
    test = first_by_hash(df, lambda total: math.ceil(fraction * total), id_col, seed, "holdout")
    if test is None:
        return df.withColumn("split", F.lit("test"))
    return df.withColumn("split", F.when(test, F.lit("test")).otherwise(F.lit("train")))

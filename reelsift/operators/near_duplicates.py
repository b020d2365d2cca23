"""Near-duplicate texts by word-shingle Jaccard similarity (MinHash LSH).

1. Each text becomes its set of 3-token shingles (a text of 1 or 2 tokens
   has one shingle of all its tokens; an empty text has none).
2. Each set gets a MinHash signature of ``bands * rows`` values (Broder, 1997).
   A shingle is hashed once; numpy derives the other hashes from that one.
   Only a digest of the set and a hash of each band are kept.
3. Texts with the same shingle set are grouped; they are pairs at J = 1.
4. Sets that agree on all values of at least one band become candidates
   (an equi-join on (band, band hash)); only candidates get their shingles back,
   are checked with their exact Jaccard and kept at J >= ``threshold``.
5. Set pairs are expanded to the member texts.

With 20 bands of 6 rows a pair at J = 0.9 is a candidate with probability
above 0.9999 and a pair at J = 0.8 with probability 0.998, while a pair at
J = 0.3 collides in some band only about once in fifty.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsift.functions import text as tx
from reelsift.operators.dedup import text_key
from reelsift.session import new_run_dir

BANDS = 20
ROWS = 6


def shingles(tokens: Column, size: int = 3) -> Column:
    """Distinct shingles of ``size`` consecutive tokens, sorted; [] for no tokens."""

    def body(ts: Column) -> Column:
        n = F.size(ts)
        windows = F.transform(
            F.sequence(F.lit(1), F.greatest(n - (size - 1), F.lit(1))),
            lambda i: F.array_join(F.slice(ts, i, size), " "),
        )
        return F.when(n == 0, F.array().cast("array<string>")).otherwise(F.array_sort(F.array_distinct(windows)))

    return tx.let(tokens, body)


def band_hashes(sh: Column, bands: int, rows: int) -> Column:
    """One hash for each band of the MinHash signature of a non-empty set."""
    odd, shift = np.random.default_rng(1).integers(0, 1 << 64, (2, bands * rows), np.uint64) | np.uint64(1)

    def hashes(sets: pa.Array) -> pa.Array:
        values = sets.flatten().to_numpy().view(np.uint64)
        starts = np.append(0, np.cumsum(pc.list_value_length(sets).to_numpy()))[:-1].astype(np.int64)
        out = np.zeros((len(sets), bands), np.uint64)
        for i in range(bands * rows if len(sets) else 0):
            least = np.minimum.reduceat(values * odd[i] + shift[i], starts)
            out[:, i // rows] = (out[:, i // rows] ^ (least >> np.uint64(29)) ^ least) * np.uint64(0xBF58476D1CE4E5B9)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * bands), pa.array(out.view(np.int64).ravel()))

    return F.arrow_udf(hashes, "array<long>", F.ArrowUDFType.SCALAR)(F.transform(sh, lambda s: F.xxhash64(s)))


def near_duplicate_pairs(docs: DataFrame, id_col: str, tokens_col: str, threshold: float = 0.8,
                         bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """(id_a, id_b, jaccard) with id_a < id_b for texts at J >= threshold (approximately complete)."""
    sets = docs.select(F.col(id_col).alias("id"),
                       tx.keep_rows(shingles(F.col(tokens_col)), lambda sh: F.size(sh) > 0).alias("sh"))
    path = new_run_dir(docs.sparkSession, "signatures")
    sets.select("id", text_key(F.array_join("sh", "\n")).alias("key"), band_hashes(F.col("sh"), bands, rows).alias("bands")).write.parquet(path)
    signed = docs.sparkSession.read.parquet(path)
    # Identical sets: one representative per set, members listed by id.
    distinct_sets = signed.groupBy("key").agg(F.min_by("bands", "id").alias("bands"), F.min("id").alias("set_id"))
    members = signed.select("id", "key").join(distinct_sets.select("key", "set_id"), "key").select("set_id", "id").cache()

    band_keys = distinct_sets.select("set_id", F.posexplode("bands").alias("band", "key"))
    a, b = band_keys.alias("a"), band_keys.alias("b")
    cand = a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.key") == F.col("b.key"))
                  & (F.col("a.set_id") < F.col("b.set_id"))).select(
        F.col("a.set_id").alias("sa"), F.col("b.set_id").alias("sb")).distinct().cache()
    wanted = cand.select(F.explode(F.array("sa", "sb")).alias("id")).distinct()
    found = sets.join(wanted, "id", "left_semi").cache()
    sh_a = found.select(F.col("id").alias("sa"), F.col("sh").alias("sh_a"))
    sh_b = found.select(F.col("id").alias("sb"), F.col("sh").alias("sh_b"))
    j = F.size(F.array_intersect("sh_a", "sh_b")) / F.size(F.array_union("sh_a", "sh_b"))
    similar = cand.join(sh_a, "sa").join(sh_b, "sb").select("sa", "sb", j.alias("jaccard")).where(
        F.col("jaccard") >= threshold)

    ma = members.select(F.col("set_id").alias("sa"), F.col("id").alias("ia"))
    mb = members.select(F.col("set_id").alias("sb"), F.col("id").alias("ib"))
    across = similar.join(ma, "sa").join(mb, "sb").select(
        F.least("ia", "ib").alias("id_a"), F.greatest("ia", "ib").alias("id_b"), "jaccard")
    within = ma.join(mb, (F.col("sa") == F.col("sb")) & (F.col("ia") < F.col("ib"))).select(
        F.col("ia").alias("id_a"), F.col("ib").alias("id_b"), F.lit(1.0).alias("jaccard"))
    return across.unionByName(within)

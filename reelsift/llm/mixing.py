"""Mix sources to target weights by systematic sampling.

Every document has an expected number of copies. Laid end to end, the expected
copies of a source's documents form a line; starting from one random offset, a
document is emitted once for each whole number that its stretch crosses. A
source thus gets its expected total to within one document, and documents are
ordered by size, so the words taken come as close.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsift.llm.tables import ranked, stored


@dataclass(frozen=True)
class Mix:
    """Weights go round the sources in code-point order (null last)."""

    weights: tuple[int, ...] = (3, 1, 2)
    budget: float = 1.5      # words to take, as a multiple of all words
    most_copies: float = 2.0  # a source's target is at most this multiple of its words
    seed: int = 7


def n_words(text: Column) -> Column:
    """The number of runs of characters other than ASCII white space (0 for null)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, mix: Mix) -> DataFrame:
    """Targets for a table (source, source_size): shares by weight, cut at the cap, the excess shared again.

    Only totals come to the driver. Every round fixes at least one source at
    its cap or is the last.
    """
    order = ranked(sizes.withColumns({"_all": F.lit(0), "_null": F.col("source").isNull()}), "_all", ["_null", "source"], "place")
    weights = F.array(*[F.lit(float(w)) for w in mix.weights])
    table = stored(order.select(
        "source", "source_size", (F.col("source_size") * mix.most_copies).alias("cap"),
        F.get(weights, F.pmod(F.col("place") - 1, F.lit(len(mix.weights))).cast("int")).alias("weight")), "sources")
    total = table.agg(F.sum("source_size")).first()[0] or 0
    level, capped = 0.0, -1
    while True:  # a source is at its cap when level * weight reaches it
        full = F.col("cap") <= level * F.col("weight")
        r = table.agg(F.count_if(full).alias("n"), F.sum(F.when(full, F.col("cap"))).alias("used"),
                      F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        if r.n == capped or not r.open:
            break
        capped, level = r.n, (total * mix.budget - (r.used or 0.0)) / r.open
    return table.withColumn("target", F.least("cap", level * F.col("weight")))


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
          mix: Mix = Mix(), within: str | None = None) -> DataFrame:
    """How often the mix takes each document.

    ``within`` names a column whose values keep their shares of each source, to within
    one document; without it chance decides between documents of a size.

    Returns a row for every input row: ``id``, ``source``, ``size``,
    ``source_size``, ``target`` and ``copies``. A null source is a source of its
    own; empty and null texts have size 0, and count as documents but not
    towards any target. The result depends only on the rows and the seed, not
    on their order or partitioning.
    """
    sized = stored(docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(source_col).cast("string").alias("source"),
        n_words(F.col(text_col)).alias("size"), *([F.col(within).alias("_within")] if within else [])), "sizes")
    totals = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    targets = source_targets(totals, mix).withColumnRenamed("source", "of")
    placed = ranked(sized.withColumn("_shuffled", F.xxhash64(F.lit(mix.seed), "id")), "source",
                    [*(["_within"] if within else []), "size", "_shuffled", "id"])
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(mix.seed), F.lit("offset"), "source"), F.lit(1 << 20)) / float(1 << 20)
    crossed = F.floor(F.col("rank") * each + offset) - F.floor((F.col("rank") - 1) * each + offset)
    return placed.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        "id", "source", "size", "source_size", "target", crossed.cast("long").alias("copies"))

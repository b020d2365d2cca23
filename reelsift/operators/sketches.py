"""Approximate aggregates for corpora too large to count exactly.

- quantiles: Spark's ``percentile_approx`` (Greenwald-Khanna summaries,
  merged map-side); rank error 1/accuracy.
- distinct counts: ``approx_count_distinct`` (HyperLogLog++).
- heavy hitters: mergeable Misra-Gries summaries (Agarwal et al., 2012).
  Each task keeps at most ``capacity`` counters per group, subtracting the
  (capacity+1)-th largest count whenever it must shrink; only those counters
  are shuffled. A reported count underestimates the true one by at most
  n/(capacity+1), n being the group's total, and never overestimates it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def approx_quantiles(df: DataFrame, value: str, qs: list[float], accuracy: int = 10_000) -> DataFrame:
    """(q, value): approximate percentiles, rank error about 1/accuracy."""
    row = df.agg(F.percentile_approx(F.col(value), [float(q) for q in qs], accuracy).alias("v"))
    return row.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("value").cast("double").alias("value"))


def approx_distinct(df: DataFrame, value: str, rsd: float = 0.01) -> DataFrame:
    return df.agg(F.approx_count_distinct(F.col(value), rsd).cast("double").alias("distinct_terms"))


def _shrink(counts: dict, capacity: int) -> dict:
    if len(counts) <= capacity:
        return counts
    ordered = sorted(counts.values(), reverse=True)
    cut = ordered[capacity]
    return {k: v - cut for k, v in counts.items() if v > cut}


def heavy_hitters(df: DataFrame, group_col: str, item_col: str, capacity: int = 2000) -> DataFrame:
    """(group, item, count): Misra-Gries estimates, at most ``capacity`` items
    per group and task before the shuffle."""
    schema = T.StructType([
        T.StructField(group_col, df.schema[group_col].dataType),
        T.StructField(item_col, T.StringType()),
        T.StructField("count", T.LongType()),
    ])

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summaries: dict = {}
        for pdf in batches:
            if pdf.empty:
                continue
            counts = pdf.groupby([group_col, item_col], sort=False).size()
            for (g, item), c in counts.items():
                s = summaries.setdefault(g, {})
                s[item] = s.get(item, 0) + int(c)
            for g in list(summaries):
                if len(summaries[g]) > 2 * capacity:
                    summaries[g] = _shrink(summaries[g], capacity)
        rows = [(g, item, c) for g, s in summaries.items() for item, c in _shrink(s, capacity).items()]
        if rows:
            yield pd.DataFrame(rows, columns=[group_col, item_col, "count"])

    local = df.select(group_col, item_col).mapInPandas(summarize, schema)
    return local.groupBy(group_col, item_col).agg(F.sum("count").cast("long").alias("count"))


def top_k(estimates: DataFrame, group_col: str, item_col: str, k: int = 10) -> DataFrame:
    """(group, rank, item, occurrences): the k largest estimates per group, ties by item."""
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(F.desc("count"), F.asc(item_col)))
    return estimates.withColumn("rank", rank).where(F.col("rank") <= k).select(
        group_col, F.col("rank").cast("int"), item_col, F.col("count").alias("occurrences"))

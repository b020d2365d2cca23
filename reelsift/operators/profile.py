"""Corpus profiling: shape, nulls, repeats, label counts and length summaries.

Summaries that need a global scalar first (histogram ranges, density
bandwidth) bring back one small row per measure and then run one distributed
pass; they never bring values themselves to the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.functions import text as tx
from reelsift.operators import labels

QUARTILES = [0.25, 0.5, 0.75]


def _unpivot_row(agg: DataFrame, names: list[str], name_col: str, value_col: str, cast: str) -> DataFrame:
    pairs = [F.struct(F.lit(n).alias(name_col), F.col(n).cast(cast).alias(value_col)) for n in names]
    return agg.select(F.explode(F.array(*pairs)).alias("_p")).select(f"_p.{name_col}", f"_p.{value_col}")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: declared SQL type, non-null count, row count, column count."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f.name)).alias(f"_nn_{i}") for i, f in enumerate(fields)])
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString().lower()).alias("data_type"),
            F.col(f"_nn_{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ]
    return agg.select(F.explode(F.array(*entries)).alias("_c"), "_rows").select(
        "_c.column_name", "_c.data_type", "_c.non_null", F.col("_rows").alias("rows"),
        F.lit(len(fields)).alias("columns"),
    )


def duplicate_stats(df: DataFrame, text_col: str = "review") -> DataFrame:
    """Rows, surplus whole-row copies, surplus text copies, largest copy count."""
    cols = df.columns
    by_row = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n_row"))
    by_text = by_row.groupBy(text_col).agg(F.sum("_n_row").alias("_n"), F.count(F.lit(1)).alias("_distinct_rows"))
    return by_text.agg(
        F.sum("_n").alias("rows"),
        (F.sum("_n") - F.sum("_distinct_rows")).alias("whole_row_duplicates"),
        (F.sum("_n") - F.count(F.lit(1))).alias("text_duplicates"),
        F.max(F.when(F.col(text_col).isNotNull(), F.col("_n"))).alias("max_copies"),
    ).select(*[F.col(c).cast("long") for c in ("rows", "whole_row_duplicates", "text_duplicates", "max_copies")])


def label_distribution(df: DataFrame, sentiment_col: str = "sentiment") -> DataFrame:
    """Rows per raw label value, most common first; share of all rows."""
    counts = df.groupBy(sentiment_col).agg(F.count(F.lit(1)).alias("rows"))
    # The window runs over the distinct label values only, a handful of rows.
    total = F.sum("rows").over(_whole())
    return counts.select(
        F.col(sentiment_col).alias("sentiment"), "rows", (F.col("rows") / total).alias("share")
    ).orderBy(F.desc("rows"), F.asc_nulls_last("sentiment"))


def _whole():
    from pyspark.sql import Window

    return Window.partitionBy()


def lengths(df: DataFrame, text_col: str = "review") -> DataFrame:
    """Words and code points of each text (null text gives nulls)."""
    return df.withColumn("words", tx.word_count(F.col(text_col))).withColumn("chars", tx.char_count(F.col(text_col)))


def _summary_aggs(value: Column) -> list[Column]:
    q = F.percentile(value, F.array(*[F.lit(p) for p in QUARTILES]))
    return [
        F.count(value).alias("count"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.min(value).cast("long").alias("min"),
        q.alias("_q"),
        F.max(value).cast("long").alias("max"),
    ]


def _summary_select(prefix: list[str]) -> list:
    return [*prefix, "count", "mean", "std", "min",
            F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"), "max"]


def length_summary(df: DataFrame, measure: str, text_col: str = "review") -> DataFrame:
    """count, mean, sample std, min, linear-interpolated quartiles, max."""
    values = lengths(df.where(F.col(text_col).isNotNull()), text_col)
    return values.agg(*_summary_aggs(F.col(measure))).select(*_summary_select([]))


def length_summary_by_label(df: DataFrame, text_col: str = "review", sentiment_col: str = "sentiment") -> DataFrame:
    values = lengths(df.where(F.col(text_col).isNotNull()), text_col).withColumn("label", labels.encode(F.col(sentiment_col)))
    stacked = values.select(
        "label",
        F.explode(F.array(
            F.struct(F.lit("words").alias("measure"), F.col("words").alias("v")),
            F.struct(F.lit("chars").alias("measure"), F.col("chars").alias("v")),
        )).alias("_m"),
    ).select("label", "_m.measure", "_m.v")
    return stacked.groupBy("label", "measure").agg(*_summary_aggs(F.col("v"))).select(*_summary_select(["label", "measure"]))


def _stacked_lengths(df: DataFrame, text_col: str) -> DataFrame:
    values = lengths(df.where(F.col(text_col).isNotNull()).select(text_col), text_col)
    return values.select(
        F.explode(F.array(
            F.struct(F.lit("words").alias("measure"), F.col("words").alias("v")),
            F.struct(F.lit("chars").alias("measure"), F.col("chars").alias("v")),
        )).alias("_m")
    ).select("_m.measure", "_m.v")


def auto_bins(n: int, lo: float, hi: float, q25: float, q75: float) -> int:
    """Bin count from the smaller of the Sturges and Freedman-Diaconis widths."""
    if hi == lo or n == 0:
        return 1
    span = hi - lo
    width = span / (math.log2(n) + 1)
    iqr = q75 - q25
    if iqr > 0:
        width = min(width, 2 * iqr * n ** (-1 / 3))
    return max(1, math.ceil(span / width))


def length_histogram(df: DataFrame, text_col: str = "review", char_bins: int = 50) -> DataFrame:
    """Equal-width histograms: words with automatic bins, chars with fixed bins."""
    spark = df.sparkSession
    stacked = _stacked_lengths(df, text_col).groupBy("measure", "v").agg(F.count(F.lit(1)).alias("c"))
    stacked = stacked.cache()
    stats = _weighted_stats(stacked)
    grids = []
    bin_expr = None
    for measure in ("words", "chars"):
        s = stats.get(measure)
        if s is None:
            continue
        lo, hi = float(s["lo"]), float(s["hi"])
        k = char_bins if measure == "chars" else auto_bins(s["n"], lo, hi, s["q25"], s["q75"])
        w = (hi - lo) / k
        grids.append((measure, k, lo, hi, w))
        this_bin = F.lit(1) if hi == lo else F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(w)).cast("int") + 1, F.lit(k))
        cond = F.col("measure") == measure
        bin_expr = F.when(cond, this_bin) if bin_expr is None else bin_expr.when(cond, this_bin)
    if not grids:
        return spark.createDataFrame([], "measure string, bin int, bin_lo double, bin_hi double, rows long")
    counted = stacked.withColumn("bin", bin_expr).groupBy("measure", "bin").agg(F.sum("c").alias("rows"))
    grid = None
    for measure, k, lo, hi, w in grids:
        g = spark.range(1, k + 1).select(
            F.lit(measure).alias("measure"), F.col("id").cast("int").alias("bin"),
            (F.lit(lo) + (F.col("id") - 1) * F.lit(w)).alias("bin_lo"),
            (F.lit(hi) if hi == lo else F.lit(lo) + F.col("id") * F.lit(w)).alias("bin_hi"),
        )
        grid = g if grid is None else grid.unionByName(g)
    return grid.join(counted, ["measure", "bin"], "left").select(
        "measure", "bin", "bin_lo", "bin_hi", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


def _weighted_stats(counts: DataFrame) -> dict[str, dict]:
    """n, min, max, std and quartiles per measure from (measure, v, c) counts."""
    rows = counts.groupBy("measure").agg(
        F.sum("c").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"),
        F.sum(F.col("c") * F.col("v")).alias("s1"),
        F.sum(F.col("c") * F.col("v").cast("double") * F.col("v")).alias("s2"),
        F.percentile("v", F.array(F.lit(0.25), F.lit(0.75)), F.col("c")).alias("q"),
    ).collect()
    out = {}
    for r in rows:
        n = int(r.n)
        mean = r.s1 / n
        var = (r.s2 - n * mean * mean) / (n - 1) if n > 1 else None
        out[r.measure] = {
            "n": n, "lo": r.lo, "hi": r.hi, "mean": mean,
            "std": math.sqrt(max(var, 0.0)) if var is not None else None,
            "q25": float(r.q[0]), "q75": float(r.q[1]),
        }
    return out


def length_density(df: DataFrame, text_col: str = "review", points: int = 200) -> DataFrame:
    """Gaussian kernel density of lengths on an even grid from min to max.

    Bandwidth h = s * n^(-1/5). Each distinct length contributes to all grid
    points at once (a generator over the grid), and the per-point sums are
    combined map-side; no pair of rows is ever formed.
    """
    spark = df.sparkSession
    counts = _stacked_lengths(df, text_col).groupBy("measure", "v").agg(F.count(F.lit(1)).alias("c")).cache()
    stats = _weighted_stats_exact(counts)
    parts = []
    for measure in ("words", "chars"):
        s = stats.get(measure)
        if s is None:
            continue
        n, lo, hi, std = s["n"], float(s["lo"]), float(s["hi"]), s["std"]
        h = std * n ** (-0.2) if std else None
        step = (hi - lo) / (points - 1)
        sub = counts.where(F.col("measure") == measure).select(
            "c", "v", F.posexplode(F.array_repeat(F.lit(0), points)).alias("point", "_z")
        ).select("c", "v", "point")
        x = F.lit(lo) + F.col("point") * F.lit(step)
        if h:
            contrib = F.col("c") * F.exp(-F.pow(x - F.col("v"), 2) / F.lit(2 * h * h))
            dens = F.sum(contrib) / F.lit(n * h * math.sqrt(2 * math.pi))
        else:
            dens = F.lit(None).cast("double")
        parts.append(sub.groupBy("point").agg(dens.alias("density")).select(
            F.lit(measure).alias("measure"), F.col("point").cast("int"), (F.lit(lo) + F.col("point") * F.lit(step)).alias("x"), "density"))
    if not parts:
        return spark.createDataFrame([], "measure string, point int, x double, density double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _weighted_stats_exact(counts: DataFrame) -> dict[str, dict]:
    """Like _weighted_stats, with the variance from Spark's own stddev over a
    weighted expansion avoided: uses a two-pass sum of squared deviations."""
    base = _weighted_stats(counts)
    means = {m: s["mean"] for m, s in base.items()}
    if not means:
        return base
    mean_col = None
    for m, mu in means.items():
        cond = F.col("measure") == m
        mean_col = F.when(cond, F.lit(mu)) if mean_col is None else mean_col.when(cond, F.lit(mu))
    ss = counts.groupBy("measure").agg(F.sum(F.col("c") * F.pow(F.col("v") - mean_col, 2)).alias("ss")).collect()
    for r in ss:
        n = base[r.measure]["n"]
        base[r.measure]["std"] = math.sqrt(r.ss / (n - 1)) if n > 1 else None
    return base


def explore_corpus(df: DataFrame, text_col: str = "review", sentiment_col: str = "sentiment") -> DataFrame:
    """One-row-per-metric profile of a labelled export.

    Rows are grouped by whole row, then by text, so lengths are measured once
    per distinct text and weighted by its row count.
    """
    cols = df.columns
    by_row = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n_row"))
    sent = F.col(sentiment_col)
    by_text = by_row.groupBy(text_col).agg(
        F.sum("_n_row").alias("_n"),
        F.count(F.lit(1)).alias("_distinct_rows"),
        F.sum(F.when(sent.isNull(), F.col("_n_row"))).alias("_null_sent"),
        F.sum(F.when(sent == labels.POSITIVE, F.col("_n_row"))).alias("_pos"),
        F.sum(F.when(sent == labels.NEGATIVE, F.col("_n_row"))).alias("_neg"),
        F.sum(F.when(sent.isNotNull() & ~sent.isin(labels.POSITIVE, labels.NEGATIVE), F.col("_n_row"))).alias("_other"),
    )
    with_len = by_text.withColumn("_w", tx.word_count(F.col(text_col))).withColumn("_c", tx.char_count(F.col(text_col)))
    nn = F.col(text_col).isNotNull()
    agg = with_len.agg(
        F.sum("_n").alias("rows"),
        F.lit(len(cols)).alias("columns"),
        F.coalesce(F.sum(F.when(~nn, F.col("_n"))), F.lit(0)).alias("null_review"),
        F.coalesce(F.sum("_null_sent"), F.lit(0)).alias("null_sentiment"),
        (F.sum("_n") - F.sum("_distinct_rows")).alias("whole_row_duplicates"),
        (F.sum("_n") - F.count(F.lit(1))).alias("text_duplicates"),
        F.max(F.when(nn, F.col("_n"))).alias("max_copies"),
        F.coalesce(F.sum("_pos"), F.lit(0)).alias("positive"),
        F.coalesce(F.sum("_neg"), F.lit(0)).alias("negative"),
        F.coalesce(F.sum("_other"), F.lit(0)).alias("other_label"),
        (F.sum(F.when(nn, F.col("_w") * F.col("_n"))) / F.sum(F.when(nn, F.col("_n")))).alias("words_mean"),
        F.max(F.when(nn, F.col("_w"))).alias("words_max"),
        (F.sum(F.when(nn, F.col("_c") * F.col("_n"))) / F.sum(F.when(nn, F.col("_n")))).alias("chars_mean"),
        F.max(F.when(nn, F.col("_c"))).alias("chars_max"),
    )
    names = ["rows", "columns", "null_review", "null_sentiment", "whole_row_duplicates", "text_duplicates",
             "max_copies", "positive", "negative", "other_label", "words_mean", "words_max", "chars_mean", "chars_max"]
    return _unpivot_row(agg, names, "metric", "value", "double")

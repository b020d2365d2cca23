"""Binary classification metrics; the positive class is 1.

Counts come from one ``groupBy(actual, predicted)`` aggregate. ROC points
need running totals over descending scores; these are computed without a
single-partition window: distinct scores are range-partitioned, each task's
totals become offsets (one small row per partition) and each task then adds
its offset to a local cumulative sum.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelsift.session import shared_dir

SCORE_DECIMALS = 9


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_counts(scored: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """One row: n, tp, fp, fn, tn."""
    a, p = F.col(actual), F.col(predicted)
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((a == 1) & (p == 1)).alias("tp"),
        F.count_if((a == 0) & (p == 1)).alias("fp"),
        F.count_if((a == 1) & (p == 0)).alias("fn"),
        F.count_if((a == 0) & (p == 0)).alias("tn"),
    )


def with_rates(counts: DataFrame) -> DataFrame:
    """Adds accuracy, precision, recall and F1 of the positive class; 0 for 0/0."""
    tp, fp, fn, tn, n = (F.col(c) for c in ("tp", "fp", "fn", "tn", "n"))
    return counts.select(
        "*",
        _ratio(tp + tn, n).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def binary_metrics(scored: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    return with_rates(confusion_counts(scored, actual, predicted))


def confusion_matrix(scored: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """(actual, predicted, rows) for all four cells, empty cells 0."""
    c = confusion_counts(scored, actual, predicted)
    cells = [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]
    return c.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(name).alias("rows")) for a, p, name in cells
    ])).alias("c")).select("c.actual", "c.predicted", "c.rows")


def classification_report(scored: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Per-class precision/recall/F1/support, then accuracy, macro and weighted rows."""
    c = confusion_counts(scored, actual, predicted)
    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "n"))
    # Class 1 as positive, and class 0 as positive (roles of the cells swap).
    p1, r1, f1_1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn), _ratio(2 * tp, 2 * tp + fp + fn)
    p0, r0, f1_0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp), _ratio(2 * tn, 2 * tn + fn + fp)
    s1, s0 = tp + fn, tn + fp
    acc = _ratio(tp + tn, n)

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("class_name"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"), s.cast("long").alias("support"))

    def wavg(x0, x1):
        return _ratio(x0 * s0 + x1 * s1, n)

    rows = [
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", F.lit(None), F.lit(None), acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f1_0, f1_1), n),
    ]
    return c.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


# ------------------------------------------------------------ ROC


def _score_counts(scored: DataFrame, actual: str, score: str) -> DataFrame:
    s = F.round(F.col(score), SCORE_DECIMALS)
    return scored.groupBy(s.alias("s")).agg(
        F.count_if(F.col(actual) == 1).alias("pos"), F.count_if(F.col(actual) == 0).alias("neg"))


_CUM_SCHEMA = T.StructType([
    T.StructField("s", T.DoubleType()), T.StructField("pos", T.LongType()), T.StructField("neg", T.LongType()),
    T.StructField("tp", T.LongType()), T.StructField("fp", T.LongType()), T.StructField("point", T.LongType()),
])


def running_counts(scored: DataFrame, actual: str = "actual", score: str = "score",
                   partitions: int | None = None) -> tuple[DataFrame, int, int]:
    """Per distinct score (rounded), descending: pos, neg, and cumulative tp, fp
    and point number over all scores >= it. Returns (rows, P, N).

    The range-partitioned table is checkpointed, so the offsets computed
    from it stay valid if a task is re-run.
    """
    spark = scored.sparkSession
    shared_dir(spark)
    counts = _score_counts(scored, actual, score)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        counts.repartitionByRange(parts, F.desc("s"))
        .sortWithinPartitions(F.desc("s"))
        .withColumn("pid", F.spark_partition_id())
    )
    ranged = ranged.checkpoint(eager=True)
    totals = sorted(
        (r.pid, int(r.p), int(r.q), int(r.k))
        for r in ranged.groupBy("pid").agg(F.sum("pos").alias("p"), F.sum("neg").alias("q"),
                                           F.count(F.lit(1)).alias("k")).collect()
    )
    offsets, tp0, fp0, k0 = {}, 0, 0, 0
    for pid, p, q, k in totals:
        offsets[pid] = (tp0, fp0, k0)
        tp0, fp0, k0 = tp0 + p, fp0 + q, k0 + k

    def cumulate(batches):
        # Called once per partition; rows arrive sorted by descending score,
        # possibly split over several Arrow batches, so totals carry over.
        state = None
        for pdf in batches:
            if pdf.empty:
                continue
            if state is None:
                state = list(offsets[int(pdf["pid"].iloc[0])])
            pos = pdf["pos"].to_numpy(dtype=np.int64)
            neg = pdf["neg"].to_numpy(dtype=np.int64)
            tp = state[0] + np.cumsum(pos)
            fp = state[1] + np.cumsum(neg)
            point = state[2] + np.arange(1, len(pdf) + 1, dtype=np.int64)
            state = [int(tp[-1]), int(fp[-1]), int(point[-1])]
            yield pd.DataFrame({"s": pdf["s"].astype("float64"), "pos": pos, "neg": neg,
                                "tp": tp, "fp": fp, "point": point})

    return ranged.mapInPandas(cumulate, _CUM_SCHEMA), tp0, fp0


def roc_curve(scored: DataFrame, actual: str = "actual", score: str = "score") -> DataFrame:
    """(point, threshold, fpr, tpr): point 0 at +inf, then one per distinct score."""
    spark = scored.sparkSession
    rows, p, n = running_counts(scored, actual, score)
    first = spark.createDataFrame([(0, float("inf"), 0.0, 0.0)], "point int, threshold double, fpr double, tpr double")
    rest = rows.select(
        F.col("point").cast("int").alias("point"), F.col("s").alias("threshold"),
        (F.col("fp") / F.lit(n) if n else F.lit(0.0)).cast("double").alias("fpr"),
        (F.col("tp") / F.lit(p) if p else F.lit(0.0)).cast("double").alias("tpr"),
    )
    return first.unionByName(rest)


def roc_auc(scored: DataFrame, actual: str = "actual", score: str = "score") -> DataFrame:
    """Trapezoid area under ROC (ties count half); null with one class."""
    spark = scored.sparkSession
    rows, p, n = running_counts(scored, actual, score)
    if not p or not n:
        return spark.createDataFrame([(None,)], "auc double")
    # Each distinct score adds a trapezoid of width neg/N and mean height
    # (tp before + tp after) / 2 / P.
    area = F.sum(F.col("neg") * (2 * F.col("tp") - F.col("pos")).cast("double")) / F.lit(2.0 * p * n)
    return rows.agg(area.alias("auc"))

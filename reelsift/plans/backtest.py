"""How a model retrained every month would have done on the reviews of that month.

Naive Bayes needs nothing but counts, so no month is fitted on its own. Each
term's counts by month are summed up along time once; the sums before a month
are that month's model. A term of a month's reviews has a row in that month
anyway, so looking up its sums is a join on (term, month).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsift.operators import features as fx
from reelsift.plans import training
from reelsift.plans.common import Inputs

# Margins this close to 0 differ from it by rounding alone.
ZERO_MARGIN = 1e-9


def rolling_naive_bayes(docs: DataFrame, period: str, id_col: str = "review_id", text_col: str = "review",
                        label_col: str = "sentiment") -> DataFrame:
    """One row per period: a model of all earlier documents, tested on the period's own.

    Returns the period, train_rows, test_rows, n_features (distinct terms of the
    earlier documents), correct and accuracy. Periods before which only one
    class was seen are left out, as are documents without a period. Unknown terms count for nothing.
    """
    docs = fx.by_document(docs.where(F.col(period).isNotNull()).select(id_col, text_col, label_col, period), id_col).cache()
    terms = fx.term_counts(fx.document_terms(docs, text_col, id_col), id_col)
    tf = terms.join(docs.select(id_col, label_col, period), id_col).cache()

    positive, negative = F.col(label_col) == 1, F.col(label_col) == 0
    total = lambda column, where: F.sum(F.when(where, column).otherwise(0))
    by_term = tf.groupBy("term", period).agg(total(F.col("tf"), positive).alias("here1"), total(F.col("tf"), negative).alias("here0"))
    before = Window.partitionBy("term").orderBy(period).rowsBetween(Window.unboundedPreceding, -1)
    by_term = by_term.select(period, "term", "here1", "here0", F.sum("here1").over(before).alias("s1"), F.sum("here0").over(before).alias("s0"))

    # From here on there is one row for each period, so one task can sum them up.
    in_terms = by_term.groupBy(period).agg(F.sum("here1").alias("t1"), F.sum("here0").alias("t0"), F.count_if(F.col("s1").isNull()).alias("new"))
    in_docs = docs.groupBy(period).agg(F.count_if(positive).alias("d1"), F.count_if(negative).alias("d0"))
    earlier = Window.orderBy(period).rowsBetween(Window.unboundedPreceding, -1)
    summed = [F.coalesce(F.sum(F.coalesce(c, F.lit(0))).over(earlier), F.lit(0)).alias(name)
              for c, name in (("d1", "n1"), ("d0", "n0"), ("t1", "all1"), ("t0", "all0"), ("new", "n_features"))]
    periods = in_docs.join(in_terms, period, "left").select(period, *summed).where("n1 > 0 AND n0 > 0").cache()

    chance = lambda s, everything: F.log((F.col(s) + 1.0) / (F.col(everything) + F.col("n_features")))
    weights = by_term.where(F.col("s1").isNotNull()).join(periods, period).select(
        "term", period, (chance("s1", "all1") - chance("s0", "all0")).alias("coef"))
    sums = tf.join(weights, ["term", period]).groupBy(id_col).agg(F.sum(F.col("tf") * F.col("coef")).alias("sum"))
    margin = F.log(F.col("n1") / F.col("n0")) + F.coalesce("sum", F.lit(0.0))
    tested = docs.join(periods, period).join(sums, id_col, "left").withColumn("right", (margin > ZERO_MARGIN) == positive)
    return tested.groupBy(period).agg(
        F.first(F.col("n1") + F.col("n0")).alias("train_rows"), F.count(F.lit(1)).alias("test_rows"),
        F.first("n_features").alias("n_features"), F.count_if("right").alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("test_rows"))


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, month by month, of a model trained on all labelled reviews posted before."""
    inp = Inputs(spark, data_dir)
    docs = training.prepare(inp.reviews, inp.production_stop, sample_size=None, carried=("posted_at",)).docs
    return rolling_naive_bayes(docs.withColumn("month", F.trunc("posted_at", "month")), "month")


# Every month's model counted afresh from the documents before it.
MONTHLY_BACKTEST_SQL = (
    f"WITH {training.SQL_PREPARED}, {training.SQL_UNIGRAM_TF}, "
    "p AS (SELECT d.review_id, sentiment, CAST(date_trunc('month', posted_at) AS DATE) AS month FROM d "
    "JOIN (SELECT DISTINCT review_id, posted_at FROM reviews) USING (review_id) WHERE posted_at IS NOT NULL), "
    "m AS (SELECT a.month, count(*) FILTER (sentiment = 1) AS n1, count(*) FILTER (sentiment = 0) AS n0 "
    "FROM (SELECT DISTINCT month FROM p) a JOIN p ON p.month < a.month GROUP BY a.month), "
    "s AS (SELECT m.month, term, coalesce(sum(tf) FILTER (sentiment = 1), 0) AS s1, coalesce(sum(tf) FILTER (sentiment = 0), 0) AS s0 "
    "FROM m JOIN p ON p.month < m.month JOIN tf USING (review_id) GROUP BY m.month, term), "
    "a AS (SELECT month, sum(s1) AS all1, sum(s0) AS all0, count(*) AS v FROM s GROUP BY month), "
    "x AS (SELECT review_id, sum(tf * (ln((s1 + 1) / (all1 + v)) - ln((s0 + 1) / (all0 + v)))) AS dot "
    "FROM p JOIN tf USING (review_id) JOIN s USING (month, term) JOIN a USING (month) GROUP BY review_id) "
    "SELECT month, any_value(n1 + n0) AS train_rows, count(*) AS test_rows, coalesce(any_value(v), 0) AS n_features, "
    "count(*) FILTER ((ln(n1 / n0) + coalesce(dot, 0) > 1e-9) = (sentiment = 1)) AS correct, correct / test_rows AS accuracy "
    "FROM p JOIN m USING (month) LEFT JOIN a USING (month) LEFT JOIN x USING (review_id) WHERE n1 > 0 AND n0 > 0 GROUP BY month"
)

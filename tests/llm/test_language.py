import os

from pyspark.sql import functions as F

from reelsift.llm import language


def test_held_out_accuracy_and_odd_texts(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    part = language.part_of(F.col("doc_id"), 3)
    net = language.fit(docs.where(part != 1))
    truth = docs.where(part == 1).select(F.col("doc_id").alias("id"), F.col("lang").alias("truth"))
    rows = language.identify(docs, net).join(truth, "id").collect()
    assert len(rows) > 200
    assert sum(r.lang == r.truth for r in rows) / len(rows) >= 0.97
    assert all(0 <= r.score <= 1 for r in rows)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 34!"), (4, "the " * 60_000), (None, "of the and")], "doc_id long, text string")
    got = {r.id: (r.lang, r.score) for r in language.identify(odd, net).collect()}
    assert got[1] == got[2] == got[3] == ("und", 0.0)
    assert got[4][0] == "en" and got[None][0] in net.languages


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language.fit(empty) is None
    one = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert language.fit(one) is None
    assert [tuple(r) for r in language.identify(one, None).collect()] == [(1, "und", 0.0)]

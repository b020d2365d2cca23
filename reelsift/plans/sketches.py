"""Approximate and similarity jobs over the whole labelled export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.functions import text as tx
from reelsift.operators import dedup, labels, near_duplicates, sketches
from reelsift.plans.common import Inputs

QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of review length in code points (rank error 1e-4)."""
    reviews = Inputs(spark, data_dir).reviews.where(F.col("review").isNotNull())
    return sketches.approx_quantiles(reviews.select(tx.char_count(F.col("review")).alias("chars")), "chars", QUANTILES)


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of the distinct vectorizer terms of all reviews."""
    inp = Inputs(spark, data_dir)
    cleaned = tx.clean_basic(F.col("review"), inp.production_stop)
    terms = inp.distinct_reviews().where(F.col("review").isNotNull()).select(F.explode(tx.terms(cleaned)).alias("t"))
    return sketches.approx_distinct(terms, "t", 0.01)


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 10, capacity: int = 2000) -> DataFrame:
    """Top-k exploratory-cleaned words per label from Misra-Gries summaries."""
    inp = Inputs(spark, data_dir)
    docs = dedup.dedup_text(inp.reviews).withColumn("label", labels.encode(F.col("sentiment")))
    docs = docs.where(F.col("review").isNotNull() & F.col("label").isNotNull())
    words = docs.select("label", F.explode(tx.clean_eda(F.col("review"), inp.notebook_stop)).alias("word"))
    return sketches.top_k(sketches.heavy_hitters(words, "label", "word", capacity), "label", "word", k)


def near_duplicate_reviews(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of differing review texts whose basic-cleaned 3-token shingles overlap (J >= threshold)."""
    inp = Inputs(spark, data_dir)
    texts = inp.reviews.where(F.col("review").isNotNull()).groupBy("review").agg(F.min("review_id").alias("review_id"))
    tokens = tx.split_cleaned(tx.clean_basic(F.col("review"), inp.production_stop))
    docs = texts.select("review_id", tokens.alias("tokens"))
    pairs = near_duplicates.near_duplicate_pairs(docs, "review_id", "tokens", threshold)
    return pairs.select(F.col("id_a").alias("review_id_a"), F.col("id_b").alias("review_id_b"), "jaccard")

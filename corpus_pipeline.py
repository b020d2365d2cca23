"""From raw documents to a mixed, deduplicated and tokenized training corpus.

Each stage takes the documents that the one before it kept and returns those
it keeps; the last returns their token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.llm import byte_bpe, language, line_dedup, mixing, near_dedup
from reelsift.llm.tables import private, stored


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    # The ids are written first: Spark then knows their size, and shuffles the texts only if they are many.
    (key,) = private(docs, "_id")
    ids = stored(rejected.select(F.col("id").alias(key)), "rejected")
    return docs.join(ids, docs["doc_id"].eqNullSafe(F.col(key)), "left_anti")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter, and set the language of those that have none or a wrong one.

    The mix of sources keeps the languages' shares, so a wrong one would shift them.
    In a corpus without any labels there is nothing to learn from, and languages stay null.
    """
    written = docs.where(F.col("text").rlike(r"\p{L}"))
    network = language.fit(docs)
    return written if network is None else language.with_languages(written, network)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each line that three or more documents share in one of them only."""
    kept = line_dedup.drop_shared_lines(docs).select(*docs.columns)
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near-duplicates."""
    return _without(docs, near_dedup.near_duplicates(docs).where("id <> component"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target weights, each with the languages it had."""
    key, times = private(docs, "_id", "_copies")
    copies = mixing.mixed(docs, within="lang").groupBy(F.col("id").alias(key)).agg(F.max("copies").cast("int").alias(times)).where(F.col(times) > 0)
    taken = docs.join(stored(copies, "copies"), docs["doc_id"].eqNullSafe(F.col(key)))
    return taken.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col(times))).alias(times)).drop(times)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    # Written before decoding, so that a task never holds the Python workers of both steps.
    decoded = byte_bpe.decode(stored(byte_bpe.encode(docs, ranks), "encoded"), ranks)
    return decoded.select(F.col("id").alias("doc_id"), "tokens", F.col("bytes").cast("string").alias("text"))


STAGES = [
    ("language", identify_language),
    ("shared lines", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each one's result written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)

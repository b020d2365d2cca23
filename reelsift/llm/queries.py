"""The operators applied to the standard tables of a data folder, each over all its rows and whole texts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.llm import byte_bpe, context_tree, embedding_dedup, exact_dedup, filter_audit, language, line_dedup, merkle, mixing, near_dedup, token_counts, token_files, toxicity
from reelsift.session import new_run_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one of its group of equal texts that stays."""
    found = exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's digest after lines shared by three or more documents are dropped."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_shared_lines(docs).select(
        "doc_id", F.col("_n_lines").alias("n_lines"), F.col("_n_dropped").alias("n_dropped"),
        F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with weights 3, 1, 2 by source takes."""
    taken = mixing.mixed(_table(spark, data_dir, "documents"))
    return taken.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "copies")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language, learned from two of three parts of the labelled documents."""
    docs = _table(spark, data_dir, "documents")
    held_out = language.part_of(F.col("doc_id"), 3) == 1
    network = language.fit(docs.where(~held_out))
    return language.identify(docs, network).select(
        F.col("id").alias("doc_id"), (language.part_of(F.col("id"), 3) == 1).alias("held_out"),
        F.col("lang").alias("lang_pred"), "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's chance of being toxic, learned from three of four parts of the labelled documents."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").select("doc_id", "toxic").where(language.part_of(F.col("doc_id"), 4) != 2)
    machine = toxicity.fit(docs.join(labels, "doc_id"))
    return toxicity.score(docs, machine).select(
        F.col("id").alias("doc_id"), (language.part_of(F.col("id"), 4) == 2).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def unigram_token_counts(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Every document's number of tokens under a unigram vocabulary (by default the 32,000-piece one of TOKENIZER_DIR)."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = token_counts.count_tokens(_table(spark, data_dir, "documents"), token_counts.read_vocabulary(path))
    return counts.withColumnRenamed("id", "doc_id")


def byte_bpe_ids(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of what they decode to (by default with the multilingual ranks of TOKENIZER_DIR)."""
    ranks = byte_bpe.read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    decoded = byte_bpe.decode(byte_bpe.encode(_table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select(F.col("id").alias("doc_id"), F.size("tokens").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2("bytes", 256).alias("decoded_sha256"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log probability under a byte model and a unigram base, learned from nine of ten parts."""
    docs = _table(spark, data_dir, "documents")
    held_out = language.part_of(F.col("doc_id"), 10) == 0
    found = context_tree.scored(docs, ~held_out)
    return found.select(F.col("id").alias("doc_id"), (language.part_of(F.col("id"), 10) == 0).alias("held_out"),
                        "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near-duplicates by sets of four-word shingles."""
    found = near_dedup.near_duplicates(_table(spark, data_dir, "documents"), shingle=4)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's number of near-duplicates at cosine 0.95, and its group."""
    found = embedding_dedup.near_vectors(_table(spark, data_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))


def token_file_entries(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the token ids of all documents to binary files, and list what the files hold of each (by default with the word tokenizer of TOKENIZER_DIR)."""
    tokenizer = token_files.read_tokenizer(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    folder = new_run_dir(spark, "token-files")
    token_files.write(_table(spark, data_dir, "documents"), tokenizer, folder, end_id=1)
    return token_files.read(spark, folder).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove in each language, alone and in all 120 orders.

    A: under 200 words. B: fewer than half of the words are distinct. C: over 3% capitals.
    D: has symbols. E: repeats the text of a smaller id.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), "text")
    labels = _table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = filter_audit.text_counts(docs).select(
        F.col("doc_id").alias("id"), "part", "digest", (F.col("n_words") < 200).alias("A"), (100 * F.col("n_distinct") < 50 * F.col("n_words")).alias("B"),
        (100 * F.col("n_capitals") > 3 * F.col("n_chars")).alias("C"), (F.col("n_symbols") > 0).alias("D"))
    marked = rows.join(labels.withColumnRenamed("doc_id", "id"), "id", "left")
    return filter_audit.interactions(marked, list("ABCD"), copies="E", marks=["good", "toxic"])


def manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Merkle manifest of all documents by language, checked against a copy in which about every seventh ``n_chars`` is one higher."""
    docs = _table(spark, data_dir, "documents")
    digest = lambda n_chars: merkle.record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    rows = docs.select("doc_id", "lang", digest(F.col("n_chars")).alias("leaf"), F.when(altered, digest(F.col("n_chars") + 1)).alias("altered"))
    made = merkle.manifest(rows, "lang", "doc_id", "leaf", carried=["altered"])
    folded = merkle.folded(F.coalesce("altered", "leaf"), F.col("path"))
    return made.rows.select(
        F.col("id").alias("doc_id"), "leaf", "subroot", F.lit(made.root).alias("root"),
        F.sha2(F.array_join("path.digest", "").cast("binary"), 256).alias("proof_sha256"),
        folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))

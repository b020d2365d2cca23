"""Corpus jobs over the labelled review export: cleaning steps, profiles,
repeats and word counts.

Each job takes (spark, data_dir) and returns a lazy DataFrame. Where a job's
result can be stated in plain SQL, a DuckDB query over the same tables
(registered as views under their table names) sits beside it as a
``*_SQL`` constant; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from reelsift.functions import text as tx
from reelsift.operators import dedup, labels, profile, sampling
from reelsift.plans.common import Inputs

# ------------------------------------------------------------ SQL fragments
# Shared pieces of the DuckDB reference queries (RE2 regular expressions).

# Lower-casing with the two context rules DuckDB's lower() lacks.
SQL_LOWER = r"lower(regexp_replace(replace(%s, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"
SQL_DELETE_PUNCT = r"regexp_replace(%s, '[!-/:-@\[-`{-~]', '', 'g')"
SQL_DELETE_PUNCT_KEEP_MARKS = r"regexp_replace(%s, '[\x22-/:->@\[-`{-~]', '', 'g')"
SQL_WS_TOKENS = r"regexp_extract_all(%s, '[^\t-\r\x{1C}-\x{1F}\x{85}\pZ]+')"
SQL_STRIP_HTML = r"regexp_replace(%s, '<[^>]+>', ' ', 'g')"
SQL_STRIP_BR = r"regexp_replace(%s, '<br[\t-\r\x{1C}-\x{1F}\x{85}\pZ]*/?>', ' ', 'g')"
SQL_WORD_TOKENS = (
    r"flatten(list_transform(" + (SQL_WS_TOKENS % r"regexp_replace(%s, '([!?«»“”‘’„])', ' \1 ', 'g')") +
    r", lambda t: CASE WHEN t IN ('cannot', 'gimme', 'gonna', 'gotta', 'lemme', 'wanna') "
    r"THEN [t[1:3], t[4:]] ELSE [t] END))"
)
SQL_NORMALIZE = SQL_DELETE_PUNCT % (SQL_LOWER % "%s")
SQL_REMOVE_STOP = r"list_filter(%s, lambda x: NOT list_contains(stop.words, x))"
SQL_BASIC_TOKENS = SQL_REMOVE_STOP % (SQL_WORD_TOKENS % (SQL_NORMALIZE % (SQL_STRIP_HTML % "review")))

SQL_DISTINCT_REVIEWS = "r AS (SELECT DISTINCT ON (review_id) * FROM reviews ORDER BY review_id)"
SQL_PRODUCTION_STOP = ("stop AS (SELECT coalesce(list(DISTINCT word), []) AS words FROM stop_words "
                       "WHERE list_name IN ('english', 'domain'))")
SQL_NOTEBOOK_STOP = "stop AS (SELECT coalesce(list(DISTINCT word), []) AS words FROM stop_words)"
SQL_LABEL = "CASE sentiment WHEN 'positive' THEN 1 WHEN 'negative' THEN 0 END"


def _per_review(spark: SparkSession, data_dir: str, column, name: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return inp.distinct_reviews().select("review_id", column.alias(name))


# ------------------------------------------------------------ cleaning steps

def strip_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tag-like span of the raw review replaced by one space."""
    return _per_review(spark, data_dir, tx.strip_html(F.col("review")), "text")


STRIP_HTML_SQL = f"WITH {SQL_DISTINCT_REVIEWS} SELECT review_id, {SQL_STRIP_HTML % 'review'} AS text FROM r"


def strip_br(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case line-break tags replaced by one space."""
    return _per_review(spark, data_dir, tx.strip_br(F.col("review")), "text")


STRIP_BR_SQL = f"WITH {SQL_DISTINCT_REVIEWS} SELECT review_id, {SQL_STRIP_BR % 'review'} AS text FROM r"


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased review with the ASCII punctuation deleted."""
    return _per_review(spark, data_dir, tx.normalize(F.col("review")), "text")


NORMALIZE_TEXT_SQL = f"WITH {SQL_DISTINCT_REVIEWS} SELECT review_id, {SQL_NORMALIZE % 'review'} AS text FROM r"


def whitespace_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_review(spark, data_dir, tx.whitespace_tokens(tx.normalize(F.col("review"))), "tokens")


WHITESPACE_TOKENS_SQL = (f"WITH {SQL_DISTINCT_REVIEWS} SELECT review_id, "
                         f"{SQL_WS_TOKENS % (SQL_NORMALIZE % 'review')} AS tokens FROM r")


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_review(spark, data_dir, tx.word_tokens(tx.normalize(F.col("review"))), "tokens")


WORD_TOKENS_SQL = (f"WITH {SQL_DISTINCT_REVIEWS} SELECT review_id, "
                   f"{SQL_WORD_TOKENS % (SQL_NORMALIZE % 'review')} AS tokens FROM r")


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    tokens = tx.remove_stopwords(tx.word_tokens(tx.normalize(F.col("review"))), inp.production_stop)
    return inp.distinct_reviews().select("review_id", tokens.alias("tokens"))


REMOVE_STOPWORDS_SQL = (
    f"WITH {SQL_DISTINCT_REVIEWS}, {SQL_PRODUCTION_STOP} SELECT review_id, "
    f"{SQL_REMOVE_STOP % (SQL_WORD_TOKENS % (SQL_NORMALIZE % 'review'))} AS tokens FROM r, stop"
)


def clean_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production preset: strip tags, normalize, word-tokenize, drop stop words, join."""
    inp = Inputs(spark, data_dir)
    return inp.distinct_reviews().select("review_id", tx.clean_basic(F.col("review"), inp.production_stop).alias("text"))


CLEAN_BASIC_SQL = (f"WITH {SQL_DISTINCT_REVIEWS}, {SQL_PRODUCTION_STOP} SELECT review_id, "
                   f"array_to_string({SQL_BASIC_TOKENS}, ' ') AS text FROM r, stop")


def clean_exclamations(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return inp.distinct_reviews().select(
        "review_id", tx.clean_exclamations(F.col("review"), inp.production_stop).alias("text"))


CLEAN_EXCLAMATIONS_SQL = (
    f"WITH {SQL_DISTINCT_REVIEWS}, {SQL_PRODUCTION_STOP} SELECT review_id, array_to_string("
    + (SQL_REMOVE_STOP % (SQL_WORD_TOKENS % (SQL_DELETE_PUNCT_KEEP_MARKS % (SQL_LOWER % "review"))))
    + ", ' ') AS text FROM r, stop"
)


def clean_eda(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return inp.distinct_reviews().select("review_id", tx.clean_eda(F.col("review"), inp.notebook_stop).alias("tokens"))


CLEAN_EDA_SQL = (f"WITH {SQL_DISTINCT_REVIEWS}, {SQL_NOTEBOOK_STOP} SELECT review_id, "
                 f"{SQL_REMOVE_STOP % (SQL_WS_TOKENS % (SQL_NORMALIZE % 'review'))} AS tokens FROM r, stop")


def clean_simple(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return inp.distinct_reviews().select("review_id", tx.clean_simple(F.col("review"), inp.notebook_stop).alias("text"))


CLEAN_SIMPLE_SQL = (
    f"WITH {SQL_DISTINCT_REVIEWS}, {SQL_NOTEBOOK_STOP} SELECT review_id, array_to_string("
    + (SQL_REMOVE_STOP % (SQL_WS_TOKENS % (SQL_NORMALIZE % (SQL_STRIP_BR % "review"))))
    + ", ' ') AS text FROM r, stop"
)


def text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words (non-whitespace runs) and code points of each raw review."""
    inp = Inputs(spark, data_dir)
    return inp.distinct_reviews().select(
        "review_id", tx.word_count(F.col("review")).alias("words"), tx.char_count(F.col("review")).alias("chars"))


SQL_WORDS = "CAST(len(" + (SQL_WS_TOKENS % "review") + ") AS INTEGER)"
TEXT_LENGTHS_SQL = (f"WITH {SQL_DISTINCT_REVIEWS} SELECT review_id, {SQL_WORDS} AS words, "
                    "CAST(length(review) AS INTEGER) AS chars FROM r")


def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n lowest review ids with a 200-character head and 20 cleaned tokens."""
    inp = Inputs(spark, data_dir)
    first = inp.distinct_reviews().orderBy("review_id").limit(n)
    cleaned = tx.clean_basic(F.col("review"), inp.production_stop)
    return first.select(
        "review_id",
        F.substring("review", 1, 200).alias("review_head"),
        F.slice(tx.split_cleaned(cleaned), 1, 20).alias("first_tokens"),
    )


PREVIEW_SQL = (
    f"WITH {SQL_DISTINCT_REVIEWS}, {SQL_PRODUCTION_STOP}, f AS (SELECT * FROM r ORDER BY review_id LIMIT 5) "
    f"SELECT review_id, left(review, 200) AS review_head, {SQL_BASIC_TOKENS}[1:20] AS first_tokens FROM f, stop"
)


# ------------------------------------------------------------ labels, repeats

def label_codec(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    code = labels.encode(F.col("sentiment"))
    return inp.distinct_reviews().select("review_id", "sentiment", code.alias("label"),
                                         labels.decode(code).alias("label_name"))


LABEL_CODEC_SQL = (
    f"WITH {SQL_DISTINCT_REVIEWS} SELECT review_id, sentiment, CAST({SQL_LABEL} AS INTEGER) AS label, "
    "CASE sentiment WHEN 'positive' THEN 'positive' WHEN 'negative' THEN 'negative' END AS label_name FROM r"
)


def dedup_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest review of every exact text, with the group's row count."""
    return dedup.dedup_text(Inputs(spark, data_dir).reviews)


DEDUP_TEXT_SQL = (
    "SELECT min(review_id) AS review_id, arg_min_null(movie_id, review_id) AS movie_id, review, "
    "arg_min_null(sentiment, review_id) AS sentiment, arg_min_null(posted_at, review_id) AS posted_at, "
    "count(*) AS copies FROM reviews GROUP BY review"
)


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.label_conflicts(Inputs(spark, data_dir).reviews)


LABEL_CONFLICTS_SQL = (
    f"WITH {SQL_DISTINCT_REVIEWS}, g AS (SELECT min(review_id) AS first_review_id, review, "
    f"count(*) FILTER ({SQL_LABEL} = 1) AS positives, count(*) FILTER ({SQL_LABEL} = 0) AS negatives, "
    f"count(*) FILTER ({SQL_LABEL} IS NULL) AS unlabelled FROM r WHERE review IS NOT NULL GROUP BY review) "
    "SELECT * FROM g WHERE positives > 0 AND negatives > 0"
)


def duplicate_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differing raw texts that clean (preset basic) to the same text."""
    inp = Inputs(spark, data_dir)
    return dedup.duplicates_after_cleaning(inp.reviews, tx.clean_basic(F.col("review"), inp.production_stop))


DUPLICATE_AFTER_CLEANING_SQL = (
    f"WITH {SQL_DISTINCT_REVIEWS}, {SQL_PRODUCTION_STOP}, c AS (SELECT review_id, review, "
    f"array_to_string({SQL_BASIC_TOKENS}, ' ') AS cleaned FROM r, stop WHERE review IS NOT NULL) "
    "SELECT min(review_id) AS first_review_id, cleaned, count(*) AS reviews, count(DISTINCT review) AS raw_variants "
    "FROM c WHERE cleaned <> '' GROUP BY cleaned HAVING count(DISTINCT review) >= 2"
)


def training_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.training_rejects(dedup.text_groups(Inputs(spark, data_dir).reviews, "review", "review_id", "sentiment"))


TRAINING_REJECTS_SQL = (
    f"WITH g AS (SELECT review, count(*) AS n, arg_min_null(sentiment, review_id) AS sentiment FROM reviews GROUP BY review) "
    "SELECT 'repeated_text' AS reason, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS rows FROM g "
    "UNION ALL SELECT 'null_text', count(*) FILTER (review IS NULL) FROM g "
    f"UNION ALL SELECT 'unknown_label', count(*) FILTER (review IS NOT NULL AND ({SQL_LABEL}) IS NULL) FROM g"
)


# ------------------------------------------------------------ profiles

def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_profile(Inputs(spark, data_dir).reviews)


COLUMN_PROFILE_SQL = (
    "WITH t AS (SELECT count(*) AS rows, count(review_id) AS a, count(movie_id) AS b, count(review) AS c, "
    "count(sentiment) AS d, count(posted_at) AS e FROM reviews) "
    "SELECT 'review_id' AS column_name, 'bigint' AS data_type, a AS non_null, rows, 5 AS columns FROM t "
    "UNION ALL SELECT 'movie_id', 'bigint', b, rows, 5 FROM t UNION ALL SELECT 'review', 'string', c, rows, 5 FROM t "
    "UNION ALL SELECT 'sentiment', 'string', d, rows, 5 FROM t "
    "UNION ALL SELECT 'posted_at', 'timestamp_ntz', e, rows, 5 FROM t"
)


def duplicate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duplicate_stats(Inputs(spark, data_dir).reviews)


DUPLICATE_STATS_SQL = (
    "SELECT (SELECT count(*) FROM reviews) AS rows, "
    "(SELECT count(*) FROM reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews)) AS whole_row_duplicates, "
    "(SELECT count(*) FROM reviews) - (SELECT count(*) FROM (SELECT DISTINCT review FROM reviews)) AS text_duplicates, "
    "(SELECT max(n) FROM (SELECT count(*) AS n FROM reviews WHERE review IS NOT NULL GROUP BY review)) AS max_copies"
)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.label_distribution(Inputs(spark, data_dir).reviews)


LABEL_DISTRIBUTION_SQL = (
    "SELECT sentiment, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share FROM reviews "
    "GROUP BY sentiment ORDER BY rows DESC, sentiment ASC NULLS LAST"
)


def word_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.length_summary(Inputs(spark, data_dir).reviews, "words")


def char_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.length_summary(Inputs(spark, data_dir).reviews, "chars")


def _summary_sql(value: str, group: str = "") -> str:
    cols = (f"{group}, " if group else "")
    return (
        f"SELECT {cols}count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, "
        "quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max "
        f"FROM (SELECT {cols}{value} AS v FROM reviews WHERE review IS NOT NULL)"
        + (f" GROUP BY {group}" if group else "")
    )


WORD_LENGTH_STATS_SQL = _summary_sql(SQL_WORDS)
CHAR_LENGTH_STATS_SQL = _summary_sql("length(review)")


def length_stats_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.length_summary_by_label(Inputs(spark, data_dir).reviews)


LENGTH_STATS_BY_LABEL_SQL = (
    f"WITH x AS (SELECT CAST({SQL_LABEL} AS INTEGER) AS label, {SQL_WORDS} AS words, "
    "CAST(length(review) AS INTEGER) AS chars FROM reviews WHERE review IS NOT NULL), "
    "s AS (SELECT label, 'words' AS measure, words AS v FROM x UNION ALL SELECT label, 'chars', chars FROM x) "
    "SELECT label, measure, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, "
    "quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max "
    "FROM s GROUP BY label, measure"
)


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.length_histogram(Inputs(spark, data_dir).reviews)


def length_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.length_density(Inputs(spark, data_dir).reviews)


def explore_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.explore_corpus(Inputs(spark, data_dir).reviews)


EXPLORE_CORPUS_SQL = (
    f"WITH x AS (SELECT *, {SQL_WORDS} AS w, length(review) AS c FROM reviews) "
    "SELECT 'rows' AS metric, CAST(count(*) AS DOUBLE) AS value FROM x "
    "UNION ALL SELECT 'columns', 5.0 "
    "UNION ALL SELECT 'null_review', count(*) FILTER (review IS NULL) FROM x "
    "UNION ALL SELECT 'null_sentiment', count(*) FILTER (sentiment IS NULL) FROM x "
    "UNION ALL SELECT 'whole_row_duplicates', (SELECT count(*) FROM reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews)) "
    "UNION ALL SELECT 'text_duplicates', (SELECT count(*) FROM reviews) - (SELECT count(*) FROM (SELECT DISTINCT review FROM reviews)) "
    "UNION ALL SELECT 'max_copies', (SELECT max(n) FROM (SELECT count(*) AS n FROM reviews WHERE review IS NOT NULL GROUP BY review)) "
    "UNION ALL SELECT 'positive', count(*) FILTER (sentiment = 'positive') FROM x "
    "UNION ALL SELECT 'negative', count(*) FILTER (sentiment = 'negative') FROM x "
    "UNION ALL SELECT 'other_label', count(*) FILTER (sentiment NOT IN ('positive', 'negative')) FROM x "
    "UNION ALL SELECT 'words_mean', avg(w) FROM x WHERE review IS NOT NULL "
    "UNION ALL SELECT 'words_max', max(w) FROM x WHERE review IS NOT NULL "
    "UNION ALL SELECT 'chars_mean', avg(c) FROM x WHERE review IS NOT NULL "
    "UNION ALL SELECT 'chars_max', max(c) FROM x WHERE review IS NOT NULL"
)


# ------------------------------------------------------------ word counts

def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences per label and word after exploratory cleaning of deduplicated reviews.

    Words are exploded and counted with map-side partial sums, so a word
    that occurs in every review costs one row per task before the shuffle.
    """
    inp = Inputs(spark, data_dir)
    docs = dedup.dedup_text(inp.reviews).withColumn("label", labels.encode(F.col("sentiment")))
    docs = docs.where(F.col("review").isNotNull() & F.col("label").isNotNull())
    words = docs.select("label", F.explode(tx.clean_eda(F.col("review"), inp.notebook_stop)).alias("word"))
    return words.groupBy("label", "word").agg(F.count(F.lit(1)).alias("occurrences"))


SQL_WORD_FREQUENCIES = (
    f"d AS (SELECT arg_min_null(sentiment, review_id) AS sentiment, review FROM reviews GROUP BY review), "
    f"{SQL_NOTEBOOK_STOP}, w AS (SELECT CAST({SQL_LABEL} AS INTEGER) AS label, "
    f"unnest({SQL_REMOVE_STOP % (SQL_WS_TOKENS % (SQL_NORMALIZE % 'review'))}) AS word FROM d, stop "
    f"WHERE review IS NOT NULL AND ({SQL_LABEL}) IS NOT NULL), "
    "f AS (SELECT label, word, count(*) AS occurrences FROM w GROUP BY label, word)"
)
WORD_FREQUENCIES_SQL = f"WITH {SQL_WORD_FREQUENCIES} SELECT * FROM f"


def top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent exploratory-cleaned words per label (ties by word).

    The ranking window is partitioned by label over already-aggregated word
    counts, and Spark pushes the rank limit below the window shuffle
    (WindowGroupLimit), so only k rows per label and task move.
    """
    freq = word_frequencies(spark, data_dir)
    rank = F.row_number().over(Window.partitionBy("label").orderBy(F.desc("occurrences"), F.asc("word")))
    return freq.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "label", F.col("rank").cast("int"), "word", "occurrences")


TOP_WORDS_SQL = (
    f"WITH {SQL_WORD_FREQUENCIES}, r AS (SELECT *, row_number() OVER (PARTITION BY label "
    "ORDER BY occurrences DESC, word) AS rank FROM f) "
    "SELECT label, CAST(rank AS INTEGER) AS rank, word, occurrences FROM r WHERE rank <= 10"
)


# ------------------------------------------------------------ sampling

def sample_exact(spark: SparkSession, data_dir: str, n: int | None = 32000, seed: int = 42) -> DataFrame:
    """Seeded sample of exactly n distinct reviews, independent of partitioning."""
    inp = Inputs(spark, data_dir)
    return sampling.exact_sample(inp.distinct_reviews(), n, "review_id", seed)


# ------------------------------------------------------------ vectorizer terms

def analyze_terms(spark: SparkSession, data_dir: str, extra_stop=()) -> DataFrame:
    """Vectorizer terms of each basic-cleaned review (runs of 2+ word characters)."""
    inp = Inputs(spark, data_dir)
    cleaned = tx.clean_basic(F.col("review"), inp.production_stop)
    return inp.distinct_reviews().where(F.col("review").isNotNull()).select(
        "review_id", tx.terms(cleaned, extra_stop).alias("terms"))


SQL_TERMS = r"regexp_extract_all(lower(%s), '[\pL\pN_]{2,}')"
ANALYZE_TERMS_SQL = (f"WITH {SQL_DISTINCT_REVIEWS}, {SQL_PRODUCTION_STOP} SELECT review_id, "
                     f"{SQL_TERMS % ('array_to_string(' + SQL_BASIC_TOKENS + ', chr(32))')} AS terms "
                     "FROM r, stop WHERE review IS NOT NULL")


def ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigrams then adjacent bigrams of the vectorizer terms of each review."""
    inp = Inputs(spark, data_dir)
    cleaned = tx.clean_basic(F.col("review"), inp.production_stop)
    return inp.distinct_reviews().where(F.col("review").isNotNull()).select(
        "review_id", tx.with_bigrams(tx.terms(cleaned)).alias("terms"))


NGRAMS_SQL = (
    f"WITH {SQL_DISTINCT_REVIEWS}, {SQL_PRODUCTION_STOP}, t AS (SELECT review_id, "
    f"{SQL_TERMS % ('array_to_string(' + SQL_BASIC_TOKENS + ', chr(32))')} AS u FROM r, stop WHERE review IS NOT NULL) "
    "SELECT review_id, list_concat(u, list_transform(range(1, len(u)), lambda i: u[i] || ' ' || u[i + 1])) AS terms FROM t"
)

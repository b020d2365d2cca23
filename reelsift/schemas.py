"""Declared schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

REVIEWS = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("review", T.StringType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("posted_at", T.TimestampNTZType()),
    ]
)

INCOMING_REVIEWS = T.StructType(REVIEWS.fields + [T.StructField("received_at", T.TimestampNTZType())])

MODEL_CATALOG = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("preprocessing", T.StringType()),
        T.StructField("vectorizer", T.StringType()),
        T.StructField("sublinear_tf", T.BooleanType()),
        T.StructField("max_features", T.IntegerType()),
        T.StructField("classifier", T.StringType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("saved_at", T.TimestampNTZType()),
    ]
)

MODEL_TERMS = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("idf", T.DoubleType()),
        T.StructField("coef", T.DoubleType()),
    ]
)

STOP_WORDS = T.StructType([T.StructField("word", T.StringType()), T.StructField("list_name", T.StringType())])

WORD_LEMMAS = T.StructType([T.StructField("lemma", T.StringType()), T.StructField("pos", T.StringType())])

WORD_EXCEPTIONS = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("pos", T.StringType()),
        T.StructField("lemma", T.StringType()),
    ]
)

WORD_TAGS = T.StructType([T.StructField("word", T.StringType()), T.StructField("tag", T.StringType())])

TABLES = {
    "reviews": REVIEWS,
    "incoming_reviews": INCOMING_REVIEWS,
    "model_catalog": MODEL_CATALOG,
    "model_terms": MODEL_TERMS,
    "stop_words": STOP_WORDS,
    "word_lemmas": WORD_LEMMAS,
    "word_exceptions": WORD_EXCEPTIONS,
    "word_tags": WORD_TAGS,
}

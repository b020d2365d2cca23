"""Shared inputs of the review jobs: tables, stop sets, lexicon, current rows."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.operators import dedup, labels
from reelsift.operators.morphology import Lexicon
from reelsift.sources import tables


class Inputs:
    """Lazily read tables of one data folder, with the stop sets collected once."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.data_dir, name)

    @property
    def reviews(self) -> DataFrame:
        return self.table("reviews")

    @property
    def incoming(self) -> DataFrame:
        return self.table("incoming_reviews")

    @cached_property
    def production_stop(self) -> list[str]:
        return tables.stop_words(self.spark, self.data_dir, tables.PRODUCTION_STOP_LISTS)

    @cached_property
    def notebook_stop(self) -> list[str]:
        return tables.stop_words(self.spark, self.data_dir, tables.NOTEBOOK_STOP_LISTS)

    @cached_property
    def english_stop(self) -> list[str]:
        return tables.stop_words(self.spark, self.data_dir, ("english",))

    @cached_property
    def lexicon(self) -> Lexicon:
        return Lexicon(self.table("word_lemmas"), self.table("word_exceptions"), self.table("word_tags"))

    def distinct_reviews(self) -> DataFrame:
        """One row per review_id (rows equal in review_id are copies)."""
        return dedup.distinct_by_id(self.reviews, "review_id")


def current_rows(incoming: DataFrame, id_col: str = "review_id", time_col: str = "received_at") -> DataFrame:
    """For each id the row with the greatest arrival time (edits win, replays collapse).

    One aggregate keyed by id, combined map-side. Rows without an id are not
    rows of any id and are left out.
    """
    others = [c for c in incoming.columns if c != id_col]
    latest = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(time_col)).alias("_r")
    return incoming.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(latest).select(id_col, *[F.col(f"_r.{c}").alias(c) for c in others])


def labelled(df: DataFrame, sentiment_col: str = "sentiment") -> DataFrame:
    return df.withColumn("label", labels.encode(F.col(sentiment_col)))

"""Row and text de-duplication.

Groups are formed with ``groupBy(...).agg(min(struct(...)))`` rather than a
ranking window: the aggregate is combined map-side, so a text repeated in a
third of all rows shrinks to one row per task before the shuffle instead of
landing whole in one window partition. Texts are grouped by their SHA-256
digests, so that no sort compares whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsift.functions import text as tx
from reelsift.operators import labels


def distinct_by_id(df: DataFrame, id_col: str = "review_id") -> DataFrame:
    """One row per id, for tables whose rows equal in id are copies."""
    return df.dropDuplicates([id_col])


def text_key(text: Column) -> Column:
    """32 bytes that stand for a text; null for null."""
    return F.unhex(F.sha2(text.cast("binary"), 256))


def dedup_text(df: DataFrame, text_col: str = "review", id_col: str = "review_id") -> DataFrame:
    """Keep the lowest-id row of every exact text value (null is one value).

    Adds ``copies``: rows in the group, copies of a row included.
    """
    others = [c for c in df.columns if c not in (id_col, text_col)]
    kept = F.min(F.struct(*[F.col(c) for c in (id_col, *others, text_col)])).alias("_kept")
    grouped = df.groupBy(text_key(F.col(text_col)).alias("_key")).agg(kept, F.count(F.lit(1)).alias("copies"))
    return grouped.select(*[F.col(f"_kept.{c}").alias(c) for c in (id_col, *others[:1], text_col, *others[1:])], "copies")


def text_groups(df: DataFrame, text_col: str, id_col: str, label_col: str) -> DataFrame:
    """(id, label, key, copies) of the row that ``dedup_text`` keeps of each text, without the texts."""
    rows = df.select(id_col, label_col, text_key(F.col(text_col)).alias("key"))
    grouped = rows.groupBy("key").agg(F.min(F.struct(id_col, label_col)).alias("_kept"), F.count(F.lit(1)).alias("copies"))
    return grouped.select(f"_kept.{id_col}", f"_kept.{label_col}", "key", "copies")


def label_conflicts(df: DataFrame, text_col: str = "review", id_col: str = "review_id",
                    sentiment_col: str = "sentiment") -> DataFrame:
    """Texts posted under both labels, with label counts per text."""
    code = labels.encode(F.col(sentiment_col))
    return (
        distinct_by_id(df, id_col)
        .where(F.col(text_col).isNotNull())
        .groupBy(text_col)
        .agg(
            F.min(id_col).alias("first_review_id"),
            F.count_if(code == 1).alias("positives"),
            F.count_if(code == 0).alias("negatives"),
            F.count_if(code.isNull()).alias("unlabelled"),
        )
        .where((F.col("positives") > 0) & (F.col("negatives") > 0))
        .select("first_review_id", F.col(text_col).alias("review"), "positives", "negatives", "unlabelled")
    )


def duplicates_after_cleaning(df: DataFrame, cleaned: Column, text_col: str = "review",
                              id_col: str = "review_id") -> DataFrame:
    """Groups of differing raw texts that clean to the same non-empty text."""
    return (
        distinct_by_id(df, id_col)
        .where(F.col(text_col).isNotNull())
        .select(id_col, text_col, tx.keep_rows(cleaned, lambda c: c != "").alias("cleaned"))
        .groupBy("cleaned")
        .agg(
            F.min(id_col).alias("first_review_id"),
            F.count(F.lit(1)).alias("reviews"),
            F.count_distinct(text_col).alias("raw_variants"),
        )
        .where(F.col("raw_variants") >= 2)
        .select("first_review_id", "cleaned", "reviews", "raw_variants")
    )


def training_rejects(groups: DataFrame, sentiment_col: str = "sentiment") -> DataFrame:
    """Rows that the training preparation drops, by the first reason that applies, from ``text_groups``.

    Every text group keeps one row; the rest are repeated_text. The kept row
    of the null-text group is null_text, and a kept row whose label does not
    encode is unknown_label.
    """
    code = labels.encode(F.col(sentiment_col))
    totals = groups.agg(
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeated_text"),
        F.count_if(F.col("key").isNull()).alias("null_text"),
        F.count_if(F.col("key").isNotNull() & code.isNull()).alias("unknown_label"),
    )
    return totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("reason"), F.col(name).cast("long").alias("rows"))
                    for name in ("repeated_text", "null_text", "unknown_label")
                ]
            )
        ).alias("r")
    ).select("r.reason", "r.rows")

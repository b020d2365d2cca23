"""Watching opinion and models over time, with the saved model versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsift.plans import inference
from reelsift.plans.common import Inputs, current_rows
from reelsift.plans.training import score_documents, store_for
from reelsift.session import new_run_dir


def negative_surges(spark: SparkSession, data_dir: str, model_name: str | None = None) -> DataFrame:
    """Each movie's monthly share of negative reviews against that of all its earlier months.

    ``surge`` is the two-proportion z statistic: above 0 when the month is more
    negative than the past, null where there is no past or no variance. Stored
    reviews and the current incoming ones are all scored, labelled or not; those
    without a text or a posting time are left out.
    """
    inp = Inputs(spark, data_dir)
    store = store_for(inp, new_run_dir(spark, "models"))
    model = store.load(store.resolve(model_name)[0])

    def predicted(rows: DataFrame) -> DataFrame:
        rows = rows.select("review_id", "movie_id", "review", "posted_at").where("review is not null and posted_at is not null")
        month = F.trunc(F.col("posted_at").cast("date"), "month").alias("month")
        return score_documents(rows, model, inp.production_stop, inp.lexicon).select("movie_id", month, "prediction")

    # The two tables may use the same ids, so each is scored on its own.
    monthly = predicted(inp.distinct_reviews()).unionByName(predicted(current_rows(inp.incoming))).groupBy("movie_id", "month").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("prediction") == 0).alias("negative"))
    earlier = Window.partitionBy("movie_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    both = monthly.withColumns({f"past_{c}": F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in ("reviews", "negative")})
    n, k, past_n, past_k = (F.col(c) for c in ("reviews", "negative", "past_reviews", "past_negative"))
    rate = (k + past_k) / (n + past_n)
    surge = (k / n - F.try_divide(past_k, past_n)) / F.sqrt(rate * (1 - rate) * (1 / n + F.try_divide(F.lit(1), past_n)))
    varied = (past_n > 0) & (k + past_k > 0) & (k + past_k < n + past_n)
    return both.select("movie_id", "month", n, k, past_n, past_k, F.when(varied, surge).alias("surge"))


def model_drift(spark: SparkSession, data_dir: str, from_time: dt.datetime | None = None,
                to_time: dt.datetime | None = None) -> DataFrame:
    """Every saved version's share of positive predictions over the same incoming reviews.

    The window takes current rows that arrived from ``from_time`` on and before
    ``to_time`` (no bound by default). ``changed`` counts predictions that differ from
    those of the version in use; it is null when no version is.
    """
    inp = Inputs(spark, data_dir)
    store = store_for(inp, new_run_dir(spark, "models"))
    rows = current_rows(inp.incoming).where("review is not null")
    if from_time is not None:
        rows = rows.where(F.col("received_at") >= F.lit(from_time.isoformat()).cast("timestamp_ntz"))
    if to_time is not None:
        rows = rows.where(F.col("received_at") < F.lit(to_time.isoformat()).cast("timestamp_ntz"))
    names = store.catalog().join(store.terms(), "model_name", "left_semi").select("model_name").distinct()
    in_use = store.newest()
    every = inference.version_predictions(inp, rows)
    if in_use is None:
        differs = F.lit(None).cast("long")
    else:
        # A review has one row a version, so the windows stay small.
        used = F.max(F.when(F.col("model_name") == in_use, F.col("prediction"))).over(Window.partitionBy("review_id"))
        every = every.withColumn("used", used)
        differs = F.count_if(F.col("prediction") != F.col("used"))
    counts = every.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("prediction") == 1).alias("predicted_positive"), differs.alias("changed"))
    # Versions stay in the report when the window is empty.
    none_changed = F.lit(None if in_use is None else 0).cast("long")
    filled = names.join(counts, "model_name", "left")
    return filled.select(
        "model_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("reviews", "predicted_positive")],
        F.coalesce(F.try_divide("predicted_positive", "reviews"), F.lit(0.0)).alias("positive_share"),
        F.coalesce("changed", none_changed).alias("changed"))


# Stored and incoming reviews get even and odd ids, so that equal ids stay apart.
SQL_ALL_REVIEWS = (
    "cur AS (SELECT 2 * review_id AS review_id, any_value(movie_id) AS movie_id, any_value(review) AS review, "
    "any_value(posted_at) AS posted_at FROM reviews GROUP BY reviews.review_id UNION ALL "
    "SELECT 2 * review_id + 1, arg_max_null(movie_id, received_at), arg_max_null(review, received_at), "
    "arg_max_null(posted_at, received_at) FROM incoming_reviews GROUP BY incoming_reviews.review_id)"
)
NEGATIVE_SURGES_SQL = (
    f"WITH {inference.SQL_SCORED.replace(inference.SQL_CURRENT, SQL_ALL_REVIEWS)}, "
    "m AS (SELECT movie_id, CAST(date_trunc('month', posted_at) AS DATE) AS month, count(*) AS n, "
    "count(*) FILTER (prediction = 0) AS k FROM scored WHERE review IS NOT NULL AND posted_at IS NOT NULL GROUP BY 1, 2), "
    "p AS (SELECT *, CAST(coalesce(sum(n) OVER w, 0) AS BIGINT) AS pn, CAST(coalesce(sum(k) OVER w, 0) AS BIGINT) AS pk FROM m "
    "WINDOW w AS (PARTITION BY movie_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) "
    "SELECT movie_id, month, n, k, pn, pk, CASE WHEN pn > 0 AND k + pk > 0 AND k + pk < n + pn THEN (k / n - pk / pn) / "
    "sqrt((k + pk) / (n + pn) * (1 - (k + pk) / (n + pn)) * (1 / n + 1 / pn)) END FROM p"
)

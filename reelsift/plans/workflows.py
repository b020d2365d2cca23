"""Loading, round-trip and end-to-end jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift import schemas
from reelsift.operators import labels, models
from reelsift.plans import inference, training
from reelsift.plans.common import Inputs, current_rows
from reelsift.session import new_run_dir
from reelsift.sources import csv, csv_records, tables


def _read_checked(spark: SparkSession, data_dir: str, name: str, required: tuple[str, ...]) -> DataFrame:
    path = tables.table_path(data_dir, name)
    try:
        found = spark.read.parquet(path).columns
    except Exception as e:
        raise FileNotFoundError(f"source {path} cannot be read") from e
    missing = [c for c in required if c not in found]
    if missing:
        raise ValueError(f"source {path} lacks column(s) {missing}")
    return tables.read_table(spark, data_dir, name)


def load_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training export and the incoming feed with declared schemas;
    rows, null reviews and exactly-labelled rows per split."""
    train = _read_checked(spark, data_dir, "reviews", ("review", "sentiment"))
    test = _read_checked(spark, data_dir, "incoming_reviews", ("review",))

    def summary(df: DataFrame, split: str) -> DataFrame:
        return df.agg(
            F.lit(split).alias("split"), F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("review").isNull()).alias("null_reviews"),
            F.count_if(labels.encode(F.col("sentiment")).isNotNull()).alias("labelled_rows"),
        )

    return summary(train, "train").unionByName(summary(test, "test"))


LOAD_SPLITS_SQL = (
    "SELECT 'train' AS split, count(*) AS rows, count(*) FILTER (review IS NULL) AS null_reviews, "
    "count(*) FILTER (sentiment IN ('positive', 'negative')) AS labelled_rows FROM reviews "
    "UNION ALL SELECT 'test', count(*), count(*) FILTER (review IS NULL), "
    "count(*) FILTER (sentiment IN ('positive', 'negative')) FROM incoming_reviews"
)


def csv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every review row as a headered CSV folder and read it back."""
    reviews = Inputs(spark, data_dir).reviews
    path = f"{out_dir or new_run_dir(spark, 'csv')}/reviews_csv"
    csv.write_csv(reviews, path)
    return csv.read_csv(spark, path, schemas.REVIEWS)


CSV_ROUNDTRIP_SQL = "SELECT review_id, movie_id, review, sentiment, posted_at FROM reviews"


def processed_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   sample_size: int | None = None) -> DataFrame:
    """Write the prepared training rows (cleaned text, numeric label) as a
    headered CSV folder and read them back with the same schema. Exports every
    row unless a sample size is given."""
    work = out_dir or new_run_dir(spark, "processed_sink")
    docs = training.prepare_training(spark, data_dir, sample_size, out_dir=f"{work}/prepared")
    path = f"{work}/processed_csv"
    csv.write_csv(docs, path)
    return csv.read_csv(spark, path, docs.schema)


def predictions_sink(spark: SparkSession, data_dir: str, model_name: str | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """Write predictions_<version> of the current incoming reviews as a
    headered CSV folder as well, and read it back with the same schema."""
    work = out_dir or new_run_dir(spark, "predictions_sink")
    table = inference.batch_predict(spark, data_dir, model_name, out_dir=f"{work}/parquet")
    name = table.select("model_name").first()
    path = f"{work}/csv/predictions_{name[0] if name else 'none'}"
    csv.write_csv(table, path)
    return csv.read_csv(spark, path, table.schema)


def score_with_naive_bayes(reviews: DataFrame, incoming: DataFrame, stop: list[str]) -> DataFrame:
    """Train on the labelled reviews; (review_id, review, predictions, margin) of the current incoming ones."""
    docs = training.prepare(reviews, stop, sample_size=None).docs
    features = models.build_features(docs, "review_id", "review", "sentiment", models.COUNT, max_features=training.NOTEBOOK_FEATURES)
    model = models.fit_naive_bayes(features, "review_id")
    scored = training.score_documents(current_rows(incoming), model, stop)
    return scored.select("review_id", "review", labels.decode(F.col("prediction")).alias("predictions"), "margin")


def train_and_score_csv(spark: SparkSession, reviews_path: str, incoming_path: str, stop: list[str], work_dir: str) -> DataFrame:
    """The whole project from two CSV files or folders: prepare, train, score, and write the predictions as CSV.

    Columns are found by their header names. Raises when a path cannot be read, or a
    file lacks a column that the job needs. The predictions go to ``<work_dir>/predictions``.
    """
    reviews = csv_records.read_records(spark, reviews_path, schemas.REVIEWS, ("review_id", "review", "sentiment"), f"{work_dir}/reviews")
    incoming = csv_records.read_records(
        spark, incoming_path, schemas.INCOMING_REVIEWS, ("review_id", "review", "received_at"), f"{work_dir}/incoming")
    predictions = score_with_naive_bayes(reviews, incoming, stop)
    path = f"{work_dir}/predictions"
    csv.write_csv(predictions, path)
    return csv.read_csv(spark, path, predictions.schema)


def train_and_infer(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Prepare, train and save a version, pick the latest version, score the
    incoming reviews with it and evaluate; returns the evaluation row."""
    inp = Inputs(spark, data_dir)
    work = work_dir or new_run_dir(spark, "train_and_infer")
    docs = training.prepare_training(spark, data_dir, out_dir=f"{work}/prepared")
    store = training.store_for(inp, f"{work}/models")
    training.fit_with_holdout(inp, docs, store, runs_path=f"{work}/runs")
    name, _ = store.resolve(None)
    return inference.evaluate(inp, store.load(name), f"{work}/predictions")

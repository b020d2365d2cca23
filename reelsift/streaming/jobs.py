"""Streaming jobs over the incoming feed of a data folder.

Each job runs its stream to the end of the input that is available
(``availableNow``), with its checkpoint and sink in a fresh folder under the
session's shared folder, and returns the sink as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.operators import labels
from reelsift.plans.common import Inputs
from reelsift.plans.training import score_documents, store_for
from reelsift.session import new_run_dir
from reelsift.sources import tables
from reelsift.sources.model_store import ModelStore, exists
from reelsift.streaming import feed


def feed_path(data_dir: str) -> str:
    """The incoming table as a glob: a stream source needs a folder or a pattern,
    and the table may be a single file or a folder of part files."""
    return tables.table_path(data_dir, "incoming_reviews").replace(".parquet", "[.]parquet")


def stream_dedup_reviews(spark: SparkSession, data_dir: str, work_dir: str | None = None, **run) -> DataFrame:
    """Each distinct arrival of the feed once; replays dropped."""
    work = work_dir or new_run_dir(spark, "stream_dedup")
    return feed.run_dedup(spark, feed_path(data_dir), f"{work}/out",
                          f"{work}/checkpoint", **run)


def stream_hourly_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None, **run) -> DataFrame:
    """Reviews per posting hour by label, tolerating a day of late arrivals."""
    work = work_dir or new_run_dir(spark, "stream_hourly")
    closed = feed.run_hourly(spark, feed_path(data_dir), f"{work}/out", f"{work}/checkpoint", **run)
    return closed.unionByName(feed.open_hours(spark, feed_path(data_dir), closed))


def _model_in_use(spark: SparkSession, store: ModelStore, path: str, model_name: str | None) -> str:
    """The version that a stream started with; a later one saved since does not replace it."""
    if not exists(spark, f"{path}/_SUCCESS"):
        chosen = store.resolve(model_name)[0]
        spark.createDataFrame([(chosen,)], "model_name string").write.mode("overwrite").parquet(path)
    return spark.read.schema("model_name string").parquet(path).first().model_name


def stream_score_reviews(spark: SparkSession, data_dir: str, work_dir: str | None = None, model_name=None,
                         **run) -> DataFrame:
    """One up-to-date prediction per review under the latest model.

    The model is chosen at the first start and kept beside the checkpoint, so
    restarts in the same ``work_dir`` go on with it.
    """
    inp = Inputs(spark, data_dir)
    work = work_dir or new_run_dir(spark, "stream_score")
    store = store_for(inp, f"{work}/models")
    model = store.load(_model_in_use(spark, store, f"{work}/model", model_name))
    stop, lexicon = inp.production_stop, inp.lexicon

    def score_batch(rows: DataFrame) -> DataFrame:
        scored = score_documents(rows, model, stop, lexicon)
        return scored.select("review_id", "review", labels.decode(F.col("prediction")).alias("predictions"),
                             "score", F.lit(model.spec.model_name).alias("model_name"), "received_at")

    out = feed.run_scoring(spark, feed_path(data_dir), f"{work}/out",
                           f"{work}/checkpoint", score_batch, **run)
    return out.select("review_id", "review", "predictions", "score", "model_name")

"""Structured Streaming jobs over the incoming review feed.

The feed is read as a file stream with a declared schema, in arrival order.
Every job keeps its progress in a checkpoint folder, so it can be stopped
and restarted without losing or repeating rows:

- ``dedup_replays``: replays (rows equal in review_id and received_at) are
  dropped with bounded state (watermark on arrival time); append-only file
  sink, exactly once.
- ``hourly_counts``: per posting hour, the latest on-time row of each review,
  counted by label. A custom stateful operator (``applyInPandasWithState``)
  keeps STATE_PARTS states per open hour, split by review id, and emits them
  when the arrival watermark passes the hour's deadline (start + 25 hours).
- ``score_feed``: each micro-batch is scored with a model fixed at start and
  written under its batch id (re-running a batch overwrites it); readers take
  the row with the latest arrival per review, so edits replace earlier
  predictions and replays change nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reelsift import schemas
from reelsift.operators import labels

# Rows arrive in arrival order give or take a few seconds; the watermark
# waits this long before treating an arrival time as complete.
ARRIVAL_DELAY = "1 minute"
# A posting hour accepts rows that arrive until its start plus this much.
ON_TIME_WINDOW = dt.timedelta(hours=25)
# The reviews of one hour are spread over so many states, and thus tasks.
STATE_PARTS = 16


def read_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The incoming feed as a stream, with the declared schema."""
    reader = spark.readStream.schema(schemas.INCOMING_REVIEWS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def arrival_instant(col: str = "received_at"):
    """The zone-free arrival time read as UTC, as the TIMESTAMP a watermark needs.

    Independent of the session time zone, so no two arrival times collide.
    """
    return F.concat(F.col(col).cast("string"), F.lit("Z")).cast("timestamp")


def _run(writer, available_now: bool = True, timeout_sec: int | None = None) -> None:
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    try:
        query.awaitTermination(timeout_sec) if timeout_sec else query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()


# ------------------------------------------------------------ dedup

def dedup_replays(feed: DataFrame) -> DataFrame:
    """Distinct arrivals: one row per (review_id, received_at), state bounded by the watermark."""
    keyed = feed.withColumn("_arrival", arrival_instant())
    return keyed.withWatermark("_arrival", ARRIVAL_DELAY).dropDuplicates(["review_id", "_arrival"]).drop("_arrival")


def run_dedup(spark: SparkSession, source: str, out: str, checkpoint: str, **run) -> DataFrame:
    """Run the dedup stream to the end of the available input; returns the sink table."""
    stream = dedup_replays(read_feed(spark, source, run.pop("max_files_per_trigger", None)))
    writer = stream.writeStream.format("parquet").outputMode("append").option("path", out) \
        .option("checkpointLocation", checkpoint)
    _run(writer, **run)
    return spark.read.schema(schemas.INCOMING_REVIEWS).parquet(out)


# ------------------------------------------------------------ hourly counts

HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("reviews", T.LongType()),
    T.StructField("positive", T.LongType()),
    T.StructField("negative", T.LongType()),
    T.StructField("unlabelled", T.LongType()),
])

_STATE_SCHEMA = T.StructType([
    T.StructField("ids", T.ArrayType(T.LongType())),
    T.StructField("arrived", T.ArrayType(T.TimestampNTZType())),
    T.StructField("labels", T.ArrayType(T.IntegerType())),
])


def on_time(feed: DataFrame) -> DataFrame:
    """Rows with their posting hour, kept only if they arrived within the hour's window."""
    # Cut as text: date_trunc would go through the session time zone and move hours that it skips.
    hour = F.concat(F.substring(F.col("posted_at").cast("string"), 1, 13), F.lit(":00:00")).cast("timestamp_ntz")
    deadline = hour + F.expr("INTERVAL 25 HOURS")
    return feed.select(
        hour.alias("window_start"), "review_id", "received_at", arrival_instant().alias("_arrival"),
        F.coalesce(labels.encode(F.col("sentiment")), F.lit(-1)).alias("label"),
    ).where(F.col("received_at") <= deadline)


def _counts(window_start, latest: dict) -> pd.DataFrame:
    lab = [v[1] for v in latest.values()]
    return pd.DataFrame({
        "window_start": [window_start], "reviews": [len(lab)],
        "positive": [sum(1 for x in lab if x == 1)], "negative": [sum(1 for x in lab if x == 0)],
        "unlabelled": [sum(1 for x in lab if x not in (0, 1))],
    })


def _hour_state(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    window_start = key[0]
    latest: dict = {}
    if state.exists:
        ids, arrived, labs = state.get
        latest = {i: (a, l) for i, a, l in zip(ids, arrived, labs)}
    if state.hasTimedOut:
        state.remove()
        yield _counts(window_start, latest)
        return
    for pdf in batches:
        for rid, arr, lab in zip(pdf["review_id"], pdf["received_at"], pdf["label"]):
            rid, arr = int(rid), pd.Timestamp(arr).to_pydatetime()
            if rid not in latest or arr >= latest[rid][0]:
                latest[rid] = (arr, int(lab))
    state.update((list(latest.keys()), [v[0] for v in latest.values()], [v[1] for v in latest.values()]))
    deadline = pd.Timestamp(window_start) + pd.Timedelta(ON_TIME_WINDOW)
    state.setTimeoutTimestamp(int(deadline.tz_localize("UTC").timestamp() * 1000))
    return
    yield


def hourly_counts(feed: DataFrame) -> DataFrame:
    """Emits each posting hour, in parts to add up, once the arrival watermark passes its deadline."""
    rows = on_time(feed).withColumn("part", F.pmod(F.xxhash64("review_id"), F.lit(STATE_PARTS)))
    return rows.withWatermark("_arrival", ARRIVAL_DELAY).groupBy("window_start", "part").applyInPandasWithState(
        _hour_state, HOURLY_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)


def hourly_counts_batch(rows: DataFrame) -> DataFrame:
    """The same counts as a batch job over on-time rows (closing hours at end of input)."""
    latest = rows.groupBy("window_start", "review_id").agg(F.max_by("label", "received_at").alias("label"))
    return latest.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("label") == 1).alias("positive"),
        F.count_if(F.col("label") == 0).alias("negative"), F.count_if(~F.col("label").isin(0, 1)).alias("unlabelled"))


def run_hourly(spark: SparkSession, source: str, out: str, checkpoint: str, **run) -> DataFrame:
    """Run the hourly stream to the end of the available input; returns the hours it has emitted."""
    stream = hourly_counts(read_feed(spark, source, run.pop("max_files_per_trigger", None)))
    writer = stream.writeStream.format("parquet").outputMode("append").option("path", out) \
        .option("checkpointLocation", checkpoint)
    _run(writer, **run)
    parts = spark.read.schema(HOURLY_SCHEMA).parquet(out)
    return parts.groupBy("window_start").agg(*[F.sum(c).alias(c) for c in HOURLY_SCHEMA.fieldNames()[1:]])


def open_hours(spark: SparkSession, source: str, emitted: DataFrame) -> DataFrame:
    """Counts so far of the hours that still accept rows when the input ends.

    Only hours whose deadline the watermark has not passed count as open, so an
    hour that the stream should have emitted is never filled in here. Just the
    last day of posts is read.
    """
    rows = spark.read.schema(schemas.INCOMING_REVIEWS).parquet(source)
    last = on_time(rows).agg(F.max("received_at")).first()[0]
    if last is None:
        return emitted.limit(0)
    # A second covers the rounding of the watermark; hours emitted at the edge are left out below.
    since = last - dt.timedelta(minutes=1, seconds=1) - ON_TIME_WINDOW
    recent = on_time(rows.where(F.col("posted_at") >= F.lit(since.isoformat()).cast("timestamp_ntz"))).where(
        F.col("window_start") >= F.lit(since.isoformat()).cast("timestamp_ntz"))
    return hourly_counts_batch(recent.join(emitted.select("window_start"), "window_start", "left_anti"))


# ------------------------------------------------------------ scoring

def run_scoring(spark: SparkSession, source: str, out: str, checkpoint: str,
                score_batch: Callable[[DataFrame], DataFrame], **run) -> DataFrame:
    """Score each micro-batch and keep the latest prediction per review.

    ``score_batch`` maps feed rows (one per review_id) to scored rows with a
    ``received_at`` column. Each batch is written under its batch id, so a
    re-run after a failure replaces, never duplicates, its output.
    """
    feed = read_feed(spark, source, run.pop("max_files_per_trigger", None))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        latest = batch.groupBy("review_id").agg(
            F.max_by(F.struct(*[F.col(c) for c in batch.columns if c != "review_id"]), "received_at").alias("r"))
        rows = latest.select("review_id", "r.*")
        score_batch(rows).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = feed.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    _run(writer, **run)
    return latest_predictions(spark, out)


def latest_predictions(spark: SparkSession, out: str) -> DataFrame:
    """The upserted view: for each review the prediction from its latest arrival."""
    batches = spark.read.parquet(out)
    cols = [c for c in batches.columns if c not in ("review_id", "batch_id")]
    best = batches.groupBy("review_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct("received_at", "batch_id")).alias("r"))
    return best.select("review_id", "r.*")

"""Zone-free times keep their value in a session zone that skips an hour in spring."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelsift import schemas
from reelsift.sources.model_store import version_time
from reelsift.streaming import feed

SKIPPED = dt.datetime(2026, 3, 8, 2, 30)


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_posting_hour(new_york):
    row = {"review_id": 1, "movie_id": 1, "review": "fine", "sentiment": "positive", "posted_at": SKIPPED,
           "received_at": SKIPPED + dt.timedelta(minutes=5)}
    rows = new_york.createDataFrame([tuple(row[c] for c in schemas.INCOMING_REVIEWS.fieldNames())], schemas.INCOMING_REVIEWS)
    assert [r.window_start for r in feed.on_time(rows).collect()] == [dt.datetime(2026, 3, 8, 2)]


def test_version_names(new_york):
    names = {"08.03.2026_02.30": SKIPPED, "8.3.2026_2.30": SKIPPED, "29.02.2024_23.59": dt.datetime(2024, 2, 29, 23, 59),
             "30.02.2024_10.00": None, "01.13.2024_10.00": None, "01.01.2024_24.00": None, "best": None}
    rows = new_york.createDataFrame([(n,) for n in names], "name string")
    assert {r.name: r.at for r in rows.select("name", version_time(F.col("name")).alias("at")).collect()} == names

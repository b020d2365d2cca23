"""Streams over a feed that arrives in several files, with a stop in between."""

import datetime as dt

import oracle
from reelsift.sources.model_store import ModelStore
from reelsift.streaming import feed

HOURLY_SQL = """
WITH r AS (SELECT *, date_trunc('hour', posted_at) AS hour FROM incoming_reviews WHERE posted_at IS NOT NULL),
latest AS (SELECT hour, review_id, arg_max_null(sentiment, received_at) AS label FROM r
  WHERE received_at <= hour + INTERVAL 25 HOUR GROUP BY 1, 2)
SELECT hour, count(*), count(*) FILTER (label = 'positive'), count(*) FILTER (label = 'negative'),
  count(*) FILTER (label IS NULL OR label NOT IN ('positive', 'negative')) FROM latest GROUP BY 1
"""


def test_hourly_counts_over_a_restart(spark, sf0001, tmp_path):
    con = oracle.duck(sf0001)
    con.execute("CREATE TABLE arrivals AS SELECT *, ntile(4) OVER (ORDER BY received_at) AS file FROM incoming_reviews")
    source = tmp_path / "feed"
    source.mkdir()
    for start in (1, 3):  # two files for each start of the stream
        for i in (start, start + 1):
            con.execute(f"COPY (SELECT * EXCLUDE file FROM arrivals WHERE file = {i}) TO '{source}/{i}.parquet'")
        closed = feed.run_hourly(spark, str(source), str(tmp_path / "out"), str(tmp_path / "checkpoint"), max_files_per_trigger=1)
    still_open = feed.open_hours(spark, str(source), closed)
    want = oracle.rows_of_duck(con, HOURLY_SQL)
    got = oracle.rows_of_spark(closed) + oracle.rows_of_spark(still_open)
    assert oracle.diff(got, want) == ([], [])
    assert closed.count() > still_open.count()

"""Opinion and model monitoring against plain SQL and Python counts."""

import datetime as dt
import os

import pytest

import oracle
from reelsift.plans import inference, monitoring
from reelsift.plans.common import Inputs, current_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_negative_surges(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = oracle.rows_of_spark(monitoring.negative_surges(spark, data_dir))
    want = oracle.rows_of_duck(oracle.duck(data_dir), monitoring.NEGATIVE_SURGES_SQL)
    assert got and oracle.diff(got, want) == ([], [])


def test_model_drift_counts_each_versions_predictions(spark, sf0001):
    found = {r.model_name: r for r in monitoring.model_drift(spark, sf0001).collect()}
    used = inference.latest_model(spark, sf0001).first().model_name
    scores = {n: {r.review_id: r.prediction for r in inference.decision_scores(spark, sf0001, n).collect() if r.prediction is not None}
              for n in found}
    terms = Inputs(spark, sf0001).table("model_terms")
    assert set(found) == {r.model_name for r in terms.select("model_name").distinct().collect()}
    for name, r in found.items():
        own = scores[name]
        assert (r.reviews, r.predicted_positive) == (len(own), sum(own.values()))
        assert r.positive_share == pytest.approx(sum(own.values()) / len(own))
        assert r.changed == sum(p != scores[used][i] for i, p in own.items())


def test_model_drift_keeps_versions_in_an_empty_window(spark, sf0001):
    rows = monitoring.model_drift(spark, sf0001, from_time=dt.datetime(2200, 1, 1)).collect()
    assert rows and all(tuple(r)[1:] == (0, 0, 0.0, 0) for r in rows)


def test_leaderboard_ranks_versions_by_their_own_scores(spark, sf0001):
    label = {r.review_id: r.sentiment for r in current_rows(Inputs(spark, sf0001).incoming).collect()}
    code = {"positive": 1, "negative": 0}
    rows = inference.model_leaderboard(spark, sf0001).orderBy("rank").collect()
    for r in rows:
        hits = [s.prediction == code[label[s.review_id]] for s in inference.decision_scores(spark, sf0001, r.model_name).collect()
                if s.prediction is not None and label[s.review_id] in code]
        assert (r.n, r.accuracy) == (len(hits), pytest.approx(sum(hits) / len(hits)))
    assert rows and [r.model_name for r in rows] == [r.model_name for r in sorted(rows, key=lambda r: (-r.accuracy, r.model_name))]


def test_reviews_are_scored_without_a_join(spark, data_root):
    surges = monitoring.negative_surges(spark, os.path.join(data_root, "sf0.001"))
    assert "Join" not in surges._jdf.queryExecution().executedPlan().toString()


def test_incoming_reviews_are_vectorized_without_a_sort_by_review(spark, data_root):
    weights = inference.transform_unseen(spark, os.path.join(data_root, "sf0.001"))
    assert "Window" not in weights._jdf.queryExecution().executedPlan().toString()

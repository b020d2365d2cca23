"""Exact samples, holdout splits and the replay-dropping stream."""

import math
import os

import pytest

from reelsift.operators import sampling
from reelsift.plans import corpus
from reelsift.plans.common import Inputs
from reelsift.session import new_run_dir
from reelsift.sources import tables
from reelsift.streaming import jobs as streaming


def _ids(df):
    return sorted(r.review_id for r in df.select("review_id").collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sample_has_exact_size_and_ignores_partitioning(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    population = Inputs(spark, data).distinct_reviews()
    all_ids = _ids(population)
    n = len(all_ids) // 3
    sample = corpus.sample_exact(spark, data, n)
    ids = _ids(sample)
    assert len(ids) == n == len(set(ids))
    assert set(ids) <= set(all_ids)
    assert sample.columns == ["review_id", "movie_id", "review", "sentiment", "posted_at"]
    one = _ids(sampling.exact_sample(population.repartition(1), n, "review_id", 42))
    many = _ids(sampling.exact_sample(population.repartition(13), n, "review_id", 42))
    assert one == many == ids
    assert _ids(corpus.sample_exact(spark, data, n, seed=7)) != ids


@pytest.mark.parametrize("n", [None, 0, -5, 10**9])
def test_sample_returns_every_review_when_n_does_not_restrict(spark, data_root, n):
    data = os.path.join(data_root, "odd")
    assert _ids(corpus.sample_exact(spark, data, n)) == _ids(Inputs(spark, data).distinct_reviews())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_dedup_emits_each_distinct_arrival_once(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    work = new_run_dir(spark, "stream-test")
    out = streaming.stream_dedup_reviews(spark, data, work_dir=work)
    expected = tables.read_table(spark, data, "incoming_reviews").distinct()
    assert out.columns == expected.columns
    assert out.exceptAll(expected).count() == 0
    assert expected.exceptAll(out).count() == 0
    # A restart on the same checkpoint finds nothing new to emit.
    again = streaming.stream_dedup_reviews(spark, data, work_dir=work)
    assert again.count() == expected.count()

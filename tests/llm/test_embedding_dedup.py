import numpy as np
import pytest

from reelsift.llm import embedding_dedup as ed


def brute_force(x, ids):
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    np.fill_diagonal(near, False)
    group = ids.copy()
    while True:
        new = np.minimum(group, np.where(near, group, 1 << 60).min(1))
        if (new == group).all():
            return near.sum(1), group
        group = new


@pytest.mark.parametrize("limit", [1500, 150])
def test_finds_the_links_of_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(ed, "LEAF_VECTORS", 100)
    monkeypatch.setattr(ed, "GROUP_VECTORS", limit)
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(150, 32))
    x = np.concatenate([rng.normal(size=(1500, 32)), centers[rng.integers(0, 150, 900)] + rng.normal(size=(900, 32)) * 0.15,
                        centers[0] + rng.normal(size=(300, 32)) * 0.1, np.repeat(centers[:1], 200, axis=0)]).astype(np.float32)
    ids = rng.permutation(len(x)) + 10
    n, group = brute_force(x.astype(float), ids)
    df = spark.createDataFrame([(int(i), v.tolist(), 0) for i, v in zip(ids, x)], "vec_id long, embedding array<float>, label int")
    got = {r.id: r for r in ed.near_vectors(df.repartition(5)).collect()}
    found = np.array([got[i].n_links for i in ids])
    assert (found <= n).all()
    assert found.sum() >= 0.99 * n.sum()
    assert np.mean([got[i].component == g for i, g in zip(ids, group)]) >= 0.99


def test_vectors_of_every_length_are_compared_with_their_like(spark, monkeypatch):
    monkeypatch.setattr(ed, "LEAF_VECTORS", 100)
    rng = np.random.default_rng(6)
    rows, expected, start = [], {}, 0
    for size, n in ((16, 900), (24, 500), (3, 40)):
        x = rng.normal(size=(n // 2, size))
        x = np.concatenate([x, x + rng.normal(size=x.shape) * 0.1])
        ids = start + rng.permutation(n)
        rows += [(int(i), v.tolist()) for i, v in zip(ids, x)]
        expected |= {int(i): (int(k), int(g)) for i, k, g in zip(ids, *brute_force(x, ids))}
        start += n
    got = {r.id: (r.n_links, r.component) for r in ed.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)).collect()}
    assert sum(got[i] == e for i, e in expected.items()) >= 0.99 * len(rows)
    assert all(got[i][0] <= k for i, (k, _) in expected.items())


def test_odd_vectors(spark):
    rows = [(1, None), (2, [0.0, 0.0]), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, [1.0, 0.0]),
            (7, [2.0, 0.0]), (8, [1.0, 0.0]), (9, [1.0, 1.0, 1.0]), (12, [1.0, 1.0, 1.0]), (10, []), (None, [1.0, 0.0]), (11, [-1.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 as id", "2 as leaf")
    got = {r.id: (r.n_links, r.component) for r in ed.near_vectors(df).collect()}
    assert got == {i: (2, 6) if i in (6, 7, 8) else (1, 9) if i in (9, 12) else (0, i) for i, _ in rows}
    assert ed.near_vectors(df.where("false")).collect() == []

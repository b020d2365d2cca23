from collections import defaultdict

import pytest

from reelsift.llm.mixing import Mix, mixed


def targets(sizes, mix):
    """Plain water filling over {source: size}."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: mix.weights[i % len(mix.weights)] for i, s in enumerate(names)}
    left, budget, out = set(names), mix.budget * sum(sizes.values()), {}
    while left:
        share = {s: budget * weight[s] / sum(weight[x] for x in left) for s in left}
        over = {s for s in left if share[s] > mix.most_copies * sizes[s]}
        if not over:
            return out | share
        for s in over:
            out[s] = mix.most_copies * sizes[s]
            budget -= out[s]
        left -= over
    return out


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "0 as size", "0 as rank")


def test_targets_and_words_taken(spark):
    # Made-up documents: one source with most rows, a null source, empty texts.
    rows = [(i, "w " * (i * 7919 % 97), ["a", "a", "a", "b", None, "d"][i % 6]) for i in range(3000)]
    got = mixed(table(spark, rows).repartition(9)).collect()
    assert len(got) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        assert 0 <= r.copies <= 2
    want = targets(sizes, Mix())
    for r in got:
        assert r.target == pytest.approx(want[r.source])
        assert r.source_size == sizes[r.source]
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 2 * 97
    again = mixed(table(spark, rows[::-1]).repartition(2)).collect()
    assert sorted((r.id, r.copies) for r in again) == sorted((r.id, r.copies) for r in got)


def test_odd_tables(spark):
    assert mixed(table(spark, [])).collect() == []
    got = mixed(table(spark, [(1, None, None), (1, "", "a"), (None, "a b", "a"), (2, "a b", "a")])).collect()
    assert sorted(r.size for r in got) == [0, 0, 2, 2]
    assert all(r.copies == 0 for r in got if r.source is None)

"""Approximate and similarity jobs against exact, brute-force answers."""

import bisect
import itertools
import os

import pytest
from pyspark.sql import functions as F
from reelsift.operators import near_duplicates
from reelsift.plans import corpus, sketches

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_vocabulary_size_within_five_percent(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    exact = corpus.analyze_terms(spark, data).select(F.explode("terms").alias("t")).distinct().count()
    estimate = sketches.approx_vocabulary_size(spark, data).collect()[0].distinct_terms
    assert abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_words_within_error_bounds(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    true = {}
    for r in corpus.word_frequencies(spark, data).collect():
        true.setdefault(r.label, {})[r.word] = r.occurrences
    got = sketches.approx_top_words(spark, data).collect()
    for label, counts in true.items():
        rows = sorted((r for r in got if r.label == label), key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        assert len(rows) == min(10, len(counts))
        e = 0.001 * sum(counts.values())
        for r in rows:
            assert abs(r.occurrences - counts.get(r.word, 0)) <= e, r
        tenth = sorted(counts.values(), reverse=True)[min(10, len(counts)) - 1]
        listed = {r.word for r in rows}
        for word, c in counts.items():
            if c > tenth + 2 * e:
                assert word in listed, word


def _jaccard(a, b):
    return len(a & b) / len(a | b)


def _shingle_set(tokens, size=3):
    if not tokens:
        return frozenset()
    if len(tokens) < size:
        return frozenset([" ".join(tokens)])
    return frozenset(" ".join(tokens[i:i + size]) for i in range(len(tokens) - size + 1))


def test_near_duplicate_pairs_match_brute_force_on_made_up_texts(spark):
    # Made-up token lists: an exact repeat, one-word edits of a long text,
    # short texts of one and two tokens, an empty text and unrelated texts.
    base = [f"w{i}" for i in range(40)]
    docs = [
        (1, base),
        (2, base),
        (3, base[:39] + ["changed"]),
        (4, base[:20] + ["x"] + base[21:]),
        (5, base[:10]),
        (6, ["solo"]),
        (7, ["solo"]),
        (8, ["two", "words"]),
        (9, []),
        (10, [f"v{i}" for i in range(30)]),
        (11, [f"v{i}" for i in range(29)] + ["end"]),
    ]
    df = spark.createDataFrame(docs, "review_id long, tokens array<string>")
    got = {(r.id_a, r.id_b): r.jaccard for r in near_duplicates.near_duplicate_pairs(df, "review_id", "tokens").collect()}
    sets = {i: _shingle_set(t) for i, t in docs if t}
    expected = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = _jaccard(sets[a], sets[b])
        if j >= 0.8:
            expected[(a, b)] = j
    assert got.keys() == expected.keys()
    for k, j in got.items():
        assert j == pytest.approx(expected[k])


def test_texts_are_compared_by_short_signatures(spark):
    # Made-up sets: 200 shingles each, of which neighbours share all but 10.
    sets = [[f"s{j}" for j in range(10 * i, 10 * i + 200)] for i in range(40)]
    rows = spark.createDataFrame([(i, s) for i, s in enumerate(sets + [sets[0][::-1]])], "id int, sh array<string>")
    found = [r.bands for r in rows.select("id", near_duplicates.band_hashes(F.col("sh"), 20, 6).alias("bands")).orderBy("id").collect()]
    agree = lambda a, b: any(x == y for x, y in zip(found[a], found[b]))
    assert found[0] == found[-1] and len(found[0]) == 20
    assert all(agree(i, i + 1) for i in range(39))  # similarity 0.9
    assert sum(agree(i, i + 20) for i in range(20)) == 0  # nothing in common

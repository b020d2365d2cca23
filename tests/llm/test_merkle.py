import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelsift.llm import merkle

H = lambda *parts: sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """Levels from the leaves to the root."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([H(*levels[-1][i:i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def plain_path(levels, i):
    out = []
    for level in levels[:-1]:
        out += [level[i ^ 1]] if i ^ 1 < len(level) else []
        i >>= 1
    return out


def test_places_split_the_tree_at_half_its_height():
    assert [merkle.places(d, np.arange(1 << d), 4).tolist() for d in range(4)] == [[0], [1, 2], [3, 6, 9, 12], [4, 5, 7, 8, 10, 11, 13, 14]]
    for levels in range(1, 12):
        found = np.concatenate([merkle.places(d, np.arange(1 << d), levels) for d in range(levels)])
        assert sorted(found.tolist()) == list(range((1 << levels) - 1))


@pytest.mark.parametrize("height", [2, merkle.HEIGHT])
def test_proofs_equal_a_plain_tree(spark, height):
    rng = random.Random(2)
    rows = [(p, i * 3 - 40, H(p or "", str(i))) for p, n in [("en", 77), ("de", 17), (None, 4), ("é", 1), ("z", 16)] for i in range(n)]
    table = spark.createDataFrame(rng.sample(rows, len(rows)), "lang string, doc_id long, leaf string").withColumn("extra", F.col("doc_id") * 2)
    made = merkle.manifest(table, "lang", "doc_id", "leaf", ["extra"], height)
    trees = {p: plain_tree([leaf for q, _, leaf in rows if q == p]) for p in [None, "de", "en", "z", "é"]}
    top = plain_tree([t[-1][0] for t in trees.values()])
    assert made.root == top[-1][0]
    got = made.rows.withColumn("folded", merkle.folded(F.col("leaf"), F.col("path"))).withColumn(
        "forged", merkle.folded(F.sha2(F.lit("other").cast("binary"), 256), F.col("path"))).collect()
    assert len(got) == len(rows)
    for r in got:
        i, tree = (r.id + 40) // 3, trees[r.part]
        assert (r.leaf, r.subroot, r.extra) == (tree[0][i], tree[-1][0], r.id * 2)
        assert [s.digest for s in r.path if s.digest] == plain_path(tree, i) + plain_path(top, list(trees).index(r.part))
        assert r.folded == made.root != r.forged


def test_record_digest_tells_null_from_text(spark):
    row = spark.createDataFrame([(1, "é", None, "")], "a long, b string, c string, d string").select(merkle.record_digest(*map(F.col, "abcd"))).first()
    assert row[0] == H("1:1", "2:é", "-", "0:")


def test_repeated_and_missing_ids_and_an_empty_table(spark):
    rows = [("en", None, H("a")), ("en", 3, H("b")), ("en", 3, H("b")), ("en", 3, H("c"))]
    made = merkle.manifest(spark.createDataFrame(rows, "lang string, doc_id long, leaf string"), "lang", "doc_id", "leaf", [])
    assert made.root == plain_tree([H("a"), *sorted([H("b"), H("b"), H("c")])])[-1][0]
    assert {r[0] for r in made.rows.select(merkle.folded(F.col("leaf"), F.col("path"))).collect()} == {made.root}
    assert made.rows.count() == 4
    empty = merkle.manifest(spark.createDataFrame([], "lang string, doc_id long, leaf string"), "lang", "doc_id", "leaf", [])
    assert empty.root is None and empty.rows.collect() == []

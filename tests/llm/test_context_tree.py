import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelsift.llm import context_tree


def base(rows, train):
    """Unigram scores with a plain counter."""
    tokens = {i: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [None] for i, t in rows}
    c = Counter(w for i in tokens if i in train for w in tokens[i])
    n, v = sum(c.values()), len(c)
    return {i: (len(ws), sum(c[w] > 0 for w in ws), n, sum(math.log10((c[w] + 0.1) / (n + 0.1 * (v + 1))) for w in ws)) for i, ws in tokens.items()}


def test_probabilities_of_all_bytes_sum_to_one(spark, docs):
    rows = docs([(i, f"some text {i % 7} with a few words {i * i}") for i in range(200)])
    counts = context_tree.byte_counts(rows, "text")
    root, table = context_tree.grown(counts), counts.toPandas()
    for near, group in table.groupby("near"):
        seen = np.unique(group.code.to_numpy() >> 8)
        unseen = (near << 15) + np.arange(0, 1 << 15, 999)
        asked = np.union1d(seen, unseen)[:, None] << 8 | np.arange(256)
        found = root.log10(group.code.to_numpy(), group.n.to_numpy(), asked.ravel()).reshape(asked.shape)
        assert np.allclose((10.0**found).sum(1), 1)
    assert sum(len(np.unique(table.code.to_numpy() >> (8 + 5 * k))) for k in range(6)) > 100


def test_rare_contexts_count_in_a_large_corpus(docs):
    # Made-up words: "zqxjkv" is in five texts, among three million bytes of others.
    rows = [(i, "zqxjkv") for i in range(5)] + [(10 + i, "some other words " * 9000) for i in range(20)] + [(99, "zqxjkv"), (100, "zvkjxq")]
    got = {r.id: r.score for r in context_tree.scored(docs(rows), F.col("doc_id") < 99).collect()}
    assert got[99] == pytest.approx(got[0])
    assert got[99] > -6  # the first letter is rare after a start, the others follow from those before
    assert got[100] < 3 * got[99]


def test_scores_do_not_depend_on_blocks(docs, monkeypatch):
    rows = docs([(i, f"some text {i % 7} with words {i * i}" if i % 5 else None) for i in range(300)])
    want = {r.id: r.score for r in context_tree.scored(rows.coalesce(1), F.col("doc_id") % 3 > 0).collect()}
    monkeypatch.setattr(context_tree, "LOOKUP_BLOCKS", 2)
    got = {r.id: r.score for r in context_tree.scored(rows.repartition(7), F.col("doc_id") % 3 > 0).collect()}
    assert got == pytest.approx(want)


def test_base_scores_equal_a_plain_counter(docs):
    rows = [(1, "The cat the CAT\n sat"), (2, None), (3, ""), (4, "unseen words é É"), (5, " the  end "), (6, "x" * 200_000), (8, "a b " * 30_000)]
    got = {r.id: r for r in context_tree.scored(docs(rows), F.col("doc_id") != 4).collect()}
    for i, want in base(rows, {1, 2, 3, 5, 6, 8}).items():
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == want[:3]
        assert r.base_score == pytest.approx(want[3])
        assert r.score < 0
    assert got[2].score == got[3].score


def test_held_out_texts_take_few_bits(spark, sf001):
    table = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    got = context_tree.scored(table, ~held_out).join(table.where(held_out), F.col("id") == F.col("doc_id")).select("score", "text").collect()
    texts = [(" ".join(r.text.lower().split()) + "\n").encode() for r in got]
    n, counts = sum(map(len, texts)), Counter(b for t in texts for b in t)
    frequencies_alone = sum(c * math.log10(c / n) for c in counts.values())
    assert len(got) > 50
    assert sum(r.score for r in got) > 0.6 * frequencies_alone


def test_nothing_to_learn_from(docs):
    assert context_tree.scored(docs([]), F.lit(True)).collect() == []
    row = context_tree.scored(docs([(1, "ab")]), F.lit(False)).collect()[0]
    assert (row.n_tokens, row.n_known, row.train_tokens) == (2, 0, 0)
    assert row.score == pytest.approx(3 * math.log10(1 / 256), rel=1e-3)

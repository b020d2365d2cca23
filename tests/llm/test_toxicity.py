import random

import numpy as np

from reelsift.llm import toxicity


def chance_of_order(pairs):
    """The share of (toxic, clean) pairs that the scores put in order."""
    bad, good = [s for s, y in pairs if y], [s for s, y in pairs if not y]
    return sum((b > g) + 0.5 * (b == g) for b in bad for g in good) / (len(bad) * len(good))


def test_learns_a_pair_that_no_sum_of_weights_can(spark):
    # Made-up texts: "red" and "blue" are harmless alone and absent, bad only when exactly one is present.
    rng = random.Random(2)
    filler = [f"w{c}{d}" for c in "abcdefgh" for d in "abcdefgh"]
    rows = []
    for i in range(3000):
        red, blue = rng.random() < 0.5, rng.random() < 0.5
        text = rng.sample(filler, 6) + ["Red"] * red + ["BLUE!"] * blue
        rng.shuffle(text)
        rows.append((i, " ".join(text), int(red != blue)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = toxicity.fit(df.where("doc_id < 2400"))
    got = {r.id: r.score for r in toxicity.score(df, machine).collect()}
    assert all(0 <= s <= 1 for s in got.values())
    assert chance_of_order([(got[i], y) for i, _, y in rows if i >= 2400]) > 0.9


def test_learns_a_rare_group_name_that_only_matters_beside_another_word(spark):
    # Made-up texts: "group" is in 2 % of them, where "pest" makes a text toxic; elsewhere "curse" does. Neither "group" nor "pest" tells anything alone.
    rng = random.Random(5)
    filler = [f"w{c}{d}" for c in "abcdefgh" for d in "abcdefgh"]

    def text(i, group):
        pest, curse = rng.random() < 0.2, rng.random() < 0.2
        words = rng.sample(filler, 5) + ["pest"] * pest + ["curse"] * curse + ["group"] * group
        rng.shuffle(words)
        return i, " ".join(words), int(pest if group else curse)

    columns = "doc_id long, text string, toxic int"
    machine = toxicity.fit(spark.createDataFrame([text(i, i % 50 == 0) for i in range(6000)], columns))
    unseen = [text(i, True) for i in range(300)]
    got = {r.id: r.score for r in toxicity.score(spark.createDataFrame(unseen, columns), machine).collect()}
    assert chance_of_order([(got[i], y) for i, _, y in unseen]) > 0.9


def test_margins_are_the_plain_sum_over_terms_and_pairs():
    rng = np.random.default_rng(3)
    weights = rng.normal(size=(1 << toxicity.HASH_BITS, 1 + toxicity.FACTORS)).astype(np.float32)
    texts = [[3, 8, 500], [], [7], [1, 3, 9, 70]]
    machine = toxicity.Machine(0.3, np.ones(len(weights), bool), weights)
    got = machine.margins(np.repeat(np.arange(4), [len(t) for t in texts]), np.array(sum(texts, [])), 4)
    plain = [0.3 + sum(weights[t, 0] for t in ts) + sum(weights[a, 1:] @ weights[b, 1:] for a in ts for b in ts if a < b) for ts in texts]
    np.testing.assert_allclose(got, plain, rtol=1e-4)


def test_no_labelled_row_calls_nothing_toxic(spark):
    df = spark.createDataFrame([(1, "a word", None), (2, "", None)], "doc_id long, text string, toxic int")
    assert all(r.score < 0.01 for r in toxicity.score(df, toxicity.fit(df)).collect())


def test_odd_rows(spark):
    rows = [(1, None, 1), (2, "", 0), (3, "a b", None), (None, "word " * 100_000, 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int").selectExpr("*", "'x' as label", "1 as id")
    got = toxicity.score(df, toxicity.fit(df)).collect()
    assert len(got) == 4 and all(0 <= r.score <= 1 for r in got)
    none = df.where("false")
    assert toxicity.score(none, toxicity.fit(none)).collect() == []

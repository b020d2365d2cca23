import itertools
import random
import re

from pyspark.sql import functions as F

from reelsift.llm import filter_audit, text_bytes


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall(r"[#$%&*|]", text))


def test_counts_equal_regular_expressions(spark, docs, monkeypatch):
    rng = random.Random(4)
    texts = [None, "", " ", "a", "A a A", "é É x\x1cy", "漢字 #1 漢字", "word Word " * 9000, "x" * 4000]
    texts += ["".join(rng.choice("aB é漢\n\t#|$z") for _ in range(rng.randrange(40))) for _ in range(400)]
    rng.shuffle(texts)
    got = filter_audit.text_counts(docs(list(enumerate(texts))).select("doc_id", "text", F.lit("kept").alias("n")))
    assert got.columns == ["doc_id", "n", "digest", *filter_audit.COUNTS]
    assert {r.doc_id: tuple(r)[3:] for r in got.collect()} == {i: plain_counts(t or "") for i, t in enumerate(texts)}


def by_hand(rows, names):
    """Apply every order to the rows themselves."""
    first = {}
    for part, id_, digest, *_ in rows:
        first[digest] = min(first.get(digest, id_), id_)
    fails = lambda r, f: r[1] > first[r[2]] if f == "E" else r[3]["AB".index(f)]
    out = {}
    for part in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == part]
        total = dict.fromkeys(names, 0)
        for order in itertools.permutations(names):
            left = mine
            for step, f in enumerate(order, 1):
                gone = [r for r in left if fails(r, f)]
                out[part, "".join(order), step] = [
                    len(left) - len(gone), len(gone), sum(fails(r, f) for r in mine) - len(gone),
                    sum(fails(r, f) and not any(fails(r, g) for g in names if g != f) for r in mine), sum(bool(r[4]) for r in gone)]
                total[f] += len(gone)
                left = [r for r in left if r not in gone]
        for (p, order, step), values in out.items():
            if p == part:
                values.append(total[order[step - 1]])
    return out


def test_interactions_equal_filtering_in_every_order(spark):
    rng = random.Random(8)
    fails = [(rng.random() < 0.4, rng.random() < 0.3) for _ in range(12)]  # by text, as for real texts
    rows = []
    for i in rng.sample(range(-100, 400), 200):
        text = rng.choice([0, 0, *range(12)])
        rows.append((rng.choice(["en", "de", ""]), i, text, fails[text], rng.choice([True, False, None])))
    table = spark.createDataFrame([(p, i, str(t), *f, m) for p, i, t, f, m in rows],
                                  "part string, id long, digest string, A boolean, B boolean, good boolean").repartition(5)
    got = filter_audit.interactions(table, ["A", "B"], "E", ["good"])
    found = {(r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.shapley] for r in got.collect()}
    assert found == by_hand(rows, "ABE")


def test_missing_ids_and_empty_tables(spark):
    schema = "part string, id long, digest string, A boolean, good boolean"
    rows = [("en", None, "x", None, True), ("en", 5, "x", None, True), ("en", 5, "y", True, None)]
    got = filter_audit.interactions(spark.createDataFrame(rows, schema), ["A"], "E", ["good"]).where("filter_order = 'AE'").orderBy("step").collect()
    assert [(r.kept, r.removed, r.good_lost) for r in got] == [(2, 1, 0), (1, 1, 1)]
    assert filter_audit.interactions(spark.createDataFrame([], schema), ["A"], "E", ["good"]).collect() == []


def test_a_word_never_crosses_two_texts():
    import pyarrow as pa

    (texts,) = text_bytes.slices(pa.array(["ab", "", "cd ", "ab cd"]))
    assert filter_audit._counts(texts)["n_words"].tolist() == [1, 0, 1, 2]

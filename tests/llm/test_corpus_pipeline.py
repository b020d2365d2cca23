import pytest

pipeline = pytest.importorskip("corpus_pipeline")


def test_language_stage_keeps_unlabelled_texts_and_fills_in_their_language(spark):
    # Made-up texts in two made-up languages; every fifth has no label.
    text = lambda i: " ".join(("kala mata" if i % 2 else "wrung stosh") for _ in range(5 + i % 7))
    rows = [(i, text(i), None if i % 5 == 0 else ("ka" if i % 2 else "wr")) for i in range(200)] + [(None, "12 34", None), (None, "kala mata kala", "wr")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = pipeline.identify_language(spark, docs, "").collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.lang) for r in got) == [(-1, "ka")] + [(i, "ka" if i % 2 else "wr") for i in range(200)]
    unlabelled = docs.selectExpr("doc_id", "text", "cast(null as string) as lang")
    got = pipeline.identify_language(spark, unlabelled, "").collect()
    assert len(got) == 201 and {r.lang for r in got} == {None}


def test_stages_keep_clean_documents_and_drop_the_rest(spark):
    # Made-up documents: a shared line, near copies, a text without letters, a null text.
    line = "Subscribe to our newsletter for more"
    body = lambda i: " ".join(f"word{i}x{k}" for k in range(60))
    rows = [(i, f"{body(i)}\n{line}", "en", f"s{i % 2}") for i in range(12)]
    rows += [(20, body(3) + " tail", "en", "s1"), (21, "12 34", "en", "s0"), (22, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr("*", "length(text) as n_chars", "1 as _id", "2 as _copies")
    names, stages = zip(*pipeline.STAGES)
    columns = docs.columns
    for stage in stages[:3]:
        docs = stage(spark, docs, "")
        assert docs.columns == columns
    left = {r.doc_id: r for r in docs.collect()}
    assert set(left) == set(range(12))
    assert [i for i in left if line in left[i].text] == [11]
    assert all(r.n_chars == len(r.text) for r in left.values())
    mixed = stages[3](spark, docs, "")
    assert mixed.columns == columns and set(r.doc_id for r in mixed.collect()) <= set(left)
    for r in stages[4](spark, mixed, "").collect():
        assert r.text == left[r.doc_id].text and r.tokens


def test_languages_found_by_the_first_stage_keep_their_shares_in_the_mix(spark):
    # Made-up texts of one length in two made-up languages, none of the second one labelled as it is.
    text = lambda i: " ".join(["kala mata" if i % 4 else "wrung stosh"] * 6) + f" {i}"
    rows = [(i, text(i), "ka" if i % 4 else None, "s0") for i in range(200)] + [(1000 + i, "wrung stosh " * 6, "wr", "s1") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = pipeline.mix_sources(spark, pipeline.identify_language(spark, docs, ""), "").where("source = 's0'")
    taken = {r.lang: r["count"] for r in mixed.groupBy("lang").count().collect()}
    assert set(taken) == {"ka", "wr"} and abs(taken["ka"] - 3 * taken["wr"]) <= 4

"""Stems, tags, lemmas and hashed features against values known from elsewhere."""

import math
import os

import pytest

from reelsift.functions.hashing import murmur3_32
from reelsift.operators import morphology

STEMS = dict(
    caresses="caress", ponies="poni", ties="tie", cats="cat", agreed="agre", plastered="plaster", motoring="motor",
    conflated="conflat", troubled="troubl", sized="size", hopping="hop", falling="fall", hissing="hiss", filing="file",
    happy="happi", relational="relat", digitizer="digit", radically="radic", hopefulness="hope",
    formalize="formal", goodness="good", revival="reviv", allowance="allow", inference="infer", adjustment="adjust",
    probate="probat", rate="rate", roll="roll", running="run", news="news", dying="die", **{"is": "is"},
)


def test_stems(spark):
    words = spark.createDataFrame([(w,) for w in STEMS], "word string")
    assert {r.word: r.stem for r in morphology.stems(words).collect()} == STEMS


@pytest.fixture(scope="module")
def lexicon(spark):
    return morphology.Lexicon(
        spark.createDataFrame([("dog", "n"), ("wolf", "n"), ("goose", "n"), ("run", "v"), ("bad", "a")], "lemma string, pos string"),
        spark.createDataFrame([("geese", "n", "goose"), ("ran", "v", "run"), ("worse", "a", "bad")], "word string, pos string, lemma string"),
        spark.createDataFrame([("ran", "VBD"), ("worse", "JJR"), ("dogs", "NNS")], "word string, tag string"))


def test_noun_lemmas(spark, lexicon):
    expected = {"dogs": "dog", "wolves": "wolf", "geese": "goose", "ran": "ran", "zorbs": "zorbs"}
    words = spark.createDataFrame([(w,) for w in expected], "word string")
    assert {r.word: r.lemma for r in morphology.lemmatize_as(words, lexicon).collect()} == expected


def test_tags(spark, lexicon):
    words = spark.createDataFrame([("ran",), ("worse",), ("zorbs",)], "word string")
    assert {tuple(r) for r in morphology.pos_tags(words, lexicon.tags).collect()} == {
        ("ran", "VBD", "v"), ("worse", "JJR", "a"), ("zorbs", "NN", "n")}


@pytest.mark.parametrize("block", [1, 2000])
def test_cleaned_texts(spark, lexicon, monkeypatch, block):
    monkeypatch.setattr(morphology, "BLOCK_TEXTS", block)
    rows = [(1, "Dogs ran, DOGS ran worse"), (2, ""), (3, None), (3, None), (4, "wolves"), (4, "geese"), (None, "dogs " * 50_000)]
    docs = spark.createDataFrame(rows, "id long, review string").selectExpr("*", "7 as word", "8 as value").repartition(3)
    stems = [(r.id, r.text) for r in morphology.clean_stem(docs, "review", ["worse"]).collect()]
    lemmas = [(r.id, r.text) for r in morphology.clean_lemma(docs, "review", [], lexicon).collect()]
    long = (None, " ".join(["dog"] * 50_000))
    assert sorted(stems, key=str) == sorted([(1, "dog ran dog ran"), (2, ""), (3, None), (3, None), (4, "wolv"), (4, "gees"), long], key=str)
    assert sorted(lemmas, key=str) == sorted([(1, "dog run dog run bad"), (2, ""), (3, None), (3, None), (4, "wolf"), (4, "goose"), long], key=str)
    assert morphology.clean_stem(docs.where("id in (2, 3)"), "review", []).count() == 3
    assert morphology.clean_lemma(docs.where("false"), "review", [], lexicon).collect() == []


def test_hash_has_the_published_values():
    assert murmur3_32(b"") == 0
    assert murmur3_32(b"hello") == 0x248BFA47
    assert murmur3_32(b"The quick brown fox jumps over the lazy dog") == 0x2E4FF723

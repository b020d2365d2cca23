"""Stemming, part-of-speech tags and lemmas as Spark jobs over distinct words.

A corpus has far fewer distinct words than word occurrences, so every
per-word computation (Porter stem, tag lookup, lemma search) runs once per
distinct word and goes back to the texts as one word list per block of them. Lexicon
tables are caller-supplied DataFrames; Spark picks broadcast or shuffle joins
from their measured size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsift.functions import porter
from reelsift.functions import text as tx
from reelsift.session import new_run_dir

BLOCK_TEXTS = 2000  # texts that share one list of words

NOUN, VERB, ADJECTIVE, ADVERB = "n", "v", "a", "r"
DEFAULT_TAG = "NN"

# Detachment rules per part of speech (suffix -> replacement), in order.
RULES = {
    NOUN: [("s", ""), ("ses", "s"), ("ves", "f"), ("xes", "x"), ("zes", "z"), ("ches", "ch"), ("shes", "sh"),
           ("men", "man"), ("ies", "y")],
    VERB: [("s", ""), ("ies", "y"), ("es", "e"), ("es", ""), ("ed", "e"), ("ed", ""), ("ing", "e"), ("ing", "")],
    ADJECTIVE: [("er", ""), ("est", ""), ("er", "e"), ("est", "e")],
    ADVERB: [],
}


@dataclass
class Lexicon:
    """Lemmatizer and tagger tables: lemmas(lemma, pos), exceptions(word, pos, lemma), tags(word, tag)."""

    lemmas: DataFrame
    exceptions: DataFrame
    tags: DataFrame


def tag_to_pos(tag: Column) -> Column:
    """Treebank tag to lemmatizer class by first letter: J a, V v, R r, else n."""
    return (F.when(tag.startswith("J"), F.lit(ADJECTIVE)).when(tag.startswith("V"), F.lit(VERB))
            .when(tag.startswith("R"), F.lit(ADVERB)).otherwise(F.lit(NOUN)))


def stems(words: DataFrame, word_col: str = "word") -> DataFrame:
    """(word, stem) for a table of distinct words."""
    return porter.stem_words(words.select(F.col(word_col).alias("word")), "word", "stem")


def pos_tags(words: DataFrame, tags: DataFrame, word_col: str = "word") -> DataFrame:
    """(word, tag, pos): lexicon tag, NN when unknown; context is ignored."""
    t = tags.select(F.col("word").alias("_tw"), "tag").dropDuplicates(["_tw"])
    w = words.select(F.col(word_col).alias("word"))
    joined = w.join(t, w["word"] == t["_tw"], "left").select("word", F.coalesce("tag", F.lit(DEFAULT_TAG)).alias("tag"))
    return joined.withColumn("pos", tag_to_pos(F.col("tag")))


def _rule_candidates(word: Column, pos: Column) -> Column:
    """Array of struct(cand, ord) from the detachment rules of the word's pos."""
    items = []
    for p, rules in RULES.items():
        for i, (suffix, repl) in enumerate(rules):
            cand = F.concat(F.expr(f"substring(word, 1, length(word) - {len(suffix)})"), F.lit(repl))
            items.append(
                F.when((pos == p) & word.endswith(suffix) & (F.length(word) > len(suffix) - 1),
                       F.struct(cand.alias("cand"), F.lit(i + 1).alias("ord")))
            )
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def lemmatize(pairs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """(word, pos, lemma) for distinct (word, pos) pairs.

    Candidates: the word, then its exception lemmas for that pos if it has
    any, else one candidate per matching rule. The shortest candidate listed
    in the lemma table for that pos wins (earlier candidate on ties); with
    none, the word itself.
    """
    pairs = pairs.select("word", "pos")
    exc = lexicon.exceptions.select("word", "pos", "lemma").distinct()
    exc_ranked = exc.groupBy("word", "pos").agg(F.array_sort(F.collect_list("lemma")).alias("_lemmas"))
    with_exc = pairs.join(exc_ranked, ["word", "pos"], "left")
    own = F.array(F.struct(F.col("word").alias("cand"), F.lit(0).alias("ord")))
    from_exc = F.transform(F.col("_lemmas"), lambda l, i: F.struct(l.alias("cand"), (i + 1).alias("ord")))
    cands = F.when(F.col("_lemmas").isNotNull(), F.concat(own, from_exc)).otherwise(
        F.concat(own, _rule_candidates(F.col("word"), F.col("pos"))))
    exploded = with_exc.select("word", "pos", F.explode(cands).alias("c")).select(
        "word", "pos", F.col("c.cand").alias("cand"), F.col("c.ord").alias("ord"))
    known = lexicon.lemmas.select(F.col("lemma").alias("cand"), "pos").distinct()
    kept = exploded.join(known, ["cand", "pos"], "left_semi")
    best = kept.groupBy("word", "pos").agg(
        F.min(F.struct(F.length("cand").alias("len"), F.col("ord"), F.col("cand"))).alias("b"))
    return pairs.join(best, ["word", "pos"], "left").select(
        "word", "pos", F.coalesce(F.col("b.cand"), F.col("word")).alias("lemma"))


def lemmatize_as(words: DataFrame, lexicon: Lexicon, pos: str = NOUN, word_col: str = "word") -> DataFrame:
    """(word, lemma) with every word taken as the given part of speech."""
    pairs = words.select(F.col(word_col).alias("word"), F.lit(pos).alias("pos"))
    return lemmatize(pairs, lexicon).select("word", "lemma")


# ------------------------------------------------------------ document level


def replace_words(docs: DataFrame, text_col: str, tokens: Column, values: Callable[[DataFrame], DataFrame], out_col: str) -> DataFrame:
    """docs plus ``out_col``: each text's tokens replaced by their word's value, joined by blanks.

    ``values`` maps a table of distinct words to (word, value). Texts are cut into
    blocks, and each block gets the values of its own distinct words, so a word in
    every text is sent once a block and not once an occurrence. A text without
    tokens gives '' and a null text null.
    """
    kept = [F.col(c) for c in docs.columns if c != out_col]
    found = F.when(F.col(text_col).isNotNull(), F.coalesce(tokens, F.array().cast("array<string>")))
    path = new_run_dir(docs.sparkSession, "tokens")
    # The blocks follow the order of rows, which only a written table keeps.
    docs.select(*kept, found.alias("_tokens"), F.expr(f"monotonically_increasing_id() div {BLOCK_TEXTS}").alias("_block")).write.parquet(path)
    blocks = docs.sparkSession.read.parquet(path)
    words = blocks.select("_block", F.explode("_tokens").alias("word")).distinct()
    listed = words.join(values(words.select("word").distinct()), "word").select(F.col("_block").alias("_of"), "word", "value")

    def fill(texts: pa.Table, known: pa.Table) -> pa.Table:
        lists = texts["_tokens"].combine_chunks()
        ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
        new = pa.nulls(0, pa.string())
        if known.num_rows:
            new = known["value"].combine_chunks().take(pc.index_in(lists.flatten(), known["word"].combine_chunks()))
        replaced = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), new, mask=pc.is_null(lists))
        return texts.drop_columns(["_tokens", "_block"]).append_column(out_col, pc.binary_join(replaced, " "))

    schema = blocks.drop("_tokens", "_block").schema.add(out_col, "string")
    return blocks.groupBy("_block").cogroup(listed.groupBy("_of")).applyInArrow(fill, schema)


def clean_stem(docs: DataFrame, text_col: str, stop, out_col: str = "text") -> DataFrame:
    """Preset ``stem``: basic cleaning, then the Porter stem of each token."""
    return replace_words(docs, text_col, tx.clean_basic_tokens(F.col(text_col), stop),
                         lambda words: stems(words).withColumnRenamed("stem", "value"), out_col)


def clean_lemma(docs: DataFrame, text_col: str, stop, lexicon: Lexicon, out_col: str = "text") -> DataFrame:
    """Preset ``lemma``: basic cleaning, tag each token, lemmatize by its tag."""

    def lemmas(words: DataFrame) -> DataFrame:
        return lemmatize(pos_tags(words, lexicon.tags), lexicon).select("word", F.col("lemma").alias("value"))

    return replace_words(docs, text_col, tx.clean_basic_tokens(F.col(text_col), stop), lemmas, out_col)

"""Language-model scores of texts by context-tree weighting over bytes.

A text is scored as its lower-cased words with single spaces between them and
an end mark. Every byte is eight binary decisions, and every decision is
predicted after 0 to 5 preceding bytes. At each context the
Krichevsky-Trofimov estimate from its own counts is mixed with what the longer
contexts say, in proportion to how well each codes the training text.

Preceding bytes are told apart by 32 classes (letters each have one). The tree
has every context that occurs in the training text, however rare, and stays a
table: contexts that share their NEAR nearest bytes are mixed in one task, and
only contexts of up to NEAR bytes, whose number is fixed, come to the driver.
Texts are scored in blocks. The distinct bytes and contexts of a block are
looked up by shuffle, and so are its distinct words for the unigram base score.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsift.llm import text_bytes
from reelsift.llm.tables import shuffle_partitions, stored, stored_by

DEPTH = 5
CLASSES = 32
NEAR = 2
NEAR_CONTEXTS = CLASSES**NEAR
BLOCK_WORDS = 4 << 20
BLOCK_BYTES = 8 << 20
SLICE_BYTES = 1 << 20  # every byte takes some tens of bytes while its slice is coded
LOOKUP_BLOCKS = 256  # blocks that one task looks up; more share the tree among several
END = 10

# Classes of a preceding byte: a-z, white space, digits, other ASCII, then
# continuation bytes of a character in two halves and its first byte.
CLASS = np.full(256, 28, np.int32)
CLASS[97:123] = np.arange(26)
CLASS[text_bytes.WHITE_SPACE] = 26
CLASS[48:58] = 27
CLASS[128:160], CLASS[160:192], CLASS[192:] = 29, 30, 31


def laid_out(texts: text_bytes.Texts, found: text_bytes.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes to code with DEPTH end marks before each text; where the scored ones are; each text's bounds among those."""
    keep = ~text_bytes.WHITE_SPACE[texts.data]
    later = np.ones(len(found.starts), bool)
    later[found.bounds[:-1][found.bounds[:-1] < found.bounds[1:]]] = False
    keep[found.starts[later] - 1] = True  # one space before every word but a text's first
    before = np.concatenate([[0], np.cumsum(keep)])[texts.offsets]
    n = len(texts)
    data = np.full(before[-1] + DEPTH * (n + 1), END, np.uint8)
    kept = texts.data[keep]
    scored = np.arange(before[-1] + n) + np.repeat(DEPTH + (DEPTH - 1) * np.arange(n), np.diff(before) + 1)
    last = before[1:] + np.arange(n)  # the end marks among the scored bytes
    inner = np.ones(len(scored), bool)
    inner[last] = False
    data[scored[inner]] = np.where(text_bytes.WHITE_SPACE[kept], 32, text_bytes.LOWER[kept])
    return data, scored, np.concatenate([[0], last + 1])


def codes(data: np.ndarray) -> np.ndarray:
    """Every byte from place DEPTH on with the classes of the DEPTH before it: the nearest highest, the byte lowest."""
    kinds, code = CLASS[data].astype(np.int64), data[DEPTH:].astype(np.int64)
    for k in range(1, DEPTH + 1):
        code |= kinds[DEPTH - k:len(kinds) - k] << (8 + 5 * (DEPTH - k))
    return code


def distinct(code: np.ndarray) -> np.ndarray:
    """The distinct codes in order; sorting is faster here than the hash table of ``np.unique``."""
    code = np.sort(code)
    return code[np.concatenate([[True], code[1:] != code[:-1]])] if len(code) else code


def finder(code: np.ndarray, scores: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Looks up the scores of codes that are all in the list ``code``: by hash, or by search where a slot has several."""
    bits = max(len(code), 1).bit_length() + 3
    slot = lambda x: ((x.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).view(np.int64)
    own, table = slot(code), np.zeros(1 << bits, np.float32)
    table[own] = scores
    table[own[np.bincount(own, minlength=1 << bits)[own] > 1]] = np.nan

    def find(asked: np.ndarray) -> np.ndarray:
        found = table[slot(asked)]
        shared = np.flatnonzero(np.isnan(found))
        found[shared] = scores[np.searchsorted(code, asked[shared])]
        return found

    return find


def near(code):
    """The number of the context of NEAR bytes in a code."""
    return code >> (8 + 5 * (DEPTH - NEAR))


def byte_counts(docs: DataFrame, text_col: str) -> DataFrame:
    """(near, code, n): how often each byte follows each context of DEPTH classes."""

    def count(batches):
        for batch in batches:
            found, counts = [], []
            for part in text_bytes.slices(batch.column(0), SLICE_BYTES):
                data, scored, _ = laid_out(part, text_bytes.words(part))
                some = np.unique(codes(data)[scored - DEPTH], return_counts=True)
                found.append(some[0])
                counts.append(some[1])
            if found:
                code, at = np.unique(np.concatenate(found), return_inverse=True)
                n = np.bincount(at, np.concatenate(counts)).astype(np.int64)
                for i in range(0, len(code), 100_000):
                    yield pa.record_batch({"code": pa.array(code[i:i + 100_000]), "n": pa.array(n[i:i + 100_000])})

    counted = docs.select(text_col).mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    return counted.select(F.shiftright("code", 8 + 5 * (DEPTH - NEAR)).cast("int").alias("near"), "code", "n")


@dataclass
class Level:
    """Decisions after contexts of one length.

    A decision is one of the 255 that tell bytes apart, by the bits before it;
    ``at`` has its number and then the context's classes, the nearest first.
    """

    at: np.ndarray     # in order
    zeros: np.ndarray
    ones: np.ndarray
    mixed: np.ndarray  # log probability of the outcomes, mixed over this and all longer contexts
    share: np.ndarray  # of this context's own estimate in that

    @property
    def one(self) -> np.ndarray:
        return (self.ones + 0.5) / (self.zeros + self.ones + 1)


def _longest(code: np.ndarray, n: np.ndarray) -> Level:
    """The decisions that counted bytes stand for, after contexts of DEPTH bytes."""
    byte, context = code & 255, code >> 8
    at = np.concatenate([((256 | byte) >> (8 - bit) << 5 * DEPTH) | context for bit in range(8)])
    at, place = np.unique(at, return_inverse=True)
    ones = np.bincount(place, np.concatenate([n * (byte >> (7 - bit) & 1) for bit in range(8)]), len(at))
    zeros = np.bincount(place, np.tile(n, 8), len(at)) - ones
    return Level(at, zeros, ones, _log_estimate(zeros, ones), np.ones(len(at)))


def _shorter(longer: Level) -> Level:
    """The same decisions after contexts without their farthest byte."""
    at, place = np.unique(longer.at >> 5, return_inverse=True)
    zeros, ones, below = (np.bincount(place, x, len(at)) for x in (longer.zeros, longer.ones, longer.mixed))
    own = _log_estimate(zeros, ones)
    mixed = np.logaddexp(own, below) - math.log(2)
    return Level(at, zeros, ones, mixed, np.exp(own - math.log(2) - mixed))


def _down_to(longest: Level, steps: int) -> list[Level]:
    """The level and those of the next ``steps`` shorter lengths, the shortest first."""
    levels = [longest]
    for _ in range(steps):
        levels.insert(0, _shorter(levels[0]))
    return levels


def _weighed(levels: list[Level], known: np.ndarray, left: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each level, what shorter contexts add to the chance of a one, and the weight they leave."""
    out = [(known, left)]
    for shorter, longer in zip(levels, levels[1:]):
        parent = np.searchsorted(shorter.at, longer.at >> 5)
        known, left = (known + left * shorter.share * shorter.one)[parent], (left * (1 - shorter.share))[parent]
        out.append((known, left))
    return out


@dataclass
class Root:
    """The tree's contexts of up to NEAR bytes, with what ``_weighed`` finds for them."""

    levels: list[Level]
    weighed: list[tuple[np.ndarray, np.ndarray]]

    def log10(self, code: np.ndarray, n: np.ndarray, asked: np.ndarray) -> np.ndarray:
        """The log10 probability of each asked byte after its context.

        ``code`` and ``n`` are all counts of the contexts with the same NEAR nearest
        bytes. Each decision is predicted after the longest context it was seen in.
        """
        levels = _down_to(_longest(code, n), DEPTH - NEAR)
        here = np.searchsorted(self.levels[-1].at, levels[0].at)
        weighed = self.weighed[:-1] + _weighed(levels, *(x[here] for x in self.weighed[-1]))
        levels = self.levels[:-1] + levels
        chances = [known + left * level.one for level, (known, left) in zip(levels, weighed)]
        byte, context, total = asked & 255, asked >> 8, np.zeros(len(asked))
        for bit in range(8):
            at, one = ((256 | byte) >> (8 - bit) << 5 * DEPTH) | context, np.full(len(asked), 0.5)
            todo = np.arange(len(asked))
            for depth in range(DEPTH, -1, -1):
                level = levels[depth].at
                if not len(level):
                    continue
                wanted = at[todo] >> 5 * (DEPTH - depth)
                place = np.minimum(np.searchsorted(level, wanted), len(level) - 1)
                seen = level[place] == wanted
                one[todo[seen]] = chances[depth][place[seen]]
                todo = todo[~seen]
            total += np.log10(np.where(byte >> (7 - bit) & 1, one, 1 - one))
        return total


def grown(counts: DataFrame) -> Root:
    """The root of the context tree of a count table."""

    def mix(group: pa.Table) -> pa.Table:
        level = _down_to(_longest(group["code"].to_numpy(), group["n"].to_numpy()), DEPTH - NEAR)[0]
        return pa.table({name: getattr(level, name) for name in ("at", "zeros", "ones", "mixed", "share")})

    rows = counts.groupBy("near").applyInArrow(mix, "at long, zeros double, ones double, mixed double, share double").toArrow().sort_by("at")
    levels = _down_to(Level(*(rows[name].to_numpy() for name in ("at", "zeros", "ones", "mixed", "share"))), NEAR)
    return Root(levels, _weighed(levels, np.zeros(len(levels[0].at)), np.ones(len(levels[0].at))))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after eight steps of the recurrence; exact to about 1e-12."""
    steps = np.ones_like(x)
    for k in range(8):
        steps *= x + k
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - np.log(steps)


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The log probability that Krichevsky-Trofimov estimates give all of a context's decisions."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - math.log(math.pi)


def scored(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every row under models learned from the rows where ``train`` is true.

    Returns for every input row: ``id``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (smoothed
    unigram log10 probability of the tokens) and ``score`` (context-tree log10
    probability of the text). Null and empty texts have only the end token.
    Without training rows every byte is equally likely and no token is known.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    byte_table = stored(byte_counts(rows.where("train"), "text"), "byte-counts")
    root = spark.sparkContext.broadcast(grown(byte_table))
    buckets = shuffle_partitions(docs)

    def pack(batches):
        """Gather texts in blocks, list each block's distinct codes, and replace its words by places in a list of distinct hashes."""
        task, blocks = TaskContext.get().partitionId() << 32, 0
        held, n_words, n_bytes = [], 0, 0

        def block():
            ids, trained, data, sizes, code, counts, hashes = zip(*held)
            counts, hashes, trained = np.concatenate(counts), np.concatenate(hashes), np.concatenate(trained)
            words, at = np.unique(hashes, return_inverse=True)
            seen = np.bincount(at, np.repeat(trained, counts), len(words)).astype(np.int64)
            cuts = np.searchsorted(words >> np.uint64(32), (np.arange(buckets) << 32) // buckets)
            code = distinct(np.concatenate(code))
            split = lambda x, cuts: pa.ListArray.from_arrays(pa.array([0, len(cuts)], pa.int32()), pa.ListArray.from_arrays(
                pa.array(np.append(cuts, len(x)).astype(np.int32)), pa.array(x.view(np.int64))))
            one = lambda x, kind: pa.array([x], pa.list_(kind))
            return pa.record_batch({
                "block": pa.array([task + blocks]), "ids": one(pa.concat_arrays(ids), pa.int64()),
                "data": pa.array([np.concatenate(data).tobytes()], pa.binary()), "sizes": one(np.concatenate(sizes).astype(np.int32), pa.int32()),
                "codes": split(code, np.searchsorted(near(code), np.arange(NEAR_CONTEXTS))), "counts": one(counts.astype(np.int32), pa.int32()),
                "at": one(at.astype(np.int32), pa.int32()), "words": split(words, cuts), "seen": split(seen, cuts)})

        for batch in batches:
            for part in text_bytes.slices(batch.column(1), SLICE_BYTES):
                found = text_bytes.words(part)
                data, _, bounds = laid_out(part, found)
                held.append((batch.column(0).slice(part.first, len(part)),
                             batch.column(2).slice(part.first, len(part)).to_numpy(zero_copy_only=False).astype(float),
                             data[DEPTH:], np.diff(bounds), distinct(codes(data)), np.diff(found.bounds), text_bytes.word_hashes(part, found)))
                n_words, n_bytes = n_words + len(found.starts), n_bytes + len(data)
                if n_words >= BLOCK_WORDS or n_bytes >= BLOCK_BYTES:
                    yield block()
                    held, n_words, n_bytes, blocks = [], 0, 0, blocks + 1
        if held:
            yield block()

    blocks = stored_by(rows.mapInArrow(
        pack, "block long, ids array<long>, data binary, sizes array<int>, codes array<array<long>>, counts array<int>, at array<int>, "
              "words array<array<long>>, seen array<array<long>>"), "block", "lm_blocks")

    def look_up(counted: pa.Table, asked: pa.Table) -> pa.Table:
        """The log10 probability of each block's codes."""
        lists = asked["codes"].combine_chunks()
        code, at = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        found = root.value.log10(counted["code"].to_numpy(), counted["n"].to_numpy(), code).astype(np.float32)
        bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]).astype(np.int32)
        return pa.table({"block": asked["block"], "bucket": asked["near"], "scores": pa.ListArray.from_arrays(pa.array(bounds), pa.array(found[at]))})

    parts = blocks.count() // LOOKUP_BLOCKS + 1
    asked = blocks.select("block", F.posexplode("codes").alias("near", "codes")).where(F.size("codes") > 0).withColumn(
        "part", F.pmod(F.xxhash64("block"), F.lit(parts)).cast("int"))
    everywhere = byte_table.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    byte_scores = everywhere.groupBy("near", "part").cogroup(asked.groupBy("near", "part")).applyInArrow(
        look_up, "block long, bucket int, scores array<float>")

    def total(group: pa.Table) -> pa.Table:
        """Add up each word's training counts over all blocks and return the sums to every block."""
        lists = group["words"].combine_chunks()
        words, at = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        sums = np.bincount(at, group["seen"].combine_chunks().flatten().to_numpy(), len(words)).astype(np.int64)
        bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]).astype(np.int32)
        first = np.arange(len(lists)) == 0
        return pa.table({"block": group["block"], "bucket": group["bucket"],
                         "sums": pa.ListArray.from_arrays(pa.array(bounds), pa.array(sums[at])),
                         "distinct": pa.array(np.where(first, (sums > 0).sum(), 0)), "tokens": pa.array(np.where(first, sums.sum(), 0))})

    lists = blocks.select("block", F.posexplode(F.arrays_zip("words", "seen")).alias("bucket", "part")).select(
        "block", "bucket", "part.words", "part.seen").where(F.size("words") > 0)
    sums = stored(lists.groupBy("bucket").applyInArrow(
        total, "block long, bucket int, sums array<long>, distinct long, tokens long"), "word-counts")
    found = sums.agg(F.sum("distinct").alias("words"), F.sum("tokens").alias("tokens")).first()
    ends = rows.where("train").count()
    n, v = (found.tokens or 0) + ends, (found.words or 0) + (ends > 0)

    def chance(c):
        return np.log10((c + 0.1) / (n + 0.1 * (v + 1)))

    def text_scores(data: np.ndarray, sizes: np.ndarray, code: np.ndarray, scores: np.ndarray) -> np.ndarray:
        data, total, find = np.concatenate([np.full(DEPTH, END, np.uint8), data]), np.zeros(len(data) + 1), finder(code, scores)
        for i in range(0, len(data) - DEPTH, SLICE_BYTES):
            part = codes(data[i:i + DEPTH + SLICE_BYTES])
            total[i + 1:i + 1 + len(part)] = find(part)
        np.cumsum(total, out=total)
        starts = np.cumsum(sizes + DEPTH - 1) - (sizes + DEPTH - 1)
        return total[starts + sizes] - total[starts]

    def finish(block: pa.Table, found: pa.Table) -> pa.Table:
        flat = lambda t, name: t[name].combine_chunks().flatten().to_numpy()
        found = found.sort_by("bucket")
        counts, at = flat(found, "sums"), flat(block, "at")
        bounds = np.concatenate([[0], np.cumsum(flat(block, "counts"), dtype=np.int64)])
        return pa.table({
            "id": block["ids"].combine_chunks().flatten(), "n_tokens": pa.array(np.diff(bounds) + 1),
            "n_known": pa.array((text_bytes.sums_by_text((counts > 0)[at], bounds) + (ends > 0)).astype(np.int64)),
            "train_tokens": pa.array(np.full(len(bounds) - 1, n)),
            "base_score": pa.array(text_bytes.sums_by_text(chance(counts)[at], bounds) + chance(ends)),
            "score": pa.array(text_scores(
                np.frombuffer(block["data"][0].as_buffer(), np.uint8), flat(block, "sizes").astype(np.int64),
                block["codes"].combine_chunks().flatten().flatten().to_numpy(), flat(found, "scores")))})

    found_for = sums.select("block", "bucket", "sums").unionByName(byte_scores, allowMissingColumns=True)
    return blocks.select("block", "ids", "data", "sizes", "codes", "counts", "at").groupBy("block").cogroup(
        found_for.groupBy("block")).applyInArrow(
        finish, "id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")

"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A signature has PLACES b-bit values, the lowest bits of one minimum for each of
so many hash functions. Two sets of similarity 0.8 differ in a fifth of the
places on average and in more than MOST_ERRORS almost never. Signatures are
cut into so many chunks that any two within MOST_ERRORS have a chunk with at
most CHUNK_ERRORS errors; a document is indexed under each chunk with every
choice of so many places left out, so the two surely meet under a common key.
Signatures that meet and are close are linked, the links' components are split
by exact comparison of full shingle sets, and copies are never compared:
documents with equal sets are one class from the start.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.llm import text_bytes
from reelsift.llm.components import components
from reelsift.llm.tables import in_block_pairs, shuffle_partitions, stored

PLACES = 40
BITS = 16
MOST_ERRORS = 17   # at similarity 0.8, three pairs in 10,000 differ in more places
CHUNK_ERRORS = 1
BUCKET_MEMBERS = 4000
CLUSTER_MEMBERS = 4000


def chunk_keys() -> list[list[int]]:
    """The places under which signatures are indexed: every chunk with every choice of CHUNK_ERRORS places left out."""
    chunks = np.array_split(np.arange(PLACES), MOST_ERRORS // (CHUNK_ERRORS + 1) + 1)
    return [list(kept) for c in chunks for kept in combinations(c.tolist(), len(c) - CHUNK_ERRORS)]


def shingle_sets(texts: text_bytes.Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashed word shingles, sorted, end to end, and their bounds by text.

    A text with fewer words than a shingle has all its words as one; one
    without words has none.
    """
    found = text_bytes.words(texts)
    hashes, counts = text_bytes.word_hashes(texts, found), np.diff(found.bounds)
    n = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    owner = np.repeat(np.arange(len(n)), n)
    at = found.bounds[:-1][owner] + np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
    value = np.zeros(len(owner), np.uint64)
    for k in range(size):
        inside = at + k < found.bounds[1:][owner]
        word = hashes[np.minimum(at + k, max(len(hashes) - 1, 0))] if len(hashes) else value
        value = np.where(inside, text_bytes.mix(value * np.uint64(31) + word + np.uint64(k + 1)), value)
    order = np.lexsort((value, owner))
    value = value[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[new], np.searchsorted(owner[new], np.arange(len(n) + 1))


@lru_cache(maxsize=1)
def _functions() -> np.ndarray:
    return np.random.default_rng(11).integers(1, 1 << 62, PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """texts x PLACES of BITS-bit minima (all texts must have a shingle)."""
    out = np.empty((len(bounds) - 1, PLACES), np.uint16)
    for i, odd in enumerate(_functions()):
        least = np.minimum.reduceat(values * odd, bounds[:-1])
        out[:, i] = (text_bytes.mix(least) & np.uint64((1 << BITS) - 1)).astype(np.uint16)
    return out


def _signed(docs: DataFrame, size: int) -> DataFrame:
    """(id, n_shingles, h1, h2, signature): two hashes of the whole set, and its signature; null without shingles."""

    def sign(batches):
        for batch in batches:
            for part in text_bytes.slices(batch.column(1)):
                values, bounds = shingle_sets(part, size)
                n = np.diff(bounds)
                some = n > 0
                packed, sums = [None] * len(n), np.zeros((2, len(n)), np.uint64)
                if some.any():
                    starts = bounds[:-1][some]
                    rows = signatures(values, np.append(starts, len(values)))
                    for i, row in zip(np.flatnonzero(some), rows):
                        packed[i] = row.tobytes()
                    for k in range(2):
                        sums[k, some] = np.add.reduceat(text_bytes.mix(values + np.uint64(k)), starts)
                yield pa.record_batch({
                    "id": batch.column(0).slice(part.first, len(part)), "n_shingles": pa.array(n.astype(np.int64)),
                    "h1": pa.array(sums[0].view(np.int64)), "h2": pa.array(sums[1].view(np.int64)), "signature": pa.array(packed, pa.binary())})

    return docs.mapInArrow(sign, "id long, n_shingles long, h1 long, h2 long, signature binary")


def _indexed(classes: DataFrame) -> DataFrame:
    """(key, id, signature): each class under all its chunk keys.

    Only the low byte of each place goes along. Signatures can look closer by it, never
    farther, so no pair is lost, and half as much is shuffled; full sets are compared later anyway.
    """

    def index(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 2000):
                ids, packed = batch.column(0).slice(first, 2000), batch.column(1).slice(first, 2000)
                rows = np.frombuffer(b"".join(packed.to_pylist()), np.uint16).reshape(-1, PLACES).astype(np.uint64)
                keys = []
                for i, places in enumerate(chunk_keys()):
                    key = np.full(len(rows), i + 1, np.uint64)
                    for p in places:
                        key = text_bytes.mix(key * np.uint64(1 << BITS) + rows[:, p])
                    keys.append(key.view(np.int64))
                which = pa.array(np.tile(np.arange(len(rows)), len(keys)))
                low = pa.array([row.tobytes() for row in rows.astype(np.uint8)], pa.binary())
                yield pa.record_batch({"key": pa.array(np.concatenate(keys)), "id": ids.take(which), "signature": low.take(which)})

    return classes.select("id", "signature").mapInArrow(index, "key long, id long, signature binary")


def _spread(n: int, close) -> list[tuple[int, int]]:
    """Links that connect all of 0..n-1 that are connected by ``close(i, others)``, without looking at all pairs."""
    links, left = [], np.arange(n)
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            i = queue.pop()
            near = close(i, left)
            links += [(i, j) for j in left[near].tolist()]
            queue += left[near].tolist()
            left = left[~near]
    return links


def _close_signatures(indexed: DataFrame) -> DataFrame:
    """Links (a, b) between classes that share a key and differ in at most MOST_ERRORS places.

    Rows come sorted by key. Only links that connect a bucket's close members are made.
    """

    def link(batches):
        held = None

        def linked(table):
            keys = np.stack([table[c].to_numpy() for c in ("key", "_lo", "_hi")])
            ids = table["id"].to_numpy()
            rows = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, PLACES)
            cuts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(0)))
            sizes = np.diff(np.append(cuts, len(ids)))
            two = cuts[sizes == 2]  # most buckets
            near = (rows[two] != rows[two + 1]).sum(1) <= MOST_ERRORS
            a, b = [ids[two[near]]], [ids[two[near] + 1]]
            for start, n in zip(cuts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
                own = rows[start:start + n]
                found = np.array(_spread(n, lambda i, others: (own[others] != own[i]).sum(1) <= MOST_ERRORS), np.int64).reshape(-1, 2)
                a.append(ids[start + found[:, 0]])
                b.append(ids[start + found[:, 1]])
            found = np.unique(np.stack([np.concatenate(a), np.concatenate(b)]), axis=1)
            return pa.record_batch({"a": pa.array(found[0]), "b": pa.array(found[1])})

        for batch in batches:  # a bucket may go on in the next batch, so the last one waits
            table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            if not table.num_rows:
                continue
            keys = np.stack([table[c].to_numpy() for c in ("key", "_lo", "_hi")])
            other = np.flatnonzero((keys != keys[:, -1:]).any(0))
            cut = int(other[-1]) + 1 if len(other) else 0
            if cut:
                yield linked(table.slice(0, cut))
            held = table.slice(cut)
        if held is not None and held.num_rows:
            yield linked(held)

    spread = in_block_pairs(indexed, "key", "id", BUCKET_MEMBERS)
    placed = spread.repartition(shuffle_partitions(indexed), "key", "_lo", "_hi").sortWithinPartitions("key", "_lo", "_hi")
    return placed.select("key", "_lo", "_hi", "id", "signature").mapInArrow(link, "a long, b long").distinct()


def _exact_links(docs: DataFrame, clusters: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between members of a cluster whose full sets are similar enough."""

    def sets(batches):
        for batch in batches:
            for part in text_bytes.slices(batch.column(1)):
                values, bounds = shingle_sets(part, size)
                cut = lambda c: batch.column(c).slice(part.first, len(part))
                yield pa.record_batch({"id": cut(0), "cluster": cut(2), "shingles": pa.ListArray.from_arrays(
                    pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))})

    def compare(group: pa.Table) -> pa.Table:
        ids, lists = group["id"].to_numpy(), group["shingles"].combine_chunks()
        n = lists.value_lengths().to_numpy().astype(np.int64)
        bounds = np.concatenate([[0], np.cumsum(n)])
        _, shingle = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        order = np.argsort(shingle, kind="stable")
        holder = np.repeat(np.arange(len(n)), n)[order]  # the members that hold each shingle
        starts = np.concatenate([[0], np.cumsum(np.bincount(shingle, minlength=1))])

        def similar(i, others):
            own = shingle[bounds[i]:bounds[i + 1]]
            sizes = starts[own + 1] - starts[own]
            at = np.repeat(starts[own] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
            common = np.bincount(holder[at], minlength=len(n))[others]
            return 100 * common >= percent * (n[i] + n[others] - common)

        found = np.array(_spread(len(n), similar), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[found[:, 0]], "b": ids[found[:, 1]]})

    members = docs.join(clusters, F.col("id") == F.col("node")).select("id", "text", F.col("component").alias("cluster"))
    spread = in_block_pairs(members.mapInArrow(sets, "id long, cluster long, shingles array<long>"), "cluster", "id", CLUSTER_MEMBERS)
    return spread.groupBy("cluster", "_lo", "_hi").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicates of every document.

    Texts are sets of word shingles, A-Z lower-cased; two are linked when
    their intersection is at least ``percent`` of their union. Returns for every
    input row: ``id``, ``n_shingles`` and ``component``, the smallest id that links lead
    to. Texts without words and rows without an id have no links. Rows with one
    id are one document; its texts' links are joined.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stored(_signed(rows, shingle), "signatures")
    whole = signed.where("signature is not null and id is not null")
    classes = stored(whole.groupBy("h1", "h2").agg(F.min_by(F.struct("id", "signature"), "id").alias("first")).select(
        F.col("h1").alias("k1"), F.col("h2").alias("k2"), "first.*").withColumnRenamed("id", "class"), "classes")
    close = stored(_close_signatures(_indexed(classes.withColumnRenamed("class", "id"))), "close")
    # The clusters are written first: Spark then knows their size, and shuffles the texts only if they are many.
    clusters = stored(components(close), "near-clusters")
    links = stored(_exact_links(rows, clusters, shingle, percent), "near-links")
    groups = components(links)
    found = stored(classes.join(groups, F.col("class") == F.col("node"), "left").select(
        "k1", "k2", F.coalesce("component", "class").alias("component")), "groups")
    # A class is a row here however many copies it has, and its rows may be split over tasks.
    return signed.join(found, (F.col("h1") == F.col("k1")) & (F.col("h2") == F.col("k2")) & F.col("signature").isNotNull()
                       & F.col("id").isNotNull(), "left").select("id", "n_shingles", F.coalesce("component", "id").alias("component"))

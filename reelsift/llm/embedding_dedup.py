"""Near-duplicate embeddings by a forest of random-projection trees.

Every tree splits the vectors again and again by their projection on a random
direction, where few of them lie. Vectors close to a split go to both sides, and
every tree has its own directions, so close vectors share a leaf of some tree
almost surely. A node so dense that any split would cut through it stays whole. Vectors are compared exactly within leaves only.

Every length of vector has its own trees. Split points come from a bounded sample,
but every vector goes through the trees. A pair that shares several leaves
counts in the first of them; the leaves of linked vectors are found again for that.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.llm.components import components
from reelsift.llm.near_dedup import _spread
from reelsift.llm.tables import in_block_pairs, stored

TREES = 8
MARGIN = 0.5          # vectors this near a split go both ways, in standard deviations of a linked pair's gap
MOST_SPILL = 0.3      # a node with a larger share of its vectors near every split stays whole
LEAF_VECTORS = 500
GROUP_VECTORS = 1500  # larger leaves are compared in parts
SAMPLE_VECTORS = 20_000
NODE_SAMPLE = 64      # below so many sample vectors, deeper nodes share split points


@dataclass
class Forest:
    directions: np.ndarray          # tree x level x dimension
    splits: list[list[np.ndarray]]  # tree, level -> (node or its last sampled ancestor) x (low, high)

    def leaves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for every leaf that each row of ``x`` falls into, sorted."""
        rows, leaves = [], []
        for tree, (directions, levels) in enumerate(zip(self.directions, self.splits)):
            row, node = np.arange(len(x)), np.zeros(len(x), np.int64)
            for level, (direction, split) in enumerate(zip(directions, levels)):
                at = (x * direction).sum(axis=1)[row]  # unlike a matrix product, the same for a vector in any company
                low, high = split[node >> (level - (len(split).bit_length() - 1))].T
                left, right = at <= high, at >= low
                row, node = np.concatenate([row[left], row[right]]), np.concatenate([node[left] * 2, node[right] * 2 + 1])
            rows.append(row)
            leaves.append((x.shape[1] << 36) + (tree << 33) + node)
        row, leaf = np.concatenate(rows), np.concatenate(leaves)
        order = np.lexsort((leaf, row))
        return row[order], leaf[order]


def _split(at: np.ndarray, margin: float) -> tuple[float, float]:
    """The two ends of the emptiest margin near the middle; infinite where the node stays whole."""
    middle = np.quantile(at, np.linspace(0.3, 0.7, 9))
    order = np.sort(at)
    near = (np.searchsorted(order, middle + margin, "right") - np.searchsorted(order, middle - margin)) / len(at)
    best = int(near.argmin())
    return (middle[best] - margin, middle[best] + margin) if near[best] <= MOST_SPILL else (np.inf, np.inf)


def grow(sample: np.ndarray, n: int, cosine: float, seed: int = 3) -> Forest:
    """Trees deep enough for ``n`` vectors, with split points from a sample of them."""
    depth = max(0, math.ceil(math.log2(max(n, 1) / LEAF_VECTORS) * 1.2))
    directions = np.random.default_rng(seed).normal(size=(TREES if depth else 1, depth, sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    margin = MARGIN * math.sqrt((2 - 2 * cosine) / sample.shape[1])
    sampled = max(0, int(math.log2(max(len(sample), 1) / NODE_SAMPLE))) if len(sample) > NODE_SAMPLE else 0
    splits = []
    for tree in directions:
        nodes, levels = [sample], []
        for level, direction in enumerate(tree):
            at = [x @ direction for x in nodes]
            levels.append(np.array([_split(p, margin) for p in at]))
            if level < sampled:  # a side with too few sample vectors is split like the whole
                sides = [(x, x[p <= (low + high) / 2], x[p > (low + high) / 2]) for x, p, (low, high) in zip(nodes, at, levels[-1])]
                nodes = [side if len(side) >= 8 else x for x, *both in sides for side in both]
        splits.append(levels)
    return Forest(directions, splits)


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of unit length in double precision."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _forests(classes: DataFrame, cosine: float) -> dict[int, Forest]:
    """Trees for every length with more vectors than one leaf takes; a length's sample is held only while its trees grow."""
    forests = {}
    many = classes.groupBy(F.size("vector").alias("size")).count().where(F.col("count") > LEAF_VECTORS)
    for size, n in many.collect():
        chance = F.xxhash64("class", F.lit("sample")) / float(1 << 64) + 0.5
        drawn = classes.where((F.size("vector") == size) & (chance * n < SAMPLE_VECTORS)).select("class", "vector").toArrow()
        forests[size] = grow(_matrix(drawn.sort_by("class")["vector"].combine_chunks()), n, cosine)
    return forests


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """How many other vectors each vector is linked with, and the group that links lead to.

    Returns for every input row ``id``, ``n_links`` and ``component`` (the smallest id
    reachable). Vectors that are null, empty, zero or hold a null or non-finite component
    have no links, and vectors of different lengths none with each other. Equal vectors are one class,
    so a vector repeated in a large share of all rows is compared once.
    """
    v = F.col("vector")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = F.coalesce(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0), F.lit(False))
    keyed = stored(rows.withColumn("usable", usable & F.col("id").isNotNull()).withColumns(
        {"h1": F.xxhash64("vector"), "h2": F.xxhash64(F.lit("second"), "vector")}), "vectors")
    classes = stored(keyed.where("usable").groupBy("h1", "h2").agg(
        F.min_by(F.struct("id", "vector"), "id").alias("first"), F.count(F.lit(1)).alias("copies")).select(
        F.col("h1").alias("k1"), F.col("h2").alias("k2"), F.col("first.id").alias("class"), "first.vector", "copies"), "vector-classes")
    forests = vectors.sparkSession.sparkContext.broadcast(_forests(classes, cosine))

    def leaves(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (forests.value.get(x.shape[1]) or grow(x[:0], 0, cosine)).leaves(x)

    def route(batches):
        for batch in batches:
            sizes = pc.list_value_length(batch.column(1))
            for size in pc.unique(sizes):
                same = batch.filter(pc.equal(sizes, size))
                for first in range(0, same.num_rows, 1000):
                    part = same.slice(first, 1000)
                    row, leaf = leaves(_matrix(part.column(1)))
                    yield pa.record_batch({"leaf": pa.array(leaf), **{c: part.column(c).take(pa.array(row)) for c in ("class", "vector", "copies")}})

    def compare(group: pa.Table) -> pa.Table:
        ids, own, copies = (group[c].to_numpy() for c in ("class", "_own", "copies"))
        x, leaf = _matrix(group["vector"].combine_chunks()), group["leaf"][0].as_py()
        near = x @ x.T >= cosine
        np.fill_diagonal(near, False)
        if group["_lo"][0] != group["_hi"][0]:
            near &= own[:, None] != own
        linked = np.flatnonzero(near.any(1))
        owner, other = leaves(x[linked])
        earlier = other < leaf
        if earlier.any():
            names, at = np.unique(other[earlier], return_inverse=True)
            member = np.zeros((len(ids), len(names)), np.float32)
            member[linked[owner[earlier]], at] = 1
            near &= member @ member.T == 0
        links = np.array(_spread(len(ids), lambda i, others: near[i, others]), np.int64).reshape(-1, 2)
        some = np.flatnonzero(near.any(1))
        return pa.table({"id": np.concatenate([ids[some], ids[links[:, 0]]]),
                         "n": np.concatenate([near[some] @ copies, np.zeros(len(links), np.int64)]),
                         "other": pa.array(np.concatenate([ids[some], ids[links[:, 1]]]))})

    routed = classes.select("class", "vector", "copies").mapInArrow(
        route, "leaf long, class long, vector array<double>, copies long")
    found = stored(in_block_pairs(stored(routed, "leaves"), "leaf", "class", GROUP_VECTORS).groupBy("leaf", "_lo", "_hi").applyInArrow(
        compare, "id long, n long, other long"), "vector-links")
    counts = found.groupBy(F.col("id").alias("of")).agg(F.sum("n").alias("n"))
    groups = components(found.where("id <> other").select(F.col("id").alias("a"), F.col("other").alias("b")))
    result = stored(classes.join(counts, F.col("class") == F.col("of"), "left").join(groups, F.col("class") == F.col("node"), "left").select(
        "k1", "k2", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "class").alias("component")), "vector-groups")
    return keyed.join(result, (F.col("h1") == F.col("k1")) & (F.col("h2") == F.col("k2")) & F.col("usable"), "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component"))

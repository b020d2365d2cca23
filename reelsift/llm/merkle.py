"""A Merkle manifest of a dataset: one root digest, and a short proof for every row.

Rows form one hash tree for each part (say, a language), and the parts' roots form
one more. Trees are cut into aligned blocks of 2**height leaves; a block is
built in one task and kept as one binary value, and the roots of all blocks are the leaves
of the next layer, until one block is left. Within a block the nodes lie in van Emde
Boas order: the tree is split at half its height into a top tree and the bottom trees
below it, each kept together and split in the same way, so that a walk
from leaf to root touches few cache lines whatever their size. A node's place follows from its
depth and index by arithmetic alone.

Digests are SHA-256 in lower-case hex. A parent is the digest of its children's
digests, written one after the other; a last node without a sibling is hashed alone.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelsift.llm.tables import ranked, stored

HEIGHT = 10

_HEX = np.array([b"%02x" % b for b in range(256)], "S2")
_PATH = "array<struct<digest string, on_left boolean>>"


def record_digest(*values: Column) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and its text, or ``-`` if it is null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]).cast("binary"), 256)


def places(depth: int, index: np.ndarray, levels: int) -> np.ndarray:
    """Where the nodes of one depth (0 is the root) lie in the van Emde Boas order of a full tree of so many levels."""
    place = np.zeros(len(index), np.int64)
    while levels > 1:
        top = levels // 2
        if depth < top:
            levels = top
            continue
        levels, depth = levels - top, depth - top
        place += (1 << top) - 1 + (index >> depth) * ((1 << levels) - 1)
        index = index & ((1 << depth) - 1)
    return place


def height_of(leaves: int, block: int, full: int) -> int:
    """Levels above a block's leaves. The first block may be a whole tree; a later one reaches as high as the full blocks before it."""
    return full if block else (leaves - 1).bit_length()


def build(digests: list[str], height: int) -> bytes:
    """All nodes above and including the given leaves, 32 bytes each, in van Emde Boas order."""
    tree = np.zeros(((1 << height + 1) - 1, 32), np.uint8)
    for depth in range(height, -1, -1):
        tree[places(depth, np.arange(len(digests)), height + 1)] = np.frombuffer(bytes.fromhex("".join(digests)), np.uint8).reshape(-1, 32)
        digests = [sha256("".join(digests[i:i + 2]).encode()).hexdigest() for i in range(0, len(digests), 2)]
    return tree.tobytes()


def siblings(tree: bytes, leaves: int, height: int) -> pa.Array:
    """For every leaf its siblings from the bottom up; where there is none the digest is empty."""
    nodes = np.frombuffer(tree, np.uint8).reshape(-1, 32)
    found = np.zeros((leaves, height, 32), np.uint8)
    there, on_left = np.zeros((leaves, height), bool), np.zeros((leaves, height), bool)
    index, count = np.arange(leaves), leaves
    for level in range(height):
        other = index ^ 1
        there[:, level], on_left[:, level] = other < count, other < index
        found[:, level] = nodes[places(height - level, np.minimum(other, count - 1), height + 1)]
        index, count = index >> 1, (count + 1) >> 1
    ends = np.concatenate([[0], np.cumsum(there.ravel() * 64)]).astype(np.int32)
    digests = pa.StringArray.from_buffers(leaves * height, pa.py_buffer(ends), pa.py_buffer(_HEX[found[there]].tobytes()))
    path = pa.StructArray.from_arrays([digests, pa.array(on_left.ravel())], ["digest", "on_left"])
    return pa.ListArray.from_arrays(pa.array(np.arange(leaves + 1, dtype=np.int32) * height), path)


def _blocks(nodes: DataFrame, height: int) -> DataFrame:
    """Build the blocks over nodes (part, at, digest, row): one row each with its leaves, tree and root."""

    @F.pandas_udf("binary")
    def tree(digests: pd.Series, block: pd.Series) -> pd.Series:
        return pd.Series([build(list(d), height_of(len(d), b, height)) for d, b in zip(digests, block)], dtype=object)

    leaves = F.sort_array(F.collect_list(F.struct("at", "digest", "row")))  # at most 2**height
    grouped = nodes.groupBy("part", F.shiftright("at", height).alias("block")).agg(leaves.alias("leaves"))
    built = grouped.withColumn("tree", tree("leaves.digest", "block"))
    return stored(built.withColumn("root", F.lower(F.hex(F.substring("tree", 1, 32)))), "merkle")


def _layers(nodes: DataFrame, height: int) -> list[DataFrame]:
    """Blocks over nodes, blocks over the roots of those, and so on until every part has a single block."""
    layers = [_blocks(nodes, height)]
    while layers[-1].where("block > 0").head(1):
        roots = layers[-1].select("part", F.col("block").alias("at"), F.col("root").alias("digest"), F.lit(None).cast("int").alias("row"))
        layers.append(_blocks(roots, height))
    return layers


def _descend(layers: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """From the paths above each part's root to the path of every leaf: (part, at, digest, row, above).

    ``above`` has (part, at, above), with at 0 for the one block on top; the
    struct ``above`` has a field ``path`` and may have more, which are handed down.
    """
    for blocks in reversed(layers):
        joined = blocks.join(above.select(F.col("part").alias("_part"), F.col("at").alias("_at"), "above"),
                             F.col("part").eqNullSafe(F.col("_part")) & (F.col("block") == F.col("_at")))
        rows = joined.select("part", "block", "tree", "above", "leaves")
        leaf = rows.schema["leaves"].dataType.elementType
        schema = StructType([rows.schema["part"], *leaf.fields, rows.schema["above"], *StructType.fromDDL(f"own {_PATH}")])

        def paths(batches):
            for batch in batches:
                for i in range(batch.num_rows):
                    part, block, tree, upper, leaves = (c.slice(i, 1) for c in batch.columns)
                    below = leaves.flatten()
                    n, again = len(below), pa.array(np.zeros(len(below), np.int32))
                    yield pa.record_batch([part.take(again), *below.flatten(), upper.take(again),
                                           siblings(tree[0].as_py(), n, height_of(n, block[0].as_py(), height))],
                                          names=["part", *(f.name for f in below.type), "above", "own"])

        found = rows.mapInArrow(paths, schema)
        above = found.withColumn("above", F.col("above").withField("path", F.concat("own", "above.path"))).drop("own")
    return above


@dataclass
class Manifest:
    """``rows``: part, id, leaf, subroot, path (siblings from the leaf up to the root) and the carried columns."""

    root: str | None
    rows: DataFrame


def manifest(rows: DataFrame, part: str, id_col: str, leaf: str, carried: list[str], height: int = HEIGHT) -> Manifest:
    """Build the trees over rows with a digest in ``leaf``, in the order of their ids, and prove every row.

    Parts are ordered by the bytes of their names, null first; so are null ids.
    Rows that repeat an id are ordered by their digests. An empty table has no root.
    """
    plain = stored(rows.select(F.col(part).alias("part"), F.col(id_col).alias("id"), F.col(leaf).alias("digest"),
                               F.struct(F.col(id_col).alias("id"), *carried).alias("row")), "leaves")
    placed = ranked(plain, "part", ["id", "digest"]).withColumn("at", F.col("rank").cast("long") - 1)
    layers = _layers(placed.select("part", "at", "digest", "row"), height)
    tops = ranked(layers[-1].select(F.lit(0).alias("all"), "part", "root"), "all", ["part"])
    parts = _layers(tops.select(F.col("all").alias("part"), (F.col("rank").cast("long") - 1).alias("at"), F.col("root").alias("digest"),
                                F.struct("part").alias("row")), height)
    root = parts[-1].select("root").first()
    start = rows.sparkSession.range(1).select(F.lit(0).alias("part"), F.lit(0).cast("long").alias("at"),
                                              F.struct(F.array().cast(_PATH).alias("path")).alias("above"))
    subroots = _descend(parts, start, height).select("row.part", F.lit(0).cast("long").alias("at"),
                                             F.struct("above.path", F.col("digest").alias("subroot")).alias("above"))
    found = _descend(layers, subroots, height)
    return Manifest(root and root[0], found.select("part", "row.*", F.col("digest").alias("leaf"), "above.subroot", "above.path"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and its path give; it is the manifest's only if the row is unchanged."""
    parent = lambda node, other: F.sha2(F.when(other["on_left"], F.concat(other["digest"], node)).otherwise(F.concat(node, other["digest"])).cast("binary"), 256)
    return F.aggregate(path, leaf, parent)

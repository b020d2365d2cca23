"""Exact document dedup in which only possibly repeated documents shuffle.

Two Bloom passes over the documents' digests: the first marks the bits of
digests seen once and of those seen again, the second tests every digest
against the "seen again" bits. A digest that fails the test is certainly
unique and passes straight through; the rest are grouped exactly.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.llm import text_bytes
from reelsift.llm.tables import stored
from reelsift.session import new_run_dir

# A filter has about BITS_PER_ROW bits a row and at most MAX_BITS, which bounds
# what is merged and broadcast at 64 MB. More rows than one filter suits are
# cut into ranges of digests, each with a filter of its own.
BITS_PER_ROW = 16
MAX_BITS = 1 << 28
PROBES = 3


def digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, n_chars, digest): length in code points, SHA-256 of the text without ASCII white space."""

    def digest(batches):
        for batch in batches:
            for part in text_bytes.slices(batch.column(1)):
                ids = batch.column(0).slice(part.first, len(part))
                texts = batch.column(1).slice(part.first, len(part))
                raw = part.data.tobytes()
                hashes = [hashlib.sha256(raw[i:j].translate(None, b" \t\n\v\f\r")).digest()
                          for i, j in zip(part.offsets[:-1].tolist(), part.offsets[1:].tolist())]
                yield pa.record_batch({"id": ids, "n_chars": pc.fill_null(pc.utf8_length(texts), 0).cast(pa.int64()),
                                       "digest": pa.array(hashes, pa.binary())})

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        digest, "id long, n_chars long, digest binary")


def _probes(digest: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Each digest's first 8 bytes, and its bit positions in the filter (one row a digest)."""
    words = np.frombuffer(b"".join(digest.to_pylist()), np.uint64).reshape(-1, 4)
    return words[:, 0], (words[:, :PROBES] & np.uint64(bits - 1)).astype(np.int64)


def _test(plane: np.ndarray, at: np.ndarray) -> np.ndarray:
    return ((plane[at >> 3] >> (at & 7).astype(np.uint8)) & 1).astype(bool).all(axis=1)


def _set(plane: np.ndarray, at: np.ndarray) -> None:
    np.bitwise_or.at(plane, (at >> 3).ravel(), (1 << (at & 7)).astype(np.uint8).ravel())


def _merge(x: tuple[bytes, bytes], y: tuple[bytes, bytes]) -> tuple[bytes, bytes]:
    once, again, other, other_again = (np.frombuffer(b, np.uint8) for b in (*x, *y))
    return (once | other).tobytes(), (again | other_again | (once & other)).tobytes()


def repeated_bits(hashed: DataFrame, bits: int) -> np.ndarray:
    """First pass: the bits of every digest that occurs more than once (and perhaps of a few others)."""

    def fill(batches):
        once, again = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            if not batch.num_rows:
                continue
            first, at = _probes(batch.column(0), bits)
            _, where, counts = np.unique(first, return_index=True, return_counts=True)
            at = at[where]
            _set(again, at[(counts > 1) | _test(once, at)])
            _set(once, at)
        yield pa.record_batch({"once": [once.tobytes()], "again": [again.tobytes()]})

    planes = hashed.select("digest").mapInArrow(fill, "once binary, again binary")
    empty = (bytes(bits // 8), bytes(bits // 8))
    pairs = planes.rdd.map(lambda r: (bytes(r[0]), bytes(r[1])))
    # Merged four at a time by the executors, so that the driver gets about four pairs.
    levels = max(2, math.ceil(math.log(max(pairs.getNumPartitions(), 1), 4)))
    merged = pairs.treeAggregate(empty, _merge, _merge, levels)
    return np.frombuffer(merged[1], np.uint8)


def possibly_repeated(hashed: DataFrame) -> DataFrame:
    """Second pass: adds ``repeated``, false only for digests that occur once (and true for few of those).

    Ranges are filtered one after another, so only one filter is in memory at a time.
    """
    rows = hashed.count()
    ranges = math.ceil(rows * BITS_PER_ROW / (2 * MAX_BITS))
    if ranges <= 1:
        return _tested(hashed, rows)[0]
    spark, path = hashed.sparkSession, new_run_dir(hashed.sparkSession, "digest-ranges")
    hashed.withColumn("range", F.pmod(F.xxhash64("digest"), F.lit(ranges))).write.partitionBy("range").parquet(path)
    done = []
    for part in range(ranges):
        tested, plane = _tested(spark.read.schema(hashed.schema).parquet(f"{path}/range={part}"), rows // ranges)
        done.append(new_run_dir(spark, "tested"))
        tested.write.parquet(done[-1])
        plane.destroy()
    return spark.read.schema(tested.schema).parquet(*done)


def _tested(hashed: DataFrame, rows: int) -> tuple[DataFrame, Broadcast]:
    bits = min(MAX_BITS, 1 << max(16, (rows * BITS_PER_ROW).bit_length()))
    plane = hashed.sparkSession.sparkContext.broadcast(repeated_bits(hashed, bits))

    def test(batches):
        for batch in batches:
            found = _test(plane.value, _probes(batch.column("digest"), bits)[1]) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.bool_())],
                                             names=[*batch.schema.names, "repeated"])

    kinds = ", ".join(f"{name} {kind}" for name, kind in hashed.dtypes)
    return hashed.mapInArrow(test, f"{kinds}, repeated boolean"), plane


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which document of each group of equal texts stays.

    Texts are equal when they are identical without ASCII white space; a null
    text counts as empty. Of equal texts the longest original stays, then the
    one with the smallest id; of repeated rows with one id, one row stays.

    Returns a row for every input row: ``id``, ``keep_id``, ``group_size``,
    ``kept`` and ``digest``. An empty table gives an empty result.
    """
    hashed = stored(digests(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id()), "digests")
    tested = possibly_repeated(hashed)
    unique = tested.where("not repeated").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest")
    suspects = tested.where("repeated")
    # Copies are combined in each task before the shuffle, however many there are.
    best = F.max_by(F.struct("id", "row"), F.struct("n_chars", -F.col("id"), -F.col("row")))
    groups = stored(
        suspects.groupBy(F.col("digest").alias("of")).agg(best.alias("keep"), F.count(F.lit(1)).alias("group_size")),
        "copies")
    grouped = suspects.join(groups, F.col("digest") == F.col("of")).select(
        "id", F.col("keep.id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"), "digest")
    return unique.unionByName(grouped)

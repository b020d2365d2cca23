"""Token ids of a corpus as binary files that a training job can map into memory.

A folder holds shards in ascending order of document id. A shard is one array
of the ids of its documents laid end to end, with the documents' boundaries as an
Elias-Fano list, so that document i is found by two selects and no table of
64-bit offsets is kept. The folders' names carry the counts that place a shard in
the whole corpus (``part``, ids of the part before the shard, ids in the shard),
so no file is opened to learn where it starts.

Layout of a shard, little-endian: the 8 letters ``TOKENIDS``; bytes an id takes
(1 byte, then 7 unused); documents without a document id (8 bytes; they come
first); the Elias-Fano list of every document's end; document ids (8 bytes
each); token ids. Spark's text writer ends each file with one line feed, which is not part of it.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.llm import text_bytes
from reelsift.llm.elias_fano import EliasFano
from reelsift.llm.tables import shuffle_partitions

SHARD_IDS = 8 << 20
MEMO_WORDS, MEMO_BYTES = 1 << 19, 16 << 20  # what a Python worker remembers at most of the words that it has encoded
BATCH_PIECES = 4096  # encoded at once; the tokenizer returns about a kilobyte for each
BATCH_IDS = 1 << 20
AFTER_LETTER = r"(\pL)([!-/:-@\[-`{-~])"  # a letter and the ASCII punctuation after it

_HEAD = struct.Struct("<8sB7xQ")
_MAGIC = b"TOKENIDS"


class TokenShard:
    """One file's documents; nothing is copied out of ``data`` until a document is read."""

    def __init__(self, data: bytes | memoryview):
        magic, width, self.unnamed = _HEAD.unpack_from(data)
        if magic != _MAGIC:
            raise ValueError("not a file of token ids")
        self.ends, size = EliasFano.from_bytes(memoryview(data)[_HEAD.size:])
        at = _HEAD.size + size
        self.doc_ids = np.frombuffer(data, "<i8", self.ends.n, at)
        self.ids = np.frombuffer(data, f"<u{width}", self.ends.top, at + 8 * self.ends.n)

    def __len__(self) -> int:
        return self.ends.n

    def bounds(self, first: int, last: int) -> np.ndarray:
        """Where the documents first, ..., last - 1 start in the id array, and where the last one ends."""
        ends = self.ends.select(np.arange(max(first - 1, 0), last))
        return ends if first else np.concatenate([[0], ends])

    def document(self, i: int) -> np.ndarray:
        start, end = self.bounds(i, i + 1)
        return self.ids[start:end]

    @staticmethod
    def packed(doc_ids: list[int | None], sizes: np.ndarray, ids: list[np.ndarray], width: int) -> bytes:
        """The bytes of a shard of documents in their final order, those without an id first."""
        unnamed = sum(i is None for i in doc_ids)
        return b"".join([_HEAD.pack(_MAGIC, width, unnamed), EliasFano.of(np.cumsum(sizes)).to_bytes(),
                         np.array([i or 0 for i in doc_ids], "<i8").tobytes(), *(part.astype(f"<u{width}").tobytes() for part in ids)])


class _WordEncoder:
    """Token ids of texts, from a tokenizer that ``read_tokenizer`` accepts; each piece of text is encoded once while it is remembered."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.sizes, self.flat, self.held = np.zeros(0, np.int64), np.zeros(0, np.uint32), 0

    def _places_of(self, pieces: list[str]) -> np.ndarray:
        """Each piece's place in ``sizes``, encoding those that are new."""
        if len(self.places) > MEMO_WORDS or self.held > MEMO_BYTES:
            self._forget()
        new = [p for p in pieces if p not in self.places]
        encoded = []
        for first in range(0, len(new), BATCH_PIECES):
            encoded += [e.ids for e in self.tokenizer.encode_batch_fast(new[first:first + BATCH_PIECES], add_special_tokens=False)]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
        self.sizes = np.concatenate([self.sizes, sizes])
        self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(encoded), np.uint32, int(sizes.sum()))])
        self.held += sum(map(len, new))
        return np.fromiter(map(self.places.__getitem__, pieces), np.int64, len(pieces))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """(number of ids of each text, all ids end to end), every text closed by ``end_id``."""
        cut = pc.replace_substring_regex(pc.fill_null(texts, ""), pattern=AFTER_LETTER, replacement=r"\1 \2")
        pieces = pc.ascii_split_whitespace(cut)
        counts = pc.list_value_length(pieces).to_numpy(zero_copy_only=False).astype(np.int64)
        found = pieces.flatten().dictionary_encode()
        which = self._places_of(found.dictionary.to_pylist())[found.indices.to_numpy()]
        # The end of a text is one more piece, with one id, after all others.
        sizes, flat = np.append(self.sizes, 1), np.append(self.flat, np.uint32(end_id))
        which = np.insert(which, np.cumsum(counts), len(self.sizes))
        taken = sizes[which]
        ends = np.cumsum(taken)
        starts = np.cumsum(sizes) - sizes
        ids = flat[np.repeat(starts[which] - (ends - taken), taken) + np.arange(ends[-1])]
        return np.diff(ends[np.cumsum(counts + 1) - 1], prepend=0), ids


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> _WordEncoder:
    """The encoder of a tokenizer. Tasks that run in the same Python worker share it, with the words that it remembers."""
    return _WordEncoder(definition)


def read_tokenizer(path: str) -> str:
    """The definition in a tokenizer file.

    Texts are encoded in pieces, so the tokenizer must drop white space, and no token
    may hold a letter and the punctuation after it. Others are refused.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    if ids(" Two\n words., it's  ") != [i for piece in ("Two", "words", ".,", "it", "'s") for i in ids(piece)]:
        raise ValueError("the tokenizer must drop white space and part letters from punctuation")
    return tokenizer.to_str()


def write(docs: DataFrame, tokenizer: str, folder: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
          shard_ids: int = SHARD_IDS) -> None:
    """Encode every text, close it with ``end_id`` and write the shards to a new folder.

    Null and empty texts have the closing id alone. Rows without a document id come
    first; rows that repeat an id are ordered by a hash of their text. A text
    that looks like a special token is ordinary text.

    The texts are range-partitioned by id, so each task encodes and writes one
    range from its start to its end. A task holds about one shard; only a
    single text of more than ``shard_ids`` ids makes a larger one.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def pack(batches):
        encoder = encoder_of(definition.value)
        width = 2 if max(end_id, encoder.tokenizer.get_vocab_size() - 1) < 1 << 16 else 4
        part, before = TaskContext.get().partitionId(), 0
        doc_ids, sizes, ids, held = [], [], [], 0

        def shard():
            return pa.record_batch({"part": pa.array([part], pa.int32()), "before": pa.array([before]), "ids": pa.array([held]),
                                    "shard": pa.array([TokenShard.packed(doc_ids, np.concatenate(sizes), ids, width)], pa.binary())})

        for batch in batches:
            for texts in text_bytes.slices(batch.column(1)):
                rows = batch.slice(texts.first, len(texts))
                n, found = encoder.encode(rows.column(1), end_id)
                doc_ids += rows.column(0).to_pylist()
                sizes.append(n)
                ids.append(found.astype(f"<u{width}"))
                held += len(found)
                if held >= shard_ids:
                    yield shard()
                    before += held
                    doc_ids, sizes, ids, held = [], [], [], 0
        if doc_ids:
            yield shard()

    order = [F.col("id"), F.xxhash64("text")]
    plain = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    shards = plain.repartitionByRange(shuffle_partitions(docs), *order).sortWithinPartitions(*order).mapInArrow(
        pack, "part int, before long, ids long, shard binary")
    # The text writer puts out the bytes of a string as they are, on any file system and with Spark's commits.
    shards.select("part", "before", "ids", F.col("shard").cast("string")).write.partitionBy("part", "before", "ids").text(folder)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """(id, start, n_tokens, ids) of every document; ``start`` counts the ids of all documents before it.

    ``ids`` are unsigned 32-bit little-endian integers, whatever the files hold.
    """
    files = spark.read.format("binaryFile").load(folder)
    if "part" not in files.columns:  # a corpus without documents has no shards
        return spark.createDataFrame([], "id long, start long, n_tokens long, ids binary")
    # One row for each task that wrote, so a few thousand at most.
    starts, total = [], 0
    for part, n in sorted(files.groupBy("part").agg(F.sum("ids")).collect()):
        starts.append((part, total))
        total += n
    starts = F.broadcast(spark.createDataFrame(starts, "part int, first long"))

    def unpack(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                first, shard = batch.column(0)[row].as_py(), TokenShard(batch.column(1)[row].as_buffer())
                step = max(1, len(shard) * BATCH_IDS // max(1, len(shard.ids)))
                for i in range(0, len(shard), step):
                    bounds = shard.bounds(i, min(i + step, len(shard)))
                    ids = shard.ids[bounds[0]:bounds[-1]].astype("<u4")
                    offsets = ((bounds - bounds[0]) * 4).astype(np.int32)
                    places = np.arange(i, i + len(bounds) - 1)
                    yield pa.record_batch({
                        "id": pa.array(shard.doc_ids[places], mask=places < shard.unnamed),
                        "start": pa.array(first + bounds[:-1]), "n_tokens": pa.array(np.diff(bounds)),
                        "ids": pa.Array.from_buffers(pa.binary(), len(places), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])})

    return files.join(starts, "part").select((F.col("first") + F.col("before")).alias("start"), "content").mapInArrow(
        unpack, "id long, start long, n_tokens long, ids binary")

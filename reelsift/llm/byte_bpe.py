"""Byte-level BPE encoding and decoding of a corpus, encoding each distinct word once.

Texts are cut into words where the split pattern always cuts, before white space. A
text is kept as positions in its block's list of distinct words (a block is a few dozen megabytes of text), so
only those lists shuffle: by word, where every distinct word of the corpus is
encoded once, and back to their blocks, where the ids are put in the places of
the words. Blocks stay where they are, however often a word occurs.
"""

from __future__ import annotations

import base64
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.llm import text_bytes
from reelsift.llm.tables import shuffle_partitions, stored_by

# The split pattern that the rank files are made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Words with the white space before them. Only ASCII white space cuts, so texts with any other are split by the whole pattern.
WORDS = r"[\t-\r ]*[^\t-\r ]+|[\t-\r ]+"
OTHER_SPACE = "[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
LONG_WORD = 40  # characters; longer ones, as in scripts without spaces, are split by the whole pattern too
BLOCK_BYTES = 16 << 20
BREAK = b"\xff"  # between words; no UTF-8 text has this byte


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a .tiktoken file; a vocabulary is small and fixed."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def word_splitter():
    """A function that cuts a text into pieces, each of which the split pattern splits as it does within the text."""
    split, words, other = regex.compile(PATTERN).findall, re.compile(WORDS).findall, re.compile(OTHER_SPACE).search

    def cut(text: str) -> list[str]:
        if other(text):
            return split(text)
        found = words(text)
        if found and max(map(len, found)) > LONG_WORD:
            return [piece for word in found for piece in (split(word) if len(word) > LONG_WORD else (word,))]
        return found

    return cut


def _pack(docs: DataFrame, buckets: int) -> DataFrame:
    """A row for each block: its rows' ids and numbers of words, every word's place in the block's
    word lists laid end to end, and the distinct words in one list for each bucket."""

    def pack(batches):
        split, before, places = word_splitter(), None, None
        task, blocks = TaskContext.get().partitionId() << 32, 0
        ids, counts, at, seen, size = [], [], [], {}, 0

        def block():
            words = list(seen)
            bucket = np.fromiter((zlib.crc32(w.encode()) % buckets for w in words), np.int64, len(words))
            order = np.argsort(bucket, kind="stable")
            place = np.empty(len(words), np.int32)
            place[order] = np.arange(len(words), dtype=np.int32)
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1)).tolist()
            lists = [BREAK.join(words[i].encode() for i in order[a:b].tolist()) for a, b in zip(cuts, cuts[1:])]
            return pa.record_batch({
                "block": pa.array([task + blocks]),
                "ids": pa.array([pa.concat_arrays(ids)], pa.list_(pa.int64())),
                "counts": pa.array([np.array(counts, np.int32)], pa.list_(pa.int32())),
                "at": pa.array([place[np.concatenate(at)] if words else place], pa.list_(pa.int32())),
                "words": pa.array([lists], pa.list_(pa.binary())),
            })

        for batch in batches:
            for part in text_bytes.slices(batch.column(1)):
                ids.append(batch.column(0).slice(part.first, len(part)))
                for text in batch.column(1).slice(part.first, len(part)).to_pylist():
                    if places is None or text != before:  # a mix puts the copies of a text side by side
                        words = split(text or "")
                        before, places = text, np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int32, len(words))
                    counts.append(len(places))
                    at.append(places)
                size += part.data.size
                if size >= BLOCK_BYTES:
                    yield block()
                    blocks += 1
                    ids, counts, at, seen, size, places = [], [], [], {}, 0, None
        if ids:
            yield block()

    return docs.mapInArrow(pack, "block long, ids array<long>, counts array<int>, at array<int>, words array<binary>")


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, tokens) for every input row, with the ids that the tiktoken library gives.

    Null and empty texts have no tokens. Text that looks like a special token
    is ordinary text.
    """
    spark = docs.sparkSession
    table = spark.sparkContext.broadcast(ranks)
    width = np.uint16 if max(ranks.values(), default=0) < 1 << 16 else np.uint32  # of an id while it is shuffled
    plain = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    blocks = stored_by(_pack(plain, shuffle_partitions(docs)), "block", "bpe_blocks")

    def encode_words(group: pa.Table) -> pa.Table:
        """All blocks' words of one bucket; equal words are encoded once."""
        import tiktoken

        whole = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=table.value, special_tokens={})
        lists = [joined.split(BREAK) for joined in group["words"].to_pylist()]
        found = pa.array([w for ws in lists for w in ws], pa.binary()).dictionary_encode()
        tokens = [whole.encode_ordinary(w.decode()) for w in found.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        flat = np.fromiter((t for ts in tokens for t in ts), width, int(sizes.sum()))
        which = found.indices.to_numpy()
        words = np.concatenate([[0], np.cumsum([len(ws) for ws in lists])]).astype(np.int32)
        ends = np.concatenate([[0], np.cumsum(sizes[which])])
        return pa.table({
            "block": group["block"], "bucket": group["bucket"],
            "sizes": pa.ListArray.from_arrays(pa.array(words), pa.array(sizes[which].astype(np.int32))),
            "tokens": pa.Array.from_buffers(pa.binary(), len(lists), [
                None, pa.py_buffer((ends[words] * flat.itemsize).astype(np.int32)), pa.py_buffer(_gather(flat, np.cumsum(sizes) - sizes, sizes, which))]),
        })

    words = blocks.select("block", F.posexplode("words").alias("bucket", "words")).where(F.length("words") > 0)
    encoded = words.groupBy("bucket").applyInArrow(
        encode_words, "block long, bucket int, sizes array<int>, tokens binary")

    def reassemble(block: pa.Table, words: pa.Table) -> pa.Table:
        words = words.sort_by("bucket")
        sizes = words["sizes"].combine_chunks().flatten().to_numpy().astype(np.int64)
        tokens = np.frombuffer(b"".join(words["tokens"].to_pylist()), width)
        counts = block["counts"].combine_chunks().flatten().to_numpy()
        at = block["at"].combine_chunks().flatten().to_numpy()
        starts = np.cumsum(sizes) - sizes
        ids = block["ids"].combine_chunks().flatten()
        bounds = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
        done, out = 0, []
        while done < len(counts):  # a batch for about a million words, so that none is large
            last = max(done + 1, int(np.searchsorted(bounds, bounds[done] + (1 << 20), side="right")) - 1)
            which = at[bounds[done]:bounds[last]]
            ends = np.concatenate([[0], np.cumsum(sizes[which])])[bounds[done:last + 1] - bounds[done]]
            out.append(pa.record_batch({
                "id": ids.slice(done, last - done),
                "tokens": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(_gather(tokens, starts, sizes, which).astype(np.int32))),
            }))
            done = last
        return pa.Table.from_batches(out)

    return (
        blocks.select("block", "ids", "counts", "at").groupBy("block").cogroup(encoded.groupBy("block"))
        .applyInArrow(reassemble, "id long, tokens array<int>")
    )


def _gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> np.ndarray:
    """values[starts[w]:starts[w] + sizes[w]] for each w in ``which``, end to end."""
    out = []
    for part in np.array_split(which, max(1, len(which) >> 20)):
        n = sizes[part]
        out.append(values[np.repeat(starts[part] - (np.cumsum(n) - n), n) + np.arange(n.sum())])
    return np.concatenate(out)


def decode(encoded: DataFrame, ranks: dict[bytes, int], id_col: str = "id", tokens_col: str = "tokens") -> DataFrame:
    """(id, tokens, bytes) for every row of token ids, by a map-side join with the table of token bytes."""
    table = encoded.sparkSession.sparkContext.broadcast(pa.array([t for t, _ in sorted(ranks.items(), key=lambda x: x[1])], pa.binary()))

    def join(batches):
        for batch in batches:
            lists = batch.column(1)
            for first in range(0, batch.num_rows, 256):
                rows = lists.slice(first, 256)
                counts = pc.fill_null(pc.list_value_length(rows), 0).to_numpy(zero_copy_only=False)
                # The bytes of all tokens lie end to end, so a text is what lies between its first and last token.
                found = table.value.take(rows.flatten())
                _, ends, data = found.buffers()
                ends = np.frombuffer(ends, np.int32, len(found) + 1)[np.append(0, np.cumsum(counts))] if len(found) else np.zeros(len(rows) + 1, np.int32)
                texts = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), data or pa.py_buffer(b"")])
                yield pa.record_batch({"id": batch.column(0).slice(first, 256), "tokens": rows, "bytes": pc.if_else(rows.is_valid(), texts, None)})

    return encoded.select(id_col, tokens_col).mapInArrow(join, "id long, tokens array<int>, bytes binary")

"""What each of several quality filters removes, in whatever order they are applied.

Texts are read once by a table-driven transducer over their UTF-8 bytes. Whether a
text is a repeat is decided from its digest. After that only counts are left: every
document falls into one cell (part, set of filters that it fails, labels), and all
orders of the filters are worked out from the cells.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsift.llm import text_bytes

# The transducer has two states: between words (0) and in a word (1). A byte
# alone decides the next state; what is put out depends on the state before it too.
BETWEEN, IN_WORD = 0, 1
NEXT = np.where(text_bytes.WHITE_SPACE, BETWEEN, IN_WORD).astype(np.uint8)
WORD_STARTS, CAPITAL, CODE_POINT, SYMBOL, WORD_ENDS = 1, 2, 4, 8, 16
OUT = np.zeros((2, 256), np.uint8)
OUT[BETWEEN, NEXT == IN_WORD] |= WORD_STARTS
OUT[IN_WORD, NEXT == BETWEEN] |= WORD_ENDS
OUT[:, ord("A"):ord("Z") + 1] |= CAPITAL
OUT[:, [*range(0x80), *range(0xC0, 0x100)]] |= CODE_POINT  # every byte but those that continue a character
OUT[:, list(b"#$%&*|")] |= SYMBOL

COUNTS = ["n_words", "n_distinct", "n_capitals", "n_chars", "n_symbols"]


def _counts(texts: text_bytes.Texts) -> dict[str, np.ndarray]:
    data, offsets = texts.data, texts.offsets
    state = np.zeros(data.size + 1, np.uint8)
    state[1:] = NEXT[data]
    open_ends = np.flatnonzero(state[offsets[1:]] * (offsets[1:] > offsets[:-1]))  # texts that end in a word
    state[offsets] = BETWEEN
    out = OUT[state[:-1], data]

    def by_text(kind: int) -> np.ndarray:
        total = np.zeros(data.size + 1, np.int64)
        np.cumsum((out & kind) > 0, out=total[1:])
        return np.diff(total[offsets])

    starts = np.flatnonzero(out & WORD_STARTS)
    ends = np.sort(np.concatenate([np.flatnonzero(out & WORD_ENDS), offsets[1:][open_ends]]))
    bounds = np.searchsorted(starts, offsets)
    # A set is a hash table that compares the bytes of words whose hashes agree.
    word, whole = data.tobytes().__getitem__, list(map(slice, starts.tolist(), ends.tolist()))
    distinct = [len(set(map(word, whole[a:b]))) for a, b in itertools.pairwise(bounds.tolist())]
    return dict(zip(COUNTS, [np.diff(bounds), np.array(distinct, np.int64), by_text(CAPITAL), by_text(CODE_POINT), by_text(SYMBOL)]))


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The other columns of ``docs`` with the text's counts and its SHA-256 ``digest`` in place of the text.

    Counted are words (runs of anything but ASCII white space), distinct words,
    letters A-Z, characters and the symbols ``#$%&*|``. A null text counts as empty.
    """
    others = [c for c in docs.columns if c != text_col]
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(*others, F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"), text.alias("text"))

    def count(batches):
        for batch in batches:
            for texts in text_bytes.slices(batch.column(batch.num_columns - 1)):
                kept = batch.slice(texts.first, len(texts)).columns[:-1]
                yield pa.record_batch([*kept, *map(pa.array, _counts(texts).values())], names=[*others, "digest", *COUNTS])

    schema = rows.drop("text").schema
    for name in COUNTS:
        schema = schema.add(name, "long")
    return rows.mapInArrow(count, schema)


def _steps(spark: SparkSession, filters: list[str]) -> DataFrame:
    """For each order, step and set of failed filters, what that step does to such a document."""
    rows = []
    for order in itertools.permutations(range(len(filters))):
        before = 0
        for step, i in enumerate(order):
            for failed in range(1 << len(filters)):
                fails, gone = bool(failed >> i & 1), bool(failed & before)
                rows.append(("".join(filters[k] for k in order), step + 1, filters[i], failed,
                             int(not fails and not gone), int(fails and not gone), int(fails and gone), int(failed == 1 << i)))
            before |= 1 << i
    return spark.createDataFrame(rows, "filter_order string, step int, filter string, failed int, "
                                       "keeps int, removes int, repeats int, alone int")


def interactions(rows: DataFrame, filters: list[str], copies: str, marks: list[str], part: str = "part",
                 id_col: str = "id", digest: str = "digest") -> DataFrame:
    """One row for each part, order of the filters and step: what the step's filter does there.

    ``filters`` names boolean columns that are true where a document fails;
    ``copies`` names one more filter, which fails documents whose digest a smaller
    id has too, whether or not another filter removed that one. ``marks`` names boolean
    columns to count among removed documents. Nulls in any of them are false.

    Returns part, filter_order, step, filter, kept, removed, redundant (failing, but
    removed earlier), unique_fails (failing this filter alone), <mark>_lost, and
    shapley (what the filter removes, summed over all orders). Rows that
    agree in id, digest, part and marks are copies of one another. An empty table
    gives no rows. There are n! orders of n filters, so take few.
    """
    bits = [F.when(F.col(c), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(filters)]
    failed = sum(bits[1:], bits[0])
    flags = [F.coalesce(F.col(m), F.lit(False)).alias(m) for m in marks]
    # Copies are counted before they shuffle, so a text that fills a third of the table is a few rows.
    cells = rows.select(F.col(part).alias("part"), F.col(digest).alias("digest"), failed.alias("failed"), *flags,
                        F.struct(F.col(id_col).alias("id")).alias("first"))
    cells = cells.groupBy("digest", "part", "failed", *marks).agg(F.count(F.lit(1)).alias("n"), F.min("first").alias("first"))
    is_first = (F.col("first") == F.min("first").over(Window.partitionBy("digest"))).cast("long")
    parted = cells.withColumn("originals", is_first).groupBy("part", "failed", *marks).agg(
        F.sum("originals").alias("originals"), F.sum(F.col("n") - F.col("originals")).alias("copies"))
    copy_bit = 1 << len(filters)
    counted = parted.select("part", *marks, F.inline(F.array(
        F.struct(F.col("failed"), F.col("originals").alias("n")),
        F.struct((F.col("failed") + copy_bit).alias("failed"), F.col("copies").alias("n")))))
    counted = counted.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), *[F.sum(F.col("n") * F.col(m).cast("long")).alias(m) for m in marks])
    total = lambda flag, what="n": F.sum(F.col(flag) * F.col(what))
    steps = counted.join(_steps(rows.sparkSession, [*filters, copies]), "failed").groupBy("part", "filter_order", "step", "filter").agg(
        total("keeps").alias("kept"), total("removes").alias("removed"), total("repeats").alias("redundant"),
        total("alone").alias("unique_fails"), *[total("removes", m).alias(f"{m}_lost") for m in marks])
    return steps.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter")))

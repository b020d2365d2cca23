"""Drop lines that many documents share, with levelled sorted runs of line hashes.

The store of lines seen so far is a set of runs: tables of (line hash,
number of documents, largest document id), bucketed and sorted by the hash.
Documents are added in batches from the largest id down. A batch's lines are
first merge-anti-joined with the runs, leaving out lines whose fate is settled
(enough documents hold them, all with larger ids); the rest becomes a new run.
When a level has ``fanout`` runs they are compacted into one run of the next,
so a line is rewritten about log(batches) times, and runs never need a shuffle:
only the new batch's 16-byte hashes move.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.llm.tables import private, shuffle_partitions, stored
from reelsift.session import new_run_dir

MIN_CHARS = 20
MIN_DOCUMENTS = 3
BATCHES = 4
FANOUT = 2

_SPACES = " \t\n\x0b\f\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HASH = ["h1", "h2"]


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends, A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(_SPACES)), _UPPER, _UPPER.lower())


class LineRuns:
    """Levelled runs of (h1, h2, n_docs, last_id), each bucketed and sorted by hash."""

    def __init__(self, spark: SparkSession, buckets: int, fanout: int = FANOUT):
        self.spark, self.buckets, self.fanout = spark, buckets, fanout
        self.levels: list[list[DataFrame]] = []

    def _run(self, lines: DataFrame) -> DataFrame:
        name = f"line_run_{uuid.uuid4().hex}"
        (lines.write.bucketBy(self.buckets, *_HASH).sortBy(*_HASH).format("parquet")
         .option("path", new_run_dir(self.spark, "line-run")).saveAsTable(name))
        return self.spark.table(name)

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy(*_HASH).agg(
            F.sum("n_docs").alias("n_docs"), F.max("last_id").alias("last_id"))

    def add(self, batch: DataFrame, settled_at: int) -> None:
        """Add lines of documents whose ids are all below those added before."""
        for run in (r for level in self.levels for r in level):
            batch = batch.join(run.where(F.col("n_docs") >= settled_at), _HASH, "left_anti")
        self._put(0, self._run(batch))

    def _put(self, level: int, run: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._put(level + 1, self._run(self._merged(full)))

    def lines(self) -> DataFrame:
        return self._merged([r for level in self.levels for r in level])


def _located(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The lines long enough to count, by hash: (id, version, at, h1, h2)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("version"),
                        F.posexplode(F.split(text, "\n", -1)).alias("at", "line"))
    # Stripping and lower-casing never lengthen a line, so short ones are out at once.
    keys = lines.where(F.char_length("line") >= MIN_CHARS).withColumn("key", line_key(F.col("line")))
    return keys.where(F.char_length("key") >= MIN_CHARS).select(
        "id", "version", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit("second"), "key").alias("h2"))


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_documents: int = MIN_DOCUMENTS, batches: int = BATCHES) -> DataFrame:
    """Remove lines found in ``min_documents`` documents from all but the one with the largest id.

    Lines are compared by ``line_key``; those under 20 characters always stay.
    A null or empty text is one empty line. Repeats within one document count
    as one holder, and the document that keeps a line keeps all its repeats.
    Rows without an id are not counted as holders and lose shared lines.

    Returns the input columns with the text rewritten, plus ``_n_lines`` (before)
    and ``_n_dropped``, which replace any columns of these names. Needs only DataFrame operations.
    """
    located = stored(_located(docs, id_col, text_col), "lines")
    steps = [i / batches for i in range(1, batches)]
    cuts = located.agg(F.percentile_approx("id", steps)).first()[0] if steps else []
    cuts = sorted(set(cuts or []))
    runs = LineRuns(docs.sparkSession, shuffle_partitions(docs))
    for low, high in reversed([*zip([None, *cuts], [*cuts, None])]):
        inside = F.col("id").isNotNull()
        inside = inside & (F.col("id") > low) if low is not None else inside
        inside = inside & (F.col("id") <= high) if high is not None else inside
        # One row for a line in a document, then one for a line: both sums start before the shuffle.
        held = located.where(inside).groupBy("id", *_HASH).agg(F.lit(1).alias("one"))
        runs.add(held.groupBy(*_HASH).agg(F.count("one").alias("n_docs"), F.max("id").alias("last_id")), min_documents)

    shared = stored(runs.lines().where(F.col("n_docs") >= min_documents), "shared-lines")
    lost = located.join(shared, _HASH).where(F.coalesce(F.col("id") < F.col("last_id"), F.lit(True)))
    key, version, gone = private(docs, "_id", "_version", "_lost")
    by_document = lost.groupBy(F.col("id").alias(key), F.col("version").alias(version)).agg(
        F.collect_set("at").alias(gone)).hint("shuffle_hash")
    text = F.coalesce(F.col(text_col), F.lit(""))
    joined = docs.join(
        by_document, F.col(id_col).cast("long").eqNullSafe(F.col(key)) & (F.xxhash64(text) == F.col(version)), "left")
    lines = F.split(text, "\n", -1)
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(gone))
    # The lines are bound as a lambda's argument: mentioned inside the inner lambda, the split would run again for every line.
    picked = F.element_at(F.transform(F.array(lines), lambda all_lines: F.transform(left, lambda i: F.get(all_lines, i))), 1)
    rewritten = F.when(F.col(gone).isNull(), text).otherwise(F.array_join(picked, "\n"))
    others = [c for c in docs.columns if c not in ("_n_lines", "_n_dropped")]
    return joined.withColumns({
        text_col: rewritten, "_n_lines": F.size(lines).cast("long"),
        "_n_dropped": F.coalesce(F.size(gone), F.lit(0)).cast("long"),
    }).select(*others, "_n_lines", "_n_dropped")

"""CSV files of any size, with line breaks inside fields, read by many tasks each.

Spark reads such a file in one task, as a line break may or may not end a
record. Whether it does follows from the number of quotes before it in the file:
if that is even, the break lies outside all fields. So one pass counts the quotes of
each split, and a second one, which knows the count where its split starts, puts
lines together to records. Only records that cross the border of two splits
are joined by a shuffle. Quotes inside fields must be doubled, as ``csv.write_csv`` does.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelsift.sources import csv

WHOLE, END, START, MIDDLE, HEADER = range(5)  # what an entry of _pieces is of its record


def _columns(spark: SparkSession, path: str) -> list[str]:
    try:
        return spark.read.options(**csv.OPTIONS).csv(path).columns
    except Exception as e:
        raise FileNotFoundError(f"CSV source {path} cannot be read") from e


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """(file, at, line) of every line, ``at`` being where its split starts in the file."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("at"), F.col("value").alias("line"))


def _pieces(lines: DataFrame) -> DataFrame:
    """(file, at, kind, text): records, and the parts of those that a split's border cuts.

    ``lines`` also has ``inside``: whether its split starts within a quoted field. A task
    reads the lines of a split in their order.
    """

    def assemble(batches):
        key, inside, new_file = None, False, False
        held, cut = [], False  # the open record's lines, and whether it began in an earlier split

        def rest():
            """What is left when a split ends: nothing, or part of a record that goes on in the next one."""
            if inside and held:
                yield pa.record_batch({"file": pa.array([key[0]]), "at": pa.array([key[1]]),
                                       "kind": pa.array([MIDDLE if cut else START], pa.int32()), "text": pa.array(["\n".join(held)])})

        for batch in batches:
            quotes = pc.count_substring(batch.column("line"), '"').to_numpy(zero_copy_only=False)
            at = batch.column("at").to_numpy()
            files = batch.column("file").dictionary_encode()
            file = files.indices.to_numpy()
            borders = np.flatnonzero((np.diff(at) != 0) | (np.diff(file) != 0)) + 1
            for first, last in zip([0, *borders], [*borders, len(at)]):
                if first == last:
                    continue
                this = (files.dictionary[int(file[first])].as_py(), int(at[first]))
                if this != key:
                    yield from rest()
                    key, inside, held = this, batch.column("inside")[int(first)].as_py(), []
                    cut, new_file = inside, key[1] == 0
                after = (np.cumsum(quotes[first:last]) + inside) % 2 == 1  # inside a field after each line
                lines = batch.column("line").slice(first, last - first).to_pylist()
                texts, kinds = [], []
                for line, still in zip(lines, after.tolist()):
                    held.append(line)
                    if not still:
                        texts.append("\n".join(held))
                        kinds.append(HEADER if new_file else END if cut else WHOLE)
                        held, cut, new_file = [], False, False
                inside = bool(after[-1])
                n = len(texts)
                yield pa.record_batch({"file": pa.array([key[0]] * n, pa.string()), "at": pa.array([key[1]] * n, pa.int64()),
                                       "kind": pa.array(kinds, pa.int32()), "text": pa.array(texts, pa.string())})
        yield from rest()

    return lines.mapInArrow(assemble, "file string, at long, kind int, text string")


def read_records(spark: SparkSession, path: str, schema: T.StructType, required: tuple[str, ...], staging: str) -> DataFrame:
    """The typed rows of a headered CSV file or folder, written to ``staging`` as a table on the way.

    Columns are found by their names in the header, in any order and among others;
    those of ``schema`` that are missing are null, unless ``required``
    names them. All files of a folder need the same header. Raises when the path
    cannot be read; a record that does not fit the schema fails the job.
    """
    names = _columns(spark, path)
    missing = [c for c in required if c not in names]
    if missing:
        raise ValueError(f"CSV source {path} lacks column(s) {missing}")

    lines = _lines(spark, path)
    splits = lines.groupBy("file", "at").agg(F.sum(F.length("line") - F.length(F.replace("line", F.lit('"')))).alias("quotes"))
    before = F.sum("quotes").over(Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, -1))
    starts = splits.select("file", "at", (F.coalesce(before, F.lit(0)) % 2 == 1).alias("inside"))
    # One short row for each split, so far smaller than what a single task reads.
    pieces = _pieces(lines.join(F.broadcast(starts), ["file", "at"]))
    pieces.write.parquet(f"{staging}/pieces")
    pieces = spark.read.parquet(f"{staging}/pieces")

    headers = pieces.where(F.col("kind") == HEADER).select(_without_return("text").alias("text")).distinct().limit(2).collect()
    if len(headers) > 1:
        raise ValueError(f"the files of CSV source {path} have different headers")

    # A record cut by borders is its START, any MIDDLEs and its END, in the file's order.
    order = F.struct("at", (F.col("kind") != END).alias("late"))
    cut = pieces.where(F.col("kind").isin(END, START, MIDDLE)).withColumn("order", order)
    number = F.count_if(F.col("kind") == START).over(Window.partitionBy("file").orderBy("order"))
    joined = cut.withColumn("record", number).groupBy("file", "record").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("order", "text"))).getField("text"), "\n").alias("text"))
    records = pieces.where(F.col("kind") == WHOLE).select("text").unionByName(joined.select("text"))

    types = {f.name: f.dataType.simpleString() for f in schema.fields}
    found = ", ".join(f"`{c}` {types.get(c, 'string')}" for c in names)
    options = csv.OPTIONS | {"nullValue": csv.READ_NULL}
    options.pop("header")
    rows = records.select(_without_return("text").alias("text")).where("text <> ''").select(F.from_csv("text", found, options).alias("row"))
    return rows.select(*[(F.col("row").getField(f.name) if f.name in names else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields])


def _without_return(text: str) -> Column:
    """The record without the carriage return of a line end that has one."""
    return F.regexp_replace(text, "\r$", "")

import os
import random

import pytest
from pyspark.sql import types as T

from reelsift.session import new_run_dir
from reelsift.sources import csv, csv_records

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("label", T.StringType())])
FIELDS = ["", None, "plain", 'a "quoted" word', "a,b", "line\nbreak", "\n\n", "crlf\r\nbreak", " edge ", "NA", "back\\slash", '"', '""\n"', "é漢\n🙂"]


@pytest.fixture
def small_splits(spark):
    """Splits of a few lines, so that most records cross a border."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(n) for n in names]
    spark.conf.set(names[0], "64")
    spark.conf.set(names[1], "0")
    yield
    for name, value in zip(names, before):
        spark.conf.set(name, value)


def field(value):
    return "" if value is None else '"' + value.replace('"', '""') + '"' if value == "" or set(value) & set('",\n\r ') else value


def write(folder, name, lines, end="\n"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + end for line in lines))


def test_records_survive_any_split(spark, small_splits):
    rng = random.Random(9)
    rows = [(i, rng.choice(FIELDS) if i % 9 else "long\n" * 60, rng.choice(FIELDS)) for i in range(120)]
    folder = new_run_dir(spark, "csv-test")
    header = "label,unused,id,text"  # another order, and a column that nobody asked for
    body = [f"{field(label)},x,{i},{field(text)}" for i, text, label in rows]
    write(folder, "a.csv", [header, *body[:100]])
    write(folder, "b.csv", [header, *body[100:]], end="\r\n")
    found = csv_records.read_records(spark, folder, SCHEMA, ("text",), new_run_dir(spark, "csv-test"))
    assert found.schema == SCHEMA
    assert sorted(map(tuple, found.collect())) == rows
    lines = csv_records._lines(spark, folder)
    assert lines.select("file", "at").distinct().count() > 20


def test_written_tables_read_back_alike(spark):
    table = spark.createDataFrame([(i, t, None) for i, t in enumerate(FIELDS)], SCHEMA)
    folder = new_run_dir(spark, "csv-test")
    csv.write_csv(table, folder)
    found = csv_records.read_records(spark, folder, SCHEMA, (), new_run_dir(spark, "csv-test"))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, table.collect()))


def test_missing_columns_paths_and_headers(spark):
    folder = new_run_dir(spark, "csv-test")
    write(folder, "a.csv", ["id,label", "1,x"])
    read = lambda path, *required: csv_records.read_records(spark, path, SCHEMA, required, new_run_dir(spark, "csv-test"))
    assert read(folder).collect() == [(1, None, "x")]
    with pytest.raises(ValueError, match="text"):
        read(folder, "text")
    with pytest.raises(FileNotFoundError):
        read(folder + "-absent")
    write(folder, "b.csv", ["label,id", "x,1"])
    with pytest.raises(ValueError, match="different headers"):
        read(folder)
    bad = new_run_dir(spark, "csv-test")
    write(bad, "a.csv", ["id,text", "one,x"])
    with pytest.raises(Exception, match="MALFORMED"):
        read(bad).collect()

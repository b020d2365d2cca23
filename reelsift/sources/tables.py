"""Readers for the review tables, always with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift import schemas

# Stop lists of the stop_words table, by the cleaning step that uses them.
PRODUCTION_STOP_LISTS = ("english", "domain")
NOTEBOOK_STOP_LISTS = ("english", "domain", "notebook")

# A stop list is turned into a literal set inside the cleaning expression, so
# it must stay small; anything larger is a mistake in the input.
MAX_STOP_WORDS = 100_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema.

    Raises when the files lack a declared column, which would otherwise read
    as nulls.
    """
    schema, path = schemas.TABLES[name], table_path(data_dir, name)
    present = spark.read.parquet(path).columns
    missing = [c for c in spark.createDataFrame([], schema).columns if c not in present]
    if missing:
        raise ValueError(f"table {name} lacks column(s) {missing}")
    return spark.read.schema(schema).parquet(path)


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def incoming_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incoming_reviews")


def stop_words(spark: SparkSession, data_dir: str, lists=PRODUCTION_STOP_LISTS) -> list[str]:
    """The distinct words of the given stop lists, as a sorted Python list.

    The set is small by nature (a few hundred words); the size is checked
    before it is brought to the driver.
    """
    words = (
        read_table(spark, data_dir, "stop_words")
        .where(F.col("list_name").isin(list(lists)))
        .select("word")
        .distinct()
        .limit(MAX_STOP_WORDS + 1)
        .collect()
    )
    if len(words) > MAX_STOP_WORDS:
        raise ValueError(f"stop list larger than {MAX_STOP_WORDS} words")
    return sorted(r.word for r in words if r.word is not None)

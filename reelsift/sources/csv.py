"""Headered CSV folders that round-trip review text exactly.

Spark's CSV defaults lose doubled quotes, embedded line breaks, surrounding
whitespace and the difference between null and the empty string. Every
field that needs it is quoted, quotes are escaped by doubling, nothing is trimmed, null is
written as an unquoted empty field and the empty string as "". A multi-line
CSV file cannot be split between tasks here, so a table is written as many part
files and read back in parallel, one task per file; ``csv_records`` reads large single files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, mode: str = "error") -> None:
    # The empty string is written quoted ("") so it reads back as "", not null.
    df.write.mode(mode).options(**OPTIONS).option("emptyValue", '""').csv(path)


# On read, an unquoted empty field comes back as this token and so as null,
# while a quoted empty field ("") stays the empty string.
READ_NULL = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headered CSV folder with a declared schema; fails on a bad row."""
    return spark.read.options(**OPTIONS).option("nullValue", READ_NULL).schema(schema).csv(path)

"""Intermediate tables, distributed ranks and the splitting of large groups."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelsift.session import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back.

    This cuts the lineage: what follows reads the table again after the loss
    of an executor, and several readers share one computation.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def private(df: DataFrame, *names: str) -> list[str]:
    """The names, lengthened where needed so that no column of ``df`` has them; for helper columns beside a caller's own."""
    taken = {c.lower() for c in df.columns}
    while any(n.lower() in taken for n in names):
        names = tuple(f"{n}_" for n in names)
    return list(names)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ranked(df: DataFrame, group: str, order: list[str], rank: str = "rank") -> DataFrame:
    """Number the rows of each group from 1 in the given order, however large the group.

    Rows are range-partitioned by (group, order), so a group spreads over
    as many tasks as it needs. A row's rank is its place within its partition
    plus the number of the group's rows in earlier partitions. ``order``
    should end in a unique column; equal rows are ranked arbitrarily.
    """
    spread = df.repartitionByRange(shuffle_partitions(df), group, *order)
    placed = stored(spread.withColumn("_part", F.spark_partition_id()), "ranked")
    sizes = placed.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col(group).alias("_group"), F.col("_part").alias("_in"),
                          F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    here = Window.partitionBy("_part", group).orderBy(*order)
    return (
        placed.withColumn("_place", F.row_number().over(here))
        .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_in")))
        .withColumn(rank, F.col("_place") + F.col("_before"))
        .drop("_part", "_group", "_in", "_before", "_place")
    )


def in_block_pairs(members: DataFrame, group: str, member: str, limit: int) -> DataFrame:
    """Give groups of over ``limit`` members to several tasks, losing no pair.

    A large group is cut into blocks by a hash of the member, and there is one
    task group for every two blocks, so any two members meet in at least one.
    Adds ``_own`` (a member's block), ``_lo`` and ``_hi``; the rows to compare are those equal
    in (group, _lo, _hi). Small groups have the one pair (0, 0).
    """
    large = (
        members.groupBy(F.col(group).alias("_large")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > limit)
        .select("_large", F.ceil(F.col("_n") * 2 / limit).cast("int").alias("_blocks"))
    )
    own = F.pmod(F.xxhash64(F.lit("block"), member), F.col("_blocks")).cast("int")
    return (
        members.join(large, F.col(group) == F.col("_large"), "left")
        .withColumn("_own", F.coalesce(own, F.lit(0)))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_blocks"), F.lit(1)) - 1)))
        .withColumn("_lo", F.least("_own", "_other")).withColumn("_hi", F.greatest("_own", "_other"))
        .drop("_large", "_blocks", "_other")
    )


def stored_by(df: DataFrame, key: str, label: str) -> DataFrame:
    """Like ``stored``, but bucketed by a key, so that grouping by it later moves no row of this table."""
    name = f"{label}_{uuid.uuid4().hex}"
    (df.write.bucketBy(shuffle_partitions(df), key).format("parquet").option("compression", "zstd")
     .option("path", new_run_dir(df.sparkSession, label)).saveAsTable(name))
    return df.sparkSession.table(name)

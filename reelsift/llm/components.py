"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link.

    ``links`` has the BIGINT columns ``a`` and ``b``; direction, repeats and
    links of a node to itself do not matter. Returns ``node`` and
    ``component``, the smallest node reachable.

    In each round every node points to the one of its neighbours and itself
    that comes first in an order drawn anew for the round, and the links are
    rewritten between the nodes pointed to. Random orders shrink long chains
    and large stars alike, so the number of rounds grows with the logarithm of
    the largest component. A node's neighbours are never gathered: only
    their minimum is, and that is combined before the shuffle.
    """
    both = links.where("a <> b").select("a", "b").union(links.where("a <> b").select("b", "a"))
    edges = stored(both.distinct(), "links")
    labels = stored(edges.select(F.col("a").alias("node"), F.col("a").alias("at")).distinct(), "labels")
    turn = 0
    while not edges.isEmpty():
        turn += 1

        def key(c: str):
            return F.struct(F.xxhash64(F.lit(turn), c).alias("h"), F.col(c).alias("id"))

        first = edges.groupBy("a").agg(F.min(F.least(key("a"), key("b"))).alias("m"))
        points = stored(first.select(F.col("a").alias("from"), F.col("m.id").alias("to")), "points")
        labels = stored(
            labels.join(points, F.col("at") == F.col("from"), "left")
            .select("node", F.coalesce("to", "at").alias("at")), "labels")
        ends = points.select(F.col("from").alias("from_b"), F.col("to").alias("to_b"))
        edges = stored(
            edges.join(points, F.col("a") == F.col("from")).join(ends, F.col("b") == F.col("from_b"))
            .where("to <> to_b").select(F.col("to").alias("a"), F.col("to_b").alias("b")).distinct(), "links")
    least = labels.groupBy("at").agg(F.min("node").alias("component")).withColumnRenamed("at", "root")
    return labels.join(least, F.col("at") == F.col("root")).select("node", "component")

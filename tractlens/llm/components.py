"""Connected components of a table of links, by joins and aggregates alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """For each linked node: ``node`` and ``root``, the smallest node it can reach.

    Each pass points every node's neighbours at the smallest of them, first
    from the larger ones, then from the smaller ones, until every component is
    a star around its root. Links of a node to itself and nulls have no effect.
    """
    edges = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
             .where("node > low").distinct().checkpoint())
    state = None
    while True:
        either = edges.union(edges.select("low", "node"))
        lowest = either.groupBy("node").agg(F.min("low").alias("lowest"))
        larger = (either.where("low > node").join(lowest, "node")
                  .select(F.col("low").alias("node"), F.least("node", "lowest").alias("low"))
                  .distinct())
        lowest = larger.groupBy("node").agg(F.min("low").alias("lowest"))
        edges = (larger.join(lowest, "node")
                 .select(F.explode(F.array(F.struct("node", F.col("lowest").alias("low")),
                                           F.struct(F.col("low").alias("node"),
                                                    F.col("lowest").alias("low")))).alias("edge"))
                 .select("edge.*").where("node > low").distinct().checkpoint())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()
        if now == state:
            return edges.withColumnRenamed("low", "root")
        state = now

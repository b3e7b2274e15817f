"""Connected components of a list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.llm.words import saved


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Smallest reachable id of every linked id: rows of ``id`` and ``root``.

    Each round points the larger neighbours of an id at its smallest neighbour,
    then its smaller ones. Links shrink to stars around the roots in a few
    rounds. A popular id costs one row per link, which Spark may split.
    """
    def marks(edges: DataFrame):
        return edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()

    edges = saved(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                  .where("u > v").distinct(), "links")
    before = marks(edges)
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.where("v > u").join(least, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = saved(small.union(least).distinct(), "links")
        after = marks(edges)
        if after == before:
            roots = edges.select(F.col("v").alias("id"), F.col("v").alias("root")).distinct()
            return edges.select(F.col("u").alias("id"), F.col("v").alias("root")).union(roots)
        before = after

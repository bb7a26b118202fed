"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.tables import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node in ``links``; a component is named by its
    smallest node.

    Every pass points each node at the smallest node that it or its neighbours
    know, first for larger neighbours, then for smaller ones, until every
    component is a star. The number of passes grows with the logarithm of the
    longest chain. A node with very many links is reduced before the shuffle,
    and its rows are spread by the skew join.
    """
    edges = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                   .where("u <> v").distinct(), "links")

    def digest(edges: DataFrame):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()

    state = digest(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        wide = (both.where("v > u").join(least, "u")
                .select(F.col("v").alias("u"), F.col("m").alias("v"))
                .unionByName(least.where("m < u").select("u", F.col("m").alias("v")))
                .distinct())
        low = wide.groupBy("u").agg(F.min("v").alias("m"))
        narrow = (wide.join(low, "u")
                  .select(F.col("v").alias("u"), F.col("m").alias("v"))
                  .where("u <> v")
                  .unionByName(low.select("u", F.col("m").alias("v")))
                  .distinct())
        edges = stored(narrow, "links")
        now = digest(edges)
        if now == state:
            break
        state = now
    tops = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(tops)

"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoevents.llm.frames import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for the ends a, b of all links.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node near it.  The
    smallest neighbour is found by aggregation and joined back, so no task
    holds the neighbours of one node.
    """
    edges = written(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                    .distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = written(both.where("v > u").join(nearest, "u")
                        .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), "large-star")
        nearest = edges.groupBy("u").agg(F.min("v").alias("m"))
        hung = edges.join(nearest, "u")
        edges = written(hung.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
                        .unionByName(nearest.select("u", F.col("m").alias("v"))).distinct(), "small-star")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())

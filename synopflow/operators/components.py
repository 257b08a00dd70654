"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synopflow.stored import stored


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for every linked node.

    Nodes are of any type that has an order. Each round points every larger neighbour of a
    node at the smallest node around it, then does the same among its smaller
    neighbours, until nothing changes. Rounds grow with the logarithm of the longest
    chain, and each is stored, so lineage stays short. Links with a null end are ignored.
    """
    edges = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u <> v")
    edges = stored(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    signature = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if not found[0] or tuple(found) == signature:
            break
        signature = tuple(found)
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        around = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        larger = both.where("v > u").join(around, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        smaller = larger.join(larger.groupBy("u").agg(F.min("v").alias("m")), "u")
        edges = stored(smaller.select("v", "m").where("v <> m").union(smaller.select("u", "m")).toDF("u", "v").distinct(), "links")
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)

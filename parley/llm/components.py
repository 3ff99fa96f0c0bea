"""Connected components of a distributed edge list.

Each pass hangs a node's larger neighbours on the smallest one around it, then its smaller
neighbours, until every component is a star around its smallest node. Passes are few (their
number grows with the logarithm of the longest chain), each is a grouped minimum and a join, and
the edges never leave the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.plans.storage import cut_lineage, remove_scratch


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Edges have no direction; loops, repeats and edges with a null end don't count.
    """
    spark = edges.sparkSession
    stars = (edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    stars, folder = cut_lineage(stars, spark, "edges")
    mark = _mark(stars)
    while True:
        both = stars.unionAll(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # ``large`` holds the edges to larger neighbours; each node's smaller ones now meet at their minimum.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionAll(least.select("a", F.col("m").alias("b"))).distinct())
        done, (stars, last) = folder, cut_lineage(small, spark, "edges")
        now = _mark(stars)
        remove_scratch(spark, done)
        folder = last
        if now == mark:
            break
        mark = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())

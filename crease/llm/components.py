"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.session import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable vertex of every vertex that has an edge.

    ``edges`` has long columns ``a`` and ``b``; loops, repeats and both
    directions are fine.  Returns ``id`` and ``component``.  Every round hangs
    each vertex's neighbours below its smallest neighbour (large star, then
    small star), which flattens long chains in a logarithmic number of rounds.
    Minima are combined before the shuffle, so a hub costs no single task its
    whole neighbourhood.  Each round's edges are written to the shared work
    folder.
    """
    down = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    down = stage(down, "edges")
    before = None
    while True:
        both = down.unionByName(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u > v").distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        down = stage(small.select("e.*").where("u > v").distinct(), "edges")
        now = down.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = down.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return stars.unionByName(down.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())

"""Connected components by alternating large-star and small-star steps, and stored results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewise.session import new_output_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a result to the cluster's shared folder and read it back, which ends its lineage."""
    path = new_output_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("least"))
    return (down.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).union(least)
            .where("u <> v").distinct())


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``u, v``; a component is its smallest node."""
    state, before = None, None
    edges = edges.where("u <> v").select("u", "v").distinct()
    while state is None or state != before:
        edges = stored(small_star(large_star(edges)), "stars")
        before, state = state, tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20)"))).first())
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())

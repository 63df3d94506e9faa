"""Connected components of an edge table, with keyed aggregations and joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluxguard.session import fresh_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back, so that its lineage ends there."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link all neighbours (v) of each node (u) that are larger to the smallest node of its neighbourhood."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _smaller_to_smallest(edges: DataFrame) -> DataFrame:
    """Link each node (u) and its smaller neighbours (v) to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Rows (node, root) for every node with an edge; the root is the component's smallest node.

    ``edges`` has two columns of one type. Stars are contracted toward the smallest
    node until nothing moves, in a number of steps that grows with the logarithm of
    the component's size. Self-loops and repeated edges are harmless.
    """
    a, b = edges.columns
    edges = saved(edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "edges")
    seal = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seal:
            break
        seal = now
        edges = saved(_smaller_to_smallest(_to_smallest(edges)), "edges")
    roots = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.union(edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())

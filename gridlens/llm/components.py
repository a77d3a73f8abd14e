"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("low"))
    return (
        both.where(F.col("dst") > F.col("src")).join(least, "src")
        .select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("src").agg(F.min("dst").alias("low"))
    joined = edges.join(least, "src")
    return (
        joined.where(F.col("dst") != F.col("low")).select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        .unionByName(least.select("src", F.col("low").alias("dst"))).distinct()
    )


def components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` (the smallest node of its component) for all nodes but the roots.

    ``edges`` has columns ``src`` and ``dst`` of one orderable type; loops and
    repeated edges are ignored.  A hub never gathers its neighbours in one task:
    each step is a partial minimum and a join.  Every round is written to the
    shared work folder, so lost executors cost at most one round.
    """
    current = stored(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct(),
        "edges",
    )
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(20,0)"))).first()
        if state == seen or not state[0]:
            return current.select(F.col("src").alias("node"), F.col("dst").alias("root"))
        seen = state
        current = stored(_small_star(_large_star(current)), "edges")

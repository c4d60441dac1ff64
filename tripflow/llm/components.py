"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.batches import stored


def _state(edges: DataFrame) -> tuple:
    """Count and order-free hash of the edges."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "low"))).first())


def components(links: DataFrame) -> DataFrame:
    """The component of every node that a link touches, named by its smallest node.

    ``links`` has bigint columns ``a`` and ``b``. Nodes are moved to smaller
    neighbours by alternating large-star and small-star steps until nothing
    changes, which takes about the logarithm of the longest path. Neighbour
    lists are never gathered: each step is a minimum per node and a join.
    Returns ``node`` and ``component``; links of a node to itself say nothing.
    """
    edges = (
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
        .where("node > low")
        .distinct()
    )
    edges = stored(edges, "component-links")
    before, now = None, _state(edges)
    while now != before:
        ends = edges.unionAll(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = ends.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("least"))
        large = (
            ends.join(least, "node").where("low > node").select(F.col("low").alias("node"), F.col("least").alias("low"))
        )
        large = large.where("node > low").distinct()
        least = large.groupBy("node").agg(F.min("low").alias("least"))
        small = large.join(least, "node").where("low > least").select(F.col("low").alias("node"), "least")
        edges = stored(small.unionAll(least.select("node", "least")).toDF("node", "low").distinct(), "component-links")
        before, now = now, _state(edges)
    tops = edges.select(F.col("low").alias("node")).distinct()
    return edges.toDF("node", "component").unionAll(tops.select("node", F.col("node").alias("component")))

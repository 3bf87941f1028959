"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.lookup import lookup_side
from larder.session import stored


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Per node, the smallest of itself and its neighbours."""
    return edges.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (two columns of longs); the root is the component's smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then every node hands its smaller
    neighbours and itself to the smallest of them. Each step keeps the
    components, and the graph shrinks to one star per component after a number
    of steps that grows with the logarithm of its size. Only two totals per
    step reach the driver.
    """
    left, right = (F.col(c) for c in links.columns)
    edges = stored(links.filter(left != right)
                   .select(F.greatest(left, right).alias("node"), F.least(left, right).alias("other")).distinct(),
                   "links")
    total = F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))
    state = edges.agg(F.count(F.lit(1)), total).first()
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (both.join(lookup_side(_smallest_neighbour(both)), "node").filter("other > node and other != low")
                 .select(F.col("other").alias("node"), F.col("low").alias("other")))
        # A node that is its own smallest neighbour keeps its larger ones.
        large = large.distinct()
        low = _smallest_neighbour(large)
        small = (large.join(lookup_side(low), "node").filter("other != low")
                 .select(F.col("other").alias("node"), F.col("low").alias("other"))
                 .unionByName(low.select("node", F.col("low").alias("other"))).distinct())
        edges = stored(small, "links")
        previous, state = state, edges.agg(F.count(F.lit(1)), total).first()
        if state == previous:
            break
    return edges.select("node", F.col("other").alias("root")).unionByName(
        edges.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct())

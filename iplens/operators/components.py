"""Connected components of a graph too large for one machine.

Edges are pointed again and again at the smallest neighbour of their ends
(alternating large-star and small-star steps) until every component is a star
around its smallest node.  Each round is two grouped minima and two joins; the
edges are written to the shared folder between steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iplens.operators.keys import join_with_hot_keys
from iplens.operators.lineage import saved


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Each pair ``(node, near)`` with ``least``: the smallest of the node and all its ``near``."""
    pairs = saved(pairs, "component-pairs")
    least = saved(
        pairs.groupBy("node").agg(F.min("near").alias("least"), F.count(F.lit(1)).alias("degree"))
        .withColumn("least", F.least("node", "least")),
        "component-minima",
    )
    return join_with_hot_keys(pairs, least, ["node"], "degree")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (node, near)``.

    ``component`` is the smallest node that can be reached.  Direction, repeats
    and self-loops do not matter; a node with only a self-loop is absent.
    """
    down = lambda frame, a, b: frame.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).where("node > near")
    current = saved(down(edges, "node", "near").distinct(), "components")
    while True:
        both = current.unionByName(current.select(F.col("near").alias("node"), F.col("node").alias("near")))
        large = _to_smallest(both).where("near > node").select(F.col("near").alias("node"), F.col("least").alias("near"))
        small = _to_smallest(large.distinct())
        moved = small.select(F.col("near").alias("node"), F.col("least").alias("near")).unionByName(
            small.select("node", F.col("least").alias("near"))
        )
        following = saved(moved.where("node > near").distinct(), "components")
        # A fixed point of both steps is a set of stars: each edge then joins a node to its component.
        sums = [
            frame.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
            for frame in (current, following)
        ]
        if sums[0] == sums[1]:
            return following.select("node", F.col("near").alias("component")).unionByName(
                following.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct()
            )
        current = following

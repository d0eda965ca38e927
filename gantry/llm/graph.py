"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gantry.llm.store import saved


def components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (``a``, ``b``): ``node`` and ``component``, alike for connected nodes.

    Each round moves every node to the neighbour that a new random order puts
    first, itself included, and drops edges that close up.  A constant share of
    the nodes vanishes each time, so the rounds grow with the logarithm of the
    longest path.  Labels are nodes; null nodes are ignored.
    """
    left = saved(edges.select("a", "b").where("a != b").distinct(), "edges")
    moves = []
    while not left.isEmpty():
        order = F.xxhash64("b", F.lit(len(moves)))
        both = left.union(left.select("b", "a")).union(left.select("a", "a")).union(left.select("b", "b"))
        near = saved(both.groupBy("a").agg(F.min(F.struct(order, "b")).getField("b").alias("to")), "moves")
        moves.append(near)
        ends = left.join(near, "a").select("b", F.col("to").alias("x")).join(near.withColumnRenamed("a", "b"), "b")
        left = saved(ends.select(F.col("x").alias("a"), F.col("to").alias("b")).where("a != b").distinct(), "edges")
    if not moves:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = moves[0].select(F.col("a").alias("node"), "to")
    for near in moves[1:]:
        step = near.select(F.col("a").alias("to"), F.col("to").alias("next"))
        labels = labels.join(step, "to", "left").select("node", F.coalesce("next", "to").alias("to"))
    return labels.withColumnRenamed("to", "component")

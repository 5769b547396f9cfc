"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.llm.batches import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """One row (node, component) for every node of ``edges`` (a, b), both long.

    Each round, every node joins the smallest node among itself and its
    neighbours, and the edges move to the nodes so joined. Only a fraction of
    the nodes is left after each round; the rounds end when no edge is. A
    component is named by one of its nodes.
    """
    both = edges.where("a <> b").select("a", "b")
    left = stored(both.union(both.select("b", "a")).distinct(), "edges")
    moves: list[DataFrame] = []
    while not left.isEmpty():
        move = stored(left.groupBy("a").agg(F.min("b").alias("low"))
                      .select(F.col("a").alias("node"), F.least("a", "low").alias("component")), "moves")
        moves.append(move)
        moved = (left.join(move.select(F.col("node").alias("a"), F.col("component").alias("x")), "a")
                 .join(move.select(F.col("node").alias("b"), F.col("component").alias("y")), "b"))
        left = stored(moved.where("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b"))
                      .distinct(), "edges")
    if not moves:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    # From the last round back: where a node went, followed to where that one went.
    last = moves.pop()
    while moves:
        later = last.select(F.col("node").alias("component"), F.col("component").alias("final"))
        last = (moves.pop().join(later, "component", "left")
                .select("node", F.coalesce("final", "component").alias("component")))
    return last

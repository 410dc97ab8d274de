"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapboard.session import stored


def _starred(edges: DataFrame, upward: bool) -> DataFrame:
    """Tie the neighbours of each node to the least one: the larger neighbours, or the node and its smaller ones."""
    if upward:
        around = edges.union(edges.select("b", "a").toDF("a", "b"))
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = stored(around.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("least")), "component-least")
    tied = around.join(least, F.col("a") == F.col("node"))
    if upward:
        out = tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = tied.select("b", "least").union(least.select("node", "least")).toDF("a", "b")
    return out.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component): for each node of ``edges`` (a, b) the least node it is connected with.

    Each round halves the stars' depth, so there are about as many rounds as the logarithm of the
    longest path. Nodes without an edge to another node are not in the result.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "component-edges")
    while True:
        following = stored(_starred(_starred(edges, upward=True), upward=False), "component-edges")
        # done once every node hangs on one root that hangs on nothing
        nested = following.join(following.select(F.col("a").alias("inner")), F.col("b") == F.col("inner"), "left_semi")
        if nested.isEmpty() and following.groupBy("a").count().where("count > 1").isEmpty():
            return following.toDF("node", "component").union(following.select("b", "b").distinct())
        edges = following

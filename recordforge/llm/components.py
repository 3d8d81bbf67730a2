"""Connected components of a distributed edge list by random local contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordforge.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edge list (a, b); component is its smallest node.

    Each round every node moves to the neighbour, or itself, of the smallest random
    rank, and edges follow; the number of nodes that still have edges drops by a constant
    factor, so rounds grow with its logarithm, also for long chains. Links, nodes and
    moves stay distributed. Self-links keep a node in the result; nulls are dropped.
    """
    a, b = edges.columns
    edges = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).dropna()
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    live = cut_lineage(edges.where("a != b").distinct())
    moves: list[DataFrame] = []
    while not live.isEmpty():
        rank = F.xxhash64("v", F.lit(len(moves)))
        both = live.select(F.explode(F.expr("array(struct(a AS u, b AS v), struct(b AS u, a AS v), struct(a AS u, a AS v), struct(b AS u, b AS v))")).alias("e")).select("e.*")
        move = cut_lineage(both.groupBy("u").agg(F.min_by("v", F.struct(rank, "v")).alias("to")))
        moves.append(move)
        first, second = move.toDF("a", "a2"), move.toDF("b", "b2")
        live = cut_lineage(live.join(first, "a").join(second, "b").where("a2 != b2").select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b")).distinct())
    at = nodes.withColumn("root", F.col("node"))
    for move in moves:
        at = at.join(move.toDF("root", "to"), "root", "left").select("node", F.coalesce("to", "root").alias("root"))
    if not moves:
        return at.withColumnRenamed("root", "component")
    at = cut_lineage(at)
    return at.join(at.groupBy("root").agg(F.min("node").alias("component")), "root").select("node", "component")

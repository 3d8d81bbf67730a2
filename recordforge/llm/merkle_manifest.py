"""A Merkle manifest: one digest that stands for a whole dataset, and for every row the proof that it belongs to it.

Digests of rows are folded three at a time, group by group, into a content-addressed store of nodes and their
children, one table for each height. Proofs come from the root down: all rows descend at once, by the digits of their ranks
to base three, and what is not taken at each node is collected. Rows that still share a node travel as one row, so the work is
in proportion to the number of nodes, and no node is a hot key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordforge.operators.ordering import rank_within
from recordforge.session import cut_lineage

FAN = 3
STEP = "array<struct<before: string, after: string>>"


def digest(*texts: Column) -> Column:
    """Hexadecimal SHA-256 of the texts put together."""
    return F.sha2(F.concat(*texts), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row; each value counts as - if null, else as its number of UTF-8 bytes, a colon and itself."""
    texts = [v.cast("string") for v in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def grow(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The nodes (digest, children) of all trees by height, and each tree's top (tree, digest, height).

    ``leaves`` has tree, rank (from 0 without gaps) and digest.
    """
    nodes, stored, tops = leaves, [], []
    children = F.transform(F.array_sort(F.collect_list(F.struct("rank", "digest"))), lambda c: c["digest"])
    while True:
        runs = cut_lineage(nodes.groupBy("tree", F.expr(f"rank div {FAN}").alias("rank")).agg(children.alias("children")))
        alone = (F.col("rank") == 0) & (F.size("children") == 1)
        tops.append(runs.where(alone).select("tree", F.col("children")[0].alias("digest"), F.lit(len(stored)).alias("height")))
        nodes = runs.where(~alone).withColumn("digest", digest(F.array_join("children", "")))
        if nodes.isEmpty():
            return stored, reduce(DataFrame.unionAll, tops)
        stored.append(nodes)


def descend(stored: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Every leaf (tree, rank, digest) below ``tops``, with its tree's ``top`` and its ``path``.

    ``tops`` has tree, digest, height and the path that led there. A path lists, from the root down,
    the digests before and after the node that was taken.
    """
    front = None
    for height in range(len(stored), -1, -1):
        begun = tops.where(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("rank"), "digest", F.col("digest").alias("top"), "path")
        front = begun if front is None else front.unionAll(begun)
        if height:
            known = stored[height - 1].select("digest", "children").dropDuplicates(["digest"])
            taken = front.join(known, "digest").select("*", F.posexplode("children").alias("digit", "child"))
            others = F.struct(
                F.array_join(F.slice("children", F.lit(1), F.col("digit")), "").alias("before"),
                F.array_join(F.slice("children", F.col("digit") + 2, F.lit(FAN)), "").alias("after"),
            )
            front = taken.select("tree", (F.col("rank") * FAN + F.col("digit")).alias("rank"), F.col("child").alias("digest"), "top", F.concat("path", F.array(others)).alias("path"))
    return front


def prove(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """Add subroot, root and ``path`` (from the leaf up) to rows that hold their digest in column ``leaf``.

    Each group is a tree over its rows by ``order``, nulls first, then by digest, so repeated rows each have their place.
    The groups' tops, by group with null first, are the leaves of the last tree. A null group counts as any other.
    Columns named subroot, root or path are replaced. Without rows there is no root and the result is empty.
    """
    packed = rows.drop("subroot", "root", "path").select(F.struct("*").alias("row"), F.col(group).alias("tree"), F.col(order).alias("order"), F.col(leaf).alias("digest"))
    placed = cut_lineage(rank_within(packed, ["tree"], [F.col("order"), F.col("digest")], "place", "row_number"))
    nodes, tops = grow(placed.select("tree", (F.col("place") - 1).alias("rank"), "digest"))
    groups = cut_lineage(rank_within(tops, [], [F.col("tree")], "place", "row_number").withColumn("rank", F.col("place") - 1))
    last_nodes, last = grow(groups.select(F.lit(0).alias("tree"), "rank", "digest"))
    above = descend(last_nodes, last.withColumn("path", F.array().cast(STEP))).select("rank", F.col("top").alias("root"), "path")
    starts = cut_lineage(groups.join(above, "rank").select("tree", "digest", "height", "path", "root"))
    root = starts.select("root").first()
    found = descend(nodes, starts).select(F.col("tree").alias("top_tree"), "rank", F.col("top").alias("subroot"), F.reverse("path").alias("path"))
    here = F.col("tree").eqNullSafe(F.col("top_tree")) & (F.col("place") == F.col("rank") + 1)
    return placed.join(found, here).select("row.*", "subroot", F.lit(root and root["root"]).cast("string").alias("root"), "path")


def fold(leaf: Column, path: str) -> Column:
    """The root that follows from a row's digest and the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def siblings(path: str) -> Column:
    """All digests of a path in one text, from the leaf up and from left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")

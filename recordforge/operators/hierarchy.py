"""Trees in tables whose rows name a parent row, at any depth and with circles.

Nothing walks level by level or lists pairs of ancestors and descendants, whose number grows with the depth of the tree. Every row keeps a
pointer that doubles its distance in each round, so a chain of a million rows takes about twenty rounds of joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordforge.session import cut_lineage


def parent_links(table: DataFrame, key: str, parent: str) -> DataFrame:
    """(node, parent) of every row; a parent that is in no row counts as none."""
    known = table.select(F.col(key).alias("parent"), F.lit(True).alias("known"))
    links = table.select(F.col(key).alias("node"), F.col(parent).alias("parent")).join(known, "parent", "left")
    return links.select("node", F.when(F.col("known"), F.col("parent")).alias("parent"))


def circles(links: DataFrame) -> DataFrame:
    """(node, circle) of the nodes from which parents lead back to themselves; a circle's name is its lowest node."""
    ahead = links.where("parent IS NOT NULL").select("node", F.col("parent").alias("at"))
    ends, before = ahead.select("at").distinct().count(), -1
    # Chains that end at a top drop out. What is reached shrinks until only circles are left.
    while ends not in (0, before):
        ahead = cut_lineage(ahead.join(ahead.toDF("at", "next"), "at").select("node", F.col("next").alias("at")))
        ends, before = ahead.select("at").distinct().count(), ends
    if not ends:
        return ahead.select("node", F.col("at").alias("circle"))
    members = ahead.select(F.col("at").alias("node")).distinct()
    rings = cut_lineage(links.join(members, "node").select("node", F.col("parent").alias("at"), F.least("node", "parent").alias("circle")))
    changed = True
    while changed:
        known = rings.toDF("at", "next", "lowest")
        stepped = rings.join(known, "at").select("node", F.col("next").alias("at"), F.least("circle", "lowest").alias("circle"), (F.col("lowest") < F.col("circle")).alias("lower"))
        stepped = cut_lineage(stepped)
        changed = not stepped.where("lower").isEmpty()
        rings = stepped.drop("lower")
    return rings.select("node", "circle")


def sums_with_below(links: DataFrame, values: DataFrame, names: Sequence[str]) -> DataFrame:
    """For every node, the sums of ``names`` over itself and all nodes below it, each counted once.

    ``values`` has a row (node, *names) for nodes that add anything; NULL adds nothing, and sums start at 0. The nodes of a circle
    are below each other, so they share their sums.
    """
    rings = circles(links)
    units = links.join(rings, "node", "left").join(rings.toDF("parent", "above"), "parent", "left").select(
        "node", F.coalesce("circle", "node").alias("unit"), F.when(F.col("circle").isNull(), F.coalesce("above", "parent")).alias("at")
    )
    units = cut_lineage(units.join(values.select("node", *names), "node", "left"))
    kinds = {n: units.groupBy().agg(F.sum(n).alias(n)).schema[n].dataType for n in names}
    branches = cut_lineage(units.groupBy("unit").agg(F.max("at").alias("at"), *[F.coalesce(F.sum(n), F.lit(0)).cast(kinds[n]).alias(n) for n in names]))
    while not branches.where("at IS NOT NULL").isEmpty():
        below = branches.where("at IS NOT NULL").groupBy(F.col("at").alias("unit")).agg(*[F.sum(n).alias(f"below_{n}") for n in names])
        # Units at the top look themselves up, so they don't share one NULL key.
        further = branches.select(F.col("unit").alias("to"), F.col("at").alias("next"))
        stepped = branches.join(below, "unit", "left").withColumn("to", F.coalesce("at", "unit")).join(further, "to")
        branches = cut_lineage(stepped.select("unit", F.col("next").alias("at"), *[(F.col(n) + F.coalesce(f"below_{n}", F.lit(0))).cast(kinds[n]).alias(n) for n in names]))
    return units.select("node", "unit").join(branches.drop("at"), "unit").select("node", *names)

"""Relational helpers whose SQL semantics differ from the obvious DataFrame call."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_in(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Rows of ``left`` whose key is ``NOT IN`` the keys of ``right``.

    SQL's null-aware rule: a single NULL key on the right empties the result,
    and a NULL left key survives only when ``right`` is empty. Planned as a
    hashed or sort-merge anti-join plus two uncorrelated scalar subqueries
    (each a single global count), so neither side is broadcast and no
    nested-loop join is used.
    """
    keys = right.select(F.col(right_key).alias("_k"))
    null_keys = keys.where(F.col("_k").isNull()).agg(F.count(F.lit(1))).scalar()
    all_keys = keys.agg(F.count(F.lit(1))).scalar()
    present = keys.where(F.col("_k").isNotNull()).select(F.col("_k").alias(left_key))
    anti = left.join(present, left_key, "left_anti")
    return anti.where((null_keys == 0) & (F.col(left_key).isNotNull() | (all_keys == 0)))


def lookup(requests: DataFrame, table: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Fetch ``columns`` of ``table`` by primary key for every request (NULL when absent)."""
    return requests.join(table.select(key, *columns), key, "left")

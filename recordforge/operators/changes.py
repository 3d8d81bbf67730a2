"""Set-based change operators: inserts, updates, deletes and stored totals.

Tables are immutable DataFrames, so every change returns new DataFrames that
the caller writes to a new location. A batch of requests is applied in one
pass instead of one statement per row.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import groupby

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordforge.operators.ordering import bucket_by_order, dense_ids, running_sums_before
from recordforge.session import cut_lineage

# Functions of this module run on executors; ship them by value so the
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# ------------------------------------------------------------------ inserts
def apply_defaults(batch: DataFrame, defaults: Mapping[str, Column], given: str | None = None) -> DataFrame:
    """Fill what the sender left out; an explicit NULL stays NULL.

    Columns that the batch does not carry are left out in every row. Where rows leave out different columns, ``given`` names an array
    column that lists the ones each row's sender gave.
    """
    filled = {c: v for c, v in defaults.items() if c not in batch.columns}
    if given:
        filled |= {c: F.when(F.array_contains(given, c), F.col(c)).otherwise(v) for c, v in defaults.items() if c in batch.columns}
    return batch.withColumns(filled) if filled else batch


def max_id(table: DataFrame, key: str) -> Column:
    """The highest id in use, as an uncorrelated scalar subquery (0 for an empty table)."""
    return F.coalesce(table.agg(F.max(key)).scalar(), F.lit(0)).cast("bigint")


def assign_ids(batch: DataFrame, order_by: Sequence[Column], after: Column | int, key: str) -> DataFrame:
    """Give new rows consecutive ids after ``after`` in ``order_by`` order (unique order)."""
    return dense_ids(batch, order_by, after, key)


def insert_rows(table: DataFrame, batch: DataFrame) -> DataFrame:
    """Append an already validated batch, matching columns by name."""
    return table.unionByName(batch.select(*table.columns))


def insert_if_absent(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Rows of ``batch`` whose ``key`` is not yet in ``table``, one per key."""
    return batch.dropDuplicates([key]).join(table.select(key), key, "left_anti")


# ------------------------------------------------------------------ updates
def update_where(table: DataFrame, pred: Column, sets: Mapping[str, Column]) -> DataFrame:
    """Set columns on rows where ``pred`` is TRUE (NULL leaves the row as it was)."""
    hit = F.coalesce(pred, F.lit(False))
    return table.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in sets.items()})


def apply_deltas(table: DataFrame, deltas: DataFrame, key: str, col: str, delta: str) -> DataFrame:
    """Add signed changes to a counter; deltas are summed per key first (map-side)."""
    per_key = deltas.groupBy(key).agg(F.sum(delta).alias("_d"))
    out = table.join(per_key, key, "left")
    typ = table.schema[col].dataType
    return out.withColumn(col, (F.col(col) + F.coalesce("_d", F.lit(0))).cast(typ)).drop("_d")


def refresh_totals(
    parent: DataFrame, child: DataFrame, key: str, amount: Column, col: str, touched: DataFrame | None = None
) -> DataFrame:
    """Recompute ``parent.col`` as the sum of ``amount`` over its child rows.

    Parents with at least one child row (among ``touched`` keys when given)
    get the new sum, NULL when every amount is NULL; others keep their value.
    """
    sums = child.groupBy(key).agg(F.sum(amount).alias("_sum"), F.count(F.lit(1)).alias("_rows"))
    if touched is not None:
        sums = sums.join(touched.select(key).distinct(), key, "left_semi")
    typ = parent.schema[col].dataType
    out = parent.join(sums, key, "left")
    return out.withColumn(
        col, F.when(F.col("_rows") > 0, F.col("_sum").cast(typ)).otherwise(F.col(col))
    ).drop("_sum", "_rows")


def row_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Pair before and after images by key as ``old`` and ``new`` structs."""
    o = old.select(key, F.struct(*[c for c in old.columns]).alias("old"))
    n = new.select(key, F.struct(*[c for c in new.columns]).alias("new"))
    return o.join(n, key, "inner")


# ------------------------------------------------------------------ deletes
def delete_where(table: DataFrame, pred: Column) -> DataFrame:
    """Remove rows where ``pred`` is TRUE."""
    return table.where(~F.coalesce(pred, F.lit(False)))


def delete_keys(table: DataFrame, col: str, keys: DataFrame, key_col: str) -> DataFrame:
    """Rows of ``table`` whose ``col`` names none of ``keys`` (NULL is kept)."""
    return table.join(keys.select(F.col(key_col).alias(col)), col, "left_anti")


def matching_keys(table: DataFrame, col: str, keys: DataFrame, key_col: str) -> DataFrame:
    """Rows of ``table`` whose ``col`` names one of ``keys``."""
    return table.join(keys.select(F.col(key_col).alias(col)), col, "left_semi")


def set_null_where_deleted(table: DataFrame, col: str, keys: DataFrame, key_col: str) -> DataFrame:
    """Clear ``col`` where it names a deleted key; adds ``_cleared`` (boolean)."""
    hits = keys.select(F.col(key_col).alias(col)).distinct().withColumn("_cleared", F.lit(True))
    out = table.join(hits, col, "left")
    cleared = F.coalesce(F.col("_cleared"), F.lit(False))
    return out.withColumn(col, F.when(cleared, F.lit(None).cast(table.schema[col].dataType)).otherwise(F.col(col))
                          ).withColumn("_cleared", cleared)


def restrict(keys: DataFrame, key: str, children: DataFrame, fk: str) -> DataFrame:
    """Outcome per key to delete: 'blocked' when a child still refers to it, else 'deleted'."""
    used = children.select(F.col(fk).alias(key)).where(F.col(key).isNotNull()).distinct()
    used = used.withColumn("_used", F.lit(True))
    return keys.select(key).distinct().join(used, key, "left").select(
        key, F.when(F.col("_used"), F.lit("blocked")).otherwise(F.lit("deleted")).alias("outcome")
    )


# ---------------------------------------------------------- all or nothing
def accept_together(parts: Mapping[str, DataFrame], group: str) -> DataFrame:
    """Group keys rejected in any part: related rows stand or fall together.

    ``parts`` maps a part name to its rejected rows, each with a ``group``
    column. Returns ``(group, reason)`` with the smallest reason per group.
    """
    frames = [df.select(group, F.col("reason")) for df in parts.values()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.where(F.col(group).isNotNull()).groupBy(group).agg(F.min("reason").alias("reason"))


# ------------------------------------------------------- ordered admission
ADMITTED = "_admitted"
IN_TURN = 100_000  # rows that one task decides in under a second


def admit_in_order(requests: DataFrame, key: str, order: str, qty: str, capacity: str) -> DataFrame:
    """Add ``_admitted``: requests taken in ``order`` while ``qty`` fits what is left of their ``key``.

    Each request carries its key's starting ``capacity``. See :func:`admitted_orders` for the rules.
    """
    return mark_admitted(requests, admitted_orders(requests, key, order, qty, capacity), order)


def mark_admitted(requests: DataFrame, admitted: DataFrame, order: str) -> DataFrame:
    """Add ``_admitted``: whether ``admitted`` has the request's ``order``."""
    found = admitted.withColumn(ADMITTED, F.lit(True))
    return requests.join(found, order, "left").select(*requests.columns, F.coalesce(ADMITTED, F.lit(False)).alias(ADMITTED))


def admitted_orders(requests: DataFrame, key: str, order: str, qty: str, capacity: str) -> DataFrame:
    """The distinct ``order`` values of the requests that :func:`admit_in_order` takes.

    Requests with one ``order`` value stand or fall
    together, also over several keys, and refused ones take nothing. A NULL or non-positive quantity, a NULL
    capacity or a NULL ``order`` refuses them.

    The result is the sequential one, but all keys are decided at once, in rounds. Each round admits what fits
    even if everything undecided before it is admitted, and refuses what would not fit even if none of that is.
    Decided requests leave: the ones after them carry the sum of what was admitted before. Running sums are split within a key, so a
    hot key needs no task of its own. Once ``IN_TURN`` rows or fewer are left, one task decides them in order.
    """
    q, c = F.col(qty), F.col(capacity)
    unit = Window.partitionBy(order)  # at most one row per key
    # Dealt out by their order once, requests are summed and judged in place.
    summed = requests.where(F.col(order).isNotNull()).select(order, key, qty, capacity).repartition(F.col(order)).groupBy(order, key).agg(
        F.sum(qty).alias("_q"), F.max(capacity).alias("_cap"), F.bool_and(F.coalesce((q > 0) & (q <= c), F.lit(False))).alias("_valid")
    )
    possible = F.bool_and(F.col("_valid") & (F.col("_q") <= F.col("_cap"))).over(unit)
    asked = cut_lineage(summed.withColumns({"_possible": possible, "_keys": F.count(F.lit(1)).over(unit)}).where("_possible").drop("_valid", "_possible"))
    # Only keys whose demand exceeds their capacity can refuse anything. Stored, they are broadcast if they are few.
    contended = cut_lineage(asked.groupBy(key).agg((F.sum("_q") > F.max("_cap")).alias("_short")).where("_short").select(key))
    begun = {"_before": F.lit(0).cast("bigint"), "_in": F.lit(False), "_out": F.lit(False)}
    live = bucket_by_order(asked.join(contended, key, "left_semi").withColumns(begun), [key], [F.col(order)])
    several = not live.where("_keys > 1").isEmpty()
    live = live.drop("_keys")
    refused = [live.where("_out").select(order)]
    while live.count() > IN_TURN:
        decided = cut_lineage(_admission_round(live, key, order, several))
        refused.append(decided.where("_out").select(order))
        live = decided.where("NOT _out")
    rest = live.select(F.col(order).alias("order"), F.col(key).alias("key"), "_q", "_cap", "_before", "_in")
    last = rest.coalesce(1).mapInPandas(_refuse_in_turn, T.StructType([T.StructField(order, rest.schema["order"].dataType)]))
    refused.append(cut_lineage(last))
    return asked.select(order).distinct().join(reduce(DataFrame.unionAll, refused), order, "left_anti")


def _admission_round(live: DataFrame, key: str, order: str, several: bool) -> DataFrame:
    """The undecided rows of ``live``, with ``_in`` or ``_out`` on those that can be decided now.

    Rows that the last round admitted only add to what later ones find taken. Unless orders ask for ``several``
    keys, each row is decided where it lies.
    """
    q = F.col("_q")
    sums = running_sums_before(live.withColumns({"_new": F.when(F.col("_in"), q).otherwise(0), "_open": F.when(F.col("_in"), 0).otherwise(q)}), [key], [F.col(order)], ["_new", "_open"])
    undecided = sums.where("NOT _in").withColumn("_before", F.col("_before") + F.col("_new"))
    left = F.col("_cap") - F.col("_before") - q
    fits, fails = left >= F.col("_open"), left < 0
    if several:
        unit = Window.partitionBy(order)  # at most one row per key
        fits, fails = F.bool_and(fits).over(unit), F.bool_or(fails).over(unit)
    return undecided.withColumns({"_in": fits, "_out": fails}).select(*live.columns)


def _refuse_in_turn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The orders that don't fit when at most ``IN_TURN`` rows are taken one order after the other."""
    rows = [row for batch in batches for row in zip(*(batch[c].tolist() for c in batch.columns))]
    admitted: dict[object, int] = defaultdict(int)
    refused = []
    for order, unit in groupby(sorted(rows), key=lambda row: row[0]):
        lines = list(unit)
        if all(known or q <= cap - before - admitted[key] for _, key, q, cap, before, known in lines):
            for _, key, q, *_ in lines:
                admitted[key] += q
        else:
            refused.append(order)
    yield pd.DataFrame({0: refused})

"""Order-dependent operators that stay distributed.

A window with no ``PARTITION BY`` (a global rank, a running total over a whole
table, fresh ids) runs in one task in Spark. These helpers instead
range-partition the rows on the sort key into buckets (equal keys always share
a bucket), checkpoint that layout so bucket numbers are fixed, compute the
window inside each bucket in parallel, and add the totals of the earlier
buckets. The per-bucket totals have one row per (bucket, partition key), so
the only single-task window left runs over at most ``buckets`` rows per
partition key.

The same trick serves windows that do have a ``PARTITION BY`` whose groups
may be huge (one department holding a third of all rows): the group is split
over several buckets and stitched back together by the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordforge.session import cut_lineage, shuffle_partitions

_BUCKET = "_bucket"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def bucket_by_order(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], buckets: int | None = None
) -> DataFrame:
    """Range-partition on ``partition_by + order_by`` and fix the bucket number.

    The layout is checkpointed into the shared folder, which both pins the
    bucket of every row and cuts the lineage for the passes that follow.
    """
    n = buckets or shuffle_partitions(df.sparkSession)
    keys = _cols(partition_by) + list(order_by)
    laid = df.repartitionByRange(n, *keys).withColumn(_BUCKET, F.spark_partition_id())
    return cut_lineage(laid)


def _join_offsets(bucketed: DataFrame, offsets: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Attach the offsets of each (bucket, partition key) that has any; NULL partition keys match.

    Buckets are ranges of the partition key, so only the first key of a bucket can have rows in an earlier one.
    That leaves at most one offset per bucket: a size bound we choose ourselves.
    """
    values = [c for c in offsets.columns if c not in (_BUCKET, *partition_by)]
    o = offsets.where(F.coalesce(*values).isNotNull()).select(
        F.col(_BUCKET).alias("_o_bucket"), *[F.col(c).alias(f"_o_{c}") for c in partition_by], *values
    )
    cond = F.col(_BUCKET) == F.col("_o_bucket")
    for c in partition_by:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    return bucketed.join(F.broadcast(o), cond, "left").drop("_o_bucket", *[f"_o_{c}" for c in partition_by])


def _prefix_before(df: DataFrame, partition_by: Sequence[str], col: str) -> Column:
    w = (Window.partitionBy(*partition_by).orderBy(_BUCKET)
         .rowsBetween(Window.unboundedPreceding, -1))
    return F.sum(col).over(w)


def rank_within(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    name: str,
    method: str = "rank",
    buckets: int | None = None,
) -> DataFrame:
    """Add ``name`` = RANK (gaps after ties) or ROW_NUMBER per partition.

    ``partition_by`` may be empty for a rank over the whole table. For
    ``row_number`` the order must be unique to be deterministic.
    """
    b = bucket_by_order(df, partition_by, order_by, buckets)
    counts = b.groupBy(_BUCKET, *partition_by).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        _BUCKET, *partition_by, _prefix_before(counts, partition_by, "_n").alias("_rows_before")
    )
    fn = F.rank() if method == "rank" else F.row_number()
    local = fn.over(Window.partitionBy(_BUCKET, *partition_by).orderBy(*order_by))
    out = _join_offsets(b, offsets, partition_by)
    return out.withColumn(name, (local + F.coalesce("_rows_before", F.lit(0))).cast("bigint")).drop(
        _BUCKET, "_rows_before"
    )


def running_sum_within(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    value: str | Column,
    name: str,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``name`` = SUM(value) over rows up to and including this one.

    The frame is SQL's default ``RANGE UNBOUNDED PRECEDING``: rows with an
    equal sort key share one total. NULL values add nothing; the total is NULL
    only while nothing non-NULL has been summed. The result has the type a
    plain SQL ``SUM`` of ``value`` would have.
    """
    v = F.col(value) if isinstance(value, str) else value
    b = bucket_by_order(df.withColumn("_v", v), partition_by, order_by, buckets)
    sums = b.groupBy(_BUCKET, *partition_by).agg(F.sum("_v").alias("_s"))
    offsets = sums.select(_BUCKET, *partition_by, _prefix_before(sums, partition_by, "_s").alias("_sum_before"))
    w = (Window.partitionBy(_BUCKET, *partition_by).orderBy(*order_by)
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    local = F.sum("_v").over(w)
    before = F.col("_sum_before")
    total = F.when(local.isNull() & before.isNull(), F.lit(None)).otherwise(
        F.coalesce(local, F.lit(0)) + F.coalesce(before, F.lit(0))
    )
    out = _join_offsets(b, offsets, partition_by)
    return out.withColumn(name, total.cast(_sum_type(b.schema["_v"].dataType))).drop(
        _BUCKET, "_sum_before", "_v"
    )


def _attach(df: DataFrame, values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the other columns of ``values``, which has one row per combination of ``keys``; NULL keys match."""
    named = values.withColumnsRenamed({k: f"_o_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_o_{k}")) for k in keys]
    return df.join(named, same, "left").drop(*[f"_o_{k}" for k in keys])


def rank_by_key(df: DataFrame, partition_by: Sequence[str], key: str, order: Column, name: str) -> DataFrame:
    """Add ``name`` = RANK (gaps after ties) by a sort ``key`` that many rows may share.

    Rows are counted per key first, so the window runs over one row per (partition, key) and ties never
    gather in one task. ``order`` is the sort order of ``key``.
    """
    counts = df.groupBy(*partition_by, key).agg(F.count(F.lit(1)).alias("_n"))
    ranks = running_sum_within(counts, partition_by, [order], "_n", name)
    return _attach(df, ranks.withColumn(name, F.col(name) - F.col("_n") + 1).drop("_n"), [*partition_by, key])


def running_sum_by_key(
    df: DataFrame, partition_by: Sequence[str], key: str, order: Column, value: str, name: str
) -> DataFrame:
    """Like :func:`running_sum_within`, for a sort ``key`` that many rows may share; summed per key first."""
    sums = df.groupBy(*partition_by, key).agg(F.sum(value).alias("_key_sum"))
    totals = running_sum_within(sums, partition_by, [order], "_key_sum", name).drop("_key_sum")
    return _attach(df, totals, [*partition_by, key])


def running_sums_before(
    bucketed: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], values: Sequence[str]
) -> DataFrame:
    """Replace each of ``values`` by its sum over the earlier rows of the partition.

    ``bucketed`` comes from :func:`bucket_by_order` with the same keys, or is a part of its rows;
    ``order_by`` is unique within a partition.
    """
    sums = bucketed.groupBy(_BUCKET, *partition_by).agg(*[F.sum(v).alias(v) for v in values])
    offsets = sums.select(_BUCKET, *partition_by, *[_prefix_before(sums, partition_by, v).alias(f"_before_{v}") for v in values])
    w = Window.partitionBy(_BUCKET, *partition_by).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    local = bucketed.withColumns({v: F.coalesce(F.sum(v).over(w), F.lit(0)) for v in values})
    out = _join_offsets(local, offsets, partition_by)
    return out.withColumns({v: F.col(v) + F.coalesce(f"_before_{v}", F.lit(0)) for v in values}).drop(*[f"_before_{v}" for v in values])


def _sum_type(t: T.DataType) -> T.DataType:
    """The type SQL ``SUM`` gives a column of type ``t``."""
    if isinstance(t, T.DecimalType):
        return T.DecimalType(min(38, t.precision + 10), t.scale)
    if isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return T.LongType()
    return T.DoubleType() if isinstance(t, (T.FloatType, T.DoubleType)) else t


def dense_ids(df: DataFrame, order_by: Sequence[Column], after: Column | int, name: str) -> DataFrame:
    """Give rows consecutive ids ``after + 1, after + 2, ...`` in ``order_by`` order.

    ``order_by`` must be unique. ``after`` is the highest id ever used, so ids
    of deleted rows are never reused.
    """
    ranked = rank_within(df, [], order_by, "_ordinal", method="row_number")
    base = F.lit(after) if isinstance(after, int) else after
    return ranked.withColumn(name, (base + F.col("_ordinal")).cast("bigint")).drop("_ordinal")


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows by ``order_by``; plans as a distributed TakeOrderedAndProject."""
    return df.orderBy(*order_by).limit(k)

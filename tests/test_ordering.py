"""Bucketed ranks and running sums equal plain windows, ties and NULLs included."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import rows
from recordforge.operators.ordering import dense_ids, rank_by_key, rank_within, running_sum_by_key, running_sum_within


def _data(spark, n=400, seed=7):
    rnd = random.Random(seed)
    data = []
    for i in range(n):
        part = rnd.choice([None, 1, 2, 2, 2, 3])  # one heavy partition and a NULL one
        val = rnd.choice([None, 5, 5, 1, 7, 3, 9, 2])
        data.append((i, part, val))
    return spark.createDataFrame(data, "id long, p long, v long")


def test_rank_matches_window_over_many_buckets(spark):
    df = _data(spark)
    order = [F.col("v").desc_nulls_last()]
    got = rank_within(df, ["p"], order, "r", buckets=7)
    want = df.withColumn("r", F.rank().over(Window.partitionBy("p").orderBy(*order)).cast("bigint"))
    assert rows(got.select("id", "r")) == rows(want.select("id", "r"))


def test_global_rank_matches_window(spark):
    df = _data(spark, seed=3)
    order = [F.col("v").desc_nulls_last()]
    got = rank_within(df, [], order, "r", buckets=5)
    want = df.withColumn("r", F.rank().over(Window.orderBy(*order)).cast("bigint"))
    assert rows(got.select("id", "r")) == rows(want.select("id", "r"))


def test_running_sum_shares_ties_and_skips_nulls(spark):
    df = _data(spark, seed=11)
    order = [F.col("v").desc_nulls_last()]
    got = running_sum_within(df, ["p"], order, "v", "s", buckets=6)
    w = Window.partitionBy("p").orderBy(*order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.withColumn("s", F.sum("v").over(w))
    assert rows(got.select("id", "s")) == rows(want.select("id", "s"))


def test_running_sum_example_5_5_1(spark):
    df = spark.createDataFrame([(1, 1, 5), (2, 1, 5), (3, 1, 1)], "id long, p long, v long")
    got = running_sum_within(df, ["p"], [F.col("v").desc()], "v", "s", buckets=2)
    assert rows(got.select("id", "s")) == [(1, 10), (2, 10), (3, 11)]


def test_all_null_prefix_stays_null(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, 4)], "id long, v long")
    got = running_sum_within(df, [], [F.col("id").asc()], "v", "s", buckets=3)
    assert rows(got.select("id", "s")) == [(1, None), (2, None), (3, 4)]


def test_dense_ids_are_consecutive_after_base(spark):
    df = spark.createDataFrame([(k,) for k in [40, 10, 30, 20]], "k long")
    got = dense_ids(df, [F.col("k").asc()], 100, "id")
    assert rows(got.select("k", "id")) == [(10, 101), (20, 102), (30, 103), (40, 104)]


def test_running_sum_has_the_type_of_sql_sum(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id long, v decimal(12,2)")
    got = running_sum_within(df, [], [F.col("id").asc()], "v", "s", buckets=2)
    assert got.schema["s"].dataType.simpleString() == "decimal(22,2)"
    ints = spark.createDataFrame([(1, 3)], "id long, v int")
    assert running_sum_within(ints, [], [F.col("id")], "v", "s").schema["s"].dataType.simpleString() == "bigint"


def test_ranks_and_sums_by_a_key_that_most_rows_share(spark):
    data = [(i, i % 3 or None, 5 if i % 10 else (i % 7 or None)) for i in range(300)]
    df = spark.createDataFrame(data, "id long, p long, v long")
    order = F.col("v").desc_nulls_last()
    w = Window.partitionBy("p").orderBy(order)
    want = df.select("id", F.rank().over(w).cast("bigint"), F.sum("v").over(w))
    got = running_sum_by_key(rank_by_key(df, ["p"], "v", order, "r"), ["p"], "v", order, "v", "s")
    assert rows(got.select("id", "r", "s")) == rows(want)


def test_ranks_move_only_one_offset_per_bucket_to_the_rows(spark, monkeypatch):
    rows = spark.range(2000).selectExpr("id % 500 AS k", "id AS v")
    monkeypatch.setattr("recordforge.operators.ordering.shuffle_partitions", lambda spark: 7)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ranked = rank_within(rows, ["k"], [F.col("v").asc()], "n")
        plan = ranked._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in plan
    assert ranked.where("n != floor(v / 500) + 1").count() == 0

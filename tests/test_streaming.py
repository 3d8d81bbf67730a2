"""Streams give their batch result over any split, and resume without recounting."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from helpers import rows
from recordforge import schemas as S
from recordforge.plans import streams as ST
from recordforge.sources import stream_table
from recordforge.streaming.totals import current_totals, keep_totals, run_until_caught_up


def _lines(spark, n=60):
    data = []
    for i in range(n):
        q = None if i % 13 == 0 else (i % 5) + 1
        p = None if i % 17 == 0 else Decimal(f"{(i % 7) + 1}.25")
        data.append((i, i % 9 if i % 11 else None, i % 4, q, p))
    return spark.createDataFrame(data, S.ORDER_ITEMS)


def _write_parts(df, folder, parts):
    for k in range(parts):
        df.where(F.col("order_item_id") % parts == k).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{k}")


def _batch_totals(df):
    return (df.dropDuplicates().where(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.sum(F.col("quantity") * F.col("price")).cast("decimal(22,2)").alias("t")))


def test_order_totals_equal_batch_over_micro_batches_and_replays(spark, tmp_path):
    lines = _lines(spark)
    src = tmp_path / "src"
    _write_parts(lines, str(src), 3)
    # A re-sent copy of some lines in a later file must count once.
    lines.where("order_item_id < 10").write.parquet(str(src / "resent"))
    got = ST.stream_order_totals(spark, str(src / "*"), str(tmp_path / "out"))
    assert rows(got) == rows(_batch_totals(lines))


def test_resume_after_stop_counts_new_files_once(spark, tmp_path):
    lines = _lines(spark, 80)
    src, out = tmp_path / "src", str(tmp_path / "out")
    first = lines.where("order_item_id < 40")
    first.write.parquet(str(src / "a"))
    ST.stream_order_totals(spark, str(src / "*"), out)
    lines.where("order_item_id >= 40").write.parquet(str(src / "b"))
    got = ST.stream_order_totals(spark, str(src / "*"), out)
    assert rows(got) == rows(_batch_totals(lines))
    again = ST.stream_order_totals(spark, str(src / "*"), out)
    assert rows(again) == rows(_batch_totals(lines))


def test_stock_stream_starts_from_stock_on_hand(spark, tmp_path):
    lines = _lines(spark)
    _write_parts(lines, str(tmp_path / "src"), 2)
    products = spark.createDataFrame(
        [(k, f"P{k}", Decimal("1.00"), 100, None, None, None) for k in range(6)], S.PRODUCTS
    )
    got = ST.stream_stock(spark, str(tmp_path / "src" / "*"), products, str(tmp_path / "out"))
    used = lines.groupBy("product_id").agg(F.sum("quantity").alias("u"))
    want = products.join(used, "product_id", "left").select(
        "product_id", (F.col("stock") - F.coalesce("u", F.lit(0))).cast("bigint"))
    assert rows(got) == rows(want)


def test_completed_visit_bills_once_across_batches(spark, tmp_path):
    visits = spark.createDataFrame([
        (1, 1, 1, None, "Completed"), (1, 1, 1, None, "Completed"), (2, 1, 1, None, "completed"),
        (3, 1, 1, None, "Scheduled"), (4, 1, 1, None, "Completed"), (None, 1, 1, None, "Completed"),
    ], S.APPOINTMENTS)
    visits.limit(3).write.parquet(str(tmp_path / "src" / "a"))
    visits.write.parquet(str(tmp_path / "src" / "b"))
    billing = spark.createDataFrame([(9, 4, Decimal("1.00"), "Paid")], S.BILLING)
    got = ST.stream_completed_visit_bills(spark, str(tmp_path / "src" / "*"), billing, str(tmp_path / "out"))
    assert rows(got.select("appointment_id", "total_amount", "payment_status")) == [
        (1, Decimal("0.00"), "Pending"), (2, Decimal("0.00"), "Pending"),
    ]


def test_doctor_audit_ids_fresh_across_batches_and_restarts(spark, tmp_path):
    docs = spark.createDataFrame(
        [(i, f"Dr {i}", None, Decimal("10.00"), 1, None) for i in range(1, 13)], S.DOCTORS)
    src, out = tmp_path / "src", str(tmp_path / "out")
    docs.where("doctor_id <= 5").write.parquet(str(src / "a"))
    docs.where("doctor_id <= 3").write.parquet(str(src / "a_resent"))
    ST.stream_doctor_audit(spark, str(src / "*"), out)
    docs.where("doctor_id > 5").write.parquet(str(src / "b"))
    log = ST.stream_doctor_audit(spark, str(src / "*"), out)
    ids = sorted(r[0] for r in log.select("log_id").collect())
    assert ids == list(range(1, 13))
    assert rows(log.select("action_type", "table_name").distinct()) == [("INSERT", "doctors")]


def test_snapshots_replace_older_batches_and_state_is_on_disk(spark, tmp_path):
    lines, src, out = _lines(spark), tmp_path / "src", str(tmp_path / "out")
    before = dict(spark.conf.getAll)
    for k in range(5):
        lines.where(F.col("order_item_id") % 5 == k).write.parquet(str(src / f"part{k}"))
        stream = stream_table(spark, str(src / "*"), S.ORDER_ITEMS)
        amount = F.col("quantity") * F.col("price")
        run_until_caught_up(keep_totals(stream, "order_id", amount, out, f"{out}/_checkpoint", snapshot_every=2))
        now = current_totals(spark, out, "order_id", ["total"])
        seen = lines.where(F.col("order_item_id") % 5 <= k)
        assert rows(now.select("order_id", F.col("total").cast("decimal(22,2)"))) == rows(_batch_totals(seen))
    read = " ".join(now.inputFiles())
    assert "snapshots/3/" in read and "_batch=4/" in read
    assert dict(spark.conf.getAll) == before
    assert list((tmp_path / "out" / "_checkpoint" / "state").rglob("*.changelog"))

"""Imports of partial orders and text payments, repeatable appends, and deletes with references. All rows are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import d, orders, rows, table, ts
from recordforge import schemas as S
from recordforge.plans.deletes import delete_with_references
from recordforge.plans.imports import run_import_orders, run_import_payments
from recordforge.sources import with_batches

NOW = ts("2026-01-01T00:00:00")


def test_left_out_columns_take_defaults_and_sent_nulls_stay(spark, tmp_path):
    bodies = [(1, '{"customer_id": 7, "status": null}'), (2, '{"customer_id": 7, "order_date": null, "total_amount": 2.5}'), (3, '{"status": "Pending"}'),
              (4, '{"customer_id": 8}'), (5, '{"customer_id": 7, "status": "sHIPPED", "order_date": "2024-01-31T10:00:00.500"}'), (6, '{"customer_id": 7, "total_amount": "much"}')]
    messages = table(spark, "source_id long, body string", bodies)
    known, buyers = orders(spark, [(40, 7, None, None, None)]), table(spark, "customer_id long", [(7,)])
    run = lambda batch: run_import_orders(spark, messages, known, buyers, F.lit(NOW), str(tmp_path), batch)
    expected = [(1, 41, 7, NOW, None, d("0.00")), (2, 42, 7, None, "Pending", d("2.50")), (5, 43, 7, ts("2024-01-31T10:00:00.500"), "Shipped", d("0.00"))]
    assert rows(run("a")) == sorted(expected, key=repr)
    refused = spark.read.parquet(f"{tmp_path}/refused")
    assert rows(refused.select("source_id", F.array_join("reasons", ","))) == [(3, "null:customer_id"), (4, "orphan:customer_id"), (6, "type:total_amount")]
    assert rows(run("a")) == sorted(expected, key=repr)  # again: the same ids, and nothing twice
    assert rows(run("b").select("order_id")) == [(44,), (45,), (46,)]
    stored = with_batches(known, f"{tmp_path}/shop_orders")
    assert stored.columns == known.columns and rows(stored.select("order_id")) == [(k,) for k in range(40, 47)]


def test_text_payments_that_do_not_fit_are_refused_as_they_came(spark, tmp_path):
    lines = ['1,5,2024-01-31 10:00:00,12.345, Card ', '2,A17,,1,', '3,,2024-02-30 00:00:00,n/a,Cash', '4,,,,', '5,1,,9999999999.995,"a,b"', '6,1,,-1.005,Cash']
    spark.createDataFrame([(t,) for t in lines], "value string").coalesce(1).write.text(f"{tmp_path}/text")
    found = run_import_payments(spark, f"{tmp_path}/text", str(tmp_path / "out"))
    assert found.columns == ["payment_id", "accepted", "reason", *S.PAYMENTS.names[1:]]
    assert rows(found) == sorted([
        (1, True, None, 5, ts("2024-01-31T10:00:00"), d("12.35"), " Card "), (2, False, "type:order_id", None, None, None, None), (3, False, "type:amount", None, None, None, None),
        (4, True, None, None, None, None, None), (5, False, "type:amount", None, None, None, None), (6, True, None, 1, None, d("-1.01"), "Cash")], key=repr)
    assert rows(spark.read.parquet(f"{tmp_path}/out/refused")) == sorted([(lines[1], "type:order_id"), (lines[2], "type:amount"), (lines[4], "type:amount")], key=repr)
    assert spark.read.parquet(f"{tmp_path}/out/payments").count() == 3


def test_deletes_reach_children_once_and_clear_references(spark, tmp_path):
    tables = {
        "staff": table(spark, "id long, boss long", [(1, None), (2, 1), (3, 2), (4, 99), (4, 99)]),
        "tasks": table(spark, "task long, who long, helper long", [(1, 1, 1), (1, 1, 1), (2, 2, 1), (3, 2, None), (4, None, 99)]),
    }
    doomed = {"staff": table(spark, "id long", [(1,), (1,), (50,)])}
    report = delete_with_references(tables, doomed, str(tmp_path), {"tasks": {"who": "staff", "helper": "staff"}}, {"staff": {"boss": "staff"}})
    assert rows(report) == [("staff", 1, 3, 1), ("tasks", 2, 2, 0)]
    assert rows(spark.read.parquet(f"{tmp_path}/staff")) == [(2, None), (3, 2), (4, 99)]
    assert rows(spark.read.parquet(f"{tmp_path}/tasks")) == [(3, 2, None), (4, None, 99)]

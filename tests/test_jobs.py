"""Whole-job laws: all-or-nothing units, cascades leave no orphans, fresh ids are fresh."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import rows
from helpers import customers, d, items, orders, products, table, ts
from recordforge import schemas as S
from recordforge.plans import hospital_changes as HC
from recordforge.plans import shop_changes as SC
from recordforge.plans.tables import raw
from recordforge.session import work_dir
from recordforge.sources import with_batches

# All people and products below are made up for the test.
T0 = ts("2025-01-01 09:00:00")


def test_checkout_is_all_or_nothing_and_never_oversells(spark):
    c = customers(spark, [(1, "Buyer A", "a@example.test", None, None, None),
                          (2, "Buyer B", "b@example.test", None, None, None)])
    p = products(spark, [(10, "Lamp", d("5.00"), 3, None, None, None), (11, "Rug", d("9.00"), 10, None, None, None)])
    o = orders(spark, [(1, 1, T0, "Pending", None), (2, 2, T0, "Pending", None), (3, 9, T0, "Pending", None),
                       (4, 1, T0, "Pending", None)])
    i = items(spark, [(100, 1, 10, 2, d("4.50")), (101, 1, 11, 1, d("9.00")),   # order 1 fits
                      (102, 2, 10, 2, d("5.00")), (103, 2, 11, 1, d("9.00")),   # lamp runs out: order 2 fails whole
                      (104, 3, 11, 1, d("9.00")),                               # unknown buyer
                      (105, 4, 11, 0, d("9.00"))])                              # bad quantity
    pay = table(spark, S.PAYMENTS, [(1, 1, T0, d("18.00"), "card"), (2, 4, T0, d("1.00"), "Cheque")])
    res = SC.record_checkouts(o, i, pay, c, p)
    assert rows(res["outcomes"]) == [
        (1, True, None, d("18.00")),
        (2, False, "line:out_of_stock", None),
        (3, False, "order:orphan:customer_id", None),
        (4, False, "line:check:quantity", None),
    ]
    assert rows(res["order_items"].select("order_item_id")) == [(100,), (101,)]
    assert rows(res["payments"].select("payment_id", "payment_method")) == [(1, "Card")]
    assert rows(res["products"].select("product_id", "stock")) == [(10, 1), (11, 9)]


def test_checkout_refuses_lines_without_product_and_gives_their_stock_to_later_orders(spark):
    c = customers(spark, [(1, "Buyer A", "a@example.test", None, None, None)])
    p = products(spark, [(10, "Lamp", d("5.00"), 3, None, None, None), (11, "Rug", d("9.00"), 1, None, None, None)])
    o = orders(spark, [(k, 1, T0, "Pending", d("7.00")) for k in (1, 2, 3, 4)])
    i = items(spark, [(100, 1, 10, 3, d("5.00")), (101, 1, 11, 2, d("9.00")),   # too few rugs, so the lamps stay
                      (102, 2, 10, 3, d("5.00")),
                      (103, 3, None, 1, d("5.00"))])
    res = SC.record_checkouts(o, i, table(spark, S.PAYMENTS, []), c, p)
    assert rows(res["outcomes"]) == [
        (1, False, "line:out_of_stock", None),
        (2, True, None, d("15.00")),
        (3, False, "line:out_of_stock", None),
        (4, True, None, d("7.00")),
    ]
    assert rows(res["products"].select("product_id", "stock")) == [(10, 0), (11, 1)]


def test_visit_is_booked_completed_and_billed_or_rejected_whole(spark):
    deps = table(spark, S.DEPARTMENTS, [(1, "Ward")])
    docs = table(spark, S.DOCTORS, [(1, "Dr A", None, d("10.00"), 1, None)])
    pats = table(spark, S.PATIENTS, [(1, "Pat A", "Female", None, None, None, None)])
    treat = table(spark, S.TREATMENTS, [(1, "Scan", d("200.00")), (2, "Test", d("15.50"))])
    billing = table(spark, S.BILLING, [(7, 99, d("1.00"), "Paid")])
    visits = table(spark, S.APPOINTMENTS, [(1, 1, 1, T0, "Scheduled"), (2, 1, 1, T0, "Scheduled"),
                                           (3, 5, 1, T0, "Scheduled")])
    lines = table(spark, S.PATIENT_TREATMENTS, [(1, 1, 1, 1), (2, 1, 2, 2), (3, 2, 9, 1), (4, 3, 1, 1)])
    tables = {"patients": pats, "doctors": docs, "departments": deps, "treatments": treat, "billing": billing}
    res = HC.record_visits(tables, visits, lines)
    assert rows(res["outcomes"]) == [
        (1, True, None, d("231.00")),
        (2, False, "line:orphan:treatment_id", None),
        (3, False, "visit:orphan:patient_id", None),
    ]
    assert rows(res["appointments"].select("appointment_id", "status")) == [(1, "Completed")]
    new_bill = res["billing"].where("appointment_id = 1").select("bill_id", "payment_status")
    assert rows(new_bill) == [(8, "Pending")]


def test_visits_with_bills_are_priced_anew(spark):
    tables = {
        "departments": table(spark, S.DEPARTMENTS, [(1, "Ward")]),
        "doctors": table(spark, S.DOCTORS, [(1, "Dr A", None, d("10.00"), 1, None)]),
        "patients": table(spark, S.PATIENTS, [(1, "Pat A", "Female", None, None, None, None)]),
        "treatments": table(spark, S.TREATMENTS, [(1, "Scan", d("200.00"))]),
        "billing": table(spark, S.BILLING, [(7, 1, d("1.00"), "Paid"), (8, 2, d("2.00"), "Paid"), (9, 3, d("3.00"), "Paid")]),
    }
    visits = table(spark, S.APPOINTMENTS, [(1, 1, 1, T0, "Scheduled"), (2, 1, 1, T0, "Scheduled"), (3, 1, 1, T0, "Scheduled")])
    lines = table(spark, S.PATIENT_TREATMENTS, [(1, 1, 1, 2), (2, 3, 9, 1)])  # the last names an unknown treatment
    res = HC.record_visits(tables, visits, lines)
    assert rows(res["outcomes"]) == [
        (1, True, None, d("400.00")), (2, True, None, d("2.00")), (3, False, "line:orphan:treatment_id", None),
    ]
    assert rows(res["billing"]) == [(7, 1, d("400.00"), "Paid"), (8, 2, d("2.00"), "Paid"), (9, 3, d("3.00"), "Paid")]


def test_accepted_visits_are_not_broadcast_however_well_their_ids_compress(spark):
    tables = {
        "departments": table(spark, S.DEPARTMENTS, [(1, "Ward")]),
        "doctors": table(spark, S.DOCTORS, [(1, "Dr A", None, d("10.00"), 1, None)]),
        "patients": table(spark, S.PATIENTS, [(1, "Pat A", "Female", None, None, None, None)]),
        "treatments": table(spark, S.TREATMENTS, [(1, "Scan", d("200.00"))]),
        "billing": table(spark, S.BILLING, []),
    }
    # Every other visit is of an unknown patient.
    visits = spark.range(100_000).select(
        F.col("id").alias("appointment_id"), (F.col("id") % 2).alias("patient_id"), F.lit(1).cast("bigint").alias("doctor_id"),
        F.lit(T0).cast("timestamp_ntz").alias("appointment_date"), F.lit("Scheduled").alias("status"),
    )
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "100000")  # bytes, for 50,000 ids
    try:
        booked = HC.record_visits(tables, visits, table(spark, S.PATIENT_TREATMENTS, []))["appointments"]
        plan = booked._jdf.queryExecution().executedPlan().toString()
        assert booked.count() == 50_000
    finally:
        spark.conf.set(limit, before)
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_audit_log_keeps_earlier_rows(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    first = HC.run_audit_doctor_inserts(spark, folder, T0)
    first.write.parquet(str(tmp_path / "log"))
    earlier = spark.read.parquet(str(tmp_path / "log"))
    n = earlier.count()
    second = HC.run_audit_doctor_inserts(spark, folder, T0, earlier)
    assert [r[0] for r in second.select("log_id").orderBy("log_id").collect()] == list(range(n + 1, 2 * n + 1))
    written = spark.read.parquet(f"{work_dir(spark, 'audit_doctor_inserts', folder)}/audit_log")
    assert rows(written) == rows(earlier.unionByName(second))


def test_doctor_delete_leaves_no_orphans(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    names = ("doctors", "appointments", "patient_treatments", "billing")
    tables = {n: raw(spark, folder, n) for n in names}
    ids = tables["doctors"].where(F.col("salary").isNull()).select("doctor_id")
    if not ids.take(1):
        ids = tables["doctors"].orderBy("doctor_id").limit(3).select("doctor_id")
    after = HC.delete_doctors(tables, ids)["after"]
    gone = {r[0] for r in ids.collect()}
    assert not after["doctors"].where(F.col("doctor_id").isin(list(gone))).take(1)
    assert not after["doctors"].where(F.col("supervisor_id").isin(list(gone))).take(1)
    assert not after["appointments"].where(F.col("doctor_id").isin(list(gone))).take(1)
    kept_visits = after["appointments"].select("appointment_id")
    removed = tables["appointments"].select("appointment_id").subtract(kept_visits)
    for child in ("patient_treatments", "billing"):
        assert not after[child].join(removed, "appointment_id", "left_semi").take(1)


def test_new_bills_get_fresh_increasing_ids(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    billing = raw(spark, folder, "billing")
    new = HC.create_bills(billing, raw(spark, folder, "appointments"))
    top = billing.agg(F.max("bill_id")).first()[0]
    ids = sorted(r[0] for r in new.select("bill_id").collect())
    assert ids == list(range(top + 1, top + 1 + len(ids)))
    assert new.select("appointment_id").distinct().count() == len(ids)
    billed = billing.select("appointment_id")
    assert not new.join(billed, "appointment_id", "left_semi").take(1)


def test_audit_rows_one_per_distinct_doctor(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = raw(spark, folder, "doctors")
    log = HC.audit_inserts(docs, "doctors", None, F.lit(T0))
    assert log.count() == docs.dropDuplicates().count()
    assert log.select("log_id").distinct().count() == log.count()
    assert rows(log.select("action_type", "table_name").distinct()) == [("INSERT", "doctors")]


def test_order_batches_go_on_from_earlier_ones_and_can_be_repeated(spark, data_dir, tmp_path):
    folder, spare = f"{data_dir}/sf0.001", str(tmp_path / "work")
    buyer = raw(spark, folder, "customers").where("customer_id IS NOT NULL").first()["customer_id"]
    product = raw(spark, folder, "products").where("stock >= 3 AND price IS NOT NULL").first()
    spark.conf.set("spark.recordforge.work.dir", spare)
    try:
        def place(batch: str, *quantities: int) -> list[bool]:
            asked = [(k, buyer, product["product_id"], q) for k, q in enumerate(quantities)]
            requests = spark.createDataFrame(asked, "seq long, customer_id long, product_id long, quantity int")
            return [r["accepted"] for r in SC.run_place_orders(spark, folder, requests, T0, batch).orderBy("seq").collect()]

        assert place("monday", product["stock"] - 2, 1) == [True, True]
        for _ in range(2):
            assert place("tuesday", 2, 1, 1) == [False, True, False]
        out = work_dir(spark, "place_orders", folder)
        for name, key, columns in (("shop_orders", "order_id", S.SHOP_ORDERS), ("order_items", "order_item_id", S.ORDER_ITEMS)):
            table_before = raw(spark, folder, name)
            added = with_batches(table_before.limit(0), f"{out}/{name}")
            ids = sorted(r[0] for r in added.select(key).collect())
            first = table_before.agg(F.max(key)).first()[0] + 1
            assert ids == [first, first + 1, first + 2] and added.schema.names == columns.names
    finally:
        spark.conf.unset("spark.recordforge.work.dir")

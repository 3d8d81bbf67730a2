"""Validation: every rule rejects a planted row, NULLs pass, parents come first."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import rows
from helpers import customers, d, items, orders, products, table, ts
from recordforge import schemas as S
from recordforge.operators.integrity import accept_self_references, validate
from recordforge.schemas import HOSPITAL_SPECS, SHOP_SPECS

# Names, emails and phone numbers below are made up for the test.
LONG = "x" * 151


def test_customer_rules_and_case_accent_insensitive_email(spark):
    c = customers(spark, [
        (1, "Ann Test", "ann@example.test", None, None, None),
        (2, "Bob Test", "ANN@example.test", None, None, None),   # same email ignoring case
        (3, "Cy Test", "Ánn@example.test", None, None, None),    # same ignoring accents
        (4, None, "dee@example.test", None, None, None),
        (5, "Eve Test", None, "0123456789012345", None, None),   # 16-char phone
        (6, LONG, "far@example.test", None, None, None),
        (7, "Gus Test", "gus@example.test", None, None, None),
        (7, "Gus Test", "gus@example.test", None, None, None),   # exact copy counts once
        (8, "Hal Test", "hal@example.test", None, None, None),
        (8, "Hal Other", "hal@example.test", None, None, None),  # differing row, same key
    ])
    checked = validate(c, SHOP_SPECS["customers"])
    assert rows(checked.rejected()) == sorted([
        (2, "unique:email"), (3, "unique:email"), (4, "null:full_name"), (5, "null:email"),
        (5, "length:phone"), (6, "length:full_name"), (8, "duplicate_key"),
    ], key=repr)
    assert rows(checked.accepted().select("customer_id")) == [(1,), (7,)]


def test_invalid_row_cannot_claim_a_unique_value(spark):
    c = customers(spark, [
        (1, None, "same@example.test", None, None, None),
        (2, "Ok Test", "same@example.test", None, None, None),
    ])
    checked = validate(c, SHOP_SPECS["customers"])
    assert rows(checked.rejected()) == [(1, "null:full_name")]


def test_one_email_on_most_rows_goes_to_the_lowest_key(spark):
    people = [(k, f"P{k}", "Shared@x.com" if k % 4 else f"p{k}@x.com", None, None, None) for k in range(1, 400)]
    checked = validate(table(spark, S.CUSTOMERS, people), SHOP_SPECS["customers"])
    assert {r[0] for r in checked.accepted().select("customer_id").collect()} == {1} | set(range(4, 400, 4))


def test_product_checks_null_passes_json_checked(spark):
    p = products(spark, [
        (1, "Lamp", d("0.00"), 5, None, '{"a": 1}', None),
        (2, "Desk", d("-1.00"), -1, None, None, None),
        (3, "Pen", None, 3, None, '{"color": "red", "weight_g": ', None),
        (4, "Cup", d("2.50"), 0, None, '{"a": 1} trailing', None),
        (5, "Mug", d("2.50"), 0, None, '{"a": 1, "a": 2}', None),
    ])
    got = rows(validate(p, SHOP_SPECS["products"]).rejected())
    assert got == sorted([
        (1, "check:price"), (2, "check:price"), (2, "check:stock"), (3, "null:price"),
        (3, "json:attributes"), (4, "json:attributes"),
    ], key=repr)


def test_orders_reference_accepted_customers_and_canonical_status(spark):
    c = customers(spark, [(1, "Ann Test", "a@example.test", None, None, None),
                          (2, None, "b@example.test", None, None, None)])
    o = orders(spark, [
        (10, 1, ts("2024-01-01 10:00:00"), "pending ", d("5.00")),
        (11, 1, ts("2024-01-01 10:00:00"), "SHIPPED", d("5.00")),
        (12, 2, None, None, None),     # buyer was rejected
        (13, 9, None, None, None),     # unknown buyer
        (14, None, None, "Pending", None),
    ])
    cust = validate(c, SHOP_SPECS["customers"]).accepted()
    checked = validate(o, SHOP_SPECS["shop_orders"], {"customer_id": (cust, "customer_id")})
    assert rows(checked.rejected()) == [
        (10, "enum:status"), (12, "orphan:customer_id"), (13, "orphan:customer_id"), (14, "null:customer_id"),
    ]
    assert rows(checked.accepted().select("order_id", "status")) == [(11, "Shipped")]


def test_order_item_pair_unique_null_never_conflicts(spark):
    i = items(spark, [
        (1, 1, None, 1, d("1.00")), (2, 1, None, 1, d("1.00")),
        (3, 1, 1, 1, d("1.00")), (4, 1, 1, 1, d("1.00")),
        (5, 1, 2, 0, d("1.00")), (6, 1, 2, None, d("1.00")),
    ])
    got = rows(validate(i, SHOP_SPECS["order_items"]).rejected())
    assert got == [(4, "unique:order_id,product_id"), (5, "check:quantity")]


def test_supervisor_chains_until_stable(spark):
    deps = table(spark, S.DEPARTMENTS, [(1, "Ward")])
    docs = table(spark, S.DOCTORS, [
        (1, "Dr A", None, d("10.00"), 1, None),
        (2, "Dr B", None, d("10.00"), 1, 1),
        (3, "Dr C", None, d("-1.00"), 1, None),    # bad salary
        (4, "Dr D", None, d("10.00"), 1, 3),       # supervised by a rejected doctor
        (5, "Dr E", None, d("10.00"), 1, 4),       # chain leads to a rejected doctor
        (6, "Dr F", None, d("10.00"), 1, 6),       # self-reference is allowed
        (7, "Dr G", None, d("10.00"), 1, 99),      # unknown supervisor
        (8, "Dr H", None, d("10.00"), 1, 9),       # a valid cycle
        (9, "Dr I", None, d("10.00"), 1, 8),
        (10, "Dr J", None, None, 50, None),        # unknown department; NULL salary passes
    ])
    first = validate(docs, HOSPITAL_SPECS["doctors"], {"department_id": (deps, "department_id")})
    checked = accept_self_references(first, "supervisor_id")
    assert rows(checked.rejected()) == sorted([
        (3, "check:salary"), (4, "orphan:supervisor_id"), (5, "orphan:supervisor_id"),
        (7, "orphan:supervisor_id"), (10, "orphan:department_id"),
    ], key=repr)


def test_every_key_is_accepted_or_rejected_never_both(spark, data_dir):
    from recordforge.plans.validation import checked_lazily

    checked, tables = checked_lazily(spark, f"{data_dir}/sf0.001", "order_items")
    acc = {r[0] for r in checked.accepted().select("order_item_id").collect()}
    rej = {r[0] for r in checked.rejected().select("order_item_id").collect()}
    keys = {r[0] for r in tables["order_items"].select("order_item_id").collect()}
    assert acc | rej == keys and not acc & rej


def test_long_supervisor_chain_resolves(spark):
    deps = table(spark, S.DEPARTMENTS, [(1, "Ward")])
    # A chain 1 <- 2 <- ... <- 40 whose root 1 is rejected, and a chain 101 <- ... <- 140 rooted in a good doctor.
    bad_chain = [(1, "Dr 1", None, d("-5.00"), 1, None)] + [
        (i, f"Dr {i}", None, d("10.00"), 1, i - 1) for i in range(2, 41)]
    good_chain = [(101, "Dr 101", None, d("10.00"), 1, None)] + [
        (i, f"Dr {i}", None, d("10.00"), 1, i - 1) for i in range(102, 141)]
    docs = table(spark, S.DOCTORS, bad_chain + good_chain)
    first = validate(docs, HOSPITAL_SPECS["doctors"], {"department_id": (deps, "department_id")})
    checked = accept_self_references(first, "supervisor_id")
    got = rows(checked.rejected())
    assert got == sorted([(1, "check:salary")] + [(i, "orphan:supervisor_id") for i in range(2, 41)], key=repr)


def test_reference_checks_do_not_move_whole_rows(spark):
    orders = spark.range(1, 50_001).selectExpr("id AS order_id")
    lines = spark.range(1, 50_003).selectExpr("id AS order_item_id", "id AS order_id", "1L AS product_id", "1 AS quantity", "CAST(1 AS DECIMAL(10,2)) AS price")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        checked = validate(lines, S.SHOP_SPECS["order_items"], {"order_id": (orders, "order_id")})
        plan = checked.rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in plan
    assert sorted(tuple(r) for r in checked.rejected().collect()) == [(50_001, "orphan:order_id"), (50_002, "orphan:order_id")]


def test_copies_collapse_without_a_table_of_whole_rows(spark):
    first, other = (1, 5, ts("2024-01-01 10:00:00"), "Pending", None), (1, 6, ts("2024-01-01 10:00:00"), "Pending", None)
    nameless = (None, 5, None, "Pending", None)
    batch = orders(spark, [first, first, other, first, (2, 5, None, "Pending", None), (2, 5, None, "Pending", None), nameless, nameless])
    checked = validate(batch, S.SHOP_SPECS["shop_orders"])
    assert "Aggregate" not in checked.rows._jdf.queryExecution().executedPlan().toString()
    assert sorted(r["order_id"] or 0 for r in checked.rows.collect()) == [0, 1, 1, 2]
    assert (1, "duplicate_key") in rows(checked.rejected()) and (2, "duplicate_key") not in rows(checked.rejected())


def test_unique_values_are_compared_without_copying_them(spark):
    lines = items(spark, [(1, 7, 8, 1, d("1.00")), (2, 7, 8, 1, d("1.00")), (3, 7, 9, 1, d("1.00")), (4, None, 8, 1, d("1.00")), (5, None, 8, 1, d("1.00"))])
    checked = validate(lines, S.SHOP_SPECS["order_items"])
    assert "_value_" not in checked.rows._jdf.queryExecution().executedPlan().toString()
    assert rows(checked.rejected()) == [(2, "unique:order_id,product_id")]

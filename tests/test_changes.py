"""Change operators: ordered admission, totals, ids, deletes."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from helpers import rows
from recordforge.operators import changes
from recordforge.operators.changes import (
    ADMITTED,
    admit_in_order,
    admitted_orders,
    apply_deltas,
    delete_keys,
    mark_admitted,
    refresh_totals,
    restrict,
    set_null_where_deleted,
    update_where,
)


def brute_force(quantities, stock):
    """Row-by-row reference: admit while the quantity fits what remains."""
    out, left = [], stock
    for q in quantities:
        ok = q is not None and q > 0 and left is not None and q <= left
        out.append(ok)
        if ok:
            left -= q
    return out, left


@pytest.mark.parametrize("in_turn", [0, 100_000])  # all in rounds, or all in one task
def test_admit_in_order_matches_brute_force_per_key(spark, monkeypatch, in_turn):
    monkeypatch.setattr(changes, "IN_TURN", in_turn)
    rnd = random.Random(5)
    data = []
    caps = {1: 5, 2: 30, 3: 0, 4: 1000, 5: -3}
    seq = 0
    for key, cap in caps.items():
        n = 400 if key == 2 else 25  # key 2 is the hot one
        for _ in range(n):
            seq += 1
            q = rnd.choice([None, 0, -1, 1, 2, 3, 4, 7, 11])
            data.append((key, seq, q, cap))
    df = spark.createDataFrame(data, "k long, seq long, q int, cap int")
    got = {r["seq"]: r[ADMITTED] for r in admit_in_order(df, "k", "seq", "q", "cap").collect()}
    for key, cap in caps.items():
        part = sorted((s, q) for k, s, q, _ in data if k == key)
        want, _ = brute_force([q for _, q in part], cap)
        assert [got[s] for s, _ in part] == want


def test_refresh_totals_keeps_orders_without_lines(spark):
    orders = spark.createDataFrame([(1, 5), (2, 7), (3, None)], "order_id long, total long")
    lines = spark.createDataFrame([(1, 2), (1, 3), (3, None)], "order_id long, amount long")
    got = refresh_totals(orders, lines, "order_id", F.col("amount"), "total")
    assert rows(got) == [(1, 5), (2, 7), (3, None)]


def test_apply_deltas_and_update_where(spark):
    books = spark.createDataFrame([(1, 1), (2, 0)], "book_id long, copies int")
    deltas = spark.createDataFrame([(1, -1), (1, -1), (2, 1)], "book_id long, d int")
    assert rows(apply_deltas(books, deltas, "book_id", "copies", "d")) == [(1, -1), (2, 1)]
    upd = update_where(books, F.col("book_id") == 2, {"copies": F.lit(9)})
    assert rows(upd) == [(1, 1), (2, 9)]


def test_cascade_restrict_and_set_null(spark):
    parents = spark.createDataFrame([(1,), (2,)], "id long")
    children = spark.createDataFrame([(10, 1), (11, 2), (12, None)], "cid long, pid long")
    kept = delete_keys(children, "pid", parents.where("id = 1"), "id").select("cid", "pid")
    assert rows(kept) == [(11, 2), (12, None)]
    assert rows(restrict(parents, "id", children.where("cid = 10"), "pid")) == [(1, "blocked"), (2, "deleted")]
    cleared = set_null_where_deleted(children, "pid", parents.where("id = 2"), "id")
    assert rows(cleared.select("cid", "pid", "_cleared")) == [(10, 1, False), (11, None, True), (12, None, False)]


@pytest.mark.parametrize("in_turn", [0, 100_000])  # all in rounds, or all in one task
def test_hot_key_with_large_capacity_equals_sequential(spark, monkeypatch, in_turn):
    monkeypatch.setattr(changes, "IN_TURN", in_turn)
    rnd = random.Random(9)
    data = [(1, k, rnd.choice([1, 20, 300, 4000]), 100_000) for k in range(1500)] + [(2, 5000, 3, 5), (2, 5001, 4, 5), (2, 5002, 2, 5)]
    df = spark.createDataFrame(data, "k long, seq long, q int, cap int")
    got = [r[ADMITTED] for r in admit_in_order(df, "k", "seq", "q", "cap").orderBy("seq").collect()]
    assert got == brute_force([q for k, _, q, _ in data if k == 1], 100_000)[0] + [True, False, True]


@pytest.mark.parametrize("in_turn", [0, 100_000])  # all in rounds, or all in one task
def test_requests_of_one_order_stand_or_fall_together(spark, monkeypatch, in_turn):
    monkeypatch.setattr(changes, "IN_TURN", in_turn)
    rnd = random.Random(4)
    caps = {1: 40, 2: 25, 3: 9, 4: 1000, None: None}
    data = [(rnd.choice([1, 1, 1, 2, 3, 4, 4] + [None] * (n % 9 == 0)), n, rnd.choice([1, 2, 3, 5])) for n in range(80) for _ in range(rnd.choice([1, 2, 3]))]
    left, want = dict(caps), {}
    for n in range(80):
        lines = [(k, q) for k, o, q in data if o == n]
        need = {k: sum(q for x, q in lines if x == k) for k, _ in lines}
        want[n] = all(k is not None and q <= left[k] for k, q in need.items())
        if want[n]:
            left |= {k: left[k] - q for k, q in need.items()}
    df = spark.createDataFrame([(k, o, q, caps[k]) for k, o, q in data], "k long, o long, q int, cap int")
    got = admit_in_order(df, "k", "o", "q", "cap").collect()
    assert len(got) == len(data) and {(r["o"], r[ADMITTED]) for r in got} == set(want.items())


def test_defaults_fill_only_missing_columns_and_explicit_null_stays(spark):
    from recordforge.operators.changes import apply_defaults, insert_rows

    batch = spark.createDataFrame([(1, None)], "order_id long, total long")
    filled = apply_defaults(batch, {"status": F.lit("Pending"), "total": F.lit(0)})
    assert rows(filled.select("order_id", "status", "total")) == [(1, "Pending", None)]
    table = spark.createDataFrame([(0, "Shipped", 5)], "order_id long, status string, total long")
    assert rows(insert_rows(table, filled)) == [(0, "Shipped", 5), (1, "Pending", None)]


def test_delete_where_keeps_rows_where_predicate_is_null(spark):
    from recordforge.operators.changes import delete_where

    df = spark.createDataFrame([(1, 10), (2, None), (3, 50)], "id long, marks int")
    assert rows(delete_where(df, F.col("marks") < 40).select("id")) == [(2,), (3,)]


def test_row_changes_and_group_rejection(spark):
    from recordforge.operators.changes import accept_together, row_changes

    old = spark.createDataFrame([(1, "Issued"), (2, "Issued")], "issue_id long, status string")
    new = spark.createDataFrame([(1, "Returned"), (2, "Issued")], "issue_id long, status string")
    pairs = row_changes(old, new, "issue_id").select("issue_id", "old.status", "new.status")
    assert rows(pairs) == [(1, "Issued", "Returned"), (2, "Issued", "Issued")]
    lines = spark.createDataFrame([(7, "line:b"), (7, "line:a"), (None, "line:c")], "order_id long, reason string")
    pays = spark.createDataFrame([(8, "payment:x")], "order_id long, reason string")
    assert rows(accept_together({"lines": lines, "payments": pays}, "order_id")) == [(7, "line:a"), (8, "payment:x")]


def test_lookup_keeps_every_request(spark):
    from recordforge.operators.relational import lookup

    req = spark.createDataFrame([(1,), (9,)], "product_id long")
    prod = spark.createDataFrame([(1, 5)], "product_id long, price long")
    assert rows(lookup(req, prod, "product_id", ["price"])) == [(1, 5), (9, None)]


def test_lines_are_marked_without_carrying_capacity(spark):
    lines = spark.createDataFrame([(1, 1, 3), (2, 1, 3), (3, 1, 2), (4, None, 1), (None, 1, 1)], "line int, product int, quantity int")
    stock = spark.createDataFrame([(1, 5)], "product int, stock int")
    admitted = admitted_orders(lines.join(stock, "product", "left"), "product", "line", "quantity", "stock")
    marked = mark_admitted(lines, admitted, "line")
    assert marked.columns == ["line", "product", "quantity", ADMITTED]
    assert {r["line"]: r[ADMITTED] for r in marked.collect()} == {1: True, 2: False, 3: True, 4: False, None: False}

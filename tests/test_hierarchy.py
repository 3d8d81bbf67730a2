"""Sums over trees of parent links, with circles, against plain walks; category and team reports against SQL."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from helpers import d, items, products, rows, table, ts
from recordforge import schemas as S
from recordforge.operators.hierarchy import circles, parent_links, sums_with_below
from recordforge.plans import catalogue as C
from recordforge.plans import workforce as W
from test_against_sql import _canon, _duck


def below(parents: dict[int, int | None], top: int) -> set[int]:
    found, todo = {top}, [top]
    while todo:
        at = todo.pop()
        new = {n for n, p in parents.items() if p == at} - found
        found |= new
        todo += new
    return found


SHAPES = {
    "chain": {k: k - 1 if k else None for k in range(70)},
    "circle of all": {k: (k + 1) % 9 for k in range(9)},
    "mixed": {1: None, 2: 1, 3: 1, 4: 3, 5: 5, 6: 5, 7: 8, 8: 9, 9: 7, 10: 9, 11: 10, 12: 99, 13: 12, 14: 15, 15: 14},
    "random": {k: random.Random(k).choice([None, *range(60)]) for k in range(60)},
    "single": {1: None},
}


@pytest.mark.parametrize("shape", SHAPES)
def test_sums_cover_all_that_is_below_once(spark, shape):
    parents = SHAPES[shape]
    nodes = table(spark, "id long, above long", list(parents.items()))
    links = parent_links(nodes, "id", "above")
    values = table(spark, "node long, v long, money decimal(10,2)", [(k, k if k % 3 else None, d("0.10")) for k in parents if k % 4])
    expected = [(k, sum(n for n in below(parents, k) if n % 3 and n % 4), d("0.10") * sum(n % 4 > 0 for n in below(parents, k))) for k in parents]
    assert rows(sums_with_below(links, values, ["v", "money"])) == sorted(((k, v, m.quantize(d("0.01"))) for k, v, m in expected), key=repr)
    rings = {k: {n for n in below(parents, k) if k in below(parents, n)} for k in parents}
    named = [(k, min(ring)) for k, ring in rings.items() if len(ring) > 1 or parents[k] == k]
    assert rows(circles(links)) == sorted(named, key=repr)


def test_empty_tree(spark):
    links = parent_links(table(spark, S.CATEGORIES, []), "category_id", "parent_category_id")
    assert sums_with_below(links, table(spark, "node long, v long", []), ["v"]).isEmpty()


def test_categories_in_a_circle_count_once(spark):
    # A made-up catalogue: 1 is above 2; 3 and 4 name each other, 5 hangs below them, 6 has an unknown parent.
    tree = table(spark, S.CATEGORIES, [(1, "Top", None), (2, "Sub", 1), (3, "Left", 4), (4, "Right", 3), (5, "Leaf", 3), (6, "Lost", 99)])
    goods = products(spark, [(k, f"P{k}", d("1.00"), 1, c, None, ts("2024-01-01")) for k, c in enumerate([1, 2, 3, 4, 5, None, 99])])
    sold = items(spark, [(k, 1, k % 7, 2, d("1.50")) for k in range(7)] + [(0, 1, 0, 2, d("1.50")), (9, 1, 1, None, d("1.00")), (10, 1, 1, -1, None)])
    found = rows(C.category_sales(tree, goods, sold))
    three = (3, 6, d("9.00"))
    assert found == sorted([(1, "Top", 2, 3, d("6.00")), (2, "Sub", 1, 1, d("3.00")), (3, "Left", *three), (4, "Right", *three), (5, "Leaf", 1, 2, d("3.00")), (6, "Lost", 0, 0, d("0.00"))], key=repr)


def test_deleted_categories_leave_no_references(spark, tmp_path):
    folder = str(tmp_path)
    table(spark, S.CATEGORIES, [(1, "Top", None), (2, "Sub", 1), (3, "Low", 2), (4, "Lost", 99)]).write.parquet(f"{folder}/categories.parquet")
    products(spark, [(1, "A", None, 1, 1, None, None), (2, "B", None, 1, 2, None, None), (3, "C", None, 1, 77, None, None)]).write.parquet(f"{folder}/products.parquet")
    assert rows(C.run_delete_categories(spark, folder, table(spark, "category_id long", [(1,), (1,), (50,)]))) == [("categories", 1, 1), ("products", 0, 1)]
    out = C.work_dir(spark, "delete_categories", folder)
    assert rows(spark.read.parquet(f"{out}/categories")) == [(2, "Sub", None), (3, "Low", 2), (4, "Lost", 99)]
    assert rows(spark.read.parquet(f"{out}/products").select("product_id", "category_id")) == [(1, None), (2, 2), (3, 77)]


def test_teams_of_a_small_staff(spark):
    pay = {1: "10.00", 2: "20.00", 3: None, 4: "-5.00", 5: "1.00"}
    staff = table(spark, S.STAFF, [(k, f"N{k}", None, None, None, None, pay[k] and d(pay[k]), None, m) for k, m in {1: 1, 2: 1, 3: 2, 4: 5, 5: 4}.items()])
    assert rows(W.manager_teams(staff)) == [(1, 1, 2, d("20.00")), (2, 1, 1, d("0.00")), (3, 0, 0, d("0.00")), (4, 1, 1, d("1.00")), (5, 1, 1, d("-5.00"))]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [(C.run_category_sales, C.CATEGORY_SALES_SQL), (C.run_validate_catalogue, C.VALIDATE_CATALOGUE_SQL), (W.run_manager_teams, W.MANAGER_TEAMS_SQL)])
def test_reports_equal_sql(spark, data_dir, folder, job, sql):
    path = f"{data_dir}/{folder}"
    assert _canon(tuple(r) for r in job(spark, path).collect()) == _canon(_duck(path).sql(sql).fetchall())

"""The monthly shop statement over made-up orders."""

from __future__ import annotations

from helpers import d, items, orders, rows, table, ts
from recordforge import schemas as S
from recordforge.plans.shop_statement import month_statement


def test_months_with_ties_missing_dates_and_late_payments(spark):
    jan, feb = ts("2024-01-31T23:59:59"), ts("2024-02-01T00:00:00")
    bought = orders(spark, [(1, 7, jan, "Cancelled", d("5.00")), (2, 7, jan, None, None), (3, 8, feb, None, None), (4, 9, None, None, d("1.00")), (5, 9, None, None, d("2.00"))])
    lines = items(spark, [(1, 1, 20, 2, d("1.00")), (2, 2, 10, 2, None), (3, 2, 30, None, None), (4, 3, 30, None, None), (5, 4, None, 9, None), (6, 5, 40, 1, None), (7, None, 40, 1, None)])
    paid = table(spark, S.PAYMENTS, [(1, 1, feb, d("3.00"), None), (2, 1, None, d("4.00"), None), (3, 3, feb, None, None), (4, None, feb, d("9.00"), None)])
    found = month_statement(bought, lines, paid)
    assert found.columns == ["month", "orders", "buyers", "revenue", "paid", "top_product_id"]
    assert rows(found) == sorted([("2024-01", 2, 1, d("5.00"), d("7.00"), 10), ("2024-02", 1, 1, None, None, None), (None, 2, 1, d("3.00"), None, 40)], key=repr)

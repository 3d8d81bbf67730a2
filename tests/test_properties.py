"""Results do not depend on partitioning, batch splits or row order."""

from __future__ import annotations

import random
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import rows
from recordforge import schemas as S
from recordforge.operators.changes import ADMITTED, admit_in_order
from recordforge.operators.integrity import validate
from recordforge.plans import commerce_reports as CR
from recordforge.plans.tables import raw
from recordforge.schemas import SHOP_SPECS


def test_reports_ignore_partitioning(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    items, products, orders = (raw(spark, folder, n) for n in ("order_items", "products", "shop_orders"))
    base_sales = rows(CR.product_sales(items, products))
    base_rank = rows(CR.customer_spend_rank(orders))
    for n in (1, 7, 23):
        assert rows(CR.product_sales(items.repartition(n), products.repartition(n))) == base_sales
        assert rows(CR.customer_spend_rank(orders.repartition(n, "order_date"))) == base_rank


def test_validation_ignores_partitioning_and_splits_every_key(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    customers = raw(spark, folder, "customers")
    base = validate(customers, SHOP_SPECS["customers"])
    for n in (1, 5):
        other = validate(customers.repartition(n), SHOP_SPECS["customers"])
        assert rows(other.rejected()) == rows(base.rejected())
    accepted = {r[0] for r in base.accepted().select("customer_id").collect()}
    rejected = {r[0] for r in base.rejected().select("customer_id").collect()}
    keys = {r[0] for r in customers.select("customer_id").collect()}
    assert accepted | rejected == keys and not accepted & rejected


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.one_of(st.none(), st.integers(-1, 6))), min_size=1, max_size=40),
       st.integers(1, 9))
def test_admission_ignores_arrival_order_and_partitioning(spark, lines, parts):
    data = [(k, i, q, 5) for i, (k, q) in enumerate(lines)]
    shuffled = data[:]
    random.Random(parts).shuffle(shuffled)
    schema = "k long, seq long, q int, cap int"
    a = admit_in_order(spark.createDataFrame(data, schema), "k", "seq", "q", "cap")
    b = admit_in_order(spark.createDataFrame(shuffled, schema).repartition(parts), "k", "seq", "q", "cap")
    assert rows(a.select("seq", ADMITTED)) == rows(b.select("seq", ADMITTED))


def test_totals_do_not_depend_on_line_order(spark):
    lines = [(i, i % 5, i % 3, (i % 4) or None, Decimal(f"{i % 7}.10")) for i in range(80)]
    df = spark.createDataFrame(lines, S.ORDER_ITEMS)
    orders = spark.createDataFrame([(k, 1, None, "Pending", None) for k in range(5)], S.SHOP_ORDERS)
    from recordforge.plans.shop_changes import update_order_totals

    a = update_order_totals(orders, df)
    b = update_order_totals(orders, df.orderBy(F.rand(3)).repartition(4))
    assert rows(a) == rows(b)

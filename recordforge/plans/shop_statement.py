"""The shop's monthly statement, from raw files to one row per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordforge.functions import month_label
from recordforge.plans import validation_sql as VS
from recordforge.plans.loading import accepted_tables, load_tables, raw_tables
from recordforge.plans.shop_changes import update_order_totals
from recordforge.schemas import SHOP_SPECS
from recordforge.session import work_dir
from recordforge.sources import read_table, write_table


def month_statement(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders, buyers, revenue, payments and the best seller of every month of ``order_date``; orders without a date form one row.

    Payments count for their order's month, whenever they were made. The best seller has the most units; ties go to the lowest id. Lines and
    payments are summed per order and product first, so a hot product is no hot key.
    """
    paid = payments.where("order_id IS NOT NULL").groupBy("order_id").agg(F.sum("amount").alias("paid"))
    months = orders.select("order_id", "customer_id", "total_amount", month_label("order_date").alias("month"))
    totals = months.join(paid, "order_id", "left").groupBy("month").agg(
        F.count("*").alias("orders"), F.count_distinct("customer_id").alias("buyers"),
        F.sum("total_amount").cast("decimal(22,2)").alias("revenue"), F.sum("paid").cast("decimal(22,2)").alias("paid"),
    )
    sold = items.where("quantity IS NOT NULL AND product_id IS NOT NULL").join(months.select("order_id", "month"), "order_id").groupBy("month", "product_id").agg(F.sum("quantity").alias("units"))
    best = sold.groupBy(F.col("month").alias("sold_in")).agg(F.max_by("product_id", F.struct("units", -F.col("product_id"))).alias("top_product_id"))
    return totals.join(best, F.col("month").eqNullSafe(F.col("sold_in")), "left").drop("sold_in")


def run_shop_month_report(spark: SparkSession, folder: str) -> DataFrame:
    """Check the raw files, bring order totals up to date with the accepted lines, and write all tables and the statement."""
    out = work_dir(spark, "shop_month_report", folder)
    load_tables(raw_tables(spark, folder, SHOP_SPECS), SHOP_SPECS, out)
    tables = accepted_tables(spark, out, SHOP_SPECS)
    orders = read_table(spark, write_table(update_order_totals(tables["shop_orders"], tables["order_items"]), f"{out}/orders_with_totals"))
    return read_table(spark, write_table(month_statement(orders, tables["order_items"], tables["payments"]), f"{out}/statement"))


SHOP_MONTH_REPORT_SQL = f"""
WITH {VS._ITEMS_R},
pay AS (
  SELECT order_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM payments)
  WHERE payment_method IS NULL OR lower(payment_method) IN ('card', 'upi', 'netbanking', 'cash') GROUP BY order_id
),
summed AS (SELECT order_id, sum(quantity * price) AS total FROM item_ok GROUP BY order_id),
months AS (
  SELECT o.order_id, o.customer_id, strftime(o.order_date, '%Y-%m') AS month, p.paid,
         CASE WHEN s.order_id IS NULL THEN o.total_amount ELSE s.total END AS total
  FROM ord_ok o LEFT JOIN summed s ON s.order_id = o.order_id LEFT JOIN pay p ON p.order_id = o.order_id
),
sold AS (
  SELECT m.month, i.product_id, row_number() OVER (PARTITION BY m.month ORDER BY sum(i.quantity) DESC, i.product_id) AS place
  FROM item_ok i JOIN months m ON m.order_id = i.order_id
  WHERE i.quantity IS NOT NULL AND i.product_id IS NOT NULL GROUP BY m.month, i.product_id
)
SELECT m.month, count(*) AS orders, count(DISTINCT m.customer_id) AS buyers, CAST(sum(m.total) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(m.paid) AS DECIMAL(22,2)) AS paid, any_value(s.product_id) AS top_product_id
FROM months m LEFT JOIN sold s ON s.month IS NOT DISTINCT FROM m.month AND s.place = 1
GROUP BY m.month
"""

"""Shop reports: revenue, sales, spend, rankings and gaps.

Every function takes DataFrames with the shop schemas and returns a lazy
DataFrame. Revenue and sales ignore order status: cancelled orders count.
Product names are grouped ignoring case and accents, so namesakes merge and
the smallest spelling (code-point order) is shown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordforge.functions import day_of, fold_case_accents, month_label
from recordforge.operators.ordering import rank_within, top_k
from recordforge.sources import distinct_rows


def monthly_sales(orders: DataFrame) -> DataFrame:
    """Revenue per ``yyyy-MM`` month of ``order_date``; NULL dates form one NULL month first."""
    return (
        orders.groupBy(month_label("order_date").alias("month"))
        .agg(F.sum("total_amount").alias("revenue"))
        .orderBy(F.col("month").asc_nulls_first())
    )


def order_summary(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with the buyer's name; orders without a known buyer are left out."""
    buyers = customers.select("customer_id", "full_name")
    return orders.join(buyers, "customer_id", "inner").select(
        "order_id", "full_name", "order_date", "status", "total_amount"
    )


def product_sales(items: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold per product name over distinct order lines.

    Lines are first summed per product id (a partial aggregate, so one hot
    product costs nothing extra), then joined to the product names and summed
    again per name ignoring case and accents.
    """
    per_product = (
        distinct_rows(items, ["product_id", "quantity"], "order_item_id")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("_sold"))
    )
    named = per_product.join(products.select("product_id", "product_name"), "product_id", "inner")
    return (
        named.groupBy(fold_case_accents("product_name").alias("_name_key"))
        .agg(F.min("product_name").alias("product_name"), F.sum("_sold").alias("total_sold"))
        .select("product_name", F.col("total_sold").cast("bigint"))
    )


def top_products(items: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-selling names; NULL totals last, ties by name."""
    return top_k(
        product_sales(items, products),
        [F.col("total_sold").desc_nulls_last(), F.col("product_name").asc()],
        k,
    )


def customer_total_spend(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer, the sum of order totals of every status; 0.00 when none."""
    spend = orders.groupBy("customer_id").agg(F.sum("total_amount").alias("_spend"))
    return customers.select("customer_id").join(spend, "customer_id", "left").select(
        "customer_id", F.coalesce("_spend", F.lit(0)).cast("decimal(22,2)").alias("total_spend")
    )


def customer_spend_rank(orders: DataFrame) -> DataFrame:
    """Buyers ranked by total spend, highest first; ties share a rank, NULL totals last."""
    spend = orders.groupBy("customer_id").agg(F.sum("total_amount").alias("total_spend"))
    return rank_within(spend, [], [F.col("total_spend").desc_nulls_last()], "spending_rank")


def daily_sales_running(orders: DataFrame) -> DataFrame:
    """Sales per calendar day and the running total across days.

    After the daily aggregate there is one row per calendar day, a size bounded
    by the calendar rather than the data, so a plain window is used.
    """
    daily = orders.groupBy(day_of("order_date").alias("order_day")).agg(
        F.sum("total_amount").alias("daily_sales")
    )
    w = Window.orderBy(F.col("order_day").asc_nulls_first()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.withColumn("running_total", F.sum("daily_sales").over(w))


def high_value_orders(orders: DataFrame, over: float = 1000) -> DataFrame:
    """Orders whose stored total is strictly above ``over``.

    Order ids never repeat in ``shop_orders``, so this is a pushed-down scan
    filter with no shuffle.
    """
    return orders.where(F.col("total_amount") > F.lit(over)).select("order_id", "total_amount")


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers whose id appears on no order; orders without a buyer are ignored."""
    placed = orders.where(F.col("customer_id").isNotNull()).select("customer_id")
    return customers.join(placed, "customer_id", "left_anti").select("customer_id", "full_name")


# DuckDB SQL stating what each report returns, over views named like the tables.
MONTHLY_SALES_SQL = """
SELECT strftime(order_date, '%Y-%m') AS month, sum(total_amount) AS revenue
FROM shop_orders GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

ORDER_SUMMARY_SQL = """
SELECT o.order_id, c.full_name, o.order_date, o.status, o.total_amount
FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
"""

PRODUCT_SALES_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_items),
named AS (
  SELECT p.product_name, l.quantity
  FROM lines l JOIN products p ON l.product_id = p.product_id
)
SELECT min(product_name COLLATE c) AS product_name, CAST(sum(quantity) AS BIGINT) AS total_sold
FROM named GROUP BY lower(strip_accents(product_name))
"""

TOP_PRODUCTS_SQL = f"""
WITH s AS ({PRODUCT_SALES_SQL})
SELECT * FROM s ORDER BY total_sold DESC NULLS LAST, product_name COLLATE c ASC LIMIT 3
"""

CUSTOMER_TOTAL_SPEND_SQL = """
SELECT c.customer_id,
       CAST(coalesce((SELECT sum(o.total_amount) FROM shop_orders o
                      WHERE o.customer_id = c.customer_id), 0) AS DECIMAL(22,2)) AS total_spend
FROM customers c
"""

CUSTOMER_SPEND_RANK_SQL = """
SELECT customer_id, total_spend,
       CAST(rank() OVER (ORDER BY total_spend DESC NULLS LAST) AS BIGINT) AS spending_rank
FROM (SELECT customer_id, sum(total_amount) AS total_spend FROM shop_orders GROUP BY customer_id)
"""

DAILY_SALES_RUNNING_SQL = """
SELECT order_day, daily_sales,
       sum(daily_sales) OVER (ORDER BY order_day NULLS FIRST
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM (SELECT CAST(order_date AS DATE) AS order_day, sum(total_amount) AS daily_sales
      FROM shop_orders GROUP BY 1)
"""

HIGH_VALUE_ORDERS_SQL = """
SELECT DISTINCT order_id, total_amount FROM shop_orders WHERE total_amount > 1000
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT customer_id, full_name FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id)
"""

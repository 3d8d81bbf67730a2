"""Reconciliation reports: stored totals against the rows they summarise.

Stored totals drift when lines are edited, deleted or repriced after the
total was written, and payments are recorded without touching the order.
These reports find the drift without changing anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordforge.plans.tables import raw
from recordforge.sources import distinct_rows


def order_total_drift(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose stored total differs from the sum of their distinct lines.

    One row per order with at least one line: stored_total, lines_total (sum
    of quantity x price; NULL when every line is NULL) and difference
    (stored minus lines, NULL when either is NULL). Orders whose totals agree
    are left out; a NULL on exactly one side counts as a difference.
    """
    lines = distinct_rows(items, ["order_id", "quantity", "price"], "order_item_id")
    sums = lines.groupBy("order_id").agg(F.sum(F.col("quantity") * F.col("price")).alias("lines_total"))
    joined = orders.select("order_id", F.col("total_amount").alias("stored_total")).join(sums, "order_id", "inner")
    return joined.where(~F.col("stored_total").eqNullSafe(F.col("lines_total"))).select(
        "order_id", "stored_total", F.col("lines_total").cast("decimal(22,2)").alias("lines_total"),
        (F.col("stored_total") - F.col("lines_total")).cast("decimal(23,2)").alias("difference"),
    )


def payment_balance(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order: stored total, amount paid over distinct payments, balance and state.

    ``state`` is 'unpaid' (no payment amount), 'paid' (balance 0), 'part paid'
    (balance above 0) or 'overpaid' (below 0); orders with a NULL total get
    NULL balance and state. Payments of unknown orders are ignored. Payments
    are summed per order before the join, so a buyer or order with many
    payments adds one row to the join.
    """
    paid = distinct_rows(payments, ["order_id", "amount"], "payment_id").groupBy("order_id").agg(
        F.sum("amount").alias("paid")
    )
    j = orders.select("order_id", "total_amount").join(paid, "order_id", "left")
    paid_col = F.coalesce(F.col("paid"), F.lit(0)).cast("decimal(22,2)")
    balance = (F.col("total_amount") - paid_col).cast("decimal(23,2)")
    state = (
        F.when(F.col("total_amount").isNull(), F.lit(None))
        .when(F.col("paid").isNull(), F.lit("unpaid"))
        .when(balance == 0, F.lit("paid"))
        .when(balance > 0, F.lit("part paid"))
        .otherwise(F.lit("overpaid"))
    )
    return j.select("order_id", "total_amount", paid_col.alias("paid"), balance.alias("balance"), state.alias("state"))


def bill_total_drift(billing: DataFrame, lines: DataFrame, treatments: DataFrame) -> DataFrame:
    """Bills whose stored total differs from their visit's lines at current costs.

    One row per bill whose visit has at least one distinct line: stored_total,
    lines_total (sum of cost x quantity over lines of known treatments; NULL
    when nothing adds) and difference. Agreeing bills are left out.
    """
    priced = distinct_rows(lines, ["appointment_id", "treatment_id", "quantity"], "pt_id").join(
        treatments.select("treatment_id", "cost"), "treatment_id", "left"
    )
    sums = priced.groupBy("appointment_id").agg(F.sum(F.col("cost") * F.col("quantity")).alias("lines_total"))
    joined = billing.select("bill_id", "appointment_id", F.col("total_amount").alias("stored_total")).join(
        sums, "appointment_id", "inner"
    )
    return joined.where(~F.col("stored_total").eqNullSafe(F.col("lines_total"))).select(
        "bill_id", "appointment_id", "stored_total", F.col("lines_total").cast("decimal(22,2)").alias("lines_total"),
        (F.col("stored_total") - F.col("lines_total")).cast("decimal(23,2)").alias("difference"),
    )


def run_order_total_drift(spark: SparkSession, folder: str) -> DataFrame:
    return order_total_drift(raw(spark, folder, "shop_orders"), raw(spark, folder, "order_items"))


def run_payment_balance(spark: SparkSession, folder: str) -> DataFrame:
    return payment_balance(raw(spark, folder, "shop_orders"), raw(spark, folder, "payments"))


def run_bill_total_drift(spark: SparkSession, folder: str) -> DataFrame:
    return bill_total_drift(
        raw(spark, folder, "billing"), raw(spark, folder, "patient_treatments"), raw(spark, folder, "treatments")
    )


ORDER_TOTAL_DRIFT_SQL = """
WITH s AS (SELECT order_id, sum(quantity * price) AS lines_total FROM (SELECT DISTINCT * FROM order_items)
           GROUP BY order_id)
SELECT o.order_id, o.total_amount AS stored_total, CAST(s.lines_total AS DECIMAL(22,2)) AS lines_total,
       CAST(o.total_amount - s.lines_total AS DECIMAL(23,2)) AS difference
FROM shop_orders o JOIN s ON s.order_id = o.order_id
WHERE o.total_amount IS DISTINCT FROM s.lines_total
"""

PAYMENT_BALANCE_SQL = """
WITH p AS (SELECT order_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM payments) GROUP BY order_id)
SELECT o.order_id, o.total_amount, CAST(coalesce(p.paid, 0) AS DECIMAL(22,2)) AS paid,
       CAST(o.total_amount - coalesce(p.paid, 0) AS DECIMAL(23,2)) AS balance,
       CASE WHEN o.total_amount IS NULL THEN NULL WHEN p.paid IS NULL THEN 'unpaid'
            WHEN o.total_amount - p.paid = 0 THEN 'paid' WHEN o.total_amount - p.paid > 0 THEN 'part paid'
            ELSE 'overpaid' END AS state
FROM shop_orders o LEFT JOIN p ON p.order_id = o.order_id
"""

BILL_TOTAL_DRIFT_SQL = """
WITH s AS (SELECT l.appointment_id, sum(t.cost * l.quantity) AS lines_total
           FROM (SELECT DISTINCT * FROM patient_treatments) l LEFT JOIN treatments t ON t.treatment_id = l.treatment_id
           GROUP BY l.appointment_id)
SELECT b.bill_id, b.appointment_id, b.total_amount AS stored_total, CAST(s.lines_total AS DECIMAL(22,2)) AS lines_total,
       CAST(b.total_amount - s.lines_total AS DECIMAL(23,2)) AS difference
FROM billing b JOIN s ON s.appointment_id = b.appointment_id
WHERE b.total_amount IS DISTINCT FROM s.lines_total
"""

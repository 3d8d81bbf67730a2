"""Streaming jobs of the shop and hospital domains.

Rows sharing a line key are copies of one another (a re-sent batch), so the
streams de-duplicate on that key and their state holds keys, not rows.

Each job streams a table (a folder of Parquet files, or one file), keeps its
totals current and returns the current table. Its output and checkpoint
folders are derived from the input path, so running it again resumes from the
saved progress instead of recounting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordforge import schemas as S
from recordforge.plans.tables import raw
from recordforge.session import work_dir
from recordforge.sources import read_table, stream_table, table_path
from recordforge.streaming.totals import (
    UPDATES,
    current_totals,
    emit_numbered,
    emit_once,
    keep_totals,
    run_until_caught_up,
)


def stream_order_totals(spark: SparkSession, lines_path: str, out: str) -> DataFrame:
    """Order totals (sum of quantity x price over distinct lines) kept by a stream."""
    lines = stream_table(spark, lines_path, S.ORDER_ITEMS)
    q = keep_totals(lines, "order_id", F.col("quantity") * F.col("price"), out, f"{out}/_checkpoint",
                    copies_share="order_item_id")
    run_until_caught_up(q)
    return current_totals(spark, out, "order_id", ["total"]).select(
        "order_id", F.col("total").cast("decimal(22,2)").alias("total_amount")
    )


def run_stream_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return stream_order_totals(
        spark, table_path(folder, "order_items"), work_dir(spark, "stream_order_totals", folder)
    )


def stream_stock(spark: SparkSession, lines_path: str, products: DataFrame, out: str) -> DataFrame:
    """Stock on hand minus the quantities of distinct streamed lines, per product.

    Each batch stores absolute stock (opening stock minus all units so far)
    for the products it touched; untouched products keep their opening stock.
    """
    opening = products.select("product_id", F.col("stock").cast("bigint").alias("_open"))

    def absolute(batch: DataFrame) -> DataFrame:
        return batch.join(opening, "product_id", "inner").select(
            "product_id", (F.col("_open") - F.coalesce("total", F.lit(0))).alias("stock")
        )

    lines = stream_table(spark, lines_path, S.ORDER_ITEMS)
    q = keep_totals(lines.select("order_item_id", "product_id", "quantity"),
                    "product_id", F.col("quantity"), out, f"{out}/_checkpoint", finish=absolute,
                    copies_share="order_item_id")
    run_until_caught_up(q)
    now = current_totals(spark, out, "product_id", ["stock"])
    return opening.join(now, "product_id", "left").select(
        "product_id", F.coalesce("stock", "_open").cast("bigint").alias("stock")
    )


def run_stream_stock(spark: SparkSession, folder: str) -> DataFrame:
    return stream_stock(
        spark, table_path(folder, "order_items"), raw(spark, folder, "products"),
        work_dir(spark, "stream_stock", folder),
    )


def stream_bill_totals(spark: SparkSession, lines_path: str, treatments: DataFrame, out: str) -> DataFrame:
    """Per visit, the sum of current cost x quantity over distinct streamed lines.

    A stream-static join prices each line; lines of unknown treatments add
    nothing, and a visit whose lines add nothing has a NULL total.
    """
    lines = stream_table(spark, lines_path, S.PATIENT_TREATMENTS)
    priced = lines.join(treatments.select("treatment_id", "cost"), "treatment_id", "left")
    q = keep_totals(priced, "appointment_id", F.col("cost") * F.col("quantity"), out, f"{out}/_checkpoint",
                    copies_share="pt_id")
    run_until_caught_up(q)
    return current_totals(spark, out, "appointment_id", ["total"]).select(
        "appointment_id", F.col("total").cast("decimal(22,2)").alias("total_amount")
    )


def run_stream_bill_totals(spark: SparkSession, folder: str) -> DataFrame:
    return stream_bill_totals(
        spark, table_path(folder, "patient_treatments"), raw(spark, folder, "treatments"),
        work_dir(spark, "stream_bill_totals", folder),
    )


def stream_completed_visit_bills(spark: SparkSession, visits_path: str, billing: DataFrame, out: str) -> DataFrame:
    """One zero Pending bill per visit seen Completed in the stream and not already billed."""
    billed = billing.select("appointment_id").where(F.col("appointment_id").isNotNull()).distinct()

    def bills(visits: DataFrame) -> DataFrame:
        return (
            visits.where((F.lower("status") == "completed") & F.col("appointment_id").isNotNull())
            .join(billed, "appointment_id", "left_anti")
            .select(
                "appointment_id", F.lit(0).cast("decimal(12,2)").alias("total_amount"),
                F.lit("Pending").alias("payment_status"),
            )
        )

    visits = stream_table(spark, visits_path, S.APPOINTMENTS)
    q = emit_once(visits, "appointment_id", bills, f"{out}/bills", f"{out}/_checkpoint")
    run_until_caught_up(q)
    return read_table(spark, f"{out}/bills")


def run_stream_completed_visit_bills(spark: SparkSession, folder: str) -> DataFrame:
    return stream_completed_visit_bills(
        spark, table_path(folder, "appointments"), raw(spark, folder, "billing"),
        work_dir(spark, "stream_completed_visit_bills", folder),
    )


def stream_doctor_audit(spark: SparkSession, doctors_path: str, out: str) -> DataFrame:
    """One audit row per distinct doctor row arriving in a stream of inserts.

    Each row records action 'INSERT', table 'doctors' and the time its
    micro-batch ran; it does not name the doctor. Log ids are fresh and
    increasing across micro-batches and restarts.
    """

    def audit(batch: DataFrame) -> DataFrame:
        return batch.select(
            *S.DOCTORS.fieldNames(),
            F.lit("INSERT").alias("action_type"), F.lit("doctors").alias("table_name"),
            F.current_timestamp().alias("action_time"),
        )

    doctors = stream_table(spark, doctors_path, S.DOCTORS)
    q = emit_numbered(doctors, audit, S.DOCTORS.fieldNames(), "log_id", out, f"{out}/_checkpoint")
    run_until_caught_up(q)
    return read_table(spark, f"{out}/{UPDATES}").select("log_id", "action_type", "table_name", "action_time")


def run_stream_doctor_audit(spark: SparkSession, folder: str) -> DataFrame:
    return stream_doctor_audit(spark, table_path(folder, "doctors"), work_dir(spark, "stream_doctor_audit", folder))


STREAM_ORDER_TOTALS_SQL = """
SELECT order_id, CAST(sum(quantity * price) AS DECIMAL(22,2)) AS total_amount
FROM (SELECT DISTINCT * FROM order_items) WHERE order_id IS NOT NULL GROUP BY order_id
"""

STREAM_STOCK_SQL = """
SELECT p.product_id, CAST(p.stock - coalesce(s.q, 0) AS BIGINT) AS stock
FROM products p LEFT JOIN (SELECT product_id, sum(quantity) AS q FROM (SELECT DISTINCT * FROM order_items)
                           GROUP BY product_id) s ON s.product_id = p.product_id
"""

STREAM_BILL_TOTALS_SQL = """
SELECT l.appointment_id, CAST(sum(t.cost * l.quantity) AS DECIMAL(22,2)) AS total_amount
FROM (SELECT DISTINCT * FROM patient_treatments) l LEFT JOIN treatments t ON t.treatment_id = l.treatment_id
WHERE l.appointment_id IS NOT NULL GROUP BY l.appointment_id
"""

STREAM_COMPLETED_VISIT_BILLS_SQL = """
SELECT DISTINCT appointment_id, CAST(0 AS DECIMAL(12,2)) AS total_amount, 'Pending' AS payment_status
FROM appointments
WHERE lower(status) = 'completed' AND appointment_id IS NOT NULL
  AND appointment_id NOT IN (SELECT appointment_id FROM billing WHERE appointment_id IS NOT NULL)
"""

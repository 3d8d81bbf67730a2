"""Imports from outside systems: new orders whose senders leave out columns, and payments in text files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from recordforge.operators.changes import apply_defaults, assign_ids, max_id
from recordforge.operators.integrity import REASONS, validate
from recordforge.schemas import PAYMENTS, SHOP_ORDERS, SHOP_SPECS
from recordforge.sources import MISFITS, append_batch, read_table, typed_rows, with_batches, write_table


def import_orders(messages: DataFrame, orders: DataFrame, buyers: DataFrame, now: Column) -> tuple[DataFrame, DataFrame]:
    """New orders from ``messages`` (source_id, body), and the refused ones with their reasons.

    A body is a JSON object of order columns. What it leaves out takes its default: the time ``now``, Pending and 0.00. A null in it
    stays NULL. Orders must then pass the rules of orders, with ``buyers`` as known customers. New ids follow the highest in ``orders``.
    """
    sent = messages.select("source_id", F.from_json("body", "map<string, string>").alias("sent"))
    fields = sent.select(F.col("source_id").alias("order_id"), *[F.col("sent")[c].alias(c) for c in SHOP_ORDERS.names[1:]], F.map_keys("sent").alias("given"))
    given = typed_rows(fields, StructType([*SHOP_ORDERS, StructField("given", ArrayType(StringType()))]))
    defaults = {"order_date": now.cast("timestamp_ntz"), "status": F.lit("Pending"), "total_amount": F.lit(0).cast("decimal(12,2)")}
    checked = validate(apply_defaults(given, defaults, "given").drop("given"), SHOP_SPECS["shop_orders"], {"customer_id": (buyers, "customer_id")}).checkpointed()
    passed = checked.accepted().withColumnRenamed("order_id", "source_id")
    fresh = assign_ids(passed, [F.col("source_id")], max_id(orders, "order_id"), "order_id")
    refused = checked.rows.where(F.size(REASONS) > 0).withColumnsRenamed({"order_id": "source_id", REASONS: "reasons", MISFITS: "misfits"})
    return fresh.select("source_id", *SHOP_ORDERS.names), refused


def run_import_orders(spark: SparkSession, messages: DataFrame, orders: DataFrame, buyers: DataFrame, now: Column, out: str, batch: str) -> DataFrame:
    """Append the new orders of one batch to ``out/shop_orders`` and report them; a rerun replaces the batch under the same ids."""
    known = with_batches(orders, f"{out}/shop_orders", without=batch)
    fresh, refused = import_orders(messages, known, buyers, now)
    report = read_table(spark, write_table(fresh, f"{out}/report"))
    append_batch(report.drop("source_id"), f"{out}/shop_orders", batch)
    write_table(refused, f"{out}/refused")
    return report


def import_payments(lines: DataFrame) -> DataFrame:
    """One row per text line (``value``): the columns of payments under their types, and the reason if one doesn't fit.

    Lines are comma-separated, with quotes where needed; an empty field is NULL and blanks are kept. Refused lines keep their
    payment_id and their text alone.
    """
    as_text = ", ".join(f"{c} string" for c in PAYMENTS.names)
    fields = lines.select("value", F.from_csv("value", as_text, {"mode": "PERMISSIVE"}).alias("f")).select("value", "f.*")
    typed = typed_rows(fields, StructType([*PAYMENTS, StructField("value", StringType())]))
    fits = F.col(MISFITS).isNull()
    return typed.select(
        "payment_id", fits.alias("accepted"), F.concat(F.lit("type:"), F.array_min(F.transform(MISFITS, lambda m: m["column"]))).alias("reason"),
        *[F.when(fits, F.col(c)).alias(c) for c in PAYMENTS.names[1:]], "value",
    )


def run_import_payments(spark: SparkSession, text_folder: str, out: str) -> DataFrame:
    """Write the payments of all text files in a folder, and refused lines as they came with their reasons; report every line."""
    found = read_table(spark, write_table(import_payments(spark.read.text(text_folder)), f"{out}/lines"))
    write_table(found.where("accepted").select(*PAYMENTS.names), f"{out}/payments")
    write_table(found.where("NOT accepted").select("value", "reason"), f"{out}/refused")
    return found.drop("value")

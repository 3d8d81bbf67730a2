"""Shop change jobs: stock admission, order placement, totals and deletes.

Each ``run_*`` job reads the raw tables of a folder, writes its new tables to
its own output folder (overwritten on rerun) and returns its report read back
from what it wrote. Jobs that act on a request batch or a delete set take it
as a DataFrame argument.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordforge.operators.changes import (
    ADMITTED,
    admit_in_order,
    admitted_orders,
    apply_deltas,
    assign_ids,
    delete_keys,
    mark_admitted,
    matching_keys,
    max_id,
    refresh_totals,
    restrict,
)
from recordforge.operators.integrity import validate
from recordforge.plans.tables import raw
from recordforge.plans import validation_sql as VS
from recordforge.plans.validation import checked_with_parents
from recordforge.schemas import SHOP_SPECS
from recordforge.session import cut_lineage, work_dir
from recordforge.sources import append_batch, clustered_write, distinct_rows, read_table, with_batches, write_table, z_order


def line_amount() -> Column:
    """quantity * price of an order line (NULL when either is NULL)."""
    return F.col("quantity") * F.col("price")


def taken(lines: DataFrame) -> DataFrame:
    """Stock changes of stored lines: minus their quantity per product."""
    return lines.select("product_id", (-F.col("quantity")).alias("_d"))


# ----------------------------------------------------------------- totals
def update_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders with ``total_amount`` re-summed from their distinct lines.

    An order with no line keeps its stored total; a line with NULL quantity
    or price adds nothing; lines of unknown orders are ignored.
    """
    lines = distinct_rows(items, ["order_id", "quantity", "price"], "order_item_id")
    return refresh_totals(orders, lines, "order_id", line_amount(), "total_amount")


def run_update_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "update_order_totals", folder)
    orders = update_order_totals(raw(spark, folder, "shop_orders"), raw(spark, folder, "order_items"))
    write_table(orders, f"{out}/shop_orders")
    return read_table(spark, f"{out}/shop_orders").select("order_id", "total_amount")


# ---------------------------------------------------------- stock admission
def reduce_stock(items: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Admit new lines against stock per product in ``order_item_id`` order.

    Returns ``(per_product, lines)``: one row per product with the remaining
    stock, units taken and lines refused, and every line with ``admitted``.
    Lines of unknown products are ignored.
    """
    lines = items.dropDuplicates().join(
        products.select("product_id", F.col("stock").alias("_cap")), "product_id", "inner"
    )
    decided = cut_lineage(
        admit_in_order(lines, "product_id", "order_item_id", "quantity", "_cap")
        .withColumnRenamed(ADMITTED, "admitted").drop("_cap")
    )
    per = decided.groupBy("product_id").agg(
        F.sum(F.when(F.col("admitted"), F.col("quantity"))).alias("_taken"),
        F.count(F.when(~F.col("admitted"), F.lit(1))).alias("_refused"),
    )
    report = products.select("product_id", "stock").join(per, "product_id", "left").select(
        "product_id",
        (F.col("stock") - F.coalesce("_taken", F.lit(0))).cast("int").alias("stock"),
        F.coalesce("_taken", F.lit(0)).cast("bigint").alias("units_taken"),
        F.coalesce("_refused", F.lit(0)).cast("bigint").alias("lines_rejected"),
    )
    return report, decided


def run_reduce_stock(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "reduce_stock", folder)
    products = raw(spark, folder, "products")
    report, lines = reduce_stock(raw(spark, folder, "order_items"), products)
    write_table(report, f"{out}/report")
    rep = read_table(spark, f"{out}/report")
    new_products = products.drop("stock").join(rep.select("product_id", "stock"), "product_id")
    write_table(new_products.select(*products.columns), f"{out}/products")
    write_table(lines.where(~F.col("admitted")), f"{out}/rejected_lines")
    return rep


def apply_order_lines(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Validate new lines, admit them against stock, refresh stock and totals.

    Every distinct ``order_items`` row is a new line. Lines breaking a rule
    get their first reason (code-point order); the rest are admitted per
    product in ``order_item_id`` order against the accepted products' stock. A
    line without a product has no stock to draw on. All products and orders are
    returned, changed or not.
    """
    checks = checked_with_parents(spark, folder, "order_items")
    checked = checks["order_items"].checkpointed()
    stock = checks["products"].accepted().select("product_id", F.col("stock").alias("_cap"))
    lines = checked.accepted()
    taken_lines = admitted_orders(lines.join(stock, "product_id", "left"), "product_id", "order_item_id", "quantity", "_cap")
    decided = cut_lineage(mark_admitted(lines, taken_lines, "order_item_id"))
    outcome = (
        F.when(F.col("quantity").isNull(), F.lit("bad_quantity"))
        .when(F.col(ADMITTED), F.lit("admitted"))
        .otherwise(F.lit("out_of_stock"))
    )
    admitted_out = decided.select("order_item_id", outcome.alias("outcome"))
    refused = checked.first_reason().where(F.col("reason").isNotNull()).select(
        "order_item_id", F.col("reason").alias("outcome")
    )
    outcomes = admitted_out.unionByName(refused)
    admitted = decided.where(F.col(ADMITTED)).drop(ADMITTED)
    new_products = apply_deltas(raw(spark, folder, "products"), taken(admitted), "product_id", "stock", "_d")
    new_orders = refresh_totals(raw(spark, folder, "shop_orders"), admitted, "order_id", line_amount(), "total_amount")
    return {
        "outcomes": outcomes,
        "order_items": admitted,
        "products": new_products,
        "shop_orders": new_orders,
    }


def run_apply_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "apply_order_lines", folder)
    res = apply_order_lines(spark, folder)
    for name in ("order_items", "products", "shop_orders", "outcomes"):
        write_table(res[name], f"{out}/{name}")
    outcomes = read_table(spark, f"{out}/outcomes")
    write_table(outcomes.where(F.col("outcome") != "admitted"), f"{out}/refused_lines")
    return outcomes


# ----------------------------------------------------------- placing orders
def place_orders(
    requests: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    now: Column,
) -> dict[str, DataFrame]:
    """Apply order requests ``(seq, customer_id, product_id, quantity)`` in ``seq`` order.

    Each request is refused with the first failing reason: 'unknown_customer',
    'unknown_product', 'bad_quantity' (NULL or not above 0) or 'out_of_stock'.
    Refused requests take no stock. An accepted request creates one Pending
    order with one line at the product's current price; new ids follow the
    highest ids in use.
    """
    known = customers.select("customer_id").distinct().withColumn("_cust", F.lit(True))
    prod = products.select("product_id", "price", F.col("stock").alias("_cap"), F.lit(True).alias("_prod"))
    r = requests.join(known, "customer_id", "left").join(prod, "product_id", "left")
    q = F.col("quantity")
    first = (
        F.when(F.col("_cust").isNull(), F.lit("unknown_customer"))
        .when(F.col("_prod").isNull(), F.lit("unknown_product"))
        .when(q.isNull() | (q <= 0), F.lit("bad_quantity"))
    )
    r = cut_lineage(r.withColumn("reason", first))
    admitted = admit_in_order(r.where(F.col("reason").isNull()), "product_id", "seq", "quantity", "_cap")
    decided = cut_lineage(
        admitted.withColumn("reason", F.when(~F.col(ADMITTED), F.lit("out_of_stock")))
        .drop(ADMITTED)
        .unionByName(r.where(F.col("reason").isNotNull()))
        .withColumn("accepted", F.col("reason").isNull())
        .withColumn(
            "total_amount",
            F.when(F.col("accepted"), (F.col("quantity") * F.col("price")).cast("decimal(12,2)")),
        )
    )
    ok = assign_ids(
        decided.where(F.col("accepted")), [F.col("seq").asc()], max_id(orders, "order_id"), "order_id"
    )
    ok = ok.withColumn("order_item_id", max_id(items, "order_item_id") + (F.col("order_id") - max_id(orders, "order_id")))
    new_orders = ok.select(
        "order_id", "customer_id", now.cast("timestamp_ntz").alias("order_date"),
        F.lit("Pending").alias("status"), "total_amount",
    )
    new_items = ok.select("order_item_id", "order_id", "product_id", "quantity", "price")
    new_products = apply_deltas(products, taken(new_items), "product_id", "stock", "_d")
    return {
        "outcomes": decided.select("seq", "accepted", "reason", "total_amount"),
        "shop_orders": orders.unionByName(new_orders),
        "order_items": items.unionByName(new_items),
        "new_orders": new_orders,
        "new_items": new_items,
        "products": new_products,
        "rejected": decided.where(~F.col("accepted")).select("seq", "customer_id", "product_id", "quantity", "reason"),
    }


def run_place_orders(
    spark: SparkSession, folder: str, requests: DataFrame, now: datetime | None = None, batch: str = "first"
) -> DataFrame:
    """Append one batch of new orders and lines, write the stock left, and report every request.

    Only new rows are written to orders and lines; ``with_batches`` reads them with the tables they extend. Ids and stock go on
    from earlier batches, and running a batch again replaces it.
    """
    out = work_dir(spark, "place_orders", folder)
    stamp = F.lit(now) if now else F.current_timestamp()
    orders, items, products = (raw(spark, folder, name) for name in ("shop_orders", "order_items", "products"))
    none = items.limit(0)
    earlier = with_batches(none, f"{out}/order_items", without=batch)
    if earlier is not none:
        products = apply_deltas(products, taken(earlier), "product_id", "stock", "_d")
    res = place_orders(
        requests, raw(spark, folder, "customers"), products,
        with_batches(orders, f"{out}/shop_orders", without=batch), items.unionByName(earlier), stamp,
    )
    append_batch(res["new_orders"], f"{out}/shop_orders", batch)
    append_batch(res["new_items"], f"{out}/order_items", batch)
    for name in ("products", "rejected", "outcomes"):
        write_table(res[name], f"{out}/{name}")
    return read_table(spark, f"{out}/outcomes")


# -------------------------------------------------------------- checkouts
def record_checkouts(
    orders: DataFrame, items: DataFrame, payments: DataFrame, customers: DataFrame, products: DataFrame
) -> dict[str, DataFrame]:
    """Store each order with its lines and payments as one unit at caller prices.

    The order, each line and each payment must pass their table's rules
    (references checked against this batch's valid orders). Orders that do are
    admitted against stock in ``order_id`` order, each with all its lines or
    not at all; refused orders take no stock. The reason shown is the order's own first, then a
    line's, a payment's, then stock. A line without a product has no stock to
    draw on. An order without lines keeps the caller's total.
    Returns per-order outcomes ``(order_id, accepted, reason, total_amount)``
    and the stored tables; ``products`` holds all valid products.
    """
    cust = cut_lineage(validate(customers, SHOP_SPECS["customers"]).accepted().select("customer_id"))
    prods = cut_lineage(validate(products, SHOP_SPECS["products"]).accepted())
    o = validate(orders, SHOP_SPECS["shop_orders"], {"customer_id": (cust, "customer_id")}).checkpointed()
    valid_orders = o.accepted()
    li = validate(items, SHOP_SPECS["order_items"],
                  {"order_id": (valid_orders, "order_id"), "product_id": (prods, "product_id")}).checkpointed()
    pay = validate(payments, SHOP_SPECS["payments"], {"order_id": (valid_orders, "order_id")}).checkpointed()
    # The order's own reason comes first: its lines and payments are then
    # orphans only because of it.
    broken = [
        part.rows.select("order_id", F.explode("_reasons").alias("r"))
        .select("order_id", F.lit(place).alias("_p"), F.concat(F.lit(f"{name}:"), "r").alias("reason"))
        for place, (name, part) in enumerate({"order": o, "line": li, "payment": pay}.items())
    ]
    reasons = cut_lineage(
        broken[0].unionByName(broken[1]).unionByName(broken[2])
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id").agg(F.min(F.struct("_p", "reason")).alias("_first"))
        .select("order_id", F.col("_first.reason").alias("reason"))
    )
    lines = li.accepted().join(reasons, "order_id", "left_anti")
    stock = prods.select("product_id", F.col("stock").alias("_cap"))
    taken_orders = admitted_orders(lines.join(stock, "product_id", "left"), "product_id", "order_id", "quantity", "_cap")
    decided = cut_lineage(mark_admitted(lines, taken_orders, "order_id"))
    short = decided.where(~F.col(ADMITTED) & F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min(F.when(F.col("quantity").isNull(), "line:bad_quantity").otherwise("line:out_of_stock")).alias("reason")
    )
    refused = reasons.unionByName(short)
    stored_lines = decided.where(F.col(ADMITTED)).drop(ADMITTED)
    stored_orders = cut_lineage(refresh_totals(
        valid_orders.join(refused, "order_id", "left_anti"), stored_lines, "order_id", line_amount(), "total_amount"
    ))
    outcome = (
        orders.select("order_id").distinct()
        .join(refused, "order_id", "left")
        .join(stored_orders.select("order_id", "total_amount"), "order_id", "left")
        .select("order_id", F.col("reason").isNull().alias("accepted"), "reason", "total_amount")
    )
    return {
        "outcomes": outcome,
        "shop_orders": stored_orders,
        "order_items": stored_lines,
        "payments": pay.accepted().join(stored_orders, "order_id", "left_semi"),
        "products": apply_deltas(prods, taken(stored_lines), "product_id", "stock", "_d"),
    }


def run_record_checkouts(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "record_checkouts", folder)
    res = record_checkouts(
        raw(spark, folder, "shop_orders"), raw(spark, folder, "order_items"), raw(spark, folder, "payments"),
        raw(spark, folder, "customers"), raw(spark, folder, "products"),
    )
    for name in ("outcomes", "shop_orders", "order_items", "payments", "products"):
        write_table(res[name], f"{out}/{name}")
    return read_table(spark, f"{out}/outcomes")


# ----------------------------------------------------------------- deletes
def delete_customers_cascade(tables: dict[str, DataFrame], customer_ids: DataFrame) -> dict[str, DataFrame]:
    """Remove customers and their orders, the orders' lines and payments.

    Returns the four tables (distinct rows) after the delete, and ``counts``:
    ``(table_name, rows_removed, rows_left)``.
    """
    ids = customer_ids.select("customer_id").distinct()
    cust = tables["customers"].dropDuplicates()
    orders = tables["shop_orders"].dropDuplicates()
    items = tables["order_items"].dropDuplicates()
    pays = tables["payments"].dropDuplicates()
    gone_orders = cut_lineage(matching_keys(orders, "customer_id", ids, "customer_id").select("order_id"))
    after = {
        "customers": delete_keys(cust, "customer_id", ids, "customer_id"),
        "shop_orders": delete_keys(orders, "order_id", gone_orders, "order_id"),
        "order_items": delete_keys(items, "order_id", gone_orders, "order_id"),
        "payments": delete_keys(pays, "order_id", gone_orders, "order_id"),
    }
    before = {"customers": cust, "shop_orders": orders, "order_items": items, "payments": pays}
    return {"before": before, "after": after}


def run_delete_customers_cascade(spark: SparkSession, folder: str, customer_ids: DataFrame) -> DataFrame:
    out = work_dir(spark, "delete_customers_cascade", folder)
    names = ("customers", "shop_orders", "order_items", "payments")
    res = delete_customers_cascade({n: raw(spark, folder, n) for n in names}, customer_ids)
    rows = []
    for n in names:
        write_table(res["after"][n], f"{out}/{n}")
        left = read_table(spark, f"{out}/{n}").count()
        rows.append((n, res["before"][n].count() - left, left))
    return spark.createDataFrame(rows, "table_name string, rows_removed bigint, rows_left bigint")


def run_delete_products_restrict(spark: SparkSession, folder: str, product_ids: DataFrame) -> DataFrame:
    """Delete products no order line refers to; report 'deleted' or 'blocked' per product."""
    out = work_dir(spark, "delete_products_restrict", folder)
    products = raw(spark, folder, "products")
    outcome = restrict(product_ids, "product_id", raw(spark, folder, "order_items"), "product_id")
    write_table(outcome, f"{out}/outcomes")
    outcomes = read_table(spark, f"{out}/outcomes")
    deleted = outcomes.where(F.col("outcome") == "deleted")
    write_table(delete_keys(products, "product_id", deleted, "product_id"), f"{out}/products")
    return outcomes


# ------------------------------------------------------------------ layout
def run_cluster_shop_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Write distinct orders so that filters on status, date or buyer each skip files."""
    out = work_dir(spark, "cluster_shop_orders", folder)
    return read_table(spark, cluster_orders(raw(spark, folder, "shop_orders"), f"{out}/shop_orders"))


def cluster_orders(orders: DataFrame, path: str, rows_per_file: int = 2_000_000) -> str:
    """Write the distinct rows of ``orders`` to ``path``, in a number of files that follows theirs.

    A file holds one status or few, and a narrow range of dates and of buyers (a z-order of both), so Parquet min/max statistics
    skip files for a filter on any of the three. Rows are in order of date within files, and a bloom filter on ``customer_id`` skips row groups.
    """
    near = z_order(orders, ["order_date", "customer_id"])
    return clustered_write(
        orders.dropDuplicates(), path, files=orders.count() // rows_per_file + 1,
        range_by=[F.col("status").asc_nulls_first(), near, F.col("order_id")],
        sort_by=[F.col("status").asc_nulls_first(), F.col("order_date").asc_nulls_first()],
        bloom_filter_on=["customer_id"],
    )


# DuckDB SQL stating what the change jobs report, over views named like the tables.
UPDATE_ORDER_TOTALS_SQL = """
WITH s AS (SELECT order_id, sum(quantity * price) AS total, count(*) AS n
           FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id)
SELECT o.order_id, CASE WHEN s.n > 0 THEN CAST(s.total AS DECIMAL(12,2)) ELSE o.total_amount END AS total_amount
FROM shop_orders o LEFT JOIN s ON s.order_id = o.order_id
"""

REDUCE_STOCK_SQL = """
WITH RECURSIVE l AS (
  SELECT i.product_id, i.quantity,
         row_number() OVER (PARTITION BY i.product_id ORDER BY i.order_item_id) AS rn
  FROM (SELECT DISTINCT * FROM order_items) i JOIN products p ON i.product_id = p.product_id
),
f(product_id, rn, remaining, taken, refused) AS (
  SELECT product_id, 0, stock, 0, 0 FROM products
  UNION ALL
  SELECT f.product_id, f.rn + 1,
         CASE WHEN l.quantity > 0 AND l.quantity <= f.remaining THEN f.remaining - l.quantity ELSE f.remaining END,
         f.taken + CASE WHEN l.quantity > 0 AND l.quantity <= f.remaining THEN l.quantity ELSE 0 END,
         f.refused + CASE WHEN l.quantity > 0 AND l.quantity <= f.remaining THEN 0 ELSE 1 END
  FROM f JOIN l ON l.product_id = f.product_id AND l.rn = f.rn + 1
)
SELECT product_id, CAST(arg_max(remaining, rn) AS INT) AS stock,
       CAST(arg_max(taken, rn) AS BIGINT) AS units_taken, CAST(arg_max(refused, rn) AS BIGINT) AS lines_rejected
FROM f GROUP BY product_id
"""

APPLY_ORDER_LINES_SQL = f"""
WITH RECURSIVE {VS._ITEMS_R},
first_reason AS (SELECT order_item_id, min(reason) AS outcome FROM item_rej GROUP BY order_item_id),
l AS (
  SELECT k.order_item_id, k.product_id, k.quantity,
         row_number() OVER (PARTITION BY k.product_id ORDER BY k.order_item_id) AS rn
  FROM item_ok k LEFT JOIN prod_ok p ON p.product_id = k.product_id
),
f(product_id, rn, remaining, order_item_id, ok) AS (
  SELECT product_id, 0, stock, NULL::BIGINT, NULL::BOOLEAN FROM prod_ok
  UNION ALL
  SELECT f.product_id, f.rn + 1,
         CASE WHEN l.quantity <= f.remaining THEN f.remaining - l.quantity ELSE f.remaining END,
         l.order_item_id, coalesce(l.quantity <= f.remaining, false)
  FROM f JOIN l ON l.product_id = f.product_id AND l.rn = f.rn + 1
)
SELECT * FROM first_reason
UNION ALL
SELECT l.order_item_id,
       CASE WHEN l.quantity IS NULL THEN 'bad_quantity' WHEN f.ok THEN 'admitted' ELSE 'out_of_stock' END
FROM l LEFT JOIN f ON f.order_item_id = l.order_item_id
"""

"""Product categories: what is sold below each one, checks of the tree, and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordforge.operators.hierarchy import parent_links, sums_with_below
from recordforge.operators.integrity import accept_self_references, validate
from recordforge.plans.deletes import delete_with_references
from recordforge.plans.tables import raw
from recordforge.schemas import CATALOGUE_SPECS
from recordforge.session import work_dir
from recordforge.sources import distinct_rows, read_table, union_all, write_table


def category_sales(categories: DataFrame, products: DataFrame, items: DataFrame) -> DataFrame:
    """Products, units and revenue of every category and all categories below it.

    Categories that name themselves or each other as parent cover each other, each once. Lines are summed per product before
    anything is joined, so one product with most of the lines is no hot key.
    """
    lines = distinct_rows(items, ["product_id", "quantity", "price"], "order_item_id")
    sold = lines.groupBy("product_id").agg(F.sum(F.col("quantity").cast("bigint")).alias("units"), F.sum(F.col("quantity") * F.col("price")).alias("revenue"))
    placed = products.where("category_id IS NOT NULL").select("product_id", "category_id").join(sold, "product_id", "left")
    own = placed.groupBy(F.col("category_id").alias("node")).agg(F.count("*").alias("products"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    sums = sums_with_below(parent_links(categories, "category_id", "parent_category_id"), own, ["products", "units", "revenue"])
    return categories.join(sums.withColumnRenamed("node", "category_id"), "category_id").select(
        "category_id", "category_name", "products", "units", F.col("revenue").cast("decimal(22,2)").alias("revenue")
    )


def run_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    return category_sales(raw(spark, folder, "categories"), raw(spark, folder, "products"), raw(spark, folder, "order_items"))


def run_validate_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Write accepted categories, the products whose category is one of them or NULL, and all others with their reasons."""
    out = work_dir(spark, "validate_catalogue", folder)
    first = validate(raw(spark, folder, "categories"), CATALOGUE_SPECS["categories"])
    categories = accept_self_references(first, "parent_category_id").checkpointed()
    products = validate(raw(spark, folder, "products"), CATALOGUE_SPECS["products"], {"category_id": (categories.accepted(), "category_id")}).checkpointed()
    write_table(categories.accepted(), f"{out}/categories")
    write_table(products.accepted(), f"{out}/products")
    write_table(union_all([categories.quarantine(), products.quarantine()]), f"{out}/quarantine")
    return read_table(spark, f"{out}/quarantine").select("table_name", F.col("row_key").alias("row_id"), F.explode("reasons").alias("reason")).distinct()


def run_delete_categories(spark: SparkSession, folder: str, category_ids: DataFrame) -> DataFrame:
    """Delete categories and clear what subcategories and products say of them; report both counts for each table."""
    tables = {name: raw(spark, folder, name) for name in ("categories", "products")}
    clear = {"categories": {"parent_category_id": "categories"}, "products": {"category_id": "categories"}}
    out = work_dir(spark, "delete_categories", folder)
    return delete_with_references(tables, {"categories": category_ids}, out, clear=clear).select("table_name", "rows_removed", "rows_changed")


CATEGORY_SALES_SQL = """
WITH RECURSIVE covered(top, category_id) AS (
  SELECT category_id, category_id FROM categories
  UNION
  SELECT v.top, c.category_id FROM covered v JOIN categories c ON c.parent_category_id = v.category_id
),
sold AS (
  SELECT product_id, sum(quantity) AS units, sum(quantity * price) AS revenue
  FROM (SELECT DISTINCT * FROM order_items) GROUP BY product_id
)
SELECT c.category_id, c.category_name, count(p.product_id) AS products, CAST(coalesce(sum(s.units), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(s.revenue), 0) AS DECIMAL(22,2)) AS revenue
FROM categories c JOIN covered v ON v.top = c.category_id
LEFT JOIN products p ON p.category_id = v.category_id
LEFT JOIN sold s ON s.product_id = p.product_id
GROUP BY c.category_id, c.category_name
"""

VALIDATE_CATALOGUE_SQL = """
WITH RECURSIVE named AS (
  SELECT category_id, 'null:category_name' AS reason FROM categories WHERE category_name IS NULL
  UNION ALL SELECT category_id, 'length:category_name' FROM categories WHERE length(category_name) > 100
),
valid AS (SELECT * FROM categories WHERE category_id NOT IN (SELECT category_id FROM named)),
lost(category_id) AS (
  SELECT category_id FROM valid WHERE parent_category_id IS NOT NULL AND parent_category_id NOT IN (SELECT category_id FROM valid)
  UNION
  SELECT v.category_id FROM valid v JOIN lost l ON v.parent_category_id = l.category_id
)
SELECT 'categories' AS table_name, category_id AS row_id, reason FROM named
UNION ALL SELECT 'categories', category_id, 'orphan:parent_category_id' FROM lost
UNION ALL SELECT 'products', product_id, 'orphan:category_id' FROM products
  WHERE category_id IS NOT NULL
    AND category_id NOT IN (SELECT category_id FROM valid WHERE category_id NOT IN (SELECT category_id FROM lost))
"""

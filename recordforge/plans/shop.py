"""Runnable shop jobs, each a function of ``(spark, tables_folder)``.

The folder holds one ``<table>.parquet`` per raw shop table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordforge.plans import commerce_reports as R
from recordforge.plans.tables import raw


def run_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return R.monthly_sales(raw(spark, folder, "shop_orders"))


def run_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    return R.order_summary(raw(spark, folder, "shop_orders"), raw(spark, folder, "customers"))


def run_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    return R.product_sales(raw(spark, folder, "order_items"), raw(spark, folder, "products"))


def run_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_products(raw(spark, folder, "order_items"), raw(spark, folder, "products"), 3)


def run_customer_total_spend(spark: SparkSession, folder: str) -> DataFrame:
    return R.customer_total_spend(raw(spark, folder, "customers"), raw(spark, folder, "shop_orders"))


def run_customer_spend_rank(spark: SparkSession, folder: str) -> DataFrame:
    return R.customer_spend_rank(raw(spark, folder, "shop_orders"))


def run_daily_sales_running(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_sales_running(raw(spark, folder, "shop_orders"))


def run_high_value_orders(spark: SparkSession, folder: str) -> DataFrame:
    return R.high_value_orders(raw(spark, folder, "shop_orders"), 1000)


def run_customers_without_orders(spark: SparkSession, folder: str) -> DataFrame:
    return R.customers_without_orders(raw(spark, folder, "customers"), raw(spark, folder, "shop_orders"))

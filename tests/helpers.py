"""Small builders for hand-made test tables."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from recordforge import schemas as S


def table(spark: SparkSession, schema, data: list[tuple]) -> DataFrame:
    return spark.createDataFrame(data, schema)


def d(x: str) -> Decimal:
    return Decimal(x)


def ts(s: str) -> datetime:
    return datetime.fromisoformat(s)


def day(s: str) -> date:
    return date.fromisoformat(s)


def customers(spark, data):
    return table(spark, S.CUSTOMERS, data)


def products(spark, data):
    return table(spark, S.PRODUCTS, data)


def orders(spark, data):
    return table(spark, S.SHOP_ORDERS, data)


def items(spark, data):
    return table(spark, S.ORDER_ITEMS, data)


def rows(df) -> list[tuple]:
    """Collected rows as sorted tuples (order-insensitive comparison)."""
    return sorted((tuple(r) for r in df.collect()), key=repr)

"""Typed access to the raw tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordforge import schemas as S
from recordforge.sources import read_table, table_path

RAW_SCHEMAS = {
    "customers": S.CUSTOMERS,
    "products": S.PRODUCTS,
    "shop_orders": S.SHOP_ORDERS,
    "order_items": S.ORDER_ITEMS,
    "payments": S.PAYMENTS,
    "departments": S.DEPARTMENTS,
    "doctors": S.DOCTORS,
    "patients": S.PATIENTS,
    "appointments": S.APPOINTMENTS,
    "treatments": S.TREATMENTS,
    "patient_treatments": S.PATIENT_TREATMENTS,
    "billing": S.BILLING,
    "categories": S.CATEGORIES,
    "employees": S.STAFF,
    "employee_projects": S.ASSIGNMENTS,
    "issued_books": S.ISSUED_BOOKS,
}


def raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``folder`` with its declared schema."""
    return read_table(spark, table_path(folder, name), RAW_SCHEMAS[name])


# Tables in which rows sharing this key are copies of one another (a re-sent
# batch), so de-duplicating on the key equals de-duplicating whole rows.
COPIES_SHARE = {
    "order_items": "order_item_id",
    "payments": "payment_id",
    "appointments": "appointment_id",
    "patient_treatments": "pt_id",
    "employee_projects": "emp_proj_id",
    "issued_books": "issue_id",
}

"""Each shop and hospital job equals its DuckDB statement on the smallest folder and the odd one."""

from __future__ import annotations

import glob
import os
from decimal import Decimal

import duckdb
import pytest

from recordforge.plans import commerce_reports as CR
from recordforge.plans import hospital as H
from recordforge.plans import hospital_changes as HC
from recordforge.plans import hospital_reports as HR
from recordforge.plans import reconciliation as RC
from recordforge.plans import shop as SH
from recordforge.plans import shop_changes as SC
from recordforge.plans import shop_statement as SS
from recordforge.plans import streams as ST
from recordforge.plans import validation as V
from recordforge.plans import validation_sql as VS

CASES = [
    (SH.run_monthly_sales, CR.MONTHLY_SALES_SQL),
    (SH.run_order_summary, CR.ORDER_SUMMARY_SQL),
    (SH.run_product_sales, CR.PRODUCT_SALES_SQL),
    (SH.run_top_products, CR.TOP_PRODUCTS_SQL),
    (SH.run_customer_total_spend, CR.CUSTOMER_TOTAL_SPEND_SQL),
    (SH.run_customer_spend_rank, CR.CUSTOMER_SPEND_RANK_SQL),
    (SH.run_daily_sales_running, CR.DAILY_SALES_RUNNING_SQL),
    (SH.run_high_value_orders, CR.HIGH_VALUE_ORDERS_SQL),
    (SH.run_customers_without_orders, CR.CUSTOMERS_WITHOUT_ORDERS_SQL),
    (H.run_appointment_summary, HR.APPOINTMENT_SUMMARY_SQL),
    (H.run_department_salary_report, HR.DEPARTMENT_SALARY_REPORT_SQL),
    (H.run_patient_history, HR.PATIENT_HISTORY_SQL),
    (H.run_doctor_revenue, HR.DOCTOR_REVENUE_SQL),
    (H.run_doctor_salary_rank, HR.DOCTOR_SALARY_RANK_SQL),
    (H.run_running_revenue, HR.RUNNING_REVENUE_SQL),
    (H.run_high_value_bills, HR.HIGH_VALUE_BILLS_SQL),
    (H.run_top_earning_doctor, HR.TOP_EARNING_DOCTOR_SQL),
    (H.run_patients_without_appointments, HR.PATIENTS_WITHOUT_APPOINTMENTS_SQL),
    (H.run_monthly_billing, HR.MONTHLY_BILLING_SQL),
    (V.run_validate_customers, VS.VALIDATE_CUSTOMERS_SQL),
    (V.run_validate_products, VS.VALIDATE_PRODUCTS_SQL),
    (V.run_validate_shop_orders, VS.VALIDATE_SHOP_ORDERS_SQL),
    (V.run_validate_order_items, VS.VALIDATE_ORDER_ITEMS_SQL),
    (V.run_validate_payments, VS.VALIDATE_PAYMENTS_SQL),
    (V.run_validate_treatments, VS.VALIDATE_TREATMENTS_SQL),
    (V.run_validate_doctors, VS.VALIDATE_DOCTORS_SQL),
    (V.run_validate_patients, VS.VALIDATE_PATIENTS_SQL),
    (V.run_validate_appointments, VS.VALIDATE_APPOINTMENTS_SQL),
    (V.run_validate_patient_treatments, VS.VALIDATE_PATIENT_TREATMENTS_SQL),
    (V.run_validate_billing, VS.VALIDATE_BILLING_SQL),
    (V.run_load_shop_tables, VS.LOAD_SHOP_TABLES_SQL),
    (V.run_load_hospital_tables, VS.LOAD_HOSPITAL_TABLES_SQL),
    (SS.run_shop_month_report, SS.SHOP_MONTH_REPORT_SQL),
    (SC.run_update_order_totals, SC.UPDATE_ORDER_TOTALS_SQL),
    (SC.run_apply_order_lines, SC.APPLY_ORDER_LINES_SQL),
    (HC.run_apply_treatment_lines, HC.APPLY_TREATMENT_LINES_SQL),
    (SC.run_reduce_stock, SC.REDUCE_STOCK_SQL),
    (HC.run_update_bill_totals, HC.UPDATE_BILL_TOTALS_SQL),
    (HC.run_cluster_hospital_tables, HC.CLUSTER_HOSPITAL_TABLES_SQL),
    (ST.run_stream_order_totals, ST.STREAM_ORDER_TOTALS_SQL),
    (ST.run_stream_stock, ST.STREAM_STOCK_SQL),
    (ST.run_stream_bill_totals, ST.STREAM_BILL_TOTALS_SQL),
    (ST.run_stream_completed_visit_bills, ST.STREAM_COMPLETED_VISIT_BILLS_SQL),
    (RC.run_order_total_drift, RC.ORDER_TOTAL_DRIFT_SQL),
    (RC.run_payment_balance, RC.PAYMENT_BALANCE_SQL),
    (RC.run_bill_total_drift, RC.BILL_TOTAL_DRIFT_SQL),
]


# A NULL patient on any visit empties the first; the doctors here break no rule.
MAY_BE_EMPTY = {"run_patients_without_appointments", "run_validate_doctors"}


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize()
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _canon(rs):
    return sorted((tuple(_norm(x) for x in r) for r in rs), key=repr)


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for f in glob.glob(f"{folder}/*.parquet"):
        con.sql(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, data_dir, folder, job, sql):
    path = f"{data_dir}/{folder}"
    got = [tuple(r) for r in job(spark, path).collect()]
    want = _duck(path).sql(sql).fetchall()
    if job.__name__ not in MAY_BE_EMPTY:
        assert got, "expected a non-empty result"
    assert _canon(got) == _canon(want)

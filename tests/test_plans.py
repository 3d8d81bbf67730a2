"""Plan checks: no row-at-a-time Python, no nested-loop joins, windows split, scans pruned."""

from __future__ import annotations

import re

import pytest

from recordforge.plans import hospital as H
from recordforge.plans import shop as SH
from recordforge.plans import shop_changes as SC
from recordforge.plans import streams as ST
from recordforge.plans import validation as V

JOBS = [
    SH.run_monthly_sales, SH.run_order_summary, SH.run_product_sales, SH.run_top_products,
    SH.run_customer_total_spend, SH.run_customer_spend_rank, SH.run_daily_sales_running,
    SH.run_high_value_orders, SH.run_customers_without_orders, H.run_appointment_summary,
    H.run_department_salary_report, H.run_patient_history, H.run_doctor_revenue, H.run_doctor_salary_rank,
    H.run_running_revenue, H.run_high_value_bills, H.run_top_earning_doctor,
    H.run_patients_without_appointments, H.run_monthly_billing, SC.run_update_order_totals,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_row_python_and_no_nested_loop_join(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


@pytest.mark.parametrize("job", [SH.run_customer_spend_rank, H.run_running_revenue, H.run_doctor_salary_rank])
def test_order_dependent_windows_are_partitioned_by_bucket(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("_bucket" in w for w in windows if "spending_rank" in w or "running" in w
                            or "salary_rank" in w)


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, data_dir):
    plan = _plan(SH.run_high_value_orders(spark, f"{data_dir}/sf0.001"))
    assert re.findall(r"ReadSchema: struct<[^>]*>", plan) == [
        "ReadSchema: struct<order_id:bigint,total_amount:decimal(12,2)>"]
    assert "GreaterThan(total_amount,1000.00)" in plan
    sales = _plan(SH.run_product_sales(spark, f"{data_dir}/sf0.001"))
    assert sorted(re.findall(r"ReadSchema: struct<[^>]*>", sales)) == [
        "ReadSchema: struct<order_item_id:bigint,product_id:bigint,quantity:int>",
        "ReadSchema: struct<product_id:bigint,product_name:string>",
    ]


def test_high_value_orders_has_no_shuffle(spark, data_dir):
    assert "Exchange" not in _plan(SH.run_high_value_orders(spark, f"{data_dir}/sf0.001"))


def test_validation_uses_only_arrow_python(spark, data_dir):
    plan = _plan(V.run_validate_products(spark, f"{data_dir}/sf0.001"))
    assert "BatchEvalPython" not in plan


def test_stream_job_plans_without_row_python(spark, data_dir, tmp_path):
    df = ST.stream_order_totals(spark, f"{data_dir}/sf0.001/order_items.parquet", str(tmp_path / "o"))
    assert "BatchEvalPython" not in _plan(df)

"""Runnable hospital jobs, each a function of ``(spark, tables_folder)``.

The folder holds one ``<table>.parquet`` per raw hospital table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordforge.plans import hospital_reports as R
from recordforge.plans.tables import raw


def run_appointment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return R.appointment_summary(
        raw(spark, folder, "appointments"), raw(spark, folder, "patients"),
        raw(spark, folder, "doctors"), raw(spark, folder, "billing"),
    )


def run_department_salary_report(spark: SparkSession, folder: str) -> DataFrame:
    return R.department_salary_report(raw(spark, folder, "departments"), raw(spark, folder, "doctors"))


def run_patient_history(spark: SparkSession, folder: str) -> DataFrame:
    return R.patient_history(
        raw(spark, folder, "appointments"), raw(spark, folder, "doctors"),
        raw(spark, folder, "billing"), raw(spark, folder, "patients"),
    )


def run_doctor_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return R.doctor_revenue(
        raw(spark, folder, "doctors"), raw(spark, folder, "appointments"), raw(spark, folder, "billing")
    )


def run_doctor_salary_rank(spark: SparkSession, folder: str) -> DataFrame:
    return R.doctor_salary_rank(raw(spark, folder, "doctors"))


def run_running_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return R.running_revenue(raw(spark, folder, "billing"))


def run_high_value_bills(spark: SparkSession, folder: str) -> DataFrame:
    return R.high_value_bills(raw(spark, folder, "billing"), 500)


def run_top_earning_doctor(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_earning_doctor(raw(spark, folder, "doctors"))


def run_patients_without_appointments(spark: SparkSession, folder: str) -> DataFrame:
    return R.patients_without_appointments(raw(spark, folder, "patients"), raw(spark, folder, "appointments"))


def run_monthly_billing(spark: SparkSession, folder: str) -> DataFrame:
    return R.monthly_billing(raw(spark, folder, "appointments"), raw(spark, folder, "billing"))

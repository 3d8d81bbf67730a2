"""Hospital reports: visits, billing, doctor pay and revenue.

Billing totals count whatever the payment status. Appointment rows that are
exact copies are read once; since rows sharing an appointment id are copies,
only the columns a report needs are read and de-duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordforge.functions import mean_half_up, month_label
from recordforge.operators.ordering import rank_by_key, running_sum_within, top_k
from recordforge.operators.relational import not_in
from recordforge.sources import distinct_rows


def appointment_summary(
    appointments: DataFrame, patients: DataFrame, doctors: DataFrame, billing: DataFrame
) -> DataFrame:
    """Visits with patient and doctor names (both required) and any bill amounts."""
    visits = distinct_rows(appointments, ["patient_id", "doctor_id", "status"], "appointment_id")
    pats = patients.select("patient_id", F.col("full_name").alias("patient_name"))
    docs = doctors.select("doctor_id", F.col("full_name").alias("doctor_name"))
    bills = billing.select("appointment_id", "total_amount")
    return (
        visits.join(pats, "patient_id", "inner")
        .join(docs, "doctor_id", "inner")
        .join(bills, "appointment_id", "left")
        .select("appointment_id", "patient_name", "doctor_name", "status", "total_amount")
    )


def department_salary_report(departments: DataFrame, doctors: DataFrame) -> DataFrame:
    """Doctors per department and their mean salary; empty departments give 0 and NULL.

    Doctors are aggregated per department before the join, so the join sees
    one row per department whatever the number of doctors.
    """
    per_dept = doctors.groupBy("department_id").agg(
        F.count("doctor_id").alias("_n"), mean_half_up("salary").alias("_avg")
    )
    return departments.join(per_dept, "department_id", "left").select(
        "department_name",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("total_doctors"),
        F.col("_avg").cast("decimal(16,2)").alias("avg_salary"),
    )


def patient_history(
    appointments: DataFrame, doctors: DataFrame, billing: DataFrame, patients: DataFrame
) -> DataFrame:
    """For every patient id in ``patients``: visits with doctor, status and bill amounts."""
    visits = distinct_rows(
        appointments, ["patient_id", "doctor_id", "appointment_date", "status"], "appointment_id"
    ).join(patients.select("patient_id"), "patient_id", "left_semi")
    docs = doctors.select("doctor_id", F.col("full_name").alias("doctor"))
    return (
        visits.join(docs, "doctor_id", "inner")
        .join(billing.select("appointment_id", "total_amount"), "appointment_id", "left")
        .select("patient_id", "appointment_date", "doctor", "status", "total_amount")
    )


def doctor_revenue(doctors: DataFrame, appointments: DataFrame, billing: DataFrame) -> DataFrame:
    """Billed revenue per doctor over every bill of their visits; 0.00 when none."""
    visit_doctor = distinct_rows(appointments, ["doctor_id"], "appointment_id")
    per_doctor = (
        billing.select("appointment_id", "total_amount")
        .join(visit_doctor, "appointment_id", "inner")
        .groupBy("doctor_id")
        .agg(F.sum("total_amount").alias("_rev"))
    )
    return doctors.select("doctor_id").join(per_doctor, "doctor_id", "left").select(
        "doctor_id", F.coalesce("_rev", F.lit(0)).cast("decimal(22,2)").alias("revenue")
    )


def doctor_salary_rank(doctors: DataFrame) -> DataFrame:
    """Rank by salary within department, highest first; NULL salaries share the last rank."""
    return rank_by_key(
        doctors.select("doctor_id", "department_id", "full_name", "salary"),
        ["department_id"],
        "salary",
        F.col("salary").desc_nulls_last(),
        "salary_rank",
    )


def running_revenue(billing: DataFrame) -> DataFrame:
    """Cumulative billed revenue in appointment-id order; equal ids share a value."""
    return running_sum_within(
        billing.select("bill_id", "appointment_id", "total_amount"),
        [],
        [F.col("appointment_id").asc_nulls_first()],
        "total_amount",
        "running_revenue",
    )


def high_value_bills(billing: DataFrame, over: float = 500) -> DataFrame:
    """Bills strictly above ``over``."""
    return billing.where(F.col("total_amount") > F.lit(over)).select("bill_id", "total_amount")


def top_earning_doctor(doctors: DataFrame) -> DataFrame:
    """The doctor with the highest salary; NULL lowest; lowest id wins ties."""
    return top_k(
        doctors.select("doctor_id", "full_name", "salary"),
        [F.col("salary").desc_nulls_last(), F.col("doctor_id").asc()],
        1,
    ).select("doctor_id", "full_name")


def patients_without_appointments(patients: DataFrame, appointments: DataFrame) -> DataFrame:
    """Patients never booked, under ``NOT IN`` semantics: a visit with no patient empties it."""
    return not_in(patients, appointments, "patient_id", "patient_id").select("patient_id", "full_name")


def monthly_billing(appointments: DataFrame, billing: DataFrame) -> DataFrame:
    """Billed revenue per month of the visit date, NULL month first."""
    visit_month = distinct_rows(appointments, ["appointment_date"], "appointment_id")
    return (
        billing.select("appointment_id", "total_amount")
        .join(visit_month, "appointment_id", "inner")
        .groupBy(month_label("appointment_date").alias("month"))
        .agg(F.sum("total_amount").alias("revenue"))
        .orderBy(F.col("month").asc_nulls_first())
    )


APPOINTMENT_SUMMARY_SQL = """
SELECT a.appointment_id, p.full_name AS patient_name, d.full_name AS doctor_name, a.status, b.total_amount
FROM (SELECT DISTINCT * FROM appointments) a
JOIN patients p ON a.patient_id = p.patient_id
JOIN doctors d ON a.doctor_id = d.doctor_id
LEFT JOIN billing b ON b.appointment_id = a.appointment_id
"""

DEPARTMENT_SALARY_REPORT_SQL = """
WITH g AS (
  SELECT department_id, count(doctor_id) AS n_doc, count(salary) AS n,
         sum(CAST(salary * 100 AS HUGEINT)) AS s
  FROM doctors GROUP BY department_id
)
SELECT dp.department_name, CAST(coalesce(g.n_doc, 0) AS BIGINT) AS total_doctors,
       CAST(CASE WHEN coalesce(g.n, 0) = 0 THEN NULL
                 ELSE sign(g.s) * ((2 * abs(g.s) + g.n) // (2 * g.n)) / 100 END AS DECIMAL(16,2)) AS avg_salary
FROM departments dp LEFT JOIN g ON g.department_id = dp.department_id
"""

PATIENT_HISTORY_SQL = """
SELECT a.patient_id, a.appointment_date, d.full_name AS doctor, a.status, b.total_amount
FROM (SELECT DISTINCT * FROM appointments) a
JOIN doctors d ON a.doctor_id = d.doctor_id
LEFT JOIN billing b ON b.appointment_id = a.appointment_id
WHERE a.patient_id IN (SELECT patient_id FROM patients)
"""

DOCTOR_REVENUE_SQL = """
WITH v AS (SELECT appointment_id, doctor_id FROM (SELECT DISTINCT * FROM appointments)),
r AS (SELECT v.doctor_id, sum(b.total_amount) AS rev
      FROM billing b JOIN v ON b.appointment_id = v.appointment_id GROUP BY v.doctor_id)
SELECT d.doctor_id, CAST(coalesce(r.rev, 0) AS DECIMAL(22,2)) AS revenue
FROM doctors d LEFT JOIN r ON r.doctor_id = d.doctor_id
"""

DOCTOR_SALARY_RANK_SQL = """
SELECT doctor_id, department_id, full_name, salary,
       CAST(rank() OVER (PARTITION BY department_id ORDER BY salary DESC NULLS LAST) AS BIGINT) AS salary_rank
FROM doctors
"""

RUNNING_REVENUE_SQL = """
SELECT bill_id, appointment_id, total_amount,
       sum(total_amount) OVER (ORDER BY appointment_id NULLS FIRST
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_revenue
FROM billing
"""

HIGH_VALUE_BILLS_SQL = "SELECT bill_id, total_amount FROM billing WHERE total_amount > 500"

TOP_EARNING_DOCTOR_SQL = """
SELECT doctor_id, full_name FROM doctors ORDER BY salary DESC NULLS LAST, doctor_id LIMIT 1
"""

PATIENTS_WITHOUT_APPOINTMENTS_SQL = """
SELECT patient_id, full_name FROM patients
WHERE patient_id NOT IN (SELECT patient_id FROM appointments)
"""

MONTHLY_BILLING_SQL = """
SELECT strftime(a.appointment_date, '%Y-%m') AS month, sum(b.total_amount) AS revenue
FROM billing b JOIN (SELECT DISTINCT * FROM appointments) a
  ON b.appointment_id = a.appointment_id
GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

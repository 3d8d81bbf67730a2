"""Workforce domain: pay rules, raises and staff reports.

Tables: ``departments(department_id, department_name)``,
``employees(employee_id, name, salary, department_id, manager_id)``,
``projects(project_id, project_name, end_date, budget)`` and
``employee_projects(employee_id, project_id, role, assigned_date)``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordforge.functions import mean_half_up
from recordforge.operators.hierarchy import parent_links, sums_with_below
from recordforge.operators.ordering import rank_by_key, running_sum_by_key, top_k
from recordforge.plans.jobs import write_outputs
from recordforge.plans.tables import raw

# Functions of this module run on executors; ship them by value so the
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NEGATIVE_SALARY = "Salary cannot be negative"
SALARY_DECREASE = "Salary decrease not allowed"
MISSING_SALARY = "null:salary"


# ------------------------------------------------------------- pay rules
def check_salary(new_employees: DataFrame) -> DataFrame:
    """Per new employee: accepted unless salary < 0 (zero is allowed); NULL passes."""
    bad = F.coalesce(F.col("salary") < 0, F.lit(False))
    return new_employees.select(
        "employee_id", (~bad).alias("accepted"), F.when(bad, F.lit(NEGATIVE_SALARY)).alias("reason")
    )


def prevent_salary_drop(employees: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply salary updates ``(employee_id, new_salary)``; refuse any that lowers a salary or clears it.

    Returns one row per employee with the stored salary after the batch. Employees without an update
    keep their salary and count as accepted.
    """
    joined = employees.join(updates.select("employee_id", "new_salary", F.lit(True).alias("_sent")), "employee_id", "left")
    reason = F.when(F.col("_sent") & F.col("new_salary").isNull(), F.lit(MISSING_SALARY)).when(
        F.col("new_salary") < F.col("salary"), F.lit(SALARY_DECREASE)
    )
    stored = F.when(reason.isNull(), F.coalesce("new_salary", "salary")).otherwise(F.col("salary"))
    return joined.select("employee_id", reason.isNull().alias("accepted"), reason.alias("reason"), stored.cast("decimal(10,2)").alias("salary"))


MAX_SALARY_CENTS = 10**10 - 1  # decimal(10,2)


def _raise_fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compound raises per employee in seq order, in integer cents.

    ``candidate = round_half_away(salary * (100 + percent) / 100)``, with
    ``percent`` given in hundredths; a raise whose candidate is below the salary,
    or too large for the salary column, is refused and the salary stays.
    Batches arrive sorted by (employee_id, seq); the running state crosses
    batch boundaries and a row is emitted whenever an employee ends.
    """
    out_ids: list[int] = []
    out_cents: list[int] = []
    out_ok: list[int] = []
    out_bad: list[int] = []
    current = None
    cents = ok = bad = 0

    def flush() -> None:
        if current is not None:
            out_ids.append(current)
            out_cents.append(cents)
            out_ok.append(ok)
            out_bad.append(bad)

    for pdf in batches:
        ids = pdf["employee_id"].to_numpy()
        start = pdf["_cents"].to_numpy()
        pct = pdf["percent"].to_numpy()
        for i in range(len(pdf)):
            if ids[i] != current:
                flush()
                current, cents, ok, bad = int(ids[i]), int(start[i]), 0, 0
            num = cents * (100_00 + int(pct[i]))
            cand = (abs(num) + 50_00) // 100_00 * (1 if num >= 0 else -1)
            if cand < cents or cand > MAX_SALARY_CENTS:
                bad += 1
            else:
                cents, ok = cand, ok + 1
        if len(out_ids) > 10000:
            yield _raise_rows(out_ids, out_cents, out_ok, out_bad)
            out_ids, out_cents, out_ok, out_bad = [], [], [], []
    flush()
    if out_ids:
        yield _raise_rows(out_ids, out_cents, out_ok, out_bad)


def _raise_rows(ids: list[int], cents: list[int], ok: list[int], bad: list[int]) -> pd.DataFrame:
    return pd.DataFrame({
        "employee_id": np.array(ids, dtype=np.int64),
        "_cents": np.array(cents, dtype=np.int64),
        "raises_applied": np.array(ok, dtype=np.int64),
        "raises_rejected": np.array(bad, dtype=np.int64),
    })


def increase_salaries(employees: DataFrame, raises: DataFrame) -> DataFrame:
    """Apply raises ``(seq, employee_id, percent)`` in seq order, compounding per step.

    Each step rounds to cents half away from zero and is refused when it
    would lower the salary or outgrow its decimal(10,2). Raises for unknown employees do nothing.
    As salaries never fall, a raise of nothing is always applied, and one that the first salary refuses is
    always refused (a cut of under half a cent isn't); those are only counted. For the others, the fold
    streams each partition sorted by (employee, seq) through Arrow batches,
    so memory stays bounded however many raises one employee gets.
    """
    steps = raises.join(
        employees.select("employee_id", (F.col("salary") * 100).cast("bigint").alias("_cents")),
        "employee_id", "inner",
    ).where(F.col("_cents").isNotNull() & F.col("percent").isNotNull())
    schema = T.StructType([
        T.StructField("employee_id", T.LongType()), T.StructField("_cents", T.LongType()),
        T.StructField("raises_applied", T.LongType()), T.StructField("raises_rejected", T.LongType()),
    ])
    steps = steps.select("employee_id", "seq", "_cents", F.round(F.col("percent") * 100).cast("bigint").alias("percent"))
    change = F.col("_cents").cast("decimal(12,0)") * F.col("percent").cast("decimal(19,0)")  # in hundredths of a percent of a cent
    outgrown = (change > 0) & (F.col("_cents") * 10_000 + change >= MAX_SALARY_CENTS * 10_000 + 5_000)
    refused = (F.col("_cents") >= 0) & ((change < -5_000) | outgrown)
    steps = steps.withColumn("_sure", F.when(F.col("percent") == 0, True).when(refused, False))
    counted = steps.where("_sure IS NOT NULL").groupBy("employee_id").agg(
        F.count_if("_sure").alias("_applied"), F.count_if(~F.col("_sure")).alias("_rejected")
    )
    folded = (
        steps.where("_sure IS NULL").drop("_sure")
        .repartition(F.col("employee_id"))
        .sortWithinPartitions("employee_id", "seq")
        .mapInPandas(_raise_fold, schema)
    )
    return employees.select("employee_id", "salary").join(folded, "employee_id", "left").join(counted, "employee_id", "left").select(
        "employee_id",
        F.coalesce((F.col("_cents").cast("decimal(20,0)") / 100), F.col("salary")).cast("decimal(10,2)").alias("salary"),
        *((F.coalesce(f"raises_{c}", F.lit(0)) + F.coalesce(f"_{c}", F.lit(0))).alias(f"raises_{c}") for c in ("applied", "rejected")),
    )


# --------------------------------------------------------------- reports
def employee_details(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Every employee with department name and manager name (either may be NULL)."""
    managers = employees.select(F.col("employee_id").alias("manager_id"), F.col("name").alias("manager_name"))
    return (
        employees.join(departments.select("department_id", "department_name"), "department_id", "left")
        .join(managers, "manager_id", "left")
        .select("employee_id", "name", "salary", "department_name", "manager_name")
    )


def department_salary_summary(departments: DataFrame, employees: DataFrame) -> DataFrame:
    """Per department: head count, mean salary (half away from zero) and highest salary."""
    per = employees.where(F.col("department_id").isNotNull()).groupBy("department_id").agg(
        F.count("employee_id").alias("_n"), mean_half_up("salary").alias("_avg"), F.max("salary").alias("_max")
    )
    return departments.join(per, "department_id", "left").select(
        "department_name",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("total_employees"),
        F.col("_avg").cast("decimal(14,2)").alias("avg_salary"),
        F.col("_max").cast("decimal(10,2)").alias("highest_salary"),
    )


def top_paying_department(departments: DataFrame, employees: DataFrame) -> DataFrame:
    """The department with the highest rounded mean salary; NULL last, ties by name."""
    return top_k(
        department_salary_summary(departments, employees),
        [F.col("avg_salary").desc_nulls_last(), F.col("department_name").asc()], 1,
    ).select("department_name", "avg_salary")


def employee_projects_of(employees: DataFrame, assignments: DataFrame, projects: DataFrame) -> DataFrame:
    """For every employee, their assignments to existing projects."""
    return (
        assignments.join(employees.select("employee_id"), "employee_id", "left_semi")
        .join(projects.select("project_id", "project_name"), "project_id", "inner")
        .select("employee_id", "project_id", "project_name", "role", "assigned_date")
    )


def employee_salary_rank(employees: DataFrame) -> DataFrame:
    """Rank by salary within department, highest first; NULL department is one partition."""
    return rank_by_key(
        employees.select("employee_id", "department_id", "name", "salary"),
        ["department_id"], "salary", F.col("salary").desc_nulls_last(), "salary_rank",
    )


def cumulative_salary(employees: DataFrame) -> DataFrame:
    """Running payroll per department from the top earner down; equal salaries share a total."""
    out = running_sum_by_key(
        employees.select("employee_id", "department_id", "name", "salary"),
        ["department_id"], "salary", F.col("salary").desc_nulls_last(), "salary", "cumulative_salary",
    )
    return out.withColumn("cumulative_salary", F.col("cumulative_salary").cast("decimal(20,2)"))


def manager_teams(employees: DataFrame) -> DataFrame:
    """Size and payroll of everyone below each employee, at any depth.

    Employees who name each other as manager, directly or through others, are in each other's teams; nobody is in their own.
    """
    pay = F.coalesce("salary", F.lit(0)).cast("decimal(22,2)")
    staff = employees.select("employee_id", "manager_id", pay.alias("team_payroll"), F.lit(1).cast("bigint").alias("team_size"))
    totals = sums_with_below(parent_links(staff, "employee_id", "manager_id"), staff.withColumnRenamed("employee_id", "node"), ["team_size", "team_payroll"])
    direct = staff.where("manager_id != employee_id").groupBy(F.col("manager_id").alias("employee_id")).agg(F.count("*").alias("direct_reports"))
    own = staff.select("employee_id", F.col("team_payroll").alias("own_pay"))
    return own.join(totals.withColumnRenamed("node", "employee_id"), "employee_id").join(direct, "employee_id", "left").select(
        "employee_id", F.coalesce("direct_reports", F.lit(0)).alias("direct_reports"), (F.col("team_size") - 1).alias("team_size"),
        (F.col("team_payroll") - F.col("own_pay")).cast("decimal(22,2)").alias("team_payroll"),
    )


def run_manager_teams(spark: SparkSession, folder: str) -> DataFrame:
    return manager_teams(raw(spark, folder, "employees"))


MANAGER_TEAMS_SQL = """
WITH RECURSIVE team(boss, employee_id) AS (
  SELECT manager_id, employee_id FROM employees WHERE manager_id IN (SELECT employee_id FROM employees)
  UNION
  SELECT t.boss, e.employee_id FROM team t JOIN employees e ON e.manager_id = t.employee_id
)
SELECT m.employee_id, (SELECT count(*) FROM employees d WHERE d.manager_id = m.employee_id AND d.employee_id <> m.employee_id) AS direct_reports,
       count(e.employee_id) AS team_size, CAST(coalesce(sum(e.salary), 0) AS DECIMAL(22,2)) AS team_payroll
FROM employees m LEFT JOIN team t ON t.boss = m.employee_id AND t.employee_id <> m.employee_id
LEFT JOIN employees e ON e.employee_id = t.employee_id
GROUP BY m.employee_id
"""


def employees_without_projects(employees: DataFrame, assignments: DataFrame) -> DataFrame:
    """Employees with no assignment row, plus one row per assignment with a NULL project.

    Written as a left join and a NULL test on the assignment's project, so an
    assignment without a project also lists its employee.
    """
    a = assignments.select("employee_id", F.col("project_id").alias("_project"), F.lit(True).alias("_has"))
    return employees.join(a, "employee_id", "left").where(F.col("_project").isNull()).select("employee_id", "name")


def ongoing_projects(projects: DataFrame) -> DataFrame:
    """Projects with no end date (a future end date does not count)."""
    return projects.where(F.col("end_date").isNull()).select("project_id", "project_name", "budget")


# ------------------------------------------------------------------- jobs
def run_check_salary(spark: SparkSession, new_employees: DataFrame, out: str) -> DataFrame:
    """Write accepted new employees and rejected rows with reasons; report outcomes."""
    outcomes = check_salary(new_employees)
    keyed = new_employees.join(outcomes, "employee_id")
    return write_outputs(spark, out, {
        "outcomes": outcomes,
        "employees": keyed.where(F.col("accepted")).drop("accepted", "reason"),
        "rejected": keyed.where(~F.col("accepted")),
    }, "outcomes")


def run_prevent_salary_drop(spark: SparkSession, employees: DataFrame, updates: DataFrame, out: str) -> DataFrame:
    """Write employees with accepted updates and the refused updates; report per employee."""
    res = prevent_salary_drop(employees, updates)
    report = write_outputs(spark, out, {"outcomes": res}, "outcomes")
    stored = employees.drop("salary").join(report.select("employee_id", "salary"), "employee_id")
    write_outputs(spark, out, {
        "employees": stored.select(*employees.columns),
        "rejected": report.where(~F.col("accepted")).join(updates, "employee_id"),
    }, "employees")
    return report


def run_increase_salaries(spark: SparkSession, employees: DataFrame, raises: DataFrame, out: str) -> DataFrame:
    """Write employees with their final salaries; report salary and raise counts per employee."""
    report = write_outputs(spark, out, {"report": increase_salaries(employees, raises)}, "report")
    stored = employees.drop("salary").join(report.select("employee_id", "salary"), "employee_id")
    write_outputs(spark, out, {"employees": stored.select(*employees.columns)}, "employees")
    return report

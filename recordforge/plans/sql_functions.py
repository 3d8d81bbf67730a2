"""Named views, reports and SQL functions, for callers who prefer Spark SQL.

``register_views`` names the tables of a folder (shop and hospital) so that
SQL can read them; ``register_functions`` then defines lookups as temporary
SQL functions. ``register_reports`` names whole reports over tables that the load jobs have accepted. Scalar functions plan as an aggregate joined to the caller's
rows; table functions are parameterised reports. Parameters carry a ``p_``
prefix so they never resolve to a column of the same name.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from recordforge.plans import commerce_reports, education, hospital_reports, library, workforce
from recordforge.plans.tables import raw
from recordforge.schemas import HOSPITAL_TABLES, SHOP_TABLES
from recordforge.sources import named_view

PREFIX = "rf_"

FUNCTIONS = {
    # Total spent by one customer over every order status; 0.00 when none.
    "customer_total_spend": """
        (p_customer_id BIGINT) RETURNS DECIMAL(22,2)
        RETURN SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2))
               FROM {p}shop_orders WHERE customer_id = p_customer_id""",
    # Billed revenue of one doctor over every bill of their visits; 0.00 when none.
    "doctor_revenue": """
        (p_doctor_id BIGINT) RETURNS DECIMAL(22,2)
        RETURN SELECT CAST(coalesce(sum(b.total_amount), 0) AS DECIMAL(22,2))
               FROM {p}billing b
               JOIN (SELECT DISTINCT appointment_id, doctor_id FROM {p}appointments) a
                 ON a.appointment_id = b.appointment_id
               WHERE a.doctor_id = p_doctor_id""",
    # One patient's visits with doctor, status and any bill amount.
    "patient_history": """
        (p_patient_id BIGINT)
        RETURNS TABLE (appointment_date TIMESTAMP_NTZ, doctor STRING, status STRING, total_amount DECIMAL(12,2))
        RETURN SELECT a.appointment_date, d.full_name, a.status, b.total_amount
               FROM (SELECT DISTINCT * FROM {p}appointments) a
               JOIN {p}doctors d ON d.doctor_id = a.doctor_id
               LEFT JOIN {p}billing b ON b.appointment_id = a.appointment_id
               WHERE a.patient_id = p_patient_id""",
    # One customer's orders with status and stored total.
    "orders_of_customer": """
        (p_customer_id BIGINT)
        RETURNS TABLE (order_id BIGINT, order_date TIMESTAMP_NTZ, status STRING, total_amount DECIMAL(12,2))
        RETURN SELECT order_id, order_date, status, total_amount
               FROM {p}shop_orders WHERE customer_id = p_customer_id""",
}


def register_views(spark: SparkSession, folder: str, prefix: str = PREFIX) -> list[str]:
    """Name every shop and hospital table of ``folder`` as ``<prefix><table>``."""
    names = []
    for t in (*SHOP_TABLES, *HOSPITAL_TABLES):
        named_view(raw(spark, folder, t), prefix + t)
        names.append(prefix + t)
    return names


def register_functions(spark: SparkSession, prefix: str = PREFIX) -> list[str]:
    """Define the lookups as temporary SQL functions ``<prefix><name>`` over the named views."""
    names = []
    for name, body in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {prefix}{name}{body.format(p=prefix)}")
        names.append(prefix + name)
    return names


Tables = Mapping[str, DataFrame]


def report_views(shop: Tables, hospital: Tables, staff: Tables, loans: Tables, school: Tables) -> dict[str, DataFrame]:
    """The nine reports that can be read by name, each from the tables of its own domain."""
    return {
        "order_summary": commerce_reports.order_summary(shop["shop_orders"], shop["customers"]),
        "product_sales": commerce_reports.product_sales(shop["order_items"], shop["products"]),
        "employee_details": workforce.employee_details(staff["employees"], staff["departments"]),
        "department_salary_summary": workforce.department_salary_summary(staff["departments"], staff["employees"]),
        "appointment_summary": hospital_reports.appointment_summary(hospital["appointments"], hospital["patients"], hospital["doctors"], hospital["billing"]),
        "department_salary_report": hospital_reports.department_salary_report(hospital["departments"], hospital["doctors"]),
        "active_borrowed_books": library.active_borrowed_books(loans["issued_books"], loans["members"], loans["books"]),
        "late_returns": library.late_returns(loans["issued_books"], loans["members"], loans["books"]),
        "student_results": education.student_results(school["enrollments"], school["students"], school["courses"]),
    }


def report_lookups(hospital: Tables, staff: Tables, loans: Tables, school: Tables) -> dict[str, tuple[DataFrame, str]]:
    """The four reports that are asked for one id: all their rows, and the column that holds the id."""
    return {
        "employee_projects_of": (workforce.employee_projects_of(staff["employees"], staff["employee_projects"], staff["projects"]), "employee_id"),
        "patient_history": (hospital_reports.patient_history(hospital["appointments"], hospital["doctors"], hospital["billing"], hospital["patients"]), "patient_id"),
        "member_history": (library.member_history(loans["issued_books"], loans["books"], loans["members"]), "member_id"),
        "student_average": (education.student_average(school["enrollments"], school["students"]), "student_id"),
    }


def register_reports(views: Tables, lookups: Mapping[str, tuple[DataFrame, str]]) -> None:
    """Name ``views`` for SQL, and define each lookup as a table function of one id.

    ``SELECT * FROM patient_history(7)`` reads one patient's rows; ``FROM patients p, LATERAL patient_history(p.patient_id)`` calls
    the function for every row, which Spark plans as a join. A lookup has the report's columns without the id; its rows are also named
    ``all_<lookup>``.
    """
    for name, rows in views.items():
        named_view(rows, name)
    for name, (rows, key) in lookups.items():
        spark = named_view(rows, f"all_{name}").sparkSession
        fields = [f for f in rows.schema.fields if f.name != key]
        kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields)
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(p_id {rows.schema[key].dataType.simpleString()}) RETURNS TABLE ({kinds}) "
            f"RETURN SELECT {', '.join(f.name for f in fields)} FROM all_{name} WHERE {key} = p_id"
        )


def count_reports(spark: SparkSession, views: Tables, lookups: Mapping[str, tuple[DataFrame, str]], callers: Tables) -> DataFrame:
    """Rows of every registered report, read by name; a lookup is called once for each row of its ``callers``."""
    counts = [spark.sql(f"SELECT '{name}' AS report_name, 'view' AS kind, count(*) AS row_count FROM {name}") for name in views]
    for name, (_, key) in lookups.items():
        named_view(callers[name].select(key), f"callers_of_{name}")
        counts.append(spark.sql(f"SELECT '{name}', 'lookup', count(*) FROM callers_of_{name} c, LATERAL {name}(c.{key})"))
    return reduce(DataFrame.unionAll, counts)

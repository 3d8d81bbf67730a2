"""Loads of whole domains: values that don't fit their type, rules between tables, and reports by name. All rows are made up."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from helpers import customers, d, day, orders, rows, table
from recordforge import schemas as S
from recordforge.plans import commerce_reports as CR
from recordforge.plans import hospital_reports as HR
from recordforge.plans import workforce as WF
from recordforge.plans.education import assign_grade
from recordforge.plans.loading import accepted_tables, load_tables, raw_tables, rejected
from recordforge.plans.sql_functions import count_reports, register_reports
from recordforge.sources import write_table

STAFF = [
    (1, "Ann", "a@x.test", None, None, None, d("10.00"), 1, None), (2, "Bea", "Á@X.test", None, None, None, d("10.00"), 1, None),
    (3, "Cem", "c@x.test", None, None, None, d("-1.00"), 1, 3), (4, "Dan", "d@x.test", "0123456789012345", None, None, d("0.00"), None, 1),
    (5, "Eva", "e@x.test", None, None, None, d("1.00"), 9, 1), (6, "Fay", "f@x.test", None, None, None, d("1.00"), None, 3), (7, "Gil", "g@x.test", None, None, None, d("1.00"), None, 6),
    (8, "Hal", "h@x.test", None, None, None, d("1.00"), 2, 9), (9, "Ida", "i@x.test", None, None, None, d("1.00"), None, 8), (10, "Jon", "j@x.test", None, None, None, None, None, 10),
]


def test_values_that_do_not_fit_are_set_aside(spark, tmp_path):
    folder = str(tmp_path)
    spec = {name: S.SHOP_SPECS[name] for name in ("customers", "shop_orders")}
    customers(spark, [(7, "Ann Test", "ann@x.test", None, None, None)]).write.parquet(f"{folder}/customers.parquet")
    sent = [("1", "7", "2024-01-31 10:00:00", "pending", "5.005"), ("2", "7", "2024-02-30 10:00:00", None, "1"), ("3", "x7", None, "Gone", "12345678901.00"),
            ("4", None, None, None, None), ("5", "8", None, None, None)]
    table(spark, "order_id string, customer_id string, order_date string, status string, total_amount string", sent).write.parquet(f"{folder}/shop_orders.parquet")
    counts = load_tables(raw_tables(spark, folder, spec), spec, f"{folder}/out")
    assert rows(counts) == [("customers", 1, 1, 0), ("shop_orders", 5, 1, 4)]
    stored = accepted_tables(spark, f"{folder}/out", spec)["shop_orders"]
    assert stored.schema.names == S.SHOP_ORDERS.names and rows(stored.select("order_id", "status", "total_amount")) == [(1, "Pending", d("5.01"))]
    assert rows(rejected(spark, f"{folder}/out", spec["shop_orders"])) == sorted(
        [(2, "type:order_date"), (3, "type:customer_id"), (3, "type:total_amount"), (3, "enum:status"), (4, "null:customer_id"), (5, "orphan:customer_id")], key=repr)
    kept = {r["row_key"]: json.loads(r["row_json"]) for r in spark.read.parquet(f"{folder}/out/quarantine").collect()}
    assert {m["column"]: m["value"] for m in kept[3]["_misfits"]} == {"customer_id": "x7", "total_amount": "12345678901.00"} and "_misfits" not in kept[4]


def test_staff_rules_and_chains_of_managers(spark, tmp_path):
    tables = {
        "departments": table(spark, S.DEPARTMENTS, [(1, "Ops"), (2, "OPS"), (3, "x" * 101)]),
        "employees": table(spark, S.STAFF, STAFF + STAFF[:1]),
        "projects": table(spark, "project_id long, project_name string", [(1, "P"), (2, None)]),
        "employee_projects": table(spark, S.ASSIGNMENTS, [(1, 1, 1, "r", None), (2, 1, 1, None, None), (3, 2, 1, None, None), (4, None, 1, None, None), (5, None, 1, None, None), (6, 1, 2, None, None)]),
    }
    out = str(tmp_path)
    counts = load_tables(tables, S.WORKFORCE_SPECS, out, {"employees": "manager_id"})
    assert rows(counts) == sorted([("departments", 3, 1, 2), ("employees", 11, 1, 9), ("projects", 2, 1, 1), ("employee_projects", 6, 3, 3)], key=repr)
    assert rows(rejected(spark, out, S.WORKFORCE_SPECS["employees"])) == sorted([
        (2, "unique:email"), (3, "check:salary"), (4, "length:phone"), (5, "orphan:department_id"), (6, "orphan:manager_id"), (7, "orphan:manager_id"),
        (8, "orphan:department_id"), (9, "orphan:manager_id"), (10, "null:salary")], key=repr)
    assert rows(accepted_tables(spark, out, S.WORKFORCE_SPECS)["employee_projects"].select("emp_proj_id")) == [(1,), (4,), (5,)]


def test_loans_and_enrollments(spark, tmp_path):
    loans = [(1, 1, 1, day("2024-01-01"), None, day("2024-01-01"), "issued"), (2, 2, 1, None, None, None, None), (3, 1, 1, day("2024-01-02"), None, day("2024-01-01"), " Issued"),
             (4, None, None, None, None, None, "LATE"), (4, None, None, None, None, None, "LATE"), (5, 1, 1, None, None, None, "Late"), (5, 1, 1, None, None, None, "Returned")]
    library = {"members": table(spark, "member_id long, name string, email string", [(1, "A", "a@x.test"), (2, "B", "A@x.test")]),
               "books": table(spark, "book_id long, title string, available_copies int", [(1, "T", -3)]), "issued_books": table(spark, S.ISSUED_BOOKS, loans)}
    assert rows(load_tables(library, S.LIBRARY_SPECS, f"{tmp_path}/l")) == sorted([("members", 2, 1, 1), ("books", 1, 1, 0), ("issued_books", 7, 2, 4)], key=repr)
    assert rows(rejected(spark, f"{tmp_path}/l", S.LIBRARY_SPECS["issued_books"])) == sorted([(2, "orphan:member_id"), (3, "check:due_date"), (3, "enum:status"), (5, "duplicate_key")], key=repr)
    assert rows(accepted_tables(spark, f"{tmp_path}/l", S.LIBRARY_SPECS)["issued_books"].select("issue_id", "status")) == [(1, "Issued"), (4, "Late")]
    school = {"students": table(spark, "student_id long, name string, email string, dob date", [(1, "A", "a@x.test", day("2000-01-01")), (2, "B", "b@x.test", None)]),
              "courses": table(spark, S.COURSES, [(1, "C", 3), (2, "C", None)]),
              "enrollments": table(spark, S.ENROLLMENTS, [(k, s, c, m, "F", None) for k, (s, c, m) in enumerate([(1, 1, 101), (1, 1, 95), (1, 1, 50), (2, 1, 50), (1, 2, 50), (None, 1, 50)])])}
    assert rows(load_tables(school, S.EDUCATION_SPECS, f"{tmp_path}/s", finish={"enrollments": assign_grade}).where("table_name = 'enrollments'")) == [("enrollments", 6, 1, 5)]
    assert rows(accepted_tables(spark, f"{tmp_path}/s", S.EDUCATION_SPECS)["enrollments"].select("enrollment_id", "grade")) == [(1, "A+")]


def test_reports_can_be_read_and_called_by_name(spark):
    bought = table(spark, "customer_id long, item string", [(1, "Pen"), (1, "Cup"), (2, "Pen"), (None, "Lost")])
    register_reports({"all_items": bought.select("item")}, {"items_of": (bought, "customer_id")})
    assert spark.sql("SELECT * FROM all_items").count() == 4 and rows(spark.sql("SELECT * FROM items_of(1)")) == [("Cup",), ("Pen",)]
    buyers = table(spark, "customer_id long", [(1,), (2,), (3,), (None,)])
    counted = count_reports(spark, {"all_items": bought}, {"items_of": (bought, "customer_id")}, {"items_of": buyers})
    assert rows(counted) == [("all_items", "view", 4), ("items_of", "lookup", 3)]
    plan = spark.sql("SELECT * FROM callers_of_items_of c, LATERAL items_of(c.customer_id)")._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_totals_beyond_one_amount_and_salaries_that_would_be_cleared(spark):
    big = d("9999999999.99")
    spent = CR.customer_total_spend(customers(spark, [(1, "A", None, None, None, None), (2, "B", None, None, None, None)]), orders(spark, [(k, 1, None, None, big) for k in range(3)]))
    assert rows(spent) == [(1, 3 * big), (2, d("0.00"))]
    visits, bills = table(spark, S.APPOINTMENTS, [(k, 1, 5, None, None) for k in range(3)]), table(spark, S.BILLING, [(k, k, big, None) for k in range(3)])
    assert rows(HR.doctor_revenue(table(spark, S.DOCTORS, [(5, "D", None, None, None, None)]), visits, bills)) == [(5, 3 * big)]
    staff = table(spark, "employee_id long, salary decimal(10,2)", [(1, d("5.00")), (2, d("5.00")), (3, d("5.00")), (4, d("5.00"))])
    sent = table(spark, "employee_id long, new_salary decimal(10,2)", [(1, None), (2, d("4.99")), (3, d("5.00"))])
    assert rows(WF.prevent_salary_drop(staff, sent)) == [
        (1, False, "null:salary", d("5.00")), (2, False, "Salary decrease not allowed", d("5.00")), (3, True, None, d("5.00")), (4, True, None, d("5.00"))]


def test_written_tables_are_compressed_with_zstd(spark, tmp_path):
    write_table(spark.range(10), str(tmp_path / "t"))
    assert all(p.name.endswith(".zstd.parquet") for p in (tmp_path / "t").glob("part-*"))
    write_table(spark.range(10), str(tmp_path / "u"), options={"compression": "gzip"})
    assert all(p.name.endswith(".gz.parquet") for p in (tmp_path / "u").glob("part-*"))

"""Small hand-built scenarios for the five domains and their known quirks."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from helpers import rows
from helpers import customers, d, day, items, orders, products, table, ts
from recordforge import schemas as S
from recordforge.plans import commerce_reports as CR
from recordforge.plans import education as EDU
from recordforge.plans import hospital_changes as HC
from recordforge.plans import hospital_reports as HR
from recordforge.plans import shop_changes as SC
from recordforge.plans import workforce as WF

# All people, emails and products below are made up for the test.
NOW = ts("2025-03-01 10:00:00")


def _shop(spark):
    c = customers(spark, [(1, "Buyer One", "one@example.test", None, None, None),
                          (2, "Buyer Two", "two@example.test", None, None, None),
                          (3, "Buyer Three", "three@example.test", None, None, None)])
    p = products(spark, [(1, "Laptop", d("999.00"), 50, None, None, None),
                         (2, "Phone", d("1200.00"), 30, None, None, None),
                         (3, "Book", d("25.00"), 200, None, None, None)])
    o = orders(spark, [(1, 1, NOW, "Pending", d("1998.00"))])
    i = items(spark, [(1, 1, 1, 2, d("999.00"))])
    return c, p, o, i


def test_commerce_seed_reports(spark):
    c, p, o, i = _shop(spark)
    assert rows(CR.monthly_sales(o)) == [("2025-03", d("1998.00"))]
    assert rows(CR.customer_spend_rank(o)) == [(1, d("1998.00"), 1)]
    assert rows(CR.customers_without_orders(c, o).select("customer_id")) == [(2,), (3,)]
    assert rows(CR.top_products(i, p)) == [("Laptop", 2)]


def test_place_order_then_spend(spark):
    c, p, o, i = _shop(spark)
    req = spark.createDataFrame([(1, 2, 3, 5), (2, 2, 9, 1), (3, 2, 1, 0), (4, 7, 1, 1)],
                                "seq long, customer_id long, product_id long, quantity int")
    res = SC.place_orders(req, c, p, o, i, F.lit(NOW))
    assert rows(res["outcomes"]) == [
        (1, True, None, d("125.00")), (2, False, "unknown_product", None),
        (3, False, "bad_quantity", None), (4, False, "unknown_customer", None),
    ]
    assert rows(res["products"].select("product_id", "stock")) == [(1, 50), (2, 30), (3, 195)]
    new = res["shop_orders"].where("order_id = 2").select("customer_id", "status", "total_amount")
    assert rows(new) == [(2, "Pending", d("125.00"))]
    spend = CR.customer_total_spend(c, res["shop_orders"])
    assert rows(spend) == [(1, d("1998.00")), (2, d("125.00")), (3, d("0.00"))]


def test_namesakes_merge_and_cancelled_orders_still_count(spark):
    p = products(spark, [(1, "Desk", d("1.00"), 5, None, None, None), (2, "desk", d("1.00"), 5, None, None, None)])
    i = items(spark, [(1, 1, 1, 2, d("1.00")), (2, 2, 2, 3, d("1.00")), (2, 2, 2, 3, d("1.00"))])
    assert rows(CR.product_sales(i, p)) == [("Desk", 5)]
    o = orders(spark, [(1, 1, NOW, "Cancelled", d("10.00"))])
    assert rows(CR.monthly_sales(o)) == [("2025-03", d("10.00"))]


def test_hospital_visit_completion_and_reports(spark):
    deps = table(spark, S.DEPARTMENTS, [(1, "Cardio"), (2, "Neuro"), (3, "Empty")])
    docs = table(spark, S.DOCTORS, [(1, "Dr One", None, d("150000.00"), 1, None),
                                    (2, "Dr Two", None, d("120000.00"), 1, 1),
                                    (3, "Dr Three", None, d("140000.00"), 2, None)])
    treat = table(spark, S.TREATMENTS, [(1, "X-Ray", d("200.00")), (2, "MRI", d("800.00"))])
    billing = table(spark, S.BILLING, [])
    visit = table(spark, S.APPOINTMENTS, [(1, 1, 1, ts("2025-03-01 10:00:00"), "Completed")])
    bills = HC.create_bills(billing, visit)
    assert rows(bills) == [(1, 1, d("0.00"), "Pending")]
    lines = table(spark, S.PATIENT_TREATMENTS, [(1, 1, 1, 1)])
    priced = HC.update_bill_totals(bills, lines, treat)
    assert rows(priced.select("bill_id", "total_amount")) == [(1, d("200.00"))]
    assert rows(HR.doctor_salary_rank(docs).select("doctor_id", "salary_rank")) == [(1, 1), (2, 2), (3, 1)]
    assert rows(HR.department_salary_report(deps, docs)) == sorted(
        [("Cardio", 2, d("135000.00")), ("Neuro", 1, d("140000.00")), ("Empty", 0, None)], key=repr)
    again = HC.create_bills(priced, visit)
    assert again.count() == 0


def test_null_patient_empties_never_booked(spark):
    pats = table(spark, S.PATIENTS, [(1, "Pat One", None, None, None, None, None),
                                      (2, "Pat Two", None, None, None, None, None)])
    visits = table(spark, S.APPOINTMENTS, [(1, 1, 1, None, "Scheduled")])
    assert rows(HR.patients_without_appointments(pats, visits)) == [(2, "Pat Two")]
    with_null = visits.unionByName(table(spark, S.APPOINTMENTS, [(2, None, 1, None, "Scheduled")]))
    assert rows(HR.patients_without_appointments(pats, with_null)) == []


def _staff(spark):
    deps = table(spark, S.WF_DEPARTMENTS, [(1, "Eng"), (2, "Ops"), (3, "Sales"), (4, "Legal")])
    emps = table(spark, S.EMPLOYEES, [(1, "Em One", d("90000.00"), 1, None), (2, "Em Two", d("80000.00"), 1, 1),
                                      (3, "Em Three", d("75000.00"), 2, None), (4, "Em Four", d("70000.00"), 3, None),
                                      (5, "Em Five", d("65000.00"), 4, None)])
    return deps, emps


def test_workforce_ranks_totals_and_raises(spark):
    deps, emps = _staff(spark)
    assert rows(WF.employee_salary_rank(emps).select("employee_id", "salary_rank")) == [
        (1, 1), (2, 2), (3, 1), (4, 1), (5, 1)]
    cum = WF.cumulative_salary(emps).select("employee_id", "cumulative_salary")
    assert rows(cum) == [(1, d("90000.00")), (2, d("170000.00")), (3, d("75000.00")),
                         (4, d("70000.00")), (5, d("65000.00"))]
    assert rows(WF.top_paying_department(deps, emps)) == [("Eng", d("85000.00"))]
    small = table(spark, S.EMPLOYEES, [(9, "Em Nine", d("10.10"), 1, None)])
    raises = spark.createDataFrame([(1, 9, 5), (2, 9, -1), (3, 2, 10)], "seq long, employee_id long, percent int")
    assert rows(WF.increase_salaries(small, raises)) == [(9, d("10.61"), 1, 1)]
    assert rows(WF.increase_salaries(emps, raises).where("employee_id = 2")) == [(2, d("88000.00"), 1, 0)]


def test_salary_rules(spark):
    new = table(spark, S.EMPLOYEES, [(1, "A", d("0.00"), None, None), (2, "B", d("-1.00"), None, None)])
    assert rows(WF.check_salary(new)) == [(1, True, None), (2, False, "Salary cannot be negative")]
    _, emps = _staff(spark)
    ups = spark.createDataFrame([(1, Decimal("89999.99")), (2, Decimal("80000.00"))], "employee_id long, new_salary decimal(10,2)")
    got = WF.prevent_salary_drop(emps, ups).where("employee_id in (1, 2)")
    assert rows(got) == [(1, False, "Salary decrease not allowed", d("90000.00")), (2, True, None, d("80000.00"))]


def test_assignment_without_project_lists_employee(spark):
    _, emps = _staff(spark)
    assign = table(spark, S.EMPLOYEE_PROJECTS, [(1, 10, None, None), (1, None, None, None), (2, 10, None, None),
                                                (3, 11, None, None), (4, 12, None, None)])
    assert rows(WF.employees_without_projects(emps, assign).select("employee_id")) == [(1,), (5,)]


def _library(spark):
    copies = [3, 2, 1, 1, 2, 3, 2, 1, 1, 2]
    books = table(spark, S.BOOKS, [(i + 1, f"Title {i + 1}", c, c) for i, c in enumerate(copies)])
    members = table(spark, S.MEMBERS, [(i, f"Member {i}") for i in range(1, 7)])
    spec = [(1, "01-05", "01-15", "01-14"), (2, "01-10", "01-20", "01-19"), (3, "01-12", "01-22", "01-28"),
            (4, "01-15", "01-25", "01-30"), (5, "02-01", "02-10", None), (6, "02-03", "02-13", None),
            (1, "01-18", "01-25", "02-01"), (2, "01-20", "01-30", "02-02"), (3, "02-10", "02-20", None),
            (4, "02-12", "02-22", None)]
    loans = table(spark, S.ISSUED_BOOKS, [
        (n + 1, m, n + 1, day(f"2024-{i}"), day(f"2024-{r}") if r else None, day(f"2024-{u}"),
         "Returned" if r else "Issued")
        for n, (m, i, u, r) in enumerate(spec)])
    return books, members, loans


def test_education_seed(spark):
    students = table(spark, S.STUDENTS, [(1, "St One"), (2, "St Two"), (3, "St Three"), (4, "St Four")])
    courses = table(spark, S.COURSES, [(1, "Math", 3), (2, "Physics", 4), (3, "Art", 3)])
    e = table(spark, S.ENROLLMENTS, [(1, 1, 1, 85, None, None), (2, 1, 2, 92, None, None),
                                     (3, 2, 1, 78, None, None), (4, 3, 3, 88, None, None)])
    graded = EDU.assign_grade(e)
    assert rows(graded.select("enrollment_id", "grade")) == [(1, "A"), (2, "A+"), (3, "B"), (4, "A")]
    changed = EDU.amend_marks(graded, spark.createDataFrame([(1, 1, 95, "A+")], "student_id long, course_id long, marks int, grade string"))
    dropped = EDU.drop_enrollments(changed.drop("changed"), spark.createDataFrame([(2, 1)], "student_id long, course_id long"))
    req = spark.createDataFrame([(1, 4, 1, 73), (2, 4, 1, 80), (3, 9, 1, 50), (4, 4, 2, 101)],
                                "seq long, student_id long, course_id long, marks int")
    res = EDU.enroll_students(students, courses, dropped, req)
    assert rows(res["outcomes"]) == [(1, True, None, "B"), (2, False, "already_enrolled", None),
                                     (3, False, "unknown_student", None), (4, False, "marks_out_of_range", None)]
    final = res["enrollments"]
    assert rows(final.select("enrollment_id")) == [(1,), (2,), (4,), (5,)]
    assert rows(EDU.top_students(students, final)) == [(1, "St One", d("93.50")), (3, "St Three", d("88.00")),
                                                       (4, "St Four", d("73.00"))]
    assert rows(EDU.students_per_course(courses, final)) == [("Art", 1), ("Math", 2), ("Physics", 1)]
    assert rows(EDU.failed_students(final, students, courses)) == []


def test_grade_bands_and_refused_marks(spark):
    marks = [None, 0, 59, 60, 70, 80, 90, 100]
    e = spark.createDataFrame([(i, 1, i, m, None, None) for i, m in enumerate(marks)], S.ENROLLMENTS)
    got = [r[1] for r in sorted(EDU.assign_grade(e).select("enrollment_id", "grade").collect())]
    assert got == ["F", "F", "F", "C", "B", "A", "A+", "A+"]
    ch = spark.createDataFrame([(1, 1, 101)], "student_id long, course_id long, marks int")
    out = EDU.amend_marks(EDU.assign_grade(e), ch).where("course_id = 1")
    assert rows(out.select("marks", "grade", "changed")) == [(0, "F", False)]


def test_mean_of_1_00_and_1_01_rounds_up(spark):
    from recordforge.functions import mean_half_up

    df = spark.createDataFrame([(Decimal("1.00"),), (Decimal("1.01"),)], "v decimal(10,2)")
    assert df.agg(mean_half_up("v")).first()[0] == Decimal("1.01")

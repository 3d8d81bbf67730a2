"""Fractions of a percent, salaries that would outgrow their column, and unusual JSON."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from recordforge.functions.scalar import is_json_document
from recordforge.plans.workforce import increase_salaries


def test_raises_keep_fractions_and_refuse_overflow(spark):
    staff = spark.createDataFrame([(1, Decimal("100.00")), (2, Decimal("90000000.00"))], "employee_id long, salary decimal(10,2)")
    raises = spark.createDataFrame([(1, 1, Decimal("2.50")), (2, 2, Decimal("50.00")), (3, 2, Decimal("1.00"))], "seq long, employee_id long, percent decimal(5,2)")
    found = {r["employee_id"]: tuple(r)[1:] for r in increase_salaries(staff, raises).collect()}
    assert found == {1: (Decimal("102.50"), 1, 0), 2: (Decimal("90900000.00"), 1, 1)}


def test_deep_and_long_json(spark):
    rows = [(1, "[" * 100000 + "]" * 100000), (2, "1" * 5000), (3, '{"a": 1}'), (4, "{} x"), (5, None)]
    found = spark.createDataFrame(rows, "k int, v string").select("k", is_json_document("v").alias("ok")).collect()
    assert {r["k"]: r["ok"] for r in found} == {1: False, 2: True, 3: True, 4: False, 5: None}


def test_raises_equal_a_row_by_row_run(spark):
    pick = random.Random(4)
    starts = [0, 1, 3, 49, 50, 51, 12_345, 10**10 - 1, 9 * 10**9, None]
    percents = ["0", "-0.01", "-1", "-99.5", "-100", "-150", "0.01", "1", "10", "12.5", "300", None]
    staff = spark.createDataFrame([(k, c if c is None else Decimal(c) / 100) for k, c in enumerate(starts)], "employee_id long, salary decimal(10,2)")
    raises = [(seq, pick.randrange(11), p and Decimal(p)) for seq, p in enumerate(pick.choices(percents, k=400))]
    expected = {k: [c, 0, 0] for k, c in enumerate(starts)}
    for _, k, percent in raises:
        cents = expected.get(k, [None])[0]
        if cents is not None and percent is not None:
            new = int((cents * (100 + percent) / 100).quantize(Decimal(1), ROUND_HALF_UP))
            applied = cents <= new < 10**10
            expected[k][1 if applied else 2] += 1
            expected[k][0] = new if applied else cents
    found = increase_salaries(staff, spark.createDataFrame(raises, "seq long, employee_id long, percent decimal(6,2)")).collect()
    cents = lambda salary: None if salary is None else int(salary * 100)
    assert {r["employee_id"]: [cents(r["salary"]), r["raises_applied"], r["raises_rejected"]] for r in found} == expected

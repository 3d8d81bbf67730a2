"""Education domain: grading, enrolment rules and results reports.

Tables: ``students(student_id, name)``, ``courses(course_id, course_name,
credits)`` and ``enrollments(enrollment_id, student_id, course_id, marks,
grade, enrolled_at)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordforge.functions import grade_band, mean_half_up
from recordforge.operators.changes import max_id
from recordforge.operators.ordering import rank_within, top_k
from recordforge.plans.jobs import write_outputs
from recordforge.sources import append_batch, with_batches


def assign_grade(enrollments: DataFrame) -> DataFrame:
    """Grade from marks, overwriting any grade supplied (NULL marks give 'F')."""
    return enrollments.withColumn("grade", grade_band("marks"))


def enroll_students(
    students: DataFrame, courses: DataFrame, enrollments: DataFrame, requests: DataFrame
) -> dict[str, DataFrame]:
    """Enroll requests ``(seq, student_id, course_id, marks)`` with grading.

    Each request is refused with the first failing reason: 'unknown_student',
    'unknown_course', 'marks_out_of_range' (outside 0..100; NULL passes) or
    'already_enrolled' (the pair is held by an existing enrollment or by an
    earlier accepted request). Accepted requests get fresh ids and a grade.
    """
    st = students.select("student_id", F.lit(True).alias("_st")).dropDuplicates(["student_id"])
    co = courses.select("course_id", F.lit(True).alias("_co")).dropDuplicates(["course_id"])
    held = enrollments.select("student_id", "course_id", F.lit(True).alias("_held")).dropDuplicates(
        ["student_id", "course_id"]
    )
    m = F.col("marks")
    r = (
        requests.join(st, "student_id", "left").join(co, "course_id", "left")
        .join(held, ["student_id", "course_id"], "left")
        .withColumn(
            "reason",
            F.when(F.col("_st").isNull(), F.lit("unknown_student"))
            .when(F.col("_co").isNull(), F.lit("unknown_course"))
            .when(~F.coalesce(m.between(0, 100), F.lit(True)), F.lit("marks_out_of_range"))
            .when(F.col("_held").isNotNull(), F.lit("already_enrolled")),
        )
    )
    turn = F.row_number().over(Window.partitionBy(
        F.when(F.col("reason").isNull(), F.lit(None).cast("bigint")).otherwise(F.col("seq")),
        "student_id", "course_id",
    ).orderBy("seq"))
    r = r.withColumn("reason", F.when(F.col("reason").isNull() & (turn > 1), F.lit("already_enrolled"))
                     .otherwise(F.col("reason")))
    r = r.withColumn("accepted", F.col("reason").isNull()).withColumn(
        "grade", F.when(F.col("accepted"), grade_band("marks"))
    )
    ok = r.where(F.col("accepted")).select("seq", "student_id", "course_id", "marks", "grade")
    ided = rank_within(ok, [], [F.col("seq").asc()], "_ordinal", method="row_number")
    new = ided.select(
        (max_id(enrollments, "enrollment_id") + F.col("_ordinal")).cast("bigint").alias("enrollment_id"),
        "student_id", "course_id", "marks", "grade", F.current_timestamp().alias("enrolled_at"),
    )
    return {
        "outcomes": r.select("seq", "accepted", "reason", "grade"),
        "enrollments": enrollments.unionByName(new.select(*enrollments.columns)),
        "new_enrollments": new.select(*enrollments.columns),
    }


def amend_marks(enrollments: DataFrame, changes: DataFrame) -> DataFrame:
    """Set marks (and the grade, when one is given) by (student_id, course_id).

    ``changes`` has ``student_id, course_id, marks`` and optionally ``grade``.
    A change with marks outside 0..100 is refused and the row stays as it
    was. The grade is not recomputed from the new marks. Adds ``changed``.
    """
    c = changes.select(
        "student_id", "course_id", F.col("marks").alias("_new_marks"),
        (F.col("grade") if "grade" in changes.columns else F.lit(None).cast("string")).alias("_new_grade"),
        F.lit(True).alias("_has"),
    )
    j = enrollments.join(c, ["student_id", "course_id"], "left")
    fits = F.coalesce(F.col("_new_marks").between(0, 100), F.lit(True))
    changed = F.coalesce(F.col("_has"), F.lit(False)) & fits
    return j.select(
        *[c_ for c_ in enrollments.columns if c_ not in ("marks", "grade")],
        F.when(changed, F.col("_new_marks")).otherwise(F.col("marks")).alias("marks"),
        F.when(changed, F.coalesce("_new_grade", "grade")).otherwise(F.col("grade")).alias("grade"),
        changed.alias("changed"),
    )


def drop_enrollments(enrollments: DataFrame, pairs: DataFrame) -> DataFrame:
    """Delete enrollments matching any ``(student_id, course_id)`` pair."""
    return enrollments.join(pairs.select("student_id", "course_id").distinct(), ["student_id", "course_id"], "left_anti")


def student_average(enrollments: DataFrame, students: DataFrame) -> DataFrame:
    """Per student with enrollments: unweighted mean marks, half away from zero."""
    per = enrollments.groupBy("student_id").agg(mean_half_up("marks").alias("average_marks"))
    return per.join(students.select("student_id", "name"), "student_id", "inner").select(
        "student_id", "name", F.col("average_marks").cast("decimal(14,2)")
    )


def student_results(enrollments: DataFrame, students: DataFrame, courses: DataFrame) -> DataFrame:
    """One row per enrollment with its student and course (both required)."""
    return (
        enrollments.join(students.select("student_id", F.col("name").alias("student_name")), "student_id", "inner")
        .join(courses.select("course_id", "course_name", "credits"), "course_id", "inner")
        .select("enrollment_id", "student_id", "student_name", "course_name", "credits", "marks", "grade", "enrolled_at")
    )


def top_students(students: DataFrame, enrollments: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` students (by id) with the highest mean marks; NULL last, ties by id."""
    avg = student_average(enrollments, students).withColumnRenamed("average_marks", "avg_marks")
    return top_k(avg, [F.col("avg_marks").desc_nulls_last(), F.col("student_id").asc()], k)


def students_per_course(courses: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Enrollments per course name, 0 for courses nobody takes; namesake courses merge."""
    per = enrollments.groupBy("course_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        courses.join(per, "course_id", "left")
        .groupBy("course_name")
        .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_students"))
    )


def failed_students(enrollments: DataFrame, students: DataFrame, courses: DataFrame, below: int = 40) -> DataFrame:
    """Enrollments with marks below ``below`` (NULL excluded), with student and course."""
    return (
        enrollments.where(F.col("marks") < below)
        .join(students.select("student_id", "name"), "student_id", "inner")
        .join(courses.select("course_id", "course_name"), "course_id", "inner")
        .select("enrollment_id", "name", "course_name", "marks", "grade")
    )


# ------------------------------------------------------------------- jobs
def run_assign_grade(spark: SparkSession, enrollments: DataFrame, out: str) -> DataFrame:
    """Write graded enrollments; report id, marks and grade."""
    stored = write_outputs(spark, out, {"enrollments": assign_grade(enrollments)}, "enrollments")
    return stored.select("enrollment_id", "marks", "grade")


def run_enroll_students(
    spark: SparkSession, students: DataFrame, courses: DataFrame, enrollments: DataFrame,
    requests: DataFrame, out: str, batch: str = "first",
) -> DataFrame:
    """Append accepted, graded enrollments as one batch; report every request.

    Pairs of earlier batches count as enrolled and ids follow theirs; a rerun replaces the batch.
    """
    known = with_batches(enrollments, f"{out}/enrollments", without=batch)
    res = enroll_students(students, courses, known, requests)
    append_batch(res["new_enrollments"], f"{out}/enrollments", batch)
    report = write_outputs(spark, out, {"outcomes": res["outcomes"]}, "outcomes")
    write_outputs(spark, out, {"rejected": report.where(~F.col("accepted")).join(requests, "seq")}, "rejected")
    return report


def run_amend_marks(spark: SparkSession, enrollments: DataFrame, changes: DataFrame, out: str) -> DataFrame:
    """Write enrollments with applied changes and the refused changes; report per enrollment."""
    res = amend_marks(enrollments, changes)
    stored = write_outputs(spark, out, {"enrollments_checked": res}, "enrollments_checked")
    refused = stored.where(~F.col("changed")).join(changes, ["student_id", "course_id"], "left_semi")
    write_outputs(spark, out, {"enrollments": stored.drop("changed"), "rejected": refused}, "enrollments")
    return stored.select("enrollment_id", "marks", "grade", "changed")


def run_drop_enrollments(spark: SparkSession, enrollments: DataFrame, pairs: DataFrame, out: str) -> DataFrame:
    """Write enrollments without the dropped pairs; report what remains."""
    stored = write_outputs(spark, out, {"enrollments": drop_enrollments(enrollments, pairs)}, "enrollments")
    return stored.select("enrollment_id", "student_id", "course_id")

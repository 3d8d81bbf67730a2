"""Hospital change jobs: bills for completed visits, re-pricing, audit, deletes.

As in the shop jobs, each ``run_*`` job writes its new tables to its own
output folder (overwritten on rerun) and returns its report read back from
what it wrote.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordforge.operators.changes import (
    assign_ids,
    delete_keys,
    insert_if_absent,
    matching_keys,
    max_id,
    refresh_totals,
    restrict,
    set_null_where_deleted,
)
from recordforge.operators.integrity import REASONS, validate
from recordforge.plans.tables import raw
from recordforge.plans import validation_sql as VS
from recordforge.plans.validation import check_doctors, check_patients, check_treatments, checked_with_parents
from recordforge.schemas import HOSPITAL_SPECS
from recordforge.session import cut_lineage, store_keys, work_dir
from recordforge.sources import append_batch, clustered_write, distinct_rows, read_table, with_batches, write_table


ROWS_A_TASK = 500_000  # visits and lines that meet in one task when visits are booked and billed


def _completed(status: str = "status") -> Column:
    return F.lower(F.col(status)) == "completed"


# ------------------------------------------------------------------ bills
def create_bills(billing: DataFrame, updated_appointments: DataFrame) -> DataFrame:
    """New zero Pending bills for visits whose new status is Completed and that have no bill.

    One bill per visit however often it repeats; ids follow the highest bill id.
    """
    completed = updated_appointments.where(_completed()).select("appointment_id").where(
        F.col("appointment_id").isNotNull()
    )
    fresh = insert_if_absent(billing.select("appointment_id").where(F.col("appointment_id").isNotNull()),
                             completed, "appointment_id")
    ided = assign_ids(fresh, [F.col("appointment_id").asc()], max_id(billing, "bill_id"), "bill_id")
    return ided.select(
        "bill_id", "appointment_id", F.lit(0).cast("decimal(12,2)").alias("total_amount"),
        F.lit("Pending").alias("payment_status"),
    )


def run_create_bills(spark: SparkSession, folder: str, batch: str = "first") -> DataFrame:
    """Append one batch of new bills, leaving earlier ones as they are, and return it; a rerun replaces the batch."""
    bills = work_dir(spark, "create_bills", folder) + "/billing"
    known = with_batches(raw(spark, folder, "billing"), bills, without=batch)
    new = create_bills(known, raw(spark, folder, "appointments").dropDuplicates())
    return read_table(spark, append_batch(new, bills, batch))


def treatment_amount(lines: DataFrame, treatments: DataFrame) -> DataFrame:
    """Lines with ``_amount`` = current cost x quantity; lines of unknown treatments add nothing."""
    costs = treatments.select("treatment_id", "cost")
    return lines.join(costs, "treatment_id", "left").withColumn("_amount", F.col("cost") * F.col("quantity"))


def update_bill_totals(billing: DataFrame, lines: DataFrame, treatments: DataFrame) -> DataFrame:
    """Bills re-priced from their visits' lines at current costs.

    A bill whose visit has at least one line gets the sum of cost x quantity
    (NULL when nothing adds); other bills keep their total. Lines are summed
    per visit first, so every bill of a visit gets the same total.
    """
    priced = treatment_amount(distinct_rows(lines, ["appointment_id", "treatment_id", "quantity"], "pt_id"), treatments)
    return refresh_totals(billing, priced, "appointment_id", F.col("_amount"), "total_amount")


def run_update_bill_totals(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "update_bill_totals", folder)
    bills = update_bill_totals(
        raw(spark, folder, "billing"), raw(spark, folder, "patient_treatments"), raw(spark, folder, "treatments")
    )
    write_table(bills, f"{out}/billing")
    return read_table(spark, f"{out}/billing").select("bill_id", "total_amount")


def audit_inserts(inserted: DataFrame, table_name: str, log: DataFrame | None, now: Column) -> DataFrame:
    """One audit row per inserted row: fresh increasing ``log_id``, action, table, time.

    The audit row does not name the inserted row.
    """
    rows = inserted.dropDuplicates()
    after = max_id(log, "log_id") if log is not None else F.lit(0).cast("bigint")
    ided = assign_ids(rows, [F.col(c).asc() for c in rows.columns], after, "log_id")
    return ided.select(
        "log_id", F.lit("INSERT").alias("action_type"), F.lit(table_name).alias("table_name"),
        now.cast("timestamp").alias("action_time"),
    )


def run_audit_doctor_inserts(
    spark: SparkSession, folder: str, now: datetime | None = None, log: DataFrame | None = None
) -> DataFrame:
    """Write ``log`` with one more row per inserted doctor; return the new rows.

    Ids follow the highest one in ``log``, whose rows are kept. Without a log a new one begins. As the
    written log replaces that of an earlier run over this folder, ``log`` can't be read from there.
    """
    out = work_dir(spark, "audit_doctor_inserts", folder)
    stamp = F.lit(now) if now else F.current_timestamp()
    write_table(audit_inserts(raw(spark, folder, "doctors"), "doctors", log, stamp), f"{out}/new_rows")
    new = read_table(spark, f"{out}/new_rows")
    write_table(new if log is None else log.unionByName(new), f"{out}/audit_log")
    return new


# ---------------------------------------------------------- treatment lines
def apply_treatment_lines(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Validate new treatment lines, store the accepted ones, re-price their bills."""
    checked = checked_with_parents(spark, folder, "patient_treatments")["patient_treatments"].checkpointed()
    outcomes = checked.first_reason().select(
        "pt_id", F.coalesce(F.col("reason"), F.lit("accepted")).alias("outcome")
    )
    accepted = checked.accepted()
    priced = treatment_amount(accepted, raw(spark, folder, "treatments"))
    billing = refresh_totals(raw(spark, folder, "billing"), priced, "appointment_id", F.col("_amount"), "total_amount")
    return {"outcomes": outcomes, "patient_treatments": accepted, "billing": billing}


def run_apply_treatment_lines(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "apply_treatment_lines", folder)
    res = apply_treatment_lines(spark, folder)
    for name in ("patient_treatments", "billing", "outcomes"):
        write_table(res[name], f"{out}/{name}")
    outcomes = read_table(spark, f"{out}/outcomes")
    write_table(outcomes.where(F.col("outcome") != "accepted"), f"{out}/refused_lines")
    return outcomes


# ------------------------------------------------------------------ visits
def record_visits(tables: dict[str, DataFrame], visits: DataFrame, lines: DataFrame) -> dict[str, DataFrame]:
    """Book, complete and bill visits as one unit each.

    ``visits`` are new appointments and ``lines`` their treatment lines. A
    visit is accepted only if it and all its lines pass their rules (patients
    and doctors from the accepted tables, treatments from the catalogue); it
    is then stored as Completed and given a bill if it has none, and its bills
    are priced from its lines at current costs; without lines they keep their
    total. Any failure rejects the visit with all its lines.
    Returns per-visit outcomes ``(appointment_id, accepted, reason,
    total_amount)`` and the new tables.
    """
    patients = cut_lineage(check_patients(tables).accepted().select("patient_id"))
    doctors = cut_lineage(check_doctors(tables).accepted().select("doctor_id"))
    treatments = cut_lineage(check_treatments(tables).accepted())
    v = validate(visits, HOSPITAL_SPECS["appointments"],
                 {"patient_id": (patients, "patient_id"), "doctor_id": (doctors, "doctor_id")}).checkpointed()
    valid_visits = v.accepted()
    li = validate(lines, HOSPITAL_SPECS["patient_treatments"],
                  {"appointment_id": (valid_visits, "appointment_id"),
                   "treatment_id": (treatments, "treatment_id")}).checkpointed()
    visit_bad = v.rejected().select("appointment_id", F.concat(F.lit("visit:"), "reason").alias("reason"))
    line_bad = li.rows.where(F.col("pt_id").isNotNull()).select("appointment_id", F.explode(REASONS).alias("reason")).select(
        "appointment_id", F.concat(F.lit("line:"), "reason").alias("reason")
    )
    # The visit's own reason comes first: its lines are orphans only because of it.
    refused = store_keys(
        visit_bad.withColumn("_p", F.lit(0)).unionByName(line_bad.withColumn("_p", F.lit(1)))
        .where(F.col("appointment_id").isNotNull())
        .groupBy("appointment_id").agg(F.min(F.struct("_p", "reason")).alias("_first"))
        .select("appointment_id", F.col("_first.reason").alias("reason"))
    )
    # Spark sizes tasks by compressed bytes, and rows of a few ids have hardly any, so these are dealt out by their number.
    tasks = 1 + (v.rows.count() + li.rows.count()) // ROWS_A_TASK

    def by_visit(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("appointment_id").isNotNull()).repartition(tasks, "appointment_id")

    decided = (
        by_visit(visits.select("appointment_id")).distinct()
        .join(refused, "appointment_id", "left")
        .withColumn("accepted", F.col("reason").isNull())
    )

    def kept(rows: DataFrame) -> DataFrame:
        # Refused visits are fewer than accepted ones, so it is them that rows are compared with.
        return delete_keys(by_visit(rows), "appointment_id", refused, "appointment_id")

    booked = kept(valid_visits).withColumn("status", F.lit("Completed"))
    stored_lines = kept(li.accepted())
    bills = tables["billing"].unionByName(create_bills(tables["billing"], booked))
    priced = treatment_amount(stored_lines, treatments)
    bills = cut_lineage(refresh_totals(bills, priced, "appointment_id", F.col("_amount"), "total_amount"))
    totals = by_visit(bills.select("appointment_id", "total_amount")).groupBy("appointment_id").agg(F.max("total_amount").alias("total_amount"))
    outcomes = decided.join(totals, "appointment_id", "left").select(
        "appointment_id", "accepted", "reason", F.when(F.col("accepted"), F.col("total_amount")).alias("total_amount")
    )
    return {
        "outcomes": outcomes,
        "appointments": booked,
        "patient_treatments": stored_lines,
        "billing": bills.select(*tables["billing"].columns),
    }


def run_record_visits(spark: SparkSession, folder: str, visits: DataFrame, lines: DataFrame) -> DataFrame:
    out = work_dir(spark, "record_visits", folder)
    names = ("patients", "doctors", "departments", "treatments", "billing")
    res = record_visits({n: raw(spark, folder, n) for n in names}, visits, lines)
    for name in ("appointments", "patient_treatments", "billing", "outcomes"):
        write_table(res[name], f"{out}/{name}")
    return read_table(spark, f"{out}/outcomes")


# ----------------------------------------------------------------- deletes
def delete_doctors(tables: dict[str, DataFrame], doctor_ids: DataFrame) -> dict[str, dict[str, DataFrame]]:
    """Remove doctors, their visits and the visits' lines and bills; clear supervisor links."""
    ids = doctor_ids.select("doctor_id").distinct()
    docs = tables["doctors"].dropDuplicates()
    visits = tables["appointments"].dropDuplicates()
    lines = tables["patient_treatments"].dropDuplicates()
    bills = tables["billing"].dropDuplicates()
    gone_visits = cut_lineage(matching_keys(visits, "doctor_id", ids, "doctor_id").select("appointment_id"))
    kept_docs = set_null_where_deleted(delete_keys(docs, "doctor_id", ids, "doctor_id"), "supervisor_id", ids, "doctor_id")
    after = {
        "doctors": kept_docs,
        "appointments": delete_keys(visits, "appointment_id", gone_visits, "appointment_id"),
        "patient_treatments": delete_keys(lines, "appointment_id", gone_visits, "appointment_id"),
        "billing": delete_keys(bills, "appointment_id", gone_visits, "appointment_id"),
    }
    before = {"doctors": docs, "appointments": visits, "patient_treatments": lines, "billing": bills}
    return {"before": before, "after": after}


def run_delete_doctors(spark: SparkSession, folder: str, doctor_ids: DataFrame) -> DataFrame:
    out = work_dir(spark, "delete_doctors", folder)
    names = ("doctors", "appointments", "patient_treatments", "billing")
    res = delete_doctors({n: raw(spark, folder, n) for n in names}, doctor_ids)
    rows = []
    for n in names:
        after = res["after"][n]
        changed = 0
        if n == "doctors":
            after = cut_lineage(after)
            changed = after.where(F.col("_cleared")).count()
            after = after.drop("_cleared")
        write_table(after, f"{out}/{n}")
        rows.append((n, res["before"][n].count() - read_table(spark, f"{out}/{n}").count(), changed))
    return spark.createDataFrame(rows, "table_name string, rows_removed bigint, rows_changed bigint")


def run_delete_treatments_restrict(spark: SparkSession, folder: str, treatment_ids: DataFrame) -> DataFrame:
    """Delete treatments no treatment line refers to; report 'deleted' or 'blocked'."""
    out = work_dir(spark, "delete_treatments_restrict", folder)
    outcome = restrict(treatment_ids, "treatment_id", raw(spark, folder, "patient_treatments"), "treatment_id")
    write_table(outcome, f"{out}/outcomes")
    outcomes = read_table(spark, f"{out}/outcomes")
    deleted = outcomes.where(F.col("outcome") == "deleted")
    write_table(delete_keys(raw(spark, folder, "treatments"), "treatment_id", deleted, "treatment_id"),
                f"{out}/treatments")
    return outcomes


# ------------------------------------------------------------------ layout
def run_cluster_hospital_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite four tables laid out for their common lookups.

    Visits by date, bills by (payment_status, total_amount), doctors by
    department, patients by phone (sorted, plus a bloom filter for equality
    lookups). Exact copies collapse. Returns rows written per table.
    """
    out = work_dir(spark, "cluster_hospital_tables", folder)
    layouts = {
        "appointments": ([F.col("appointment_date").asc_nulls_first()], []),
        "billing": ([F.col("payment_status").asc_nulls_first(), F.col("total_amount").asc_nulls_first()], []),
        "doctors": ([F.col("department_id").asc_nulls_first()], []),
        "patients": ([F.col("phone").asc_nulls_first()], ["phone"]),
    }
    rows = []
    for name, (order, bloom) in layouts.items():
        path = clustered_write(raw(spark, folder, name).dropDuplicates(), f"{out}/{name}", sort_by=order,
                               bloom_filter_on=bloom)
        rows.append((name, read_table(spark, path).count()))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")


CREATE_BILLS_SQL = """
SELECT DISTINCT appointment_id, CAST(0 AS DECIMAL(12,2)) AS total_amount, 'Pending' AS payment_status
FROM appointments
WHERE lower(status) = 'completed' AND appointment_id IS NOT NULL
  AND appointment_id NOT IN (SELECT appointment_id FROM billing WHERE appointment_id IS NOT NULL)
"""

UPDATE_BILL_TOTALS_SQL = """
WITH l AS (SELECT DISTINCT * FROM patient_treatments),
s AS (SELECT l.appointment_id, sum(t.cost * l.quantity) AS total, count(*) AS n
      FROM l LEFT JOIN treatments t ON t.treatment_id = l.treatment_id GROUP BY l.appointment_id)
SELECT b.bill_id, CASE WHEN s.n > 0 THEN CAST(s.total AS DECIMAL(12,2)) ELSE b.total_amount END AS total_amount
FROM billing b LEFT JOIN s ON s.appointment_id = b.appointment_id
"""

DELETE_TREATMENTS_RESTRICT_SQL = """
SELECT treatment_id,
       CASE WHEN treatment_id IN (SELECT treatment_id FROM patient_treatments WHERE treatment_id IS NOT NULL)
            THEN 'blocked' ELSE 'deleted' END AS outcome
FROM (SELECT DISTINCT treatment_id FROM treatments WHERE cost IS NULL OR cost < 0)
"""

CLUSTER_HOSPITAL_TABLES_SQL = """
SELECT 'appointments' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM (SELECT DISTINCT * FROM appointments)
UNION ALL SELECT 'billing', count(*) FROM (SELECT DISTINCT * FROM billing)
UNION ALL SELECT 'doctors', count(*) FROM (SELECT DISTINCT * FROM doctors)
UNION ALL SELECT 'patients', count(*) FROM (SELECT DISTINCT * FROM patients)
"""

APPLY_TREATMENT_LINES_SQL = f"""
WITH {VS._LINES_R}
SELECT pt_id, min(reason) AS outcome FROM line_rej GROUP BY pt_id
UNION ALL SELECT pt_id, 'accepted' FROM line_ok
"""

"""Validation and load jobs for the raw shop and hospital extracts.

Parents are checked before children and references are checked against the
parents' *accepted* rows: an order whose buyer was rejected is an orphan.
Each ``run_validate_*`` job writes the accepted rows and a quarantine of
rejected rows with their reasons, then returns ``(key, reason)`` pairs read
back from the quarantine. The two load jobs do the same for every table at
once and report counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordforge.operators.integrity import Checked, accept_self_references, validate
from recordforge.plans.loading import load_tables, raw_tables
from recordforge.plans.tables import raw
from recordforge.schemas import HOSPITAL_SPECS, SHOP_SPECS
from recordforge.session import work_dir
from recordforge.sources import write_table
from recordforge.sources.tables import read_table

Tables = dict[str, DataFrame]
Accepted = Callable[[str], DataFrame]


def check_customers(t: Tables) -> Checked:
    return validate(t["customers"], SHOP_SPECS["customers"])


def check_products(t: Tables) -> Checked:
    return validate(t["products"], SHOP_SPECS["products"])


def check_shop_orders(t: Tables, accepted: Accepted) -> Checked:
    return validate(
        t["shop_orders"], SHOP_SPECS["shop_orders"],
        {"customer_id": (accepted("customers"), "customer_id")},
    )


def check_order_items(t: Tables, accepted: Accepted) -> Checked:
    return validate(
        t["order_items"], SHOP_SPECS["order_items"],
        {"order_id": (accepted("shop_orders"), "order_id"),
         "product_id": (accepted("products"), "product_id")},
    )


def check_payments(t: Tables, accepted: Accepted) -> Checked:
    return validate(
        t["payments"], SHOP_SPECS["payments"], {"order_id": (accepted("shop_orders"), "order_id")}
    )


def check_treatments(t: Tables) -> Checked:
    return validate(t["treatments"], HOSPITAL_SPECS["treatments"])


def check_doctors(t: Tables) -> Checked:
    """Row rules and departments, then supervisor chains until stable."""
    first = validate(
        t["doctors"], HOSPITAL_SPECS["doctors"],
        {"department_id": (t["departments"], "department_id")},
    )
    return accept_self_references(first, "supervisor_id")


def check_patients(t: Tables) -> Checked:
    return validate(t["patients"], HOSPITAL_SPECS["patients"])


def check_appointments(t: Tables, accepted: Accepted) -> Checked:
    return validate(
        t["appointments"], HOSPITAL_SPECS["appointments"],
        {"patient_id": (accepted("patients"), "patient_id"),
         "doctor_id": (accepted("doctors"), "doctor_id")},
    )


def check_patient_treatments(t: Tables, accepted: Accepted) -> Checked:
    return validate(
        t["patient_treatments"], HOSPITAL_SPECS["patient_treatments"],
        {"appointment_id": (accepted("appointments"), "appointment_id"),
         "treatment_id": (accepted("treatments"), "treatment_id")},
    )


def check_billing(t: Tables, accepted: Accepted) -> Checked:
    return validate(
        t["billing"], HOSPITAL_SPECS["billing"],
        {"appointment_id": (accepted("appointments"), "appointment_id")},
    )


_CHECKS = {
    "customers": lambda t, a: check_customers(t),
    "products": lambda t, a: check_products(t),
    "shop_orders": check_shop_orders,
    "order_items": check_order_items,
    "payments": check_payments,
    "treatments": lambda t, a: check_treatments(t),
    "doctors": lambda t, a: check_doctors(t),
    "patients": lambda t, a: check_patients(t),
    "appointments": check_appointments,
    "patient_treatments": check_patient_treatments,
    "billing": check_billing,
}

_PARENTS = {
    "customers": (), "products": (), "shop_orders": ("customers",),
    "order_items": ("shop_orders", "products"), "payments": ("shop_orders",),
    "treatments": (), "doctors": ("departments",), "patients": (),
    "appointments": ("patients", "doctors"), "patient_treatments": ("appointments", "treatments"),
    "billing": ("appointments",),
}


def _closure(name: str) -> list[str]:
    out: list[str] = []
    for p in _PARENTS.get(name, ()):
        for q in _closure(p):
            if q not in out:
                out.append(q)
        if p not in out:
            out.append(p)
    return out


def checked_with_parents(spark: SparkSession, folder: str, name: str) -> dict[str, Checked]:
    """Checks of table ``name`` and of every ancestor it depends on, keyed by table.

    Parents are checkpointed before their children use them, so a parent's
    rules run once however many children or callers read its accepted rows.
    """
    needed = [*_closure(name), name]
    tables = {n: raw(spark, folder, n) for n in needed}
    if "doctors" in needed:
        tables.setdefault("departments", raw(spark, folder, "departments"))
    results: dict[str, Checked] = {}

    def accepted(n: str) -> DataFrame:
        return results[n].accepted()

    for n in needed:
        if n == "departments":
            continue
        checked = _CHECKS[n](tables, accepted)
        results[n] = checked.checkpointed() if n != name else checked
    return results


def checked_lazily(spark: SparkSession, folder: str, name: str) -> tuple[Checked, Tables]:
    """The check of table ``name`` with every ancestor checked lazily in the same plan."""
    needed = [*_closure(name), name]
    tables = {n: raw(spark, folder, n) for n in needed}
    if "doctors" in needed:
        tables.setdefault("departments", raw(spark, folder, "departments"))
    results: dict[str, Checked] = {}

    def accepted(n: str) -> DataFrame:
        return results[n].accepted()

    for n in needed:
        if n == "departments":
            continue
        results[n] = _CHECKS[n](tables, accepted)
    return results[name], tables


def _run_validate(spark: SparkSession, folder: str, name: str) -> DataFrame:
    checked = checked_with_parents(spark, folder, name)[name].persist()
    out = work_dir(spark, f"validate_{name}", folder)
    write_table(checked.accepted(), f"{out}/accepted")
    write_table(checked.quarantine(), f"{out}/quarantine")
    checked.rows.unpersist()
    key = checked.key
    return read_table(spark, f"{out}/quarantine").select(
        F.col("row_key").alias(key), F.explode("reasons").alias("reason")
    ).distinct()


def run_validate_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _run_validate(spark, folder, "customers")


def run_validate_products(spark: SparkSession, folder: str) -> DataFrame:
    return _run_validate(spark, folder, "products")


def run_validate_shop_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _run_validate(spark, folder, "shop_orders")


def run_validate_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return _run_validate(spark, folder, "order_items")


def run_validate_payments(spark: SparkSession, folder: str) -> DataFrame:
    return _run_validate(spark, folder, "payments")


def run_validate_treatments(spark: SparkSession, folder: str) -> DataFrame:
    return _run_validate(spark, folder, "treatments")


def run_validate_doctors(spark: SparkSession, folder: str) -> DataFrame:
    return _run_validate(spark, folder, "doctors")


def run_validate_patients(spark: SparkSession, folder: str) -> DataFrame:
    return _run_validate(spark, folder, "patients")


def run_validate_appointments(spark: SparkSession, folder: str) -> DataFrame:
    return _run_validate(spark, folder, "appointments")


def run_validate_patient_treatments(spark: SparkSession, folder: str) -> DataFrame:
    return _run_validate(spark, folder, "patient_treatments")


def run_validate_billing(spark: SparkSession, folder: str) -> DataFrame:
    return _run_validate(spark, folder, "billing")


def run_load_shop_tables(spark: SparkSession, folder: str) -> DataFrame:
    return load_tables(raw_tables(spark, folder, SHOP_SPECS), SHOP_SPECS, work_dir(spark, "load_shop_tables", folder))


def run_load_hospital_tables(spark: SparkSession, folder: str) -> DataFrame:
    tables = raw_tables(spark, folder, HOSPITAL_SPECS)
    return load_tables(tables, HOSPITAL_SPECS, work_dir(spark, "load_hospital_tables", folder), {"doctors": "supervisor_id"})

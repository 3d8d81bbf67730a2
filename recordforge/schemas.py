"""Declared table schemas and the integrity rules that go with them.

Schemas are explicit ``StructType`` values so that readers never infer types.
Rules are plain data (``TableSpec``); ``recordforge.operators.integrity``
turns them into DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "boolean": T.BooleanType(),
    "decimal(10,2)": T.DecimalType(10, 2),
    "decimal(12,2)": T.DecimalType(12, 2),
    "decimal(5,2)": T.DecimalType(5, 2),
}


def struct(*cols: str) -> T.StructType:
    """``struct("id bigint", "name string")`` -> nullable StructType."""
    fields = []
    for c in cols:
        name, typ = c.split(" ", 1)
        fields.append(T.StructField(name, _TYPES[typ], True))
    return T.StructType(fields)


# ---------------------------------------------------------------- shop
CUSTOMERS = struct(
    "customer_id bigint", "full_name string", "email string", "phone string",
    "address string", "created_at timestamp",
)
PRODUCTS = struct(
    "product_id bigint", "product_name string", "price decimal(10,2)", "stock int",
    "category_id bigint", "attributes string", "created_at timestamp",
)
SHOP_ORDERS = struct(
    "order_id bigint", "customer_id bigint", "order_date timestamp_ntz", "status string",
    "total_amount decimal(12,2)",
)
ORDER_ITEMS = struct(
    "order_item_id bigint", "order_id bigint", "product_id bigint", "quantity int",
    "price decimal(10,2)",
)
PAYMENTS = struct(
    "payment_id bigint", "order_id bigint", "payment_date timestamp_ntz",
    "amount decimal(12,2)", "payment_method string",
)

CATEGORIES = struct("category_id bigint", "category_name string", "parent_category_id bigint")

# ------------------------------------------------------------ hospital
DEPARTMENTS = struct("department_id bigint", "department_name string")
DOCTORS = struct(
    "doctor_id bigint", "full_name string", "specialization string", "salary decimal(12,2)",
    "department_id bigint", "supervisor_id bigint",
)
PATIENTS = struct(
    "patient_id bigint", "full_name string", "gender string", "dob date", "phone string",
    "address string", "created_at timestamp",
)
APPOINTMENTS = struct(
    "appointment_id bigint", "patient_id bigint", "doctor_id bigint",
    "appointment_date timestamp_ntz", "status string",
)
TREATMENTS = struct("treatment_id bigint", "treatment_name string", "cost decimal(10,2)")
PATIENT_TREATMENTS = struct(
    "pt_id bigint", "appointment_id bigint", "treatment_id bigint", "quantity int",
)
BILLING = struct(
    "bill_id bigint", "appointment_id bigint", "total_amount decimal(12,2)",
    "payment_status string",
)
AUDIT_LOG = struct(
    "log_id bigint", "action_type string", "table_name string", "action_time timestamp",
)

# ----------------------------------------------------------- workforce
WF_DEPARTMENTS = struct("department_id bigint", "department_name string")
EMPLOYEES = struct(
    "employee_id bigint", "name string", "salary decimal(10,2)", "department_id bigint",
    "manager_id bigint",
)
PROJECTS = struct(
    "project_id bigint", "project_name string", "end_date date", "budget decimal(12,2)",
)
EMPLOYEE_PROJECTS = struct(
    "employee_id bigint", "project_id bigint", "role string", "assigned_date date",
)

# Staff and their assignments as other systems send them.
STAFF = struct(
    "employee_id bigint", "name string", "email string", "phone string", "dob date", "hire_date date",
    "salary decimal(10,2)", "department_id bigint", "manager_id bigint",
)
ASSIGNMENTS = struct(
    "emp_proj_id bigint", "employee_id bigint", "project_id bigint", "role string", "assigned_date date",
)

# ------------------------------------------------------------- library
MEMBERS = struct("member_id bigint", "name string")
BOOKS = struct("book_id bigint", "title string", "total_copies int", "available_copies int")
ISSUED_BOOKS = struct(
    "issue_id bigint", "member_id bigint", "book_id bigint", "issue_date date",
    "return_date date", "due_date date", "status string",
)

# ----------------------------------------------------------- education
STUDENTS = struct("student_id bigint", "name string")
COURSES = struct("course_id bigint", "course_name string", "credits int")
ENROLLMENTS = struct(
    "enrollment_id bigint", "student_id bigint", "course_id bigint", "marks int",
    "grade string", "enrolled_at timestamp",
)

# Allowed values of the enumerated columns, in their stored spelling.
ORDER_STATUSES = ("Pending", "Shipped", "Delivered", "Cancelled")
PAYMENT_METHODS = ("Card", "UPI", "NetBanking", "Cash")
GENDERS = ("Male", "Female", "Other")
APPOINTMENT_STATUSES = ("Scheduled", "Completed", "Cancelled")
PAYMENT_STATUSES = ("Pending", "Paid")
LOAN_STATUSES = ("Issued", "Returned", "Late")


@dataclass(frozen=True)
class UniqueRule:
    """Columns that must be unique among otherwise valid rows.

    The row with the lowest key keeps the value; a NULL in any column never
    conflicts. ``fold_case_accents`` compares strings ignoring case and accents.
    """

    columns: tuple[str, ...]
    fold_case_accents: bool = False

    @property
    def reason(self) -> str:
        return "unique:" + ",".join(self.columns)


@dataclass(frozen=True)
class TableSpec:
    """A table's key and rules.

    ``checks`` maps a column to a SQL predicate that must not be FALSE (NULL
    passes). ``references`` maps a column to the parent table whose accepted
    keys it must name (NULL passes).
    """

    name: str
    key: str
    schema: T.StructType
    not_null: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    checks: dict[str, str] = field(default_factory=dict)
    enums: dict[str, tuple[str, ...]] = field(default_factory=dict)
    json_columns: tuple[str, ...] = ()
    references: dict[str, str] = field(default_factory=dict)
    unique: tuple[UniqueRule, ...] = ()


SHOP_SPECS = {
    "customers": TableSpec(
        "customers", "customer_id", CUSTOMERS,
        not_null=("full_name", "email"),
        max_length={"full_name": 150, "email": 150, "phone": 15},
        unique=(UniqueRule(("email",), fold_case_accents=True),),
    ),
    "products": TableSpec(
        "products", "product_id", PRODUCTS,
        not_null=("product_name", "price", "stock"),
        max_length={"product_name": 150},
        checks={"price": "price > 0", "stock": "stock >= 0"},
        json_columns=("attributes",),
    ),
    "shop_orders": TableSpec(
        "shop_orders", "order_id", SHOP_ORDERS,
        not_null=("customer_id",),
        enums={"status": ORDER_STATUSES},
        references={"customer_id": "customers"},
    ),
    "order_items": TableSpec(
        "order_items", "order_item_id", ORDER_ITEMS,
        checks={"quantity": "quantity > 0"},
        references={"order_id": "shop_orders", "product_id": "products"},
        unique=(UniqueRule(("order_id", "product_id")),),
    ),
    "payments": TableSpec(
        "payments", "payment_id", PAYMENTS,
        enums={"payment_method": PAYMENT_METHODS},
        references={"order_id": "shop_orders"},
    ),
}

CATALOGUE_SPECS = {
    "categories": TableSpec(
        "categories", "category_id", CATEGORIES, not_null=("category_name",), max_length={"category_name": 100},
    ),
    "products": TableSpec("products", "product_id", PRODUCTS, references={"category_id": "categories"}),
}

HOSPITAL_SPECS = {
    "departments": TableSpec("departments", "department_id", DEPARTMENTS),
    "treatments": TableSpec(
        "treatments", "treatment_id", TREATMENTS,
        not_null=("treatment_name",),
        max_length={"treatment_name": 150},
        checks={"cost": "cost >= 0"},
    ),
    "doctors": TableSpec(
        "doctors", "doctor_id", DOCTORS,
        not_null=("full_name",),
        max_length={"full_name": 150, "specialization": 100},
        checks={"salary": "salary > 0"},
        references={"department_id": "departments"},
    ),
    "patients": TableSpec(
        "patients", "patient_id", PATIENTS,
        not_null=("full_name",),
        max_length={"full_name": 150, "phone": 15},
        enums={"gender": GENDERS},
    ),
    "appointments": TableSpec(
        "appointments", "appointment_id", APPOINTMENTS,
        enums={"status": APPOINTMENT_STATUSES},
        references={"patient_id": "patients", "doctor_id": "doctors"},
    ),
    "patient_treatments": TableSpec(
        "patient_treatments", "pt_id", PATIENT_TREATMENTS,
        references={"appointment_id": "appointments", "treatment_id": "treatments"},
        unique=(UniqueRule(("appointment_id", "treatment_id")),),
    ),
    "billing": TableSpec(
        "billing", "bill_id", BILLING,
        enums={"payment_status": PAYMENT_STATUSES},
        references={"appointment_id": "appointments"},
        unique=(UniqueRule(("appointment_id",)),),
    ),
}

WORKFORCE_SPECS = {
    "departments": TableSpec(
        "departments", "department_id", DEPARTMENTS,
        not_null=("department_name",), max_length={"department_name": 100},
        unique=(UniqueRule(("department_name",), fold_case_accents=True),),
    ),
    "employees": TableSpec(
        "employees", "employee_id", STAFF,
        not_null=("name", "email", "salary"), max_length={"name": 100, "email": 100, "phone": 15},
        checks={"salary": "salary >= 0"}, references={"department_id": "departments"},
        unique=(UniqueRule(("email",), fold_case_accents=True),),
    ),
    "projects": TableSpec(
        "projects", "project_id", PROJECTS, not_null=("project_name",), max_length={"project_name": 150},
    ),
    "employee_projects": TableSpec(
        "employee_projects", "emp_proj_id", ASSIGNMENTS,
        max_length={"role": 100}, references={"employee_id": "employees", "project_id": "projects"},
        unique=(UniqueRule(("employee_id", "project_id")),),
    ),
}

LIBRARY_SPECS = {
    "members": TableSpec(
        "members", "member_id", struct("member_id bigint", "name string", "email string"),
        not_null=("name", "email"), max_length={"name": 100, "email": 100},
        unique=(UniqueRule(("email",), fold_case_accents=True),),
    ),
    "books": TableSpec("books", "book_id", BOOKS, not_null=("title",), max_length={"title": 150}),
    "issued_books": TableSpec(
        "issued_books", "issue_id", ISSUED_BOOKS,
        checks={"due_date": "due_date >= issue_date"}, enums={"status": LOAN_STATUSES},
        references={"member_id": "members", "book_id": "books"},
    ),
}

EDUCATION_SPECS = {
    "students": TableSpec(
        "students", "student_id", struct("student_id bigint", "name string", "email string", "dob date"),
        not_null=("name", "email", "dob"), max_length={"name": 100, "email": 100},
        unique=(UniqueRule(("email",), fold_case_accents=True),),
    ),
    "courses": TableSpec(
        "courses", "course_id", COURSES, not_null=("course_name", "credits"), max_length={"course_name": 100},
    ),
    "enrollments": TableSpec(
        "enrollments", "enrollment_id", ENROLLMENTS,
        not_null=("student_id", "course_id"), checks={"marks": "marks BETWEEN 0 AND 100"},
        references={"student_id": "students", "course_id": "courses"},
        unique=(UniqueRule(("student_id", "course_id")),),
    ),
}

SHOP_TABLES = ("customers", "products", "shop_orders", "order_items", "payments")
HOSPITAL_TABLES = (
    "departments", "doctors", "patients", "appointments", "treatments",
    "patient_treatments", "billing",
)

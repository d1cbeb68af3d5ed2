"""Schemas for the fourteen normalized store tables and the nine denormalized export tables.

Fact rows reference a specific version: a course instance references its layout version, and an
allocation its salary version. Adding a version therefore never changes existing results.
"""

from dataclasses import replace

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
)

from rostra.model.spec import Field, ForeignKey, NotNull, OnDelete, Range, TableSpec

ID = LongType()
INT = IntegerType()
TEXT = StringType()

# Maps each study period to its quarter.
STUDY_PERIODS = {"P1": 1, "P2": 2, "P3": 3, "P4": 4}

# Maximum course instances per employee and period when allocation_rule is empty.
DEFAULT_WORKLOAD_LIMIT = 4

# A term is one period of one year; the workload limit applies per employee and term.
TERM_KEY = ["study_year", "study_period"]
EMPLOYEE_TERM_KEY = ["employee_id", *TERM_KEY]

STUDY_PERIOD = TableSpec(
    "study_period",
    (
        Field("code", TEXT, max_length=2),
        Field("quarter_num", INT, check=Range(at_least=1, at_most=4)),
    ),
)
JOB_TITLE = TableSpec("job_title", (Field("job_title", TEXT, max_length=80),))
PERSON = TableSpec(
    "person",
    (
        Field("personal_number", TEXT, max_length=32),
        Field("first_name", TEXT),
        Field("last_name", TEXT),
        Field("email", TEXT),
        Field("phone_number", TEXT),
        Field("address", TEXT),
    ),
    unique=(("email",),),
)
DEPARTMENT = TableSpec(
    "department",
    (
        Field("department_id", ID),
        Field("department_name", TEXT),
        Field("manager_employee_id", ID, required=False),
    ),
    unique=(("department_name",), ("manager_employee_id",)),
    generated_key=True,
)
EMPLOYEE = TableSpec(
    "employee",
    (
        Field("employee_id", ID),
        PERSON["personal_number"],
        DEPARTMENT["department_id"],
        JOB_TITLE["job_title"],
        Field("skill_set", TEXT),
        Field("supervisor_id", ID, required=False),
    ),
    unique=(("personal_number",),),
    generated_key=True,
)
EMPLOYEE_SALARY_HISTORY = TableSpec(
    "employee_salary_history",
    (
        Field("salary_version_id", ID),
        EMPLOYEE["employee_id"],
        Field("version_no", INT),
        Field("salary_hour", DecimalType(10, 2), check=Range(above=0)),
    ),
    unique=(("employee_id", "version_no"),),
    generated_key=True,
)
COURSE_LAYOUT = TableSpec(
    "course_layout",
    (Field("course_code", TEXT, max_length=16), Field("course_name", TEXT)),
)
COURSE_LAYOUT_VERSION = TableSpec(
    "course_layout_version",
    (
        Field("layout_version_id", ID),
        COURSE_LAYOUT["course_code"],
        Field("version_no", INT),
        Field("hp", DecimalType(4, 1), check=Range(above=0)),
        Field("min_students", INT, check=Range(at_least=0)),
        Field("max_students", INT, check=Range(at_least="min_students")),
    ),
    unique=(("course_code", "version_no"),),
    generated_key=True,
)
COURSE_INSTANCE = TableSpec(
    "course_instance",
    (
        Field("instance_id", TEXT, max_length=32),
        COURSE_LAYOUT["course_code"],
        Field("layout_version_no", INT),
        Field("study_year", INT, check=Range(at_least=2000, at_most=2100)),
        STUDY_PERIOD["code"].named("study_period"),
        Field("num_students", INT, check=Range(at_least=0)),
    ),
)
TEACHING_ACTIVITY = TableSpec(
    "teaching_activity",
    (
        Field("activity_id", ID),
        Field("activity_name", TEXT),
        Field("factor", DecimalType(6, 2), check=Range(above=0)),
        Field("is_derived", BooleanType(), default="false"),
    ),
    unique=(("activity_name",),),
    generated_key=True,
)
DERIVED_ACTIVITY_COEFFS = TableSpec(
    "derived_activity_coeffs",
    (
        TEACHING_ACTIVITY["activity_id"],
        Field("const_hours", DecimalType(12, 4)),
        Field("hp_coeff", DecimalType(12, 4)),
        Field("students_coeff", DecimalType(12, 4)),
    ),
)
PLANNED_ACTIVITY = TableSpec(
    "planned_activity",
    (
        Field("planned_activity_id", ID),
        COURSE_INSTANCE["instance_id"].named("course_instance_id"),
        TEACHING_ACTIVITY["activity_id"],
        Field("planned_hours", DecimalType(10, 2), check=Range(at_least=0)),
    ),
    unique=(("course_instance_id", "activity_id"),),
    generated_key=True,
)
ALLOCATION = TableSpec(
    "allocation",
    (
        Field("allocation_id", ID),
        EMPLOYEE["employee_id"],
        PLANNED_ACTIVITY["course_instance_id"],
        TEACHING_ACTIVITY["activity_id"],
        EMPLOYEE_SALARY_HISTORY["salary_version_id"],
        Field("allocated_hours", DecimalType(10, 2), check=Range(at_least=0)),
    ),
    unique=(("employee_id", "course_instance_id", "activity_id"),),
    generated_key=True,
)
ALLOCATION_RULE = TableSpec(
    "allocation_rule",
    (Field("max_instances_per_period", INT, check=Range(at_least=1)),),
    keyed=False,
)

COEFFICIENT_COLUMNS = DERIVED_ACTIVITY_COEFFS.columns[1:]


def _index_by_name(*specs: TableSpec) -> dict[str, TableSpec]:
    return {spec.name: spec for spec in specs}


def _insert_fields_after(
    spec: TableSpec, after_column: str, *new_fields: Field
) -> TableSpec:
    index = spec.columns.index(after_column) + 1
    return replace(
        spec, fields=(*spec.fields[:index], *new_fields, *spec.fields[index:])
    )


def _build_foreign_key(
    table: TableSpec,
    column: str,
    parent: TableSpec,
    on_delete: OnDelete = OnDelete.RESTRICT,
) -> ForeignKey:
    return ForeignKey(table.name, (column,), parent.name, (parent.key,), on_delete)


STORE_TABLES = _index_by_name(
    STUDY_PERIOD,
    JOB_TITLE,
    PERSON,
    DEPARTMENT,
    EMPLOYEE,
    EMPLOYEE_SALARY_HISTORY,
    COURSE_LAYOUT,
    COURSE_LAYOUT_VERSION,
    COURSE_INSTANCE,
    TEACHING_ACTIVITY,
    DERIVED_ACTIVITY_COEFFS,
    PLANNED_ACTIVITY,
    ALLOCATION,
    ALLOCATION_RULE,
)

# Lookup tables of allowed column values. Exports omit them, but a snapshot may include them.
VALUE_LISTS = _index_by_name(STUDY_PERIOD, JOB_TITLE)

# Jobs use this denormalized schema to avoid joins to person, course_layout and the coefficients.
EXPORT_TABLES = _index_by_name(
    DEPARTMENT,
    _insert_fields_after(
        replace(EMPLOYEE, unique=EMPLOYEE.unique + PERSON.unique),
        "personal_number",
        *PERSON.fields[1:],
    ),
    EMPLOYEE_SALARY_HISTORY,
    _insert_fields_after(
        COURSE_LAYOUT_VERSION, "course_code", COURSE_LAYOUT["course_name"]
    ),
    COURSE_INSTANCE,
    _insert_fields_after(
        TEACHING_ACTIVITY,
        "is_derived",
        *(DERIVED_ACTIVITY_COEFFS[name].optional() for name in COEFFICIENT_COLUMNS),
    ),
    PLANNED_ACTIVITY,
    ALLOCATION,
    ALLOCATION_RULE,
)

FOREIGN_KEYS = (
    _build_foreign_key(DEPARTMENT, "manager_employee_id", EMPLOYEE, OnDelete.SET_NULL),
    _build_foreign_key(EMPLOYEE, "personal_number", PERSON),
    _build_foreign_key(EMPLOYEE, "department_id", DEPARTMENT),
    _build_foreign_key(EMPLOYEE, "job_title", JOB_TITLE),
    _build_foreign_key(EMPLOYEE, "supervisor_id", EMPLOYEE, OnDelete.SET_NULL),
    _build_foreign_key(
        EMPLOYEE_SALARY_HISTORY, "employee_id", EMPLOYEE, OnDelete.CASCADE
    ),
    _build_foreign_key(COURSE_LAYOUT_VERSION, "course_code", COURSE_LAYOUT),
    _build_foreign_key(COURSE_INSTANCE, "course_code", COURSE_LAYOUT),
    ForeignKey(
        "course_instance",
        ("course_code", "layout_version_no"),
        "course_layout_version",
        ("course_code", "version_no"),
    ),
    _build_foreign_key(COURSE_INSTANCE, "study_period", STUDY_PERIOD),
    _build_foreign_key(
        DERIVED_ACTIVITY_COEFFS, "activity_id", TEACHING_ACTIVITY, OnDelete.CASCADE
    ),
    _build_foreign_key(
        PLANNED_ACTIVITY, "course_instance_id", COURSE_INSTANCE, OnDelete.CASCADE
    ),
    _build_foreign_key(PLANNED_ACTIVITY, "activity_id", TEACHING_ACTIVITY),
    _build_foreign_key(ALLOCATION, "employee_id", EMPLOYEE),
    _build_foreign_key(
        ALLOCATION, "course_instance_id", COURSE_INSTANCE, OnDelete.CASCADE
    ),
    _build_foreign_key(ALLOCATION, "activity_id", TEACHING_ACTIVITY),
    _build_foreign_key(ALLOCATION, "salary_version_id", EMPLOYEE_SALARY_HISTORY),
)

# Child and parent come from the same export row, so these foreign keys always hold in an export.
INTRA_EXPORT_RELATIONS = {
    ("employee", "person"),
    ("employee", "job_title"),
    ("course_layout_version", "course_layout"),
    ("derived_activity_coeffs", "teaching_activity"),
}

# Departments are loaded before their employees, so this constraint is only enabled afterwards.
MANAGER_REQUIRED = NotNull("department", "manager_employee_id")

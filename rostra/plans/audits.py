"""Audits for stored rows that are suspicious but violate no constraint."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from rostra.functions.decimals import TOTAL_TYPE, total_or_zero, sum_amounts
from rostra.functions.hours import compute_allocation_cost
from rostra.model.tables import MANAGER_REQUIRED, PLANNED_ACTIVITY, STORE_TABLES
from rostra.operators.joins import flag_present, lookup_join, union_all
from rostra.operators.referential import ROOT, delete_blockers
from rostra.plans import views
from rostra.sources.tables import Source, activities, open_tables

# Parent tables whose rows exist to be referenced by other rows.
_AUDITED_TABLES = (
    "department",
    "employee",
    "employee_salary_history",
    "course_layout_version",
    "teaching_activity",
)


def audit_plans_on_derived(spark: SparkSession, source: Source) -> DataFrame:
    """Find stale plan rows that are ignored because their activity is now flagged as derived.

    If ``has_formula`` is false, no derived hours replace them, but they may still have allocations.
    """
    tables = open_tables(spark, source)
    plan_key = ["course_instance_id", "activity_id"]
    derived_activities = activities(tables).filter("is_derived").select("activity_id")
    allocated_hours = (
        tables["allocation"]
        .join(derived_activities, "activity_id")
        .groupBy(*plan_key)
        .agg(F.sum("allocated_hours").alias("allocated"))
    )
    stale_plans = (
        tables["planned_activity"]
        .join(derived_activities, "activity_id")
        .join(allocated_hours, plan_key, "left")
    )
    return flag_present(
        stale_plans, views.formulas(tables).select("activity_id"), "has_formula"
    ).select(
        *PLANNED_ACTIVITY.columns,
        "has_formula",
        total_or_zero("allocated").alias("allocated_hours")
    )


def audit_salary_owner(spark: SparkSession, source: Source) -> DataFrame:
    """Find allocations priced with another employee's salary.

    Each row also includes the cost at the allocated employee's own current pay.
    """
    tables = open_tables(spark, source)
    mismatched = views.price_allocations(tables).filter(
        col("owner_employee_id") != col("employee_id")
    )
    return lookup_join(mismatched, views.current_pay(tables), ["employee_id"]).select(
        "allocation_id",
        "employee_id",
        "owner_employee_id",
        col("cost").cast(TOTAL_TYPE).alias("cost"),
        compute_allocation_cost("current_pay")
        .cast(TOTAL_TYPE)
        .alias("own_latest_cost"),
    )


def audit_enrolment_bounds(spark: SparkSession, source: Source) -> DataFrame:
    """Find instances whose enrolment is outside their layout version's bounds, and by how much."""
    students = col("num_students").cast("long")
    shortfall = col("min_students") - students
    excess = students - col("max_students")
    return (
        views.instance_header(open_tables(spark, source))
        .filter((shortfall > 0) | (excess > 0))
        .select(
            "instance_id",
            "course_code",
            "num_students",
            "min_students",
            "max_students",
            when(shortfall > 0, "under").otherwise("over").alias("problem"),
            when(shortfall > 0, shortfall).otherwise(excess).alias("gap"),
        )
    )


def audit_unused_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Find cleanup candidates: rows with no references that block their deletion.

    These are departments without staff, employees with no allocations and no department to manage,
    unreferenced salary and layout versions, and unused activities.
    """
    tables = open_tables(spark, source)
    unused = []
    for table_name in _AUDITED_TABLES:
        keys = tables[table_name].select(STORE_TABLES[table_name].key)
        blocked_keys = (
            delete_blockers(tables, table_name, keys, [MANAGER_REQUIRED])
            .select(ROOT)
            .distinct()
        )
        deletable_keys = keys.toDF(ROOT).join(blocked_keys, ROOT, "left_anti")
        unused.append(deletable_keys.select(lit(table_name), col(ROOT).cast("string")))
    return union_all(rows.toDF("table_name", "row_key") for rows in unused)


def reconcile_cost_reports(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the three cost reports by totalling what each type of dangling reference excludes.

    Each allocation is counted under the first matching ``fate``. ``unknown_salary`` means it has no
    cost. ``unknown_instance`` excludes it from the instance and department reports, and
    ``unknown_employee`` or ``unknown_department`` from the department report only. All other
    allocations are ``reported``.
    """
    tables = open_tables(spark, source)
    employees = tables["employee"].select("employee_id", "department_id")
    employees = flag_present(
        employees, tables["department"].select("department_id"), "department_stored"
    )
    instances = (
        tables["course_instance"].select("instance_id").toDF("course_instance_id")
    )
    category = (
        when(isnull("salary_hour"), "unknown_salary")
        .when(~col("instance_stored"), "unknown_instance")
        .when(isnull("department_id"), "unknown_employee")
        .when(~col("department_stored"), "unknown_department")
        .otherwise("reported")
    )
    return (
        flag_present(tables["allocation"], instances, "instance_stored")
        .join(
            tables["employee_salary_history"].drop("employee_id"),
            "salary_version_id",
            "left",
        )
        .join(employees, "employee_id", "left")
        .groupBy(category.alias("fate"))
        .agg(
            count("*").alias("allocations"),
            sum_amounts("allocated_hours").alias("total_hours"),
            sum_amounts(compute_allocation_cost()).alias("total_cost"),
        )
    )

"""The hours and cost views that the reports and analyses are built from.

Joins to a layout or a salary always use the version that the fact names, never the newest one.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, size
from pyspark.sql.types import DecimalType

from rostra.functions.decimals import (
    AMOUNT_TYPE,
    TOTAL_TYPE,
    total_or_zero,
    sum_amounts,
)
from rostra.functions.hours import (
    sum_formula_hours,
    compute_allocation_cost,
    effective_hours,
    compute_formula_hours,
)
from rostra.model.tables import COEFFICIENT_COLUMNS, EMPLOYEE_TERM_KEY, TERM_KEY
from rostra.operators.admission import get_instance_terms
from rostra.operators.joins import as_shared_array, cross_join_lookup
from rostra.sources.tables import Frames, activities, is_broadcastable


def instance_header(t: Frames) -> DataFrame:
    """Each instance whose pinned layout is stored, with that layout's name, credits and bounds."""
    layouts = t["course_layout_version"].withColumnRenamed(
        "version_no", "layout_version_no"
    )
    return (
        t["course_instance"]
        .join(layouts, ["course_code", "layout_version_no"])
        .select(
            "instance_id",
            "course_code",
            "course_name",
            *TERM_KEY,
            "num_students",
            "layout_version_no",
            "hp",
            "min_students",
            "max_students",
        )
    )


def formulas(t: Frames) -> DataFrame:
    """The derived activities that have all their coefficients; the others yield no hours."""
    return _select_formula_activities(activities(t))


def with_formula_totals(
    t: Frames, rows: DataFrame, each: DecimalType = TOTAL_TYPE, **hp: str
) -> DataFrame:
    """Add to distinct instances their number of ``formulas``, and the hours of all of them.

    There is one such total for each column of credits in ``hp``. The hours of every single formula
    must fit the type ``each``. A few formulas are summed within each row, without a shuffle.
    """
    table = _select_formula_activities(t["teaching_activity"])
    if is_broadcastable(t, "teaching_activity"):
        totals = {
            name: sum_formula_hours("formulas", column, each)
            for name, column in hp.items()
        }
        shared = rows.withColumn("formulas", as_shared_array(table))
        return shared.withColumns(totals | {"formulas": size("formulas")})
    sums = [
        F.sum(compute_formula_hours(hp=column).cast(each)).alias(name)
        for name, column in hp.items()
    ]
    by_instance = cross_join_lookup(rows, table, is_small=False).groupBy("instance_id")
    totals = by_instance.agg(*sums, count("*").alias("formulas"))
    summed = rows.join(totals, "instance_id", "left")
    return summed.withColumns({name: total_or_zero(name) for name in hp}).fillna(
        {"formulas": 0}
    )


def get_plannable_activities(t: Frames) -> DataFrame:
    """The activities whose hours come from plan rows."""
    plannable = activities(t).filter(~col("is_derived"))
    return plannable.select("activity_id", "activity_name", "factor")


def get_effective_plan(t: Frames) -> DataFrame:
    """The plan rows that count, with their activity's name and factor."""
    return t["planned_activity"].join(get_plannable_activities(t), "activity_id")


def planned_hours(t: Frames) -> DataFrame:
    """Effective hours of each plan row of an activity that is not derived."""
    return _select_hours_columns(
        get_effective_plan(t), "course_instance_id", effective_hours()
    )


def derived_hours(t: Frames, *more: str) -> DataFrame:
    """Formula hours per instance and derived activity, with ``more`` columns of the header."""
    table = _select_formula_activities(t["teaching_activity"])
    per_formula = cross_join_lookup(
        instance_header(t), table, is_broadcastable(t, "teaching_activity")
    )
    return _select_hours_columns(
        per_formula, "instance_id", compute_formula_hours(), *more
    )


def activity_hours(t: Frames) -> DataFrame:
    """Effective hours per instance and activity, planned and derived together."""
    return planned_hours(t).unionByName(derived_hours(t))


def compute_required_hours(t: Frames, each: DecimalType = TOTAL_TYPE) -> DataFrame:
    """The instance header with ``total_hours`` over all activities, and ``has_hours``.

    Formula hours are summed within each row, so that only the plan is shuffled. The hours of every
    single activity must fit the type ``each``.
    """
    planned = (
        get_effective_plan(t)
        .groupBy(col("course_instance_id").alias("instance_id"))
        .agg(F.sum(effective_hours().cast(each)).alias("planned"))
    )
    rows = instance_header(t).join(planned, "instance_id", "left")
    return (
        with_formula_totals(t, rows, each, derived="hp")
        .withColumn(
            "total_hours", (total_or_zero("planned") + col("derived")).cast(TOTAL_TYPE)
        )
        .withColumn("has_hours", col("planned").isNotNull() | (col("formulas") > 0))
        .drop("planned", "derived", "formulas")
    )


def instance_total_hours(t: Frames) -> DataFrame:
    """Total effective hours of each instance that has any, even zero."""
    total = col("total_hours").cast(AMOUNT_TYPE).alias("total_effective_hours")
    with_hours = compute_required_hours(t, each=AMOUNT_TYPE).filter("has_hours")
    return with_hours.select(
        "instance_id", "course_code", "course_name", *TERM_KEY, total
    )


def price_allocations(t: Frames, with_term: bool = False) -> DataFrame:
    """Allocations with the pay, ``version_no`` and owner of their salary version, and ``cost``.

    The version counts whoever owns it. Allocations whose version is not stored are left out, and
    ``with_term`` so are those whose instance is not. The term is fetched first: the shuffle by
    salary then no longer carries instance ids, and leaves each employee's rows together for sums.
    """
    rows = t["allocation"]
    if with_term:
        rows = rows.join(get_instance_terms(t), "course_instance_id")
    salaries = t["employee_salary_history"].withColumnRenamed(
        "employee_id", "owner_employee_id"
    )
    return rows.join(salaries, "salary_version_id").withColumn(
        "cost", compute_allocation_cost()
    )


def current_pay(t: Frames) -> DataFrame:
    """Per ``employee_id``: their highest version as ``current_version_no`` and ``current_pay``."""
    return (
        t["employee_salary_history"]
        .groupBy("employee_id")
        .agg(
            F.max("version_no").alias("current_version_no"),
            max_by("salary_hour", "version_no").alias("current_pay"),
        )
    )


def allocation_cost(t: Frames) -> DataFrame:
    """The cost of each allocation."""
    return price_allocations(t).select(
        "allocation_id",
        "employee_id",
        "course_instance_id",
        "activity_id",
        "salary_hour",
        col("cost").cast(AMOUNT_TYPE).alias("cost"),
    )


def cost_by_instance(t: Frames) -> DataFrame:
    """``total_cost`` per ``instance_id`` that allocations name, stored or not."""
    by_instance = price_allocations(t).groupBy(
        col("course_instance_id").alias("instance_id")
    )
    return by_instance.agg(sum_amounts("cost").alias("total_cost"))


def instance_cost(t: Frames) -> DataFrame:
    """Total cost of each stored instance. One without allocations has no row, not a zero."""
    stored = cost_by_instance(t).join(
        t["course_instance"].select("instance_id"), "instance_id"
    )
    return stored.select(
        "instance_id", col("total_cost").cast(AMOUNT_TYPE).alias("total_cost")
    )


def aggregate_cost_by_employee_term(t: Frames) -> DataFrame:
    """Allocations, hours and cost per stored employee and term, with the present department.

    Summing comes first, so that a busy employee reaches the later joins as one row per term.
    """
    return (
        price_allocations(t, with_term=True)
        .groupBy(*EMPLOYEE_TERM_KEY)
        .agg(
            count("*").alias("allocations"),
            sum_amounts("allocated_hours").alias("total_hours"),
            sum_amounts("cost").alias("total_cost"),
        )
        .join(t["employee"].select("employee_id", "department_id"), "employee_id")
    )


def aggregate_department_totals(t: Frames) -> DataFrame:
    """``allocations`` and ``total_cost`` per stored department and term."""
    return (
        aggregate_cost_by_employee_term(t)
        .groupBy("department_id", *TERM_KEY)
        .agg(
            F.sum("allocations").alias("allocations"),
            sum_amounts("total_cost").alias("total_cost"),
        )
        .join(
            t["department"].select("department_id", "department_name"), "department_id"
        )
    )


def department_cost_by_period(t: Frames) -> DataFrame:
    """Cost per department and term. All of an employee's cost is their present department's."""
    return aggregate_department_totals(t).select(
        "department_id", "department_name", *TERM_KEY, "total_cost"
    )


VIEWS: dict[str, Callable[[Frames], DataFrame]] = {
    "v_activity_hours": activity_hours,
    "v_course_instance_header": instance_header,
    "v_course_instance_total_hours": instance_total_hours,
    "v_allocation_cost": allocation_cost,
    "v_course_instance_cost": instance_cost,
    "v_department_cost_by_period": department_cost_by_period,
}


def register_views(t: Frames) -> None:
    """Make the six views queryable by name in the session's SQL."""
    for name, view in VIEWS.items():
        view(t).createOrReplaceTempView(name)


def _select_formula_activities(rows: DataFrame) -> DataFrame:
    derived = rows.filter("is_derived").dropna(subset=COEFFICIENT_COLUMNS)
    return derived.select("activity_id", "activity_name", *COEFFICIENT_COLUMNS)


def _select_hours_columns(
    rows: DataFrame, instance: str, hours: Column, *more: str
) -> DataFrame:
    return rows.select(
        col(instance).alias("course_instance_id"),
        "activity_id",
        "activity_name",
        hours.cast(AMOUNT_TYPE).alias("effective_hours"),
        *more,
    )

"""Workload reports: allocated versus planned hours, and employee load versus the limit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    greatest,
    lit,
    sort_array,
    struct,
    when,
)

from rostra.functions.decimals import (
    TOTAL_TYPE,
    count_or_zero,
    total_or_zero,
    safe_divide,
    sum_amounts,
)
from rostra.model.tables import EMPLOYEE_TERM_KEY, TERM_KEY
from rostra.operators.admission import (
    ASSIGNMENT_KEY,
    get_assignments,
    get_instance_terms,
    count_term_loads,
    get_workload_limit,
)
from rostra.operators.joins import union_all, cross_join_lookup
from rostra.operators.ordering import add_group_row_number
from rostra.plans import views
from rostra.sources.tables import Source, activities, open_tables


def planned_vs_allocated_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Compare required and allocated hours per instance and activity.

    ``status`` is the first match of ``unplanned``, ``covered``, ``unstaffed``, ``under``, ``over``.
    """
    t = open_tables(spark, source)
    key_columns = ["course_instance_id", "activity_id"]
    required = views.activity_hours(t).select(*key_columns, "effective_hours")
    allocated = t["allocation"].select(*key_columns, "allocated_hours")
    gap = (total_or_zero("effective_hours") - total_or_zero("allocated")).cast(
        TOTAL_TYPE
    )
    status = (
        when(col("effective_hours").isNull(), "unplanned")
        .when(gap == 0, "covered")
        .when(col("allocated").isNull(), "unstaffed")
        .when(gap > 0, "under")
        .otherwise("over")
    )
    return (
        union_all([required, allocated])
        .groupBy(col("course_instance_id").alias("instance_id"), "activity_id")
        .agg(
            F.max("effective_hours").alias("effective_hours"),
            F.sum("allocated_hours").alias("allocated"),
        )
        .join(views.instance_header(t).select("instance_id"), "instance_id")
        .select(
            "instance_id",
            "activity_id",
            "effective_hours",
            total_or_zero("allocated").alias("allocated_hours"),
            gap.alias("gap_hours"),
            status.alias("status"),
        )
    )


def teacher_workload(spark: SparkSession, source: Source) -> DataFrame:
    """Return load and spare capacity for every employee and term, including terms with no work."""
    t = open_tables(spark, source)
    terms = t["course_instance"].select(*TERM_KEY).distinct()
    workloads = (
        get_assignments(t, F.sum("allocated_hours").alias("hours"))
        .groupBy(*EMPLOYEE_TERM_KEY)
        .agg(count("*").alias("load"), F.sum("hours").alias("hours"))
    )
    load = count_or_zero("load")
    return (
        cross_join_lookup(t["employee"].select("employee_id", "department_id"), terms)
        .join(workloads, EMPLOYEE_TERM_KEY, "left")
        .select(
            *EMPLOYEE_TERM_KEY,
            "department_id",
            load.alias("instances"),
            total_or_zero("hours").alias("total_hours"),
            greatest(get_workload_limit(t) - load, lit(0)).alias("free_places"),
        )
    )


def teacher_hours_sheet(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per teacher and instance, with an array of their hours by activity."""
    t = open_tables(spark, source)
    activity_entry = struct("activity_name", col("allocated_hours").alias("hours"))
    teacher_name = concat_ws(" ", "first_name", "last_name").alias("teacher_name")
    return (
        t["allocation"]
        .join(activities(t).select("activity_id", "activity_name"), "activity_id")
        .groupBy(*ASSIGNMENT_KEY)
        .agg(
            sort_array(collect_list(activity_entry)).alias("activities"),
            sum_amounts("allocated_hours").alias("total_hours"),
        )
        .join(get_instance_terms(t, "course_code"), "course_instance_id")
        .join(
            t["employee"].select("employee_id", teacher_name, "job_title"),
            "employee_id",
        )
        .select(
            "employee_id",
            col("course_instance_id").alias("instance_id"),
            "teacher_name",
            "job_title",
            "course_code",
            *TERM_KEY,
            "activities",
            "total_hours",
        )
    )


def limit_impact(
    spark: SparkSession, source: Source, limits: Sequence[int] = tuple(range(1, 11))
) -> DataFrame:
    """Count the employees who would exceed each candidate workload limit, per term."""
    loads = count_term_loads(get_assignments(open_tables(spark, source)))
    histogram = loads.groupBy(*TERM_KEY, "load").agg(count("*").alias("people"))
    candidate_limits = lit(sorted(set(limits))).cast("array<int>")
    excess = greatest(col("load") - col("candidate_limit"), lit(0))
    return (
        histogram.withColumn("candidate_limit", explode(candidate_limits))
        .groupBy("candidate_limit", *TERM_KEY)
        .agg(
            F.sum("people").alias("employees"),
            F.sum(when(excess > 0, col("people")).otherwise(0)).alias("employees_over"),
            F.sum(excess * col("people")).alias("excess_instances"),
        )
    )


def overload_release_list(spark: SparkSession, source: Source) -> DataFrame:
    """Return the assignments that overloaded employees must release if they keep their earliest."""
    t = open_tables(spark, source)
    assignments = get_assignments(
        t,
        F.min("allocation_id").alias("since"),
        count("*").alias("allocations"),
        sum_amounts("allocated_hours").alias("total_hours"),
    )
    return (
        add_group_row_number(assignments, EMPLOYEE_TERM_KEY, ["since"], "position")
        .filter(col("position") > get_workload_limit(t))
        .select(
            "employee_id",
            col("course_instance_id").alias("instance_id"),
            *TERM_KEY,
            "position",
            "allocations",
            "total_hours",
        )
    )


def activity_mix_by_title(spark: SparkSession, source: Source) -> DataFrame:
    """Return each teaching activity's share of the allocated hours per job title and year."""
    t = open_tables(spark, source)
    title_year_window = Window.partitionBy("job_title", "study_year")
    return (
        t["allocation"]
        .join(get_instance_terms(t), "course_instance_id")
        .groupBy("employee_id", "study_year", "activity_id")
        .agg(F.sum("allocated_hours").alias("hours"))
        .join(t["employee"].select("employee_id", "job_title"), "employee_id")
        .groupBy("job_title", "study_year", "activity_id")
        .agg(count("*").alias("employees"), sum_amounts("hours").alias("total_hours"))
        .join(activities(t), "activity_id")
        .select("job_title", "study_year", "activity_name", "employees", "total_hours")
        .withColumn(
            "hours_share",
            safe_divide("total_hours", F.sum("total_hours").over(title_year_window)),
        )
    )

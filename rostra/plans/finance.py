"""Cost analyses for budgeting, chargeback and monitoring."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, nullifzero, struct

from rostra.functions.decimals import (
    AMOUNT_TYPE,
    TOTAL_TYPE,
    divide_to_hundredths,
    total_or_zero,
    safe_divide,
    sum_amounts,
)
from rostra.model.tables import TERM_KEY
from rostra.operators.joins import with_group_totals
from rostra.operators.ordering import top_n_per_group
from rostra.operators.subtotals import aggregate_grouping_sets
from rostra.plans import views
from rostra.sources.tables import Source, open_tables

COST_LEVELS = {
    "department_period": ["department_id", *TERM_KEY],
    "department_year": ["department_id", "study_year"],
    "department": ["department_id"],
    "year": ["study_year"],
    "total": [],
}


def budget_vs_actual_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each instance's budget (required hours at mean current pay) with its actual cost."""
    tables = open_tables(spark, source)
    mean_pay = divide_to_hundredths(F.sum("current_pay"), nullifzero(F.count("*")))
    hourly_rate = views.current_pay(tables).agg(mean_pay.cast(AMOUNT_TYPE)).scalar()
    return (
        views.compute_required_hours(tables)
        .join(views.cost_by_instance(tables), "instance_id", "left")
        .select(
            "instance_id",
            "total_hours",
            (col("total_hours") * hourly_rate).cast(TOTAL_TYPE).alias("budget_cost"),
            total_or_zero("total_cost").alias("actual_cost"),
        )
        .withColumn(
            "overrun", (col("actual_cost") - col("budget_cost")).cast(TOTAL_TYPE)
        )
    )


def cost_per_student(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the cost per student and per student credit for each course and year."""
    tables = open_tables(spark, source)
    cost = total_or_zero(F.sum("total_cost"))
    students = F.sum("num_students")
    student_credits = F.sum(col("num_students") * col("hp"))
    return (
        views.instance_header(tables)
        .join(views.cost_by_instance(tables), "instance_id", "left")
        .groupBy("course_code", "study_year")
        .agg(
            F.count("*").alias("instances"),
            students.alias("students"),
            cost.alias("total_cost"),
            safe_divide(cost, students).alias("cost_per_student"),
            safe_divide(cost, student_credits).alias("cost_per_student_credit"),
        )
    )


def cost_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up teacher count, hours and cost from department and term to the grand total."""
    tables = open_tables(spark, source)
    department_ids = tables["department"].select("department_id")
    return aggregate_grouping_sets(
        views.aggregate_cost_by_employee_term(tables).join(
            department_ids, "department_id"
        ),
        COST_LEVELS,
        count_distinct("employee_id").alias("employees"),
        sum_amounts("total_hours").alias("total_hours"),
        sum_amounts("total_cost").alias("total_cost"),
    )


def department_cost_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each department's year-to-date cost and year-over-year growth per term."""
    # Each department has one row per term, so the number of terms bounds both window partitions.
    year_to_date_window = Window.partitionBy("department_id", "study_year").orderBy(
        "study_period"
    )
    previous_year_window = (
        Window.partitionBy("department_id", "study_period")
        .orderBy(col("study_year").cast("long"))
        .rangeBetween(-1, -1)
    )
    previous_cost = col("previous_year_cost")
    return (
        views.aggregate_department_totals(open_tables(spark, source))
        .repartition("department_id")
        .select(
            "department_id",
            *TERM_KEY,
            "total_cost",
            F.sum("total_cost")
            .over(year_to_date_window)
            .cast(TOTAL_TYPE)
            .alias("year_to_date_cost"),
            F.max("total_cost").over(previous_year_window).alias("previous_year_cost"),
        )
        .withColumn(
            "growth", safe_divide(col("total_cost") - previous_cost, previous_cost)
        )
    )


def top_cost_instances(
    spark: SparkSession, source: Source, count: int = 10
) -> DataFrame:
    """Return the most expensive instances of each term, with their share of the term's cost."""
    tables = open_tables(spark, source)
    costs = views.cost_by_instance(tables).join(
        tables["course_instance"], "instance_id"
    )
    top_instances = top_n_per_group(
        costs, TERM_KEY, [desc("total_cost"), "instance_id"], count, "position"
    )
    term_costs = costs.groupBy(*TERM_KEY).agg(F.sum("total_cost").alias("term_cost"))
    return top_instances.join(term_costs, TERM_KEY).select(
        *TERM_KEY,
        "position",
        "instance_id",
        "course_code",
        "total_cost",
        safe_divide("total_cost", "term_cost").alias("period_share"),
    )


def instance_cost_by_department(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each instance's cost by the departments that staff it, for chargeback.

    The lead department is the one with the highest cost, with ties broken by lowest id.
    """
    tables = open_tables(spark, source)
    employees = tables["employee"].join(
        tables["department"], "department_id", "left_semi"
    )
    department_costs = (
        views.price_allocations(tables)
        .join(employees.select("employee_id", "department_id"), "employee_id")
        .groupBy(col("course_instance_id").alias("instance_id"), "department_id")
        .agg(sum_amounts("cost").alias("total_cost"))
    )
    lead_department = F.min(
        struct((-col("total_cost")).alias("saving"), "department_id")
    ).alias("lead")
    return (
        with_group_totals(
            department_costs,
            ["instance_id"],
            F.sum("total_cost").alias("whole"),
            lead_department,
        )
        .join(tables["course_instance"].select("instance_id"), "instance_id")
        .select(
            "instance_id",
            "department_id",
            "total_cost",
            safe_divide("total_cost", "whole").alias("cost_share"),
            (col("department_id") == col("lead.department_id")).alias("is_lead"),
        )
    )

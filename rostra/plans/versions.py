"""Reports on layout and salary version usage, and the impact of moving to the latest versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, max_by

from rostra.functions.decimals import (
    TOTAL_TYPE,
    count_or_zero,
    safe_divide,
    sum_amounts,
)
from rostra.functions.hours import compute_allocation_cost
from rostra.model.tables import EMPLOYEE_SALARY_HISTORY, EMPLOYEE_TERM_KEY, TERM_KEY
from rostra.operators.joins import flag_present, lookup_join, with_group_totals
from rostra.operators.ordering import add_previous_row
from rostra.plans import views
from rostra.sources.scratch import materialize
from rostra.sources.tables import Source, open_tables


def credit_changes_between_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the instances whose credits differ from the previous instance of the same course."""
    instance_columns = [
        "instance_id",
        "course_code",
        *TERM_KEY,
        "layout_version_no",
        "hp",
    ]
    instances = add_previous_row(
        views.instance_header(open_tables(spark, source)).select(instance_columns),
        group=["course_code"],
        order=[*TERM_KEY, "instance_id"],
        name="previous",
        columns=["instance_id", "layout_version_no", "hp"],
    )
    return instances.filter(col("hp") != col("previous.hp")).select(
        *instance_columns,
        col("previous.instance_id").alias("previous_instance_id"),
        col("previous.layout_version_no").alias("previous_version_no"),
        col("previous.hp").alias("previous_hp"),
    )


def salary_versions_in_use(spark: SparkSession, source: Source) -> DataFrame:
    """Return the salary versions used per employee and term, with total hours and cost."""
    t = open_tables(spark, source)
    usage = (
        views.price_allocations(t, with_term=True)
        .groupBy(*EMPLOYEE_TERM_KEY, "salary_version_id", "version_no", "salary_hour")
        .agg(
            sum_amounts("allocated_hours").alias("total_hours"),
            sum_amounts("cost").alias("total_cost"),
        )
    )
    version_count = count("*").alias("versions_in_period")
    return with_group_totals(materialize(usage), EMPLOYEE_TERM_KEY, version_count)


def salary_history_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each salary version with its pay change, ``is_current`` flag and allocation count.

    Versions are ordered by ``version_no``, which may have gaps; their ids do not imply an order.
    """
    t = open_tables(spark, source)
    history = add_previous_row(
        t["employee_salary_history"],
        ["employee_id"],
        ["version_no"],
        "previous",
        ["salary_hour"],
    )
    latest_versions = views.current_pay(t).select("employee_id", "current_version_no")
    history = flag_present(
        history, latest_versions.toDF("employee_id", "version_no"), "is_current"
    )
    allocation_counts = t["allocation"].groupBy("salary_version_id").count()
    previous_rate = col("previous.salary_hour")
    return history.join(allocation_counts, "salary_version_id", "left").select(
        *EMPLOYEE_SALARY_HISTORY.columns,
        previous_rate.alias("previous_salary_hour"),
        safe_divide(col("salary_hour") - previous_rate, previous_rate).alias(
            "change_ratio"
        ),
        "is_current",
        count_or_zero("count").alias("allocations"),
    )


def hours_at_latest_layout(spark: SparkSession, source: Source) -> DataFrame:
    """Compare formula hours at the pinned and latest layout for instances on an outdated layout."""
    t = open_tables(spark, source)
    latest_layouts = (
        t["course_layout_version"]
        .groupBy("course_code")
        .agg(
            F.max("version_no").alias("latest_version_no"),
            max_by("hp", "version_no").alias("latest_hp"),
        )
    )
    instances = lookup_join(
        views.instance_header(t), latest_layouts, ["course_code"], "inner"
    )
    outdated = instances.filter(col("layout_version_no") != col("latest_version_no"))
    return (
        views.with_formula_totals(
            t, outdated, pinned_hours="hp", latest_hours="latest_hp"
        )
        .select(
            "instance_id",
            col("layout_version_no").alias("pinned_version_no"),
            "latest_version_no",
            "pinned_hours",
            "latest_hours",
        )
        .withColumn(
            "change_hours", (col("latest_hours") - col("pinned_hours")).cast(TOTAL_TYPE)
        )
    )


def cost_at_latest_salary(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each instance's staffing cost at the pinned and latest salary versions.

    Employees with no salary version of their own fall back to the pinned rate.
    """
    t = open_tables(spark, source)
    return (
        lookup_join(views.price_allocations(t), views.current_pay(t), ["employee_id"])
        .withColumn("rate", coalesce("current_pay", "salary_hour"))
        .groupBy(col("course_instance_id").alias("instance_id"))
        .agg(
            sum_amounts("cost").alias("pinned_cost"),
            sum_amounts(compute_allocation_cost("rate")).alias("latest_cost"),
            count_if(col("rate") != col("salary_hour")).alias("repriced_allocations"),
        )
        .join(t["course_instance"].select("instance_id"), "instance_id")
        .select(
            "instance_id",
            "pinned_cost",
            "latest_cost",
            (col("latest_cost") - col("pinned_cost"))
            .cast(TOTAL_TYPE)
            .alias("difference"),
            "repriced_allocations",
        )
    )

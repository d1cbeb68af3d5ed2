"""Standard reports on hours, cost and workload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rostra.model.tables import STORE_TABLES, TERM_KEY
from rostra.operators.admission import (
    get_assignments,
    get_stored_limit,
    count_term_loads,
)
from rostra.plans import views
from rostra.sources.tables import Source, open_tables, with_lookup_tables

DEFAULT_COURSE = "ZX9000"

PERIOD_SUMMARY_SQL = """
    SELECT study_year,
           study_period,
           count(*) AS instances,
           count(cost.instance_id) AS staffed_instances,
           sum(num_students) AS students,
           CAST(coalesce(sum(total_effective_hours), 0) AS DECIMAL(22, 2)) AS total_hours,
           CAST(coalesce(sum(total_cost), 0) AS DECIMAL(22, 2)) AS total_cost
    FROM v_course_instance_header
    LEFT JOIN (SELECT instance_id, total_effective_hours FROM v_course_instance_total_hours)
        USING (instance_id)
    LEFT JOIN v_course_instance_cost AS cost USING (instance_id)
    GROUP BY study_year, study_period
"""


def report_course_versions(
    spark: SparkSession, source: Source, course_code: str = DEFAULT_COURSE
) -> DataFrame:
    """Return the layout version and credits of each instance of a course, oldest first."""
    header = views.instance_header(open_tables(spark, source))
    output_columns = [
        "instance_id",
        "course_code",
        "layout_version_no",
        "study_period",
        "study_year",
        "hp",
    ]
    instances = header.filter(col("course_code") == course_code).select(output_columns)
    # Rows with equal sort keys land in one partition, so add the id to avoid skew on large courses.
    return instances.orderBy(*TERM_KEY, "instance_id")


def report_activity_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Return effective hours per instance and activity, both planned and formula-derived."""
    hours = views.activity_hours(open_tables(spark, source))
    return hours.orderBy("course_instance_id", "activity_name")


def report_total_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Return total effective teaching hours per course instance."""
    return views.instance_total_hours(open_tables(spark, source)).orderBy("instance_id")


def report_allocation_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cost of each allocation at the salary version it references."""
    costs = views.allocation_cost(open_tables(spark, source))
    return costs.orderBy("course_instance_id", "allocation_id")


def report_instance_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Return the total staffing cost of each course instance that has allocations."""
    return views.instance_cost(open_tables(spark, source)).orderBy("instance_id")


def report_department_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Return staffing cost per department, year and period."""
    costs = views.department_cost_by_period(open_tables(spark, source))
    return costs.orderBy("department_name", *TERM_KEY)


def report_over_limit(spark: SparkSession, source: Source) -> DataFrame:
    """Return employees assigned to more instances in a term than the stored limit allows.

    Admission only validates new allocations, so violations caused by a lowered limit or a
    rescheduled instance show up here. The report is empty if no limit is stored.
    """
    t = open_tables(spark, source)
    loads = count_term_loads(get_assignments(t)).withColumnRenamed("load", "n")
    return loads.filter(col("n") > get_stored_limit(t).scalar())


def instance_header(spark: SparkSession, source: Source) -> DataFrame:
    """Return each course instance with its course name and pinned layout version."""
    return views.instance_header(open_tables(spark, source))


def planned_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Return the effective hours of planned activities: planned hours times the activity factor."""
    return views.planned_hours(open_tables(spark, source))


def derived_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Return the effective hours of derived activities, along with the formula inputs."""
    return views.derived_hours(open_tables(spark, source), "hp", "num_students")


def run_sql(spark: SparkSession, source: Source, statement: str) -> DataFrame:
    """Run a SQL query against the fourteen tables and six views."""
    t = with_lookup_tables(open_tables(spark, source))
    for name, spec in STORE_TABLES.items():
        t[name].select(spec.columns).createOrReplaceTempView(name)
    views.register_views(t)
    return spark.sql(statement)


def period_summary_from_views(spark: SparkSession, source: Source) -> DataFrame:
    """Register the six views and query them for students, hours and cost per term."""
    views.register_views(open_tables(spark, source))
    return spark.sql(PERIOD_SUMMARY_SQL)

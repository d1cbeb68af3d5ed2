"""Materialized reports: the seven-report pack and incrementally refreshed department costs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from rostra.functions.decimals import TOTAL_TYPE, count_or_zero, total_or_zero
from rostra.jobs.allocations import add_allocations
from rostra.model.tables import EXPORT_TABLES, TERM_KEY
from rostra.operators.joins import union_all
from rostra.plans import reports, views
from rostra.session import run_concurrently
from rostra.sources.scratch import materialize, resolve_output_folder
from rostra.sources.snapshots import Tables, open_snapshot
from rostra.sources.tables import Source, open_tables

_DEPARTMENT_TERM_KEY = ["department_id", *TERM_KEY]
_COST_INPUT_TABLES = [
    "allocation",
    "employee_salary_history",
    "course_instance",
    "employee",
    "department",
]


def report_pack(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    course_code: str = reports.DEFAULT_COURSE,
) -> DataFrame:
    """Run the seven reports on the same table state and publish them together, each one sorted.

    Returns control totals for each report: its row count and the sum of its last column, both
    computed from the written output.
    """
    t = open_tables(spark, source)
    report_dfs = {
        "report_course_versions": reports.report_course_versions(spark, t, course_code),
        "report_activity_hours": reports.report_activity_hours(spark, t),
        "report_total_hours": reports.report_total_hours(spark, t),
        "report_allocation_cost": reports.report_allocation_cost(spark, t),
        "report_instance_cost": reports.report_instance_cost(spark, t),
        "report_department_cost": reports.report_department_cost(spark, t),
        "report_over_limit": reports.report_over_limit(spark, t),
    }
    return union_all(
        published_df.agg(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            total_or_zero(F.sum(published_df.columns[-1])).alias("control_total"),
        )
        for name, published_df in Tables(spark, report_dfs).publish(output_dir).items()
    )


def refresh_department_cost(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Merge the cost of the allocations inserted by a load into the table ``department_cost``.

    The table holds each total before and after the load. It is published with the starting totals
    and the versions of the input files for both. Starting totals are reused while the stored tables
    are unchanged, and the refresh is idempotent: the same load is not merged twice.
    """
    t = open_tables(spark, source)
    folder = resolve_output_folder(spark, output_dir)
    snapshot = open_snapshot(spark, folder)
    versions = {
        "stored": t.version(_COST_INPUT_TABLES),
        "load": t.version([*EXPORT_TABLES, "allocation_request"]),
    }
    unchanged = {
        name
        for name, version in versions.items()
        if version and version == snapshot.facts.get(name)
    }
    if "load" in unchanged:
        return snapshot["department_cost"]

    def ensure_starting_cost() -> Tables:
        if "stored" in unchanged:
            return snapshot
        totals = views.aggregate_department_totals(t).withColumnRenamed(
            "total_cost", "cost_before"
        )
        totals = totals.select(*_DEPARTMENT_TERM_KEY, "cost_before")
        return snapshot.replace(starting_cost=materialize(totals))

    snapshot, load_changes = run_concurrently(
        spark, [ensure_starting_cost, lambda: add_allocations(t)]
    )
    added_totals = views.aggregate_department_totals(t.replace(**load_changes.appended))
    merged = snapshot["starting_cost"].join(added_totals, _DEPARTMENT_TERM_KEY, "full")
    totals = merged.select(
        *_DEPARTMENT_TERM_KEY,
        "cost_before",
        count_or_zero("allocations").alias("added_allocations"),
        (total_or_zero("cost_before") + total_or_zero("total_cost"))
        .cast(TOTAL_TYPE)
        .alias("cost_after"),
    )
    snapshot = snapshot.replace(department_cost=totals).with_facts(**versions)
    return snapshot.publish(folder)["department_cost"]

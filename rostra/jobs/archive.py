"""Move past study years into a self-contained archive that can reproduce their hours and costs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rostra.model.tables import EXPORT_TABLES
from rostra.operators.hierarchy import ascend, find_reachable_nodes
from rostra.operators.joins import lookup_join, union_all
from rostra.session import run_concurrently
from rostra.sources.scratch import materialize, resolve_output_folder
from rostra.sources.snapshots import Tables, open_snapshot
from rostra.sources.tables import Frames, Source, open_tables

_INSTANCE_ID_COL = "course_instance_id"


def archive_past_years(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    first_live_year: int = 2023,
    archive_dir: str | None = None,
) -> DataFrame:
    """Move the instances of earlier years, with their plans and allocations, into an archive.

    Rows they reference, directly or transitively, are ``copied`` to the archive and also stay in
    the live tables, as do all activities and the allocation rule. The archive is a valid source for
    every report. Returns one row per ``moved`` or ``copied`` row.

    The archive is published first and its rows are upserted, so an interrupted run loses no data
    and a rerun creates no duplicates.
    """
    t = open_tables(spark, source)
    folder = resolve_output_folder(spark, output_dir)
    is_past = col("study_year") < first_live_year
    past_instances = t["course_instance"].filter(is_past)
    past_ids = materialize(
        past_instances.select(col("instance_id").alias(_INSTANCE_ID_COL))
    )
    moved = {"course_instance": past_instances}
    live = {"course_instance": t["course_instance"].filter(~is_past)}
    for name in ("planned_activity", "allocation"):
        moved[name] = materialize(_filter_by_keys(t[name], past_ids))
        live[name] = _filter_by_keys(t[name], past_ids, "left_anti")
    copied = _get_referenced_rows(t, moved)

    archive_dir = str(archive_dir or f"{folder}/archive")
    archive = _upsert_into_archive(open_snapshot(spark, archive_dir), moved | copied)
    archive.replace(allocation_rule=t["allocation_rule"]).publish(archive_dir)
    t.replace(**live).publish(folder)
    return union_all(
        rows.select(
            lit(name).alias("table_name"),
            col(EXPORT_TABLES[name].key).cast("string").alias("row_key"),
            lit("moved" if name in moved else "copied").alias("action"),
        )
        for name, rows in (moved | copied).items()
    )


def _get_referenced_rows(t: Tables, moved: Frames) -> dict[str, DataFrame]:
    layout_keys = moved["course_instance"].select("course_code", "layout_version_no")
    salaries = _filter_by_keys(
        t["employee_salary_history"], moved["allocation"].select("salary_version_id")
    )
    salaries = materialize(salaries)

    hierarchy = t["employee"].join(t["department"], "department_id", "left")
    edge_sets = [
        hierarchy.select("employee_id", parent_col).toDF("node", "parent")
        for parent_col in ("supervisor_id", "manager_employee_id")
    ]
    start_nodes = union_all([moved["allocation"], salaries]).select(
        col("employee_id").alias("node")
    )
    reachable = find_reachable_nodes(
        start_nodes,
        run_concurrently(t.spark, [partial(ascend, edges) for edges in edge_sets]),
    )
    employees = materialize(
        _filter_by_keys(t["employee"], reachable.toDF("employee_id"))
    )
    layouts = _filter_by_keys(
        t["course_layout_version"], layout_keys.toDF("course_code", "version_no")
    )
    return {
        "department": _filter_by_keys(
            t["department"], employees.select("department_id")
        ),
        "employee": employees,
        "employee_salary_history": salaries,
        "course_layout_version": layouts,
        "teaching_activity": t["teaching_activity"],
    }


def _upsert_into_archive(archive: Tables, incoming: Frames) -> Tables:
    """Upsert ``incoming`` rows, rewriting a table only if it already has some of their keys."""
    for name, rows in incoming.items():
        # Archived ids can be reused, so the key of a fact row also includes its instance id.
        keys = rows.select(
            EXPORT_TABLES[name].key, *{_INSTANCE_ID_COL}.intersection(rows.columns)
        )
        if name in archive and not _filter_by_keys(archive[name], keys).isEmpty():
            archive = archive.replace(
                **{name: _filter_by_keys(archive[name], keys, "left_anti")}
            )
    return archive.append(**incoming)


def _filter_by_keys(
    rows: DataFrame, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    return lookup_join(rows, keys.distinct(), keys.columns, how).select(rows.columns)

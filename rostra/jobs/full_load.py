"""Full load from the raw feeds into a single new snapshot."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnull, lit

from rostra.jobs import allocations, course_loads, staff_loads
from rostra.jobs.change import ChangeSet, commit
from rostra.operators.joins import union_all
from rostra.operators.verdicts import is_rejected
from rostra.session import run_concurrently
from rostra.sources.snapshots import Tables
from rostra.sources.tables import Source, open_tables

Stages = dict[str, Callable[[Tables], ChangeSet]]

STAFF_STAGES: Stages = {
    "load_departments": staff_loads.add_departments,
    "load_staff": staff_loads.add_staff,
    "load_salary_versions": staff_loads.add_salary_versions,
}
COURSE_STAGES: Stages = {
    "load_layout_versions": course_loads.add_layout_versions,
    "load_course_instances": course_loads.add_course_instances,
    "load_plans": course_loads.add_plans,
}
MANAGER_STAGES: Stages = {"appoint_managers": staff_loads.set_managers}
ALLOCATION_STAGES: Stages = {"load_allocations": allocations.add_allocations}

# Branches within a phase do not read each other's output, so they run concurrently.
LOAD_PHASES = ([STAFF_STAGES, COURSE_STAGES], [MANAGER_STAGES, ALLOCATION_STAGES])


def full_load(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load departments, staff, managers, salaries, layouts, instances, plans and allocations.

    Each stage reads the output of its upstream stages. The result is published atomically as one
    snapshot, including the ``rejected`` and ``departments_without_manager`` tables, so an
    interrupted run can safely be restarted. Returns the row count per stage and outcome.
    """
    t = open_tables(spark, source)
    changes: dict[str, ChangeSet] = {}
    for branches in LOAD_PHASES:
        for branch_changes in run_concurrently(
            spark, [partial(_run_stages, stages, t) for stages in branches]
        ):
            changes |= branch_changes
            for change in branch_changes.values():
                t = change.applied_to(t)

    verdicts = union_all(
        change.verdicts.select(lit(stage).alias("stage"), "*")
        for stage, change in changes.items()
    )
    t = t.replace(
        load_summary=verdicts.groupBy("stage", "outcome").agg(
            count("*").alias("row_count")
        ),
        departments_without_manager=t["department"].filter(
            isnull("manager_employee_id")
        ),
    )
    return commit(t, verdicts.filter(is_rejected()), output_dir, strict)["load_summary"]


def _run_stages(stages: Stages, t: Tables) -> dict[str, ChangeSet]:
    changes = {}
    for stage, build_change_set in stages.items():
        changes[stage] = build_change_set(t)
        t = changes[stage].applied_to(t)
    return changes

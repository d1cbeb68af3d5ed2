"""Propose teachers for planned activities that have no allocation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from rostra.model.tables import EMPLOYEE_TERM_KEY, TERM_KEY
from rostra.operators.admission import (
    ASSIGNMENT_KEY,
    get_instance_terms,
    count_term_loads,
    get_workload_limit,
)
from rostra.operators.joins import lookup_join
from rostra.operators.matching import assign_tasks
from rostra.plans import views
from rostra.sources.scratch import materialize
from rostra.sources.tables import Source, open_tables

_INSTANCE_ID = "course_instance_id"


def staff_open_activities(spark: SparkSession, source: Source) -> DataFrame:
    """Propose a teacher for each unstaffed planned activity, within the workload limit.

    Candidates are the employees who have taught the course. An instance's unstaffed activities go
    to the least loaded teacher already assigned to it, which uses no extra capacity, or otherwise
    to one candidate with spare capacity. ``employee_id`` is null only if no candidate has capacity.
    """
    t = open_tables(spark, source)
    limit = get_workload_limit(t)
    instances = get_instance_terms(t, "course_code")
    unstaffed_activities = materialize(
        views.get_effective_plan(t)
        .filter(col("planned_hours") > 0)
        .join(t["allocation"], [_INSTANCE_ID, "activity_id"], "left_anti")
        .join(instances, _INSTANCE_ID)
    )
    all_assignments = (
        t["allocation"].select(ASSIGNMENT_KEY).distinct().join(instances, _INSTANCE_ID)
    )
    assignments = materialize(
        all_assignments.join(t["employee"], "employee_id", "left_semi")
    )
    loads = count_term_loads(assignments)

    relevant_assignments = lookup_join(
        assignments,
        unstaffed_activities.select(_INSTANCE_ID).distinct(),
        [_INSTANCE_ID],
        "left_semi",
    )
    existing_teachers = materialize(
        lookup_join(relevant_assignments, loads, EMPLOYEE_TERM_KEY)
        .filter(col("load") <= limit)
        .groupBy(_INSTANCE_ID)
        .agg(F.min(struct("load", "employee_id"))["employee_id"].alias("employee_id"))
    )
    pool = col("course_code").alias("pool")
    tasks = (
        unstaffed_activities.join(existing_teachers, _INSTANCE_ID, "left_anti")
        .groupBy(_INSTANCE_ID, *TERM_KEY, pool)
        .agg((-F.sum("planned_hours")).alias("priority"))
        .withColumn("task", col(_INSTANCE_ID))
    )
    candidates = (
        assignments.select(pool, "employee_id")
        .distinct()
        .withColumn("preference", lit(0))
    )
    new_teachers = assign_tasks(tasks, candidates, loads, limit)

    teachers = existing_teachers.unionByName(new_teachers.select(ASSIGNMENT_KEY))
    return unstaffed_activities.join(teachers, _INSTANCE_ID, "left").select(
        "planned_activity_id", _INSTANCE_ID, "activity_id", "employee_id"
    )

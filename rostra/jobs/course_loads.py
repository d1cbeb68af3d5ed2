"""Jobs that load layout versions, course instances and plan rows from the course feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, min_by

from rostra.functions.decimals import parse_decimal
from rostra.jobs.change import ChangeSet, get_inserted_rows, run_change
from rostra.jobs.screening import require_term, screen_plans
from rostra.model.feeds import COURSE_CHANGE
from rostra.operators.constraints import reject_invalid_rows
from rostra.operators.inserts import (
    OnConflict,
    assign_surrogate_keys,
    resolve_insert_conflicts,
)
from rostra.operators.joins import lookup_join, resolve_keys
from rostra.operators.verdicts import (
    apply_outcome_rules,
    when_inserted,
    missing_reference_rule,
    has_outcome,
)
from rostra.sources.scratch import materialize
from rostra.sources.tables import Frames, Source, get_feed_rows

LAYOUT_KEY = ["course_code", "version_no"]


def load_layout_versions(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Add new courses and layout versions. Existing versions are kept, so old results never change.

    Each ``layout`` row is marked ``invalid``, ``skipped`` or ``inserted``. A course is never
    renamed: every new version inherits the name of the course's first version.
    """
    return run_change(spark, source, add_layout_versions, output_dir, strict)


def add_layout_versions(t: Frames) -> ChangeSet:
    existing = t["course_layout_version"]
    required_cols = COURSE_CHANGE.kinds["layout"].required
    rows = reject_invalid_rows(get_feed_rows(t, "layout"), COURSE_CHANGE, required_cols)
    rows = resolve_insert_conflicts(rows, existing, OnConflict(LAYOUT_KEY, "skipped"))
    verdicts = assign_surrogate_keys(
        existing, rows, "layout_version_id", where=has_outcome("inserted")
    )

    name_cols = ["course_code", "course_name", "layout_version_id"]
    original_names = (
        existing.select(name_cols)
        .unionByName(verdicts.filter(has_outcome("inserted")).select(name_cols))
        .groupBy("course_code")
        .agg(min_by("course_name", "layout_version_id").alias("first_name"))
    )
    parsed = (
        lookup_join(verdicts, original_names, ["course_code"])
        .withColumn("hp", parse_decimal("hp", COURSE_CHANGE["hp"].type))
        .withColumns(
            {"course_name": when_inserted("first_name"), "hp": when_inserted("hp")}
        )
    )
    return ChangeSet(
        parsed.select("seq", "outcome", "layout_version_id", "course_name", "hp"),
        appended=get_inserted_rows("course_layout_version", parsed),
        verdicts=verdicts,
    )


def load_course_instances(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Add new course instances, each pinned to an existing layout version of its own course.

    Each ``instance`` row is marked ``invalid``, ``unknown_layout``, ``skipped`` (its id is already
    in use) or ``inserted``.
    """
    return run_change(spark, source, add_course_instances, output_dir, strict)


def add_course_instances(t: Frames) -> ChangeSet:
    rows = get_feed_rows(t, "instance")
    rows = reject_invalid_rows(
        rows, COURSE_CHANGE, ["instance_id", "num_students"], names=LAYOUT_KEY
    )
    rows = require_term(t, rows)
    rows = resolve_keys(
        rows, t["course_layout_version"], LAYOUT_KEY, "layout_version_id"
    )
    rows = apply_outcome_rules(
        rows,
        missing_reference_rule(
            "unknown_layout", isnull("layout_version_id"), *LAYOUT_KEY
        ),
    )
    verdicts = materialize(
        resolve_insert_conflicts(
            rows, t["course_instance"], OnConflict(["instance_id"], "skipped")
        )
    )
    instances = verdicts.withColumnRenamed("version_no", "layout_version_no")
    return ChangeSet(
        verdicts.select(
            "seq", "instance_id", "outcome", when_inserted("layout_version_id")
        ),
        appended=get_inserted_rows("course_instance", instances),
        verdicts=verdicts,
    )


def load_plans(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Add plan rows from feed rows that specify an instance, an activity and hours.

    A ``plan`` row for an unknown activity is ``ignored`` without error. Any other row is marked
    ``invalid``, ``unknown_instance``, ``derived`` (it references a derived activity),
    ``duplicate`` or ``inserted``.
    """
    return run_change(spark, source, add_plans, output_dir, strict)


def add_plans(t: Frames) -> ChangeSet:
    existing = t["planned_activity"]
    rows = resolve_insert_conflicts(
        screen_plans(t, get_feed_rows(t, "plan"), ignore_unknown=True),
        existing,
        OnConflict(["course_instance_id", "activity_id"], "duplicate", rejects=True),
    )
    verdicts = assign_surrogate_keys(
        existing, rows, "planned_activity_id", where=has_outcome("inserted")
    )
    parsed = verdicts.withColumns(
        {
            "activity_id": when_inserted("activity_id"),
            "planned_hours": when_inserted("hours"),
        }
    )
    return ChangeSet(
        parsed.select(
            "seq", "outcome", "planned_activity_id", "activity_id", "planned_hours"
        ),
        appended=get_inserted_rows("planned_activity", parsed),
        verdicts=verdicts,
    )

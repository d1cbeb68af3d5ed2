"""Jobs that process delete requests while preserving referential integrity."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, struct, when

from rostra.functions.decimals import count_or_zero
from rostra.jobs.change import ChangeSet, run_change
from rostra.model.feeds import FEED_BY_KIND
from rostra.model.tables import MANAGER_REQUIRED, STORE_TABLES
from rostra.operators.joins import flag_present, lookup_join, resolve_keys, union_all
from rostra.operators.referential import ROOT, delete_blockers, delete_cascade
from rostra.operators.verdicts import (
    OutcomeRule,
    apply_outcome_rules,
    format_rejection_reason,
    missing_reference_rule,
    has_outcome,
)
from rostra.sources.scratch import materialize
from rostra.sources.tables import Frames, Source, get_feed_rows

# Outcome -> foreign key column that blocks deleting an employee, in priority order.
_DELETE_BLOCKER_COLUMNS = {
    "has_allocations": "employee_id",
    "salary_in_use": "salary_version_id",
    "manager": "manager_employee_id",
}


def cancel_instances(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Delete cancelled instances with their plan rows and allocations. Return the deleted rows."""
    return run_change(spark, source, delete_instances, output_dir)


def delete_instances(t: Frames) -> ChangeSet:
    deletion = delete_cascade(
        t, "course_instance", _get_requested_keys(t, "cancel", "instance_id")
    )
    removed = union_all(
        rows.select(
            lit(table).alias("table_name"),
            col(STORE_TABLES[table].key).cast("string").alias("row_key"),
            col(ROOT).alias("instance_id"),
            *[
                col(name).alias("hours")
                for name in rows.columns
                if name.endswith("_hours")
            ],
        )
        for table, rows in deletion.removed.items()
    )
    return ChangeSet(removed, replaced=deletion.remaining)


def remove_employees(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Delete departing employees and their salary versions, and clear supervisor links to them.

    The delete is blocked if an allocation references the employee (``has_allocations``) or one of
    their salary versions (``salary_in_use``), or if they are a ``manager``. The blocking rows are
    published as the ``blockers`` table.
    """
    return run_change(spark, source, delete_employees, output_dir)


def delete_employees(t: Frames) -> ChangeSet:
    requested = _get_requested_keys(t, "leave", "employee_id")
    blockers = delete_blockers(t, "employee", requested, [MANAGER_REQUIRED])
    blockers = materialize(blockers.withColumnRenamed(ROOT, "employee_id"))

    def summarize_blockers(outcome: str, column: str) -> Column:
        count = count_if(col("column_name") == column)
        return when(
            count > 0, struct(lit(outcome).alias("outcome"), count.alias("rows"))
        )

    top_blocker = coalesce(
        *[summarize_blockers(*reason) for reason in _DELETE_BLOCKER_COLUMNS.items()]
    ).alias("kept")
    outcome = coalesce(
        "kept.outcome", when(col("is_stored"), "deleted").otherwise("unknown")
    )
    blocking_rows = count_or_zero("kept.rows").alias("blocking_rows")
    verdicts = materialize(
        flag_present(requested, t["employee"].select("employee_id"), "is_stored")
        .join(blockers.groupBy("employee_id").agg(top_blocker), "employee_id", "left")
        .select("employee_id", outcome.alias("outcome"), blocking_rows)
    )

    deleted_ids = verdicts.filter(has_outcome("deleted")).select("employee_id")
    deletion = delete_cascade(t, "employee", deleted_ids)
    version_counts = (
        deletion.removed["employee_salary_history"].groupBy("employee_id").count()
    )
    link_counts = (
        t["employee"]
        .join(deleted_ids, "employee_id", "left_anti")
        .groupBy("supervisor_id")
        .count()
    )
    result = (
        verdicts.join(
            version_counts.toDF("employee_id", "versions"), "employee_id", "left"
        )
        .join(link_counts.toDF("employee_id", "links"), "employee_id", "left")
        .select(
            *verdicts.columns,
            count_or_zero("versions").alias("salary_versions_deleted"),
            count_or_zero(when(has_outcome("deleted"), col("links"))).alias(
                "links_cleared"
            ),
        )
    )
    remaining = {name: deletion.remaining[name] for name in deletion.removed}
    return ChangeSet(result, replaced=remaining | {"blockers": blockers})


def retire_layout_versions(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Delete the requested layout versions. A version referenced by an instance is ``blocked``."""
    return run_change(spark, source, delete_layout_versions, output_dir)


def delete_layout_versions(t: Frames) -> ChangeSet:
    table = "course_layout_version"
    key = "layout_version_id"
    natural_key = ["course_code", "version_no"]
    requested = resolve_keys(
        _get_requested_keys(t, "retire", *natural_key), t[table], natural_key, key
    )
    blockers = (
        delete_blockers(t, table, requested.select(key))
        .groupBy(col(ROOT).alias(key))
        .agg(F.count("*").alias("pins"), F.min("row_key").alias("first_blocker"))
    )
    outcome = (
        when(isnull(key), "unknown")
        .when(isnull("pins"), "deleted")
        .otherwise("blocked")
    )
    verdicts = materialize(
        requested.join(blockers, key, "left").withColumn("outcome", outcome)
    )
    blocking_count = count_or_zero("pins").alias("blocking_instances")
    deletion = delete_cascade(
        t, table, verdicts.filter(has_outcome("deleted")).select(key)
    )
    return ChangeSet(
        verdicts.select(*natural_key, "outcome", blocking_count, "first_blocker"),
        replaced=deletion.remaining,
    )


def delete_departments(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Delete the requested departments. Return one row per requested name.

    A department with employees is kept and marked ``has_staff``. A manager who is unknown or
    belongs to another department does not block the delete.
    """
    return run_change(spark, source, close_departments, output_dir, strict)


def close_departments(t: Frames) -> ChangeSet:
    name_col, key = "department_name", "department_id"
    staff_counts = t["employee"].groupBy(key).agg(F.count("*"), F.min("employee_id"))
    requested = resolve_keys(
        _get_requested_keys(t, "close", name_col), t["department"], [name_col], key
    )
    verdicts = materialize(
        apply_outcome_rules(
            lookup_join(
                requested, staff_counts.toDF(key, "staff", "first_blocker"), [key]
            ),
            missing_reference_rule("unknown", isnull(key), name_col),
            OutcomeRule(
                "has_staff",
                col("staff") > 0,
                format_rejection_reason([name_col], "has staff"),
            ),
            otherwise="deleted",
        )
    )
    blocking_count = count_or_zero("staff").alias("blocking_employees")
    deleted_ids = verdicts.filter(has_outcome("deleted")).select(key)
    return ChangeSet(
        verdicts.select(name_col, key, "outcome", blocking_count, "first_blocker"),
        replaced={"department": t["department"].join(deleted_ids, key, "left_anti")},
        verdicts=_join_verdicts_to_requests(t, "close", verdicts, name_col),
    )


def delete_courses(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Delete the requested courses with all their layout versions. Return one row per course code.

    A course with an instance of any version is ``blocked`` and keeps all its versions.
    """
    return run_change(spark, source, withdraw_courses, output_dir, strict)


def withdraw_courses(t: Frames) -> ChangeSet:
    key = "course_code"
    layouts = t["course_layout_version"]
    requested = _get_requested_keys(t, "withdraw", key)
    for rows, count_col in ((layouts, "versions"), (t["course_instance"], "instances")):
        requested = requested.join(
            rows.groupBy(key).agg(F.count("*").alias(count_col)), key, "left"
        )
    verdicts = materialize(
        apply_outcome_rules(
            requested,
            missing_reference_rule("unknown", isnull("versions"), key),
            OutcomeRule(
                "blocked",
                col("instances") > 0,
                format_rejection_reason([key], "has instances"),
            ),
            otherwise="deleted",
        )
    )
    blocking_count = count_or_zero(when(has_outcome("blocked"), col("instances")))
    deleted_count = count_or_zero(when(has_outcome("deleted"), col("versions")))
    counts = blocking_count.alias("blocking_instances"), deleted_count.alias(
        "versions_deleted"
    )
    remaining = layouts.join(verdicts.filter(has_outcome("deleted")), key, "left_anti")
    return ChangeSet(
        verdicts.select(key, "outcome", *counts),
        replaced={"course_layout_version": remaining.select(layouts.columns)},
        verdicts=_join_verdicts_to_requests(t, "withdraw", verdicts, key),
    )


def _join_verdicts_to_requests(
    t: Frames, kind: str, verdicts: DataFrame, key: str
) -> DataFrame:
    """Join each request to its verdict on ``key``. Requests with a null key are ``invalid``."""
    rows = get_feed_rows(t, kind).join(
        verdicts.select(key, "outcome", "reason"), key, "left"
    )
    return apply_outcome_rules(
        rows, OutcomeRule("invalid", isnull(key), f"{key}: missing")
    )


def _get_requested_keys(t: Frames, kind: str, *key_cols: str) -> DataFrame:
    rows = t[FEED_BY_KIND[kind].name].filter(col("kind") == kind)
    return rows.select(*key_cols).dropna().distinct()

"""Jobs that update stored plans, enrolment, terms, departments and formula-derived hours."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, greatest, lit, posexplode, when

from rostra.functions.decimals import AMOUNT_TYPE, divide_to_hundredths, total_or_zero
from rostra.functions.hours import compute_formula_hours
from rostra.jobs.change import ChangeSet, ChangeRejectedError, run_change
from rostra.jobs.screening import (
    require_department,
    require_employee,
    require_instance,
    require_term,
    screen_plans,
)
from rostra.model.feeds import COURSE_CHANGE
from rostra.model.tables import ALLOCATION, PLANNED_ACTIVITY, TERM_KEY
from rostra.operators.admission import (
    get_assignments,
    diff_term_loads,
    get_workload_limit,
)
from rostra.operators.constraints import reject_invalid_rows
from rostra.operators.inserts import assign_surrogate_keys, conform_to_spec, update_from
from rostra.operators.joins import lookup_join, union_all
from rostra.operators.ordering import add_running_aggregate
from rostra.operators.verdicts import mark_latest_as_applied, has_outcome
from rostra.plans import views
from rostra.sources.scratch import materialize
from rostra.sources.snapshots import Tables
from rostra.sources.tables import Frames, Source, get_feed_rows

INSTANCE_ACTIVITY_KEY = ["course_instance_id", "activity_id"]


def merge_plan_revisions(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Upsert revised hours into the plan, using the latest valid revision of each plan row.

    Returns the full merged plan, with each row marked ``kept``, ``updated`` or ``inserted``.
    """
    return run_change(spark, source, revise_plans, output_dir, strict)


def revise_plans(t: Frames) -> ChangeSet:
    stored_plans = t["planned_activity"]
    verdicts = materialize(
        mark_latest_as_applied(
            screen_plans(t, get_feed_rows(t, "replan")), INSTANCE_ACTIVITY_KEY
        )
    )
    latest_revisions = verdicts.filter(has_outcome("applied")).select(
        *INSTANCE_ACTIVITY_KEY, "seq", "hours"
    )

    hours_changed = col("hours") != col("planned_hours")
    existing = stored_plans.join(latest_revisions, INSTANCE_ACTIVITY_KEY, "left")
    inserted = assign_surrogate_keys(
        stored_plans,
        latest_revisions.join(stored_plans, INSTANCE_ACTIVITY_KEY, "left_anti"),
        "planned_activity_id",
    )
    merged = union_all(
        [
            existing.withColumn(
                "status", when(hours_changed, "updated").otherwise("kept")
            ),
            inserted.withColumn("status", lit("inserted")),
        ]
    ).withColumn("planned_hours", coalesce("hours", "planned_hours"))
    return ChangeSet(
        merged.select(
            *INSTANCE_ACTIVITY_KEY, "planned_activity_id", "planned_hours", "status"
        ),
        replaced={"planned_activity": conform_to_spec(merged, PLANNED_ACTIVITY)},
        verdicts=verdicts,
    )


def apply_enrolment_updates(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Apply each instance's latest student count. A late-arriving row never overwrites a newer one.

    Returns every stored instance with its count before and after. Allocated hours do not change.
    """
    return run_change(spark, source, update_enrolment, output_dir, strict)


def update_enrolment(t: Frames) -> ChangeSet:
    requests = reject_invalid_rows(
        get_feed_rows(t, "enrol"), COURSE_CHANGE, ["num_students"]
    )
    verdicts = materialize(
        mark_latest_as_applied(
            require_instance(t, requests), ["instance_id"], ["sent_at"]
        )
    )
    latest_updates = verdicts.filter(has_outcome("applied")).select(
        "instance_id", "num_students", "seq"
    )
    instances_before = t["course_instance"].withColumnRenamed(
        "num_students", "students_before"
    )
    updated_instances = update_from(
        t["course_instance"], latest_updates.drop("seq"), ["instance_id"]
    )
    return ChangeSet(
        instances_before.join(latest_updates, "instance_id", "left").select(
            "instance_id",
            "students_before",
            coalesce("num_students", "students_before").alias("num_students"),
            col("seq").alias("applied_seq"),
        ),
        replaced={"course_instance": updated_instances},
        verdicts=verdicts,
    )


def reschedule_instances(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Move instances to other terms; return changed loads that exceed the limit before or after.

    No move is rejected because of workload, so the impact is reported instead.
    """
    return run_change(spark, source, update_terms, output_dir, strict)


def update_terms(t: Tables) -> ChangeSet:
    requests = require_instance(t, require_term(t, get_feed_rows(t, "reschedule")))
    verdicts = materialize(mark_latest_as_applied(requests, ["instance_id"]))
    latest_updates = verdicts.filter(has_outcome("applied")).select(
        "instance_id", *TERM_KEY
    )
    replaced = {
        "course_instance": update_from(
            t["course_instance"], latest_updates, ["instance_id"]
        )
    }
    limit = get_workload_limit(t)
    over_limit_changes = (
        diff_term_loads(get_assignments(t), get_assignments(t.replace(**replaced)))
        .filter(greatest("n_before", "n_after") > limit)
        .withColumn("over_limit", col("n_after") > limit)
    )
    return ChangeSet(over_limit_changes, replaced=replaced, verdicts=verdicts)


def transfer_employees(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Transfer employees between departments and restate the affected department costs.

    Department membership is not versioned, so all of an employee's historical cost is attributed
    to the new department.
    """
    return run_change(spark, source, update_departments, output_dir, strict)


def update_departments(t: Frames) -> ChangeSet:
    requests = require_department(t, require_employee(t, get_feed_rows(t, "transfer")))
    verdicts = materialize(mark_latest_as_applied(requests, ["employee_id"]))
    latest_transfers = verdicts.filter(has_outcome("applied")).select(
        "employee_id", "department_id"
    )

    def sum_cost_for_side(side: int) -> Column:
        return total_or_zero(F.sum(when(col("side") == side, col("total_cost"))))

    old_and_new_departments = posexplode(
        array("department_id", coalesce("new_id", "department_id"))
    )
    restated_costs = (
        views.aggregate_cost_by_employee_term(t)
        .join(latest_transfers.toDF("employee_id", "new_id"), "employee_id", "left")
        .select(
            old_and_new_departments.alias("side", "department_id"),
            *TERM_KEY,
            "total_cost",
        )
        .groupBy("department_id", *TERM_KEY)
        .agg(
            sum_cost_for_side(0).alias("cost_before"),
            sum_cost_for_side(1).alias("cost_after"),
        )
        .filter(col("cost_before") != col("cost_after"))
        .join(t["department"].select("department_id"), "department_id")
    )
    updated_employees = update_from(t["employee"], latest_transfers, ["employee_id"])
    return ChangeSet(
        restated_costs, replaced={"employee": updated_employees}, verdicts=verdicts
    )


def rescale_derived_allocations(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Rescale formula-derived allocations to current enrolment, preserving each teacher's share.

    Rounding is applied to running totals rather than to individual rows, so an activity's new hours
    sum exactly to its formula hours. If any value overflows the ``allocated_hours`` column, the job
    raises :class:`ChangeRejectedError` and publishes nothing.
    """
    return run_change(spark, source, rescale_hours, output_dir)


def rescale_hours(t: Frames) -> ChangeSet:
    rescaled = materialize(_rescale_allocations(t))
    cast_hours = col("new_hours").try_cast(ALLOCATION["allocated_hours"].type)
    if overflow_row := rescaled.filter(cast_hours.isNull()).first():
        raise ChangeRejectedError(
            f"allocation {overflow_row.allocation_id} cannot hold {overflow_row.new_hours} hours"
        )
    new_hours = rescaled.select("allocation_id", cast_hours.alias("allocated_hours"))
    updated_allocations = update_from(t["allocation"], new_hours, ["allocation_id"])
    return ChangeSet(
        rescaled.drop(*INSTANCE_ACTIVITY_KEY),
        replaced={"allocation": updated_allocations},
    )


def _rescale_allocations(t: Frames) -> DataFrame:
    formulas = views.formulas(t)
    derived_allocations = t["allocation"].join(formulas, "activity_id", "left_semi")
    instances = views.instance_header(t).withColumnRenamed(
        "instance_id", "course_instance_id"
    )
    target = col("target")
    allocated = col("allocated")
    stale_totals = (
        derived_allocations.groupBy(INSTANCE_ACTIVITY_KEY)
        .agg(F.sum("allocated_hours").alias("allocated"))
        .join(instances, "course_instance_id")
        .join(formulas, "activity_id")
        .select(
            *INSTANCE_ACTIVITY_KEY,
            "allocated",
            compute_formula_hours().cast(AMOUNT_TYPE).alias("target"),
        )
        .filter((allocated > 0) & (target >= 0) & (target != allocated))
    )
    df = lookup_join(
        derived_allocations.select(
            "allocation_id", *INSTANCE_ACTIVITY_KEY, "allocated_hours"
        ),
        stale_totals,
        INSTANCE_ACTIVITY_KEY,
        "inner",
    )
    df = add_running_aggregate(
        df,
        INSTANCE_ACTIVITY_KEY,
        ["allocation_id"],
        "so_far",
        F.sum,
        col("allocated_hours"),
    )

    def scale_to_target(hours: Column) -> Column:
        return divide_to_hundredths(target * hours.cast("decimal(20,2)"), allocated)

    share = scale_to_target(col("so_far")) - scale_to_target(
        col("so_far") - col("allocated_hours")
    )
    hours_cols = [
        col("allocated_hours").alias("old_hours"),
        share.cast(AMOUNT_TYPE).alias("new_hours"),
    ]
    return df.select("allocation_id", *INSTANCE_ACTIVITY_KEY, *hours_cols)

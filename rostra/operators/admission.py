"""Enforce the workload limit: the maximum distinct course instances per employee and term."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    format_string,
    greatest,
    lit,
    struct,
)

from rostra.functions.decimals import count_or_zero
from rostra.model.tables import DEFAULT_WORKLOAD_LIMIT, EMPLOYEE_TERM_KEY, TERM_KEY
from rostra.operators.joins import flag_present, lookup_join, union_all
from rostra.operators.ordering import top_n_per_group
from rostra.sources.scratch import materialize
from rostra.sources.tables import Frames

ASSIGNMENT_KEY = ["employee_id", "course_instance_id"]
ALLOCATION_KEY = [*ASSIGNMENT_KEY, "activity_id"]


def get_stored_limit(tables: Frames) -> DataFrame:
    """Return one row with the lowest limit in ``allocation_rule``, or a null if there is none."""
    return tables["allocation_rule"].agg(F.min("max_instances_per_period"))


def get_workload_limit(tables: Frames) -> int:
    """Return the effective limit: the lowest stored limit, or the default if there is none."""
    limit = get_stored_limit(tables).first()[0]
    return DEFAULT_WORKLOAD_LIMIT if limit is None else limit


def get_instance_terms(tables: Frames, *extra_cols: str) -> DataFrame:
    """Return each instance's term, keyed by ``course_instance_id`` for joining to allocations."""
    instance_id = col("instance_id").alias("course_instance_id")
    return tables["course_instance"].select(instance_id, *TERM_KEY, *extra_cols)


def filter_to_requested_employees(tables: Frames, *requests: DataFrame) -> Frames:
    """Return the admission input tables, with allocations filtered to employees in ``requests``.

    The employee ids are materialized so that Spark knows their size and can broadcast them when
    they are few. This avoids shuffling other employees' allocations.
    """
    employee_ids = materialize(
        union_all(df.select("employee_id") for df in requests).distinct()
    )
    allocations = tables["allocation"].join(employee_ids, "employee_id", "left_semi")
    return {"allocation": allocations, "course_instance": tables["course_instance"]}


def get_assignments(tables: Frames, *aggregates: Column) -> DataFrame:
    """Return one row per employee and existing instance they are allocated to, with its term."""
    if aggregates:
        assignments = tables["allocation"].groupBy(*ASSIGNMENT_KEY).agg(*aggregates)
    else:
        assignments = tables["allocation"].select(*ASSIGNMENT_KEY).distinct()
    return assignments.join(get_instance_terms(tables), "course_instance_id")


def count_term_loads(assignments: DataFrame) -> DataFrame:
    """Count the assignments per employee and term as ``load``."""
    return assignments.groupBy(*EMPLOYEE_TERM_KEY).agg(count("*").alias("load"))


def diff_term_loads(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ``n_before`` and ``n_after`` for each employee and term whose load changed."""
    combined = union_all(
        [before.withColumn("old", lit(1)), after.withColumn("new", lit(1))]
    )
    return (
        combined.groupBy(*EMPLOYEE_TERM_KEY)
        .agg(count("old").alias("n_before"), count("new").alias("n_after"))
        .filter(col("n_before") != col("n_after"))
    )


def pushed_over_limit(before: Frames, after: Frames, limit: int) -> DataFrame:
    """Return the employees and terms whose load increased and now exceeds the limit."""
    changes = diff_term_loads(get_assignments(before), get_assignments(after))
    return changes.filter(col("n_after") > greatest("n_before", lit(limit)))


def format_limit_reason(limit: int) -> Column:
    """Build the over-limit rejection message from the employee, limit, period and year."""
    template = (
        f"employee %s may hold at most {limit} course instances in period %s of %s"
    )
    return format_string(template, "employee_id", "study_period", "study_year")


def admit(
    requests: DataFrame,
    assignments: DataFrame,
    limit: int,
    is_eligible: Column | None = None,
    scope_cols: Sequence[str] = (),
) -> DataFrame:
    """Evaluate requests as if processed in ``seq`` order, adding ``n`` and ``accepted``.

    ``n`` is the employee's load in the term, counting existing ``assignments``, earlier accepted
    requests and the current request. A request is accepted if ``n`` is within the limit, so an
    employee already over the limit is rejected even for an instance they are assigned to. Only
    requests matching ``is_eligible`` consume a slot, and requests with different ``scope_cols``
    values are evaluated independently.

    No sequential replay is needed: free slots go to the earliest-requested new instances, so at
    most ``limit`` are granted per employee and term, regardless of the number of requests.
    """
    enriched = flag_present(requests, assignments.select(*ASSIGNMENT_KEY), "is_held")
    enriched = lookup_join(
        enriched, count_term_loads(assignments), EMPLOYEE_TERM_KEY
    ).withColumn("load", count_or_zero("load"))
    enriched = materialize(enriched)

    group_cols = [*scope_cols, *EMPLOYEE_TERM_KEY]
    eligible = enriched if is_eligible is None else enriched.filter(is_eligible)
    candidates = (
        eligible.filter(~col("is_held") & (col("load") < limit))
        .groupBy(*group_cols, "load", "course_instance_id")
        .agg(F.min("seq").alias("since"))
    )
    granted = (
        top_n_per_group(candidates, group_cols, ["since"], limit, "turn")
        .filter(col("load") + col("turn") <= limit)
        .groupBy(*group_cols)
        .agg(collect_list(struct("since", "course_instance_id")).alias("granted"))
    )

    def is_prior_grant_for_other_instance(grant: Column) -> Column:
        is_other_instance = grant["course_instance_id"] != col("course_instance_id")
        return (grant["since"] < col("seq")) & is_other_instance

    num_prior_grants = count_or_zero(
        array_size(F.filter("granted", is_prior_grant_for_other_instance))
    )
    projected_load = col("load") + num_prior_grants + (~col("is_held")).cast("long")
    evaluated = lookup_join(enriched, granted, group_cols).select(
        *requests.columns, projected_load.alias("n")
    )
    return evaluated.withColumn("accepted", col("n") <= limit)

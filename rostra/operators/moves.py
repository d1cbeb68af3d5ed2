"""Moves of allocations to another employee or course instance, subject to the workload limit.

A move is rejected as ``unknown`` if its allocation or target does not exist, as ``duplicate`` if
the target employee already has that activity on the target instance, and as ``over_limit`` if the
target's load would exceed the limit. That load counts the instances of the target's *other*
allocations, plus one unless an allocation (including the one being moved) already links the target
employee and instance.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from rostra.functions.decimals import count_or_zero
from rostra.model.tables import EMPLOYEE_TERM_KEY
from rostra.operators import rosters
from rostra.operators.admission import (
    ASSIGNMENT_KEY,
    ALLOCATION_KEY,
    filter_to_requested_employees,
    get_assignments,
    get_instance_terms,
    count_term_loads,
)
from rostra.operators.inserts import update_from
from rostra.operators.joins import flag_present, lookup_join, union_all
from rostra.operators.sequential import apply_changes_in_order
from rostra.operators.timelines import latest
from rostra.sources.scratch import materialize
from rostra.sources.tables import Frames


def filter_to_affected_employees(tables: Frames, moves: DataFrame) -> Frames:
    """Return the tables with allocations filtered to the moves' source and target employees."""
    move_keys = materialize(moves.select("allocation_id", "employee_id"))
    return filter_to_requested_employees(
        tables,
        move_keys,
        tables["allocation"].join(move_keys, "allocation_id", "left_semi"),
    )


def validate_moves_independently(
    tables: Frames, moves: DataFrame, limit: int
) -> DataFrame:
    """Validate each move in isolation against the stored tables.

    The result has the ``outcome`` and the resulting load ``n``. Its ``employee_id`` and
    ``course_instance_id`` identify the move's target.
    """
    affected_tables = filter_to_affected_employees(tables, moves)
    assignments = materialize(
        get_assignments(affected_tables, count("*").alias("allocations"))
    )
    employee_term = struct(*EMPLOYEE_TERM_KEY)
    single_allocation_assignments = assignments.filter(col("allocations") == 1).select(
        *ASSIGNMENT_KEY, employee_term.alias("vacated")
    )

    enriched = (
        moves.select("seq", "allocation_id", struct(*ASSIGNMENT_KEY).alias("wanted"))
        .join(
            affected_tables["allocation"].select("allocation_id", *ALLOCATION_KEY),
            "allocation_id",
            "left",
        )
        .join(single_allocation_assignments, ASSIGNMENT_KEY, "left")
        .withColumn("origin", struct(*ASSIGNMENT_KEY))
        .withColumns(
            {name: coalesce(f"wanted.{name}", name) for name in ASSIGNMENT_KEY}
        )
        .join(get_instance_terms(tables), "course_instance_id", "left")
    )
    enriched = lookup_join(enriched, count_term_loads(assignments), EMPLOYEE_TERM_KEY)
    enriched = flag_present(enriched, assignments.select(ASSIGNMENT_KEY), "is_held")
    enriched = flag_present(
        enriched, tables["employee"].select("employee_id"), "employee_stored"
    )
    enriched = flag_present(
        enriched, affected_tables["allocation"].select(ALLOCATION_KEY), "slot_taken"
    )

    references_exist = (
        isnotnull("activity_id") & col("employee_stored") & isnotnull("study_year")
    )
    frees_capacity = col("vacated").eqNullSafe(employee_term)
    needs_capacity = ~col("is_held")
    new_load = (
        count_or_zero("load") - frees_capacity.cast("int") + needs_capacity.cast("int")
    )
    outcome = (
        when(~references_exist, "unknown")
        .when(
            col("slot_taken") & (col("origin") != struct(*ASSIGNMENT_KEY)), "duplicate"
        )
        .when(new_load > limit, "over_limit")
        .otherwise("accepted")
    )
    return enriched.select(
        "seq",
        "allocation_id",
        *ASSIGNMENT_KEY,
        outcome.alias("outcome"),
        when(references_exist, new_load).alias("n"),
    )


def apply_moves_to_allocations(allocations: DataFrame, moves: DataFrame) -> DataFrame:
    """Update each allocation with the employee and course instance from its latest move."""
    return update_from(
        allocations, latest(moves, ["allocation_id"], ASSIGNMENT_KEY), ["allocation_id"]
    )


def apply_moves_in_order(tables: Frames, moves: DataFrame, limit: int) -> DataFrame:
    """Evaluate moves in ``seq`` order, accounting for capacity freed or used by earlier moves.

    In the result, ``employee_id`` and ``course_instance_id`` are the allocation's values right
    after the move. They and ``allocation_id`` are null if the allocation does not exist.
    """
    terms = get_instance_terms(tables).select(
        "course_instance_id", rosters.term_label()
    )
    stored_allocations = materialize(
        filter_to_affected_employees(tables, moves)["allocation"].select(
            "allocation_id", *ALLOCATION_KEY
        )
    )

    def get_current_allocations(results: list[DataFrame]) -> DataFrame:
        return (
            apply_moves_to_allocations(stored_allocations, union_all(results))
            if results
            else stored_allocations
        )

    def group_moves(results: list[DataFrame], pending: DataFrame) -> DataFrame:
        initial_steps, unmoved_allocations = rosters.split_allocations(
            get_current_allocations(results), pending
        )
        steps = union_all([initial_steps, pending]).join(
            terms, "course_instance_id", "left"
        )
        steps = flag_present(
            steps, tables["employee"].select("employee_id"), "employee_stored"
        )
        steps = materialize(steps.withColumn("node", rosters.allocation_node()))
        return rosters.group_steps(
            steps, unmoved_allocations.join(terms, "course_instance_id"), limit
        )

    def resolve_groups(results: list[DataFrame], grouped: DataFrame) -> list[DataFrame]:
        evaluated_moves = rosters.judge_steps(grouped, limit)
        return [
            *results,
            materialize(
                _classify_blocked_moves(
                    evaluated_moves, get_current_allocations(results)
                )
            ),
        ]

    moves = moves.select(
        "seq", "allocation_id", *ASSIGNMENT_KEY, lit("move").alias("role")
    )
    moves = materialize(
        flag_present(moves, stored_allocations.select("allocation_id"), "is_stored")
    )
    unknown_moves = moves.filter(~col("is_stored")).select(
        "seq", lit("unknown").alias("outcome")
    )
    pending = moves.filter("is_stored").drop("is_stored")
    return union_all(
        [
            *apply_changes_in_order(pending, [], group_moves, resolve_groups),
            unknown_moves,
        ]
    )


def _classify_blocked_moves(
    evaluated_moves: DataFrame, allocations: DataFrame
) -> DataFrame:
    """Reclassify each ``shut_out`` move as ``duplicate`` or ``over_limit``.

    A move is a duplicate if another allocation still held its target key. No allocation can have
    moved to such a key, so only the one that originally held it needs checking.
    """
    is_blocked = col("outcome") == "shut_out"
    first_moves = (
        evaluated_moves.filter("changed")
        .groupBy("allocation_id")
        .agg(F.min("seq").alias("left_at"))
    )
    conflicts = (
        evaluated_moves.filter(is_blocked)
        .select(
            "seq",
            "target_employee_id",
            "target_instance_id",
            "activity_id",
            "allocation_id",
        )
        .toDF("seq", *ALLOCATION_KEY, "moved")
        .join(allocations, ALLOCATION_KEY)
        .filter(col("allocation_id") != col("moved"))
    )
    conflicts = lookup_join(conflicts, first_moves, ["allocation_id"])
    conflicts = conflicts.filter(isnull("left_at") | (col("left_at") > col("seq")))
    rejection_outcome = when(col("occupied"), "duplicate").otherwise("over_limit")
    return (
        flag_present(evaluated_moves, conflicts.select("seq").distinct(), "occupied")
        .withColumn(
            "outcome", when(is_blocked, rejection_outcome).otherwise(col("outcome"))
        )
        .drop("occupied")
    )

"""Jobs that validate and apply moves of an allocation to another employee or course instance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, when

from rostra.jobs.change import ChangeSet, run_change
from rostra.operators.admission import (
    ASSIGNMENT_KEY,
    pushed_over_limit,
    get_workload_limit,
)
from rostra.operators.moves import (
    apply_moves_to_allocations,
    apply_moves_in_order,
    filter_to_affected_employees,
    validate_moves_independently,
)
from rostra.operators.verdicts import format_rejection_reason, has_outcome
from rostra.sources.scratch import materialize
from rostra.sources.tables import Frames, Source, get_feed_rows


def admit_reassignments(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Validate each proposed move independently against the stored tables, without applying any.

    Moves that are valid individually can still exceed the workload limit in combination. The
    affected employees and terms are published as the table ``pushed_over_limit``.
    """
    return run_change(spark, source, review_moves, output_dir)


def review_moves(t: Frames) -> ChangeSet:
    limit = get_workload_limit(t)
    verdicts = materialize(
        validate_moves_independently(t, get_feed_rows(t, "move"), limit)
    )
    accepted = verdicts.filter(has_outcome("accepted"))
    tables_before = filter_to_affected_employees(t, accepted)
    tables_after = tables_before | {
        "allocation": apply_moves_to_allocations(tables_before["allocation"], accepted)
    }
    return ChangeSet(
        verdicts.select("seq", "outcome", "n"),
        replaced={
            "pushed_over_limit": pushed_over_limit(tables_before, tables_after, limit)
        },
    )


def apply_reassignments(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Apply moves in arrival order, so each can free or use up capacity for later ones.

    Returns each move's outcome (``unknown``, ``duplicate``, ``over_limit`` or ``applied``) with the
    allocation's employee and instance immediately after it. Hours and salary versions do not change.
    """
    return run_change(spark, source, move_allocations, output_dir, strict)


def move_allocations(t: Frames) -> ChangeSet:
    limit = get_workload_limit(t)
    moves = get_feed_rows(t, "move")
    verdicts = apply_moves_in_order(t, moves, limit)
    target_cols = ["target_employee_id", "target_instance_id"]
    reason = (
        when(isnull("allocation_id"), "the allocation is not stored")
        .when(
            has_outcome("unknown"),
            format_rejection_reason(target_cols, "is not stored"),
        )
        .when(
            has_outcome("duplicate"),
            format_rejection_reason([*target_cols, "activity_id"], "already exists"),
        )
        .when(
            has_outcome("over_limit"),
            format_rejection_reason(target_cols, f"breaks the limit of {limit}"),
        )
    )
    updated_allocations = apply_moves_to_allocations(
        t["allocation"], verdicts.filter(has_outcome("applied"))
    )
    return ChangeSet(
        verdicts.select("seq", "outcome", *ASSIGNMENT_KEY),
        replaced={"allocation": updated_allocations},
        verdicts=moves.join(
            verdicts.select("seq", "outcome", reason.alias("reason")), "seq"
        ),
    )

"""Jobs that add, update and delete teaching activities and their formulas."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    max_by,
    size,
    struct,
    when,
)

from rostra.functions.decimals import count_or_zero
from rostra.jobs.change import ChangeSet, get_inserted_rows, run_change
from rostra.model.feeds import SETUP_CHANGE
from rostra.model.tables import COEFFICIENT_COLUMNS
from rostra.operators.constraints import reject_invalid_rows
from rostra.operators.inserts import (
    OnConflict,
    append_rows,
    assign_surrogate_keys,
    resolve_insert_conflicts,
    update_from,
)
from rostra.operators.joins import (
    lookup_join,
    resolve_keys,
    union_all,
    with_group_totals,
)
from rostra.operators.verdicts import (
    OutcomeRule,
    apply_outcome_rules,
    format_rejection_reason,
    missing_reference_rule,
    has_outcome,
)
from rostra.plans import views
from rostra.sources.scratch import materialize
from rostra.sources.snapshots import Tables
from rostra.sources.tables import Frames, Source, get_feed_rows

_ID, _NAME = "activity_id", "activity_name"


def revise_activities(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Update factors, derived flags and coefficients, and return the changed effective hours.

    Each setting takes its latest non-null value, but coefficients are only updated on activities
    that already have a complete formula. Activities are not versioned, so updates affect all years.
    Plan rows and allocations are not modified.
    """
    return run_change(spark, source, update_activities, output_dir, strict)


def update_activities(t: Tables) -> ChangeSet:
    existing = t["teaching_activity"]
    settings = ["factor", "is_derived", *COEFFICIENT_COLUMNS]
    verdicts = materialize(
        apply_outcome_rules(
            resolve_keys(get_feed_rows(t, "revise"), existing, [_NAME], _ID),
            missing_reference_rule("unknown_activity", isnull(_ID), _NAME),
            OutcomeRule("invalid", col("factor") <= 0, "factor: out_of_range"),
            otherwise="applied",
        )
    )
    seq = col("seq")
    latest = [max_by(name, when(isnotnull(name), seq)).alias(name) for name in settings]
    updates = (
        verdicts.filter(has_outcome("applied"))
        .groupBy(_ID)
        .agg(struct(*latest).alias("new"))
    )
    values = {name: coalesce(f"new.{name}", name) for name in settings}
    for name in COEFFICIENT_COLUMNS:
        values[name] = when(_has_formula(), values[name]).otherwise(col(name))
    updated = materialize(
        lookup_join(existing, updates, [_ID]).withColumns(values).drop("new")
    )

    def get_changed_hours(
        name: str, activities: DataFrame, baseline: DataFrame
    ) -> DataFrame:
        changed = t.replace(
            teaching_activity=materialize(activities.subtract(baseline))
        )
        return (
            views.activity_hours(changed)
            .withColumnRenamed("effective_hours", name)
            .drop(_NAME)
        )

    hours_diff = (
        get_changed_hours("hours_before", existing, updated)
        .join(
            get_changed_hours("hours_after", updated, existing),
            ["course_instance_id", _ID],
            "full",
        )
        .filter(~col("hours_before").eqNullSafe(col("hours_after")))
    )
    return ChangeSet(
        hours_diff, replaced={"teaching_activity": updated}, verdicts=verdicts
    )


def maintain_activities(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Add activities, then add formulas, then delete activities. Return one verdict per request.

    An existing name or formula is ``skipped``. Deleting an activity referenced by a plan row or an
    allocation is ``blocked``; any other activity is ``deleted`` together with its formula.
    """
    return run_change(spark, source, change_activities, output_dir, strict)


def change_activities(t: Frames) -> ChangeSet:
    table, verdicts = t["teaching_activity"], []
    for step in (_add_activities, _add_formulas, _drop_activities):
        table, step_verdicts = step(t, table)
        verdicts.append(step_verdicts)
    result = union_all(verdicts).select(
        "seq",
        "outcome",
        when(~has_outcome("invalid", "unknown"), col(_ID)).alias(_ID),
        count_or_zero("uses").alias("blocking_rows"),
        (has_outcome("deleted") & col("has_formula")).alias("formula_deleted"),
    )
    return ChangeSet(
        result, replaced={"teaching_activity": table}, verdicts=union_all(verdicts)
    )


def _add_activities(t: Frames, table: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows = reject_invalid_rows(
        get_feed_rows(t, "activity"), SETUP_CHANGE, [_NAME, "factor"]
    )
    rows = resolve_insert_conflicts(
        rows.fillna({"is_derived": False}), table, OnConflict([_NAME], "skipped")
    )
    rows = assign_surrogate_keys(table, rows, _ID, where=has_outcome("inserted"))
    table = append_rows(table, *get_inserted_rows("teaching_activity", rows).values())
    return table, resolve_keys(rows.drop(_ID), table, [_NAME], _ID)


def _add_formulas(t: Frames, table: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows = resolve_keys(get_feed_rows(t, "formula"), table, [_NAME], _ID)
    rows = reject_invalid_rows(
        apply_outcome_rules(rows, OutcomeRule("ignored", isnull(_ID))),
        SETUP_CHANGE,
        COEFFICIENT_COLUMNS,
    )
    rows = materialize(
        resolve_insert_conflicts(
            rows, table.filter(_has_formula()), OnConflict([_ID], "skipped")
        )
    )
    new_formulas = rows.filter(has_outcome("inserted")).select(
        _ID, *COEFFICIENT_COLUMNS
    )
    return update_from(table, new_formulas, [_ID]), rows


def _drop_activities(t: Frames, table: DataFrame) -> tuple[DataFrame, DataFrame]:
    references = union_all(
        t[name].select(_ID) for name in ("planned_activity", "allocation")
    )
    lookup = table.select(_ID, _NAME, _has_formula().alias("has_formula"))
    lookup = lookup.join(
        references.groupBy(_ID).agg(count("*").alias("uses")), _ID, "left"
    )
    rows = with_group_totals(
        get_feed_rows(t, "drop_activity"), [_NAME], F.min("seq").alias("first")
    )
    rows = materialize(
        apply_outcome_rules(
            lookup_join(rows, lookup, [_NAME]),
            OutcomeRule(
                "blocked",
                col("uses") > 0,
                format_rejection_reason([_NAME], "is in use"),
            ),
            missing_reference_rule(
                "unknown", isnull(_ID) | (col("seq") > col("first")), _NAME
            ),
            otherwise="deleted",
        ).drop("first")
    )
    return table.join(rows.filter(has_outcome("deleted")), _ID, "left_anti"), rows


def _has_formula() -> Column:
    return size(array_compact(array(*COEFFICIENT_COLUMNS))) == len(COEFFICIENT_COLUMNS)

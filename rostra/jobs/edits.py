"""Atomic inserts, updates and deletes on any table, for changes that do not come from a feed.

Examples include adding an activity, changing the workload limit or closing a department. Each
function returns the updated tables, ready to be edited further or published, or raises
:class:`ChangeRejectedError` if an affected row would violate a constraint. Existing violations in
unaffected rows do not block the change.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, struct

from rostra.jobs.change import ChangeRejectedError, get_adopted_constraints
from rostra.model.spec import TableSpec
from rostra.model.tables import EXPORT_TABLES, FOREIGN_KEYS
from rostra.operators import admission, constraints, guards, inserts, referential
from rostra.operators.joins import union_all
from rostra.operators.moves import validate_moves_independently
from rostra.operators.verdicts import format_rejection_reason, is_rejected, has_outcome
from rostra.sources.scratch import materialize
from rostra.sources.snapshots import Tables
from rostra.sources.tables import with_lookup_tables


def insert_rows(
    t: Tables, table: str, rows: DataFrame, skip_conflicts: bool = False
) -> Tables:
    """Insert ``rows`` in the order of their ``seq`` column.

    Omitted columns get their defaults, and omitted ids are generated. With ``skip_conflicts``, rows
    that conflict on a unique key are skipped instead of failing the insert.
    """
    spec = EXPORT_TABLES[table]
    input_spec = TableSpec(
        table, tuple(field for field in spec.fields if field.name in rows.columns)
    )
    _raise_on_violations(constraints.check_types(rows, input_spec))
    generate_keys = spec.generated_key and spec.key not in rows.columns
    rows = inserts.conform_to_spec(rows, spec, keep=["seq"])
    if skip_conflicts:
        rows = inserts.drop_conflicting_rows(rows, t[table], spec.unique_keys)
    rows = (
        inserts.assign_surrogate_keys(t[table], rows, spec.key)
        if generate_keys
        else materialize(rows)
    )

    updated = t.append(**{table: rows.select(spec.columns)})
    _validate_written_rows(updated, table, rows.select(spec.columns), spec.columns)
    if table == "allocation":
        limit = admission.get_workload_limit(t)
        rows_with_terms = rows.join(
            admission.get_instance_terms(t), "course_instance_id"
        )
        verdicts = admission.admit(rows_with_terms, admission.get_assignments(t), limit)
        _raise_if_any(
            verdicts.filter(~col("accepted")), admission.format_limit_reason(limit)
        )
    return updated


def update_rows(
    t: Tables, table: str, condition: Column, assignments: Mapping[str, Column]
) -> Tables:
    """Set columns on the matching rows. Key changes cascade to the referencing rows."""
    spec = EXPORT_TABLES[table]
    row_struct = struct(*spec.columns)
    affected = (
        t[table].filter(condition).withColumns({"old": row_struct, **assignments})
    )
    _raise_on_violations(constraints.check_types(affected, spec))
    affected = materialize(
        inserts.conform_to_spec(affected, spec, keep=["old"]).withColumn(
            "new", row_struct
        )
    )

    updated = t.replace(
        **{table: inserts.update_where(t[table], condition, assignments)}
    )
    updated = updated.replace(
        **referential.follow_update(updated, table, affected, list(assignments))
    )
    _validate_written_rows(updated, table, affected.select(spec.columns), assignments)
    if table == "allocation" and not assignments.keys().isdisjoint(
        admission.ASSIGNMENT_KEY
    ):
        limit = admission.get_workload_limit(t)
        moves = affected.withColumns(
            dict.fromkeys(("seq", spec.key), col("old")[spec.key])
        )
        rejected = validate_moves_independently(t, moves, limit).filter(
            has_outcome("over_limit")
        )
        _raise_if_any(
            rejected,
            format_rejection_reason(
                admission.ASSIGNMENT_KEY, f"breaks the limit of {limit}"
            ),
        )
        _raise_if_any(
            admission.pushed_over_limit(t, updated, limit),
            admission.format_limit_reason(limit),
        )
    return updated


def delete_rows(t: Tables, table: str, condition: Column) -> Tables:
    """Delete the matching rows, cascade to dependent rows and set optional references to null."""
    spec = EXPORT_TABLES[table]
    if not spec.keyed:
        return t.replace(**{table: t[table].filter(~condition.eqNullSafe(True))})
    keys = materialize(t[table].filter(condition).select(spec.key))
    blockers = referential.delete_blockers(t, table, keys, get_adopted_constraints(t))
    template = f"%s %s needs {table} %s"
    _raise_if_any(
        blockers, format_string(template, "table_name", "row_key", referential.ROOT)
    )
    return t.replace(**referential.delete_cascade(t, table, keys).remaining)


def _validate_written_rows(
    updated: Tables, table: str, rows: DataFrame, written_cols: Collection[str]
) -> None:
    """Validate ``rows``, already in ``updated``, against constraints affected by ``written_cols``."""
    spec = EXPORT_TABLES[table]
    all_tables = with_lookup_tables(updated)

    def any_written(*columns: str) -> bool:
        return any(column in written_cols for column in columns)

    violations = [constraints.check_rows(rows, spec)]
    for constraint in get_adopted_constraints(updated):
        if constraint.table == table:
            violations.append(
                constraints.find_constraint_violations({table: rows}, constraint)
            )
    for fk in FOREIGN_KEYS:
        if fk.table == table and any_written(*fk.columns):
            violations.append(
                constraints.check_references(rows, all_tables[fk.parent], fk)
            )
    _raise_on_violations(union_all(violations))

    for key in spec.unique_keys:
        if any_written(*key):
            duplicates = constraints.check_unique(
                key, holders=updated[table], written=rows
            )
            duplicates = duplicates.filter((col("holders") > 1) & (col("written") > 0))
            _raise_if_any(
                duplicates,
                format_string(f"{table} has {'|'.join(key)} %s twice", "key_value"),
            )

    if table == "planned_activity":
        _raise_if_any(
            guards.guard_planned(updated, rows).filter(is_rejected()), col("reason")
        )
    if table == "department" and any_written("department_id", "manager_employee_id"):
        _raise_if_any(
            guards.guard_managers(updated, rows).filter(is_rejected()), col("reason")
        )


def _raise_on_violations(violations: DataFrame) -> None:
    columns = ["table_name", "column_name", "value", "problem"]
    _raise_if_any(violations, format_string("%s.%s %s: %s", *columns))


def _raise_if_any(invalid_rows: DataFrame, reason: Column) -> None:
    if first := invalid_rows.select(reason).first():
        raise ChangeRejectedError(first[0])

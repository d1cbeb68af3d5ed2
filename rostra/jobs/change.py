"""Represent a job's changes as a change set and commit them atomically."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from rostra.model.spec import NotNull
from rostra.model.tables import EXPORT_TABLES, MANAGER_REQUIRED
from rostra.operators.constraints import find_constraint_violations
from rostra.operators.inserts import conform_to_spec
from rostra.operators.verdicts import is_rejected, has_outcome
from rostra.sources.snapshots import Tables
from rostra.sources.tables import Source, open_tables


class ChangeRejectedError(Exception):
    """Raised when an entire change is rejected. Nothing is published."""


@dataclass(frozen=True)
class ChangeSet:
    """A job's ``result``, the rows to append, the tables to replace and its feed ``verdicts``.

    Auxiliary reports, such as the rows that block a delete, are included in ``replaced``.
    """

    result: DataFrame
    appended: dict[str, DataFrame] = field(default_factory=dict)
    replaced: dict[str, DataFrame] = field(default_factory=dict)
    verdicts: DataFrame | None = None

    def applied_to(self, t: Tables) -> Tables:
        return t.append(**self.appended).replace(**self.replaced)


def get_inserted_rows(table: str, verdicts: DataFrame) -> dict[str, DataFrame]:
    """Return the inserted rows of ``verdicts`` in the schema of ``table``, keyed by table name."""
    return {
        table: conform_to_spec(
            verdicts.filter(has_outcome("inserted")), EXPORT_TABLES[table]
        )
    }


def run_change(
    spark: SparkSession,
    source: Source,
    build_change: Callable[[Tables], ChangeSet],
    output_dir: str | None,
    strict: bool = False,
) -> DataFrame:
    """Build a change set from ``source``, publish the updated tables and return its result."""
    t = open_tables(spark, source)
    change = build_change(t)
    rejected = (
        None if change.verdicts is None else change.verdicts.filter(is_rejected())
    )
    commit(change.applied_to(t), rejected, output_dir, strict)
    return change.result


def commit(
    t: Tables, rejected: DataFrame | None, output_dir: str | None, strict: bool
) -> Tables:
    """Publish ``t`` together with the quarantined rows, or raise without publishing anything."""
    if rejected is not None:
        if strict and (first := rejected.orderBy("seq").first()):
            raise ChangeRejectedError(
                f"'{first.kind}' row {first.seq} is {first.outcome}: {first.reason}"
            )
        t = t.replace(rejected=rejected)
    for constraint in get_adopted_constraints(t):
        if violation := find_constraint_violations(t, constraint).first():
            raise ChangeRejectedError(
                f"{constraint.table} {violation.row_key} would lack its {constraint.column}"
            )
    return t.publish(output_dir)


def get_adopted_constraints(t: Tables) -> list[NotNull]:
    """Return the constraints enabled for these tables in addition to the declared ones."""
    return [MANAGER_REQUIRED] if t.facts.get("manager_required") else []

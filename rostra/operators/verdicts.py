"""Rules that assign incoming rows an ``outcome`` and, if they are rejected, a ``reason``.

A row is pending while its outcome is null. The first matching rule sets the outcome, and later
rules never overwrite it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, struct, when

from rostra.operators.joins import flag_present


@dataclass(frozen=True)
class OutcomeRule:
    """Assigns ``outcome`` to rows matching ``condition``. A ``reason`` marks them as rejected."""

    outcome: str | None
    condition: Column
    reason: Column | str | None = None


def apply_outcome_rules(
    rows: DataFrame, *rules: OutcomeRule, otherwise: str | None = None
) -> DataFrame:
    """Assign each pending row the outcome of its first matching rule, or ``otherwise``."""
    if "outcome" not in rows.columns:
        rows = rows.withColumns(
            dict.fromkeys(("outcome", "reason"), lit(None).cast("string"))
        )
    outcome = when(~is_pending(), col("outcome"))
    reason = when(~is_pending(), col("reason"))
    for rule in rules:
        outcome = outcome.when(rule.condition, rule.outcome)
        reason = reason.when(rule.condition, rule.reason)
    return rows.withColumns({"outcome": outcome.otherwise(otherwise), "reason": reason})


def is_pending() -> Column:
    return col("outcome").isNull()


def has_outcome(*outcomes: str) -> Column:
    return col("outcome").isin(*outcomes)


def is_rejected() -> Column:
    return col("reason").isNotNull()


def missing_reference_rule(
    outcome: str, is_missing: Column, *columns: str
) -> OutcomeRule:
    """Build a rule that rejects rows whose ``columns`` reference a nonexistent record."""
    return OutcomeRule(
        outcome, is_missing, format_rejection_reason(columns, "is not stored")
    )


def format_rejection_reason(columns: Sequence[str], message: str) -> Column:
    """Format a reason that includes the invalid values, e.g. "employee_id 7 is not stored"."""
    values_template = " with ".join(f"{column} %s" for column in columns)
    return format_string(f"{values_template} {message}", *columns)


def mark_latest_as_applied(
    rows: DataFrame, key_columns: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Mark the latest pending row per key as ``applied`` and other pending rows as ``superseded``.

    Rows are ordered by ``order_by``, nulls first, and then by ``seq``.
    """
    latest_seq = F.max(struct(*order_by, "seq"))["seq"] if order_by else F.max("seq")
    latest_per_key = (
        rows.filter(is_pending())
        .groupBy(*key_columns)
        .agg(latest_seq.alias("seq"))
        .select("seq")
    )
    flagged = flag_present(rows, latest_per_key, "_last")
    return apply_outcome_rules(
        flagged, OutcomeRule("applied", col("_last")), otherwise="superseded"
    ).drop("_last")


def when_inserted(column: str, alias: str | None = None) -> Column:
    """Return ``column`` for inserted rows and null for all others."""
    return when(has_outcome("inserted"), col(column)).alias(alias or column)

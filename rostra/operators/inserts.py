"""Bulk inserts and updates equivalent to processing rows one at a time in ``seq`` order."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    explode,
    expr,
    isnull,
    lit,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from rostra.model.spec import Field, TableSpec
from rostra.operators.components import connected_components
from rostra.operators.joins import flag_present, lookup_join, union_all
from rostra.operators.ordering import add_global_row_number
from rostra.operators.sequential import apply_changes_in_order, process_groups_in_order
from rostra.operators.verdicts import (
    OutcomeRule,
    apply_outcome_rules,
    format_rejection_reason,
    is_pending,
)
from rostra.sources.scratch import materialize

Key = Sequence[str]


@dataclass(frozen=True)
class OnConflict:
    """Policy for a row that conflicts on ``key``: its outcome, and whether to reject or skip it."""

    key: Key
    outcome: str | None
    rejects: bool = False

    def rule(self, has_conflict: Column) -> OutcomeRule:
        reason = (
            format_rejection_reason(self.key, "already exists")
            if self.rejects
            else None
        )
        return OutcomeRule(self.outcome, has_conflict, reason)


def conform_to_spec(
    rows: DataFrame, spec: TableSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast rows to the table's schema. Missing columns get their defaults; nulls are preserved."""
    input_columns = set(rows.columns)

    def cast_field(field: Field) -> Column:
        value = (
            col(field.name)
            if field.name in input_columns
            else expr(field.default or "null")
        )
        return value.cast(field.type).alias(field.name)

    return rows.select(*map(cast_field, spec.fields), *keep)


def append_rows(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Append ``rows`` to ``target``, keeping only the target's columns."""
    return target.unionByName(rows.select(target.columns))


def update_where(
    rows: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update the rows matching ``condition``. All expressions read the pre-update values."""
    dtypes = dict(rows.dtypes)
    return rows.withColumns(
        {
            name: when(condition, value.cast(dtypes[name])).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def update_from(target: DataFrame, changes: DataFrame, key: Key) -> DataFrame:
    """Update matching ``target`` rows from ``changes``, which must have one row per ``key``."""
    update_columns = [column for column in changes.columns if column not in key]
    joined = lookup_join(
        target, changes.select(*key, struct(*update_columns).alias("_new")), key
    )
    new_values = col("_new")
    updated = update_where(
        joined,
        new_values.isNotNull(),
        {column: new_values[column] for column in update_columns},
    )
    return updated.select(target.columns)


def assign_surrogate_keys(
    target: DataFrame, rows: DataFrame, id_column: str, where: Column | None = None
) -> DataFrame:
    """Assign consecutive ids to rows matching ``where``, by ``seq``, after the target's max id."""
    max_id = target.agg(F.max(id_column)).first()[0]
    return add_global_row_number(
        rows, ["seq"], id_column, after=max_id or 0, where=where
    )


def drop_conflicting_rows(
    rows: DataFrame, target: DataFrame, keys: Sequence[Key]
) -> DataFrame:
    """Drop rows that conflict on any of ``keys`` with ``target`` or an earlier inserted row."""
    return (
        rows.join(select_first_writers(rows, target, keys), "seq", "left_semi")
        if keys
        else rows
    )


def resolve_insert_conflicts(
    rows: DataFrame,
    target: DataFrame,
    *policies: OnConflict,
    success_outcome: str | None = "inserted",
) -> DataFrame:
    """Give each pending row the outcome of its first matching policy, or ``success_outcome``.

    A key conflicts if it exists in ``target`` or was inserted by an earlier row. A conflicting row
    reserves none of its keys.
    """
    first_writers = select_first_writers(
        rows.filter(is_pending()), target, [policy.key for policy in policies]
    )
    flagged = flag_present(rows, first_writers.select("seq"), "_won")
    rules = [OutcomeRule(success_outcome, col("_won"))]
    for i, policy in enumerate(policies[:-1]):
        taken_keys = union_all(
            [target.select(*policy.key), first_writers.select(*policy.key, "seq")]
        )
        key_owner = struct(
            bool_or(isnull("seq")).alias("stored"), F.min("seq").alias("seq")
        )
        flagged = lookup_join(
            flagged,
            taken_keys.groupBy(*policy.key).agg(key_owner.alias(f"_{i}")),
            policy.key,
        )
        rules.append(policy.rule(col(f"_{i}.stored") | (col(f"_{i}.seq") < col("seq"))))
    return apply_outcome_rules(flagged, *rules, policies[-1].rule(lit(True))).select(
        rows.columns
    )


def select_first_writers(
    rows: DataFrame, target: DataFrame, keys: Sequence[Key]
) -> DataFrame:
    """Return ``seq`` and the key columns of the rows that can be inserted under unique ``keys``.

    Rows are considered in ``seq`` order, and a key containing a null never conflicts. With multiple
    keys, a row that conflicts on one leaves the others available to later rows, so outcomes can
    form long dependency chains. Rows that come first on every key are resolved with joins, and only
    the remaining contested rows are processed sequentially.
    """
    rows = rows.select("seq", *dict.fromkeys(column for key in keys for column in key))
    if len(keys) == 1:
        return (
            _get_first_seq_per_key(rows, keys[0])
            .join(target, [*keys[0]], "left_anti")
            .select(rows.columns)
        )

    candidates = materialize(_exclude_taken_keys(rows, target, keys))
    first_on_all_keys = candidates
    for key in keys:
        first_on_all_keys = first_on_all_keys.join(
            _get_first_seq_per_key(candidates, key), "seq", "left_semi"
        )
    first_on_all_keys = materialize(first_on_all_keys)

    def group_conflicts(accepted: DataFrame, pending: DataFrame) -> DataFrame:
        serialized_keys = array_compact(
            array(*[_serialize_key(key) for key in keys])
        ).alias("claims")
        contested = materialize(
            _exclude_taken_keys(pending, accepted, keys).select("seq", serialized_keys)
        )
        # Hashing is safe here: a collision only merges two independent groups.
        first_key_hash = xxhash64(col("claims")[0])
        key_hashes = explode(
            transform("claims", lambda serialized_key: xxhash64(serialized_key))
        )
        components = connected_components(
            contested.select(first_key_hash.alias("src"), key_hashes.alias("dst"))
        )
        return lookup_join(
            contested.withColumn("node", first_key_hash), components, ["node"]
        ).drop("node")

    def resolve_groups(accepted: DataFrame, grouped: DataFrame) -> DataFrame:
        accepted_seqs = process_groups_in_order(
            grouped, _claim_keys_sequentially, "seq long"
        )
        return accepted.unionByName(
            materialize(candidates.join(accepted_seqs, "seq", "left_semi"))
        )

    return apply_changes_in_order(
        candidates.join(first_on_all_keys, "seq", "left_anti"),
        first_on_all_keys,
        group_conflicts,
        resolve_groups,
    )


def _is_key_non_null(key: Key) -> Column:
    return expr(" AND ".join(f"`{column}` IS NOT NULL" for column in key))


def _get_first_seq_per_key(rows: DataFrame, key: Key) -> DataFrame:
    null_key_salt = when(~_is_key_non_null(key), col("seq")).alias("_apart")
    return (
        rows.groupBy(*key, null_key_salt).agg(F.min("seq").alias("seq")).drop("_apart")
    )


def _exclude_taken_keys(
    rows: DataFrame, existing: DataFrame, keys: Sequence[Key]
) -> DataFrame:
    for key in keys:
        rows = lookup_join(
            rows, existing.select(*key).distinct(), key, "left_anti"
        ).select(rows.columns)
    return rows


def _serialize_key(key: Key) -> Column:
    return when(_is_key_non_null(key), to_json(struct(*key)))


def _claim_keys_sequentially(rows: Iterator[tuple]) -> Iterator[dict]:
    taken_keys = set()
    for row in rows:
        if taken_keys.isdisjoint(row.claims):
            taken_keys.update(row.claims)
            yield {"seq": row.seq}

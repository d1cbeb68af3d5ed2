"""Jobs that update course codes and ids and cascade the updates to all referencing rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rostra.jobs.change import ChangeSet, run_change
from rostra.model.feeds import FEED_BY_KIND
from rostra.model.tables import STORE_TABLES
from rostra.operators.constraints import reject_invalid_rows
from rostra.operators.joins import flag_present, union_all
from rostra.operators.referential import keys_in_use, rekey_cascade
from rostra.operators.verdicts import (
    OutcomeRule,
    apply_outcome_rules,
    format_rejection_reason,
    missing_reference_rule,
    has_outcome,
    is_pending,
)
from rostra.session import run_concurrently
from rostra.sources.scratch import materialize
from rostra.sources.snapshots import Tables
from rostra.sources.tables import Frames, Source, get_feed_rows


def recode_courses(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Atomically update course codes in layout versions and instances; return the changed rows."""
    return run_change(spark, source, change_course_codes, output_dir, strict)


def change_course_codes(t: Frames) -> ChangeSet:
    codes = t["course_layout_version"].select("course_code").distinct()
    verdicts, mapping = _validate_key_changes(
        t, "recode", codes, "course_code", "new_course_code"
    )
    rekeyed = rekey_cascade(t, "course_layout", mapping)
    changed = rekeyed.cells.drop("column_name")
    changed = changed.withColumnsRenamed({"old": "old_code", "new": "new_code"})
    return ChangeSet(changed, replaced=rekeyed.tables, verdicts=verdicts)


def renumber_employees(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Atomically update employee ids and all references to them; return the changed cells.

    This covers employees, supervisors, managers, salary versions and allocations.
    """
    return run_change(spark, source, change_employee_ids, output_dir, strict)


def change_employee_ids(t: Frames) -> ChangeSet:
    ids = t["employee"].select("employee_id")
    verdicts, mapping = _validate_key_changes(
        t, "renumber", ids, "employee_id", "new_employee_id"
    )
    rekeyed = rekey_cascade(t, "employee", mapping)
    changed = rekeyed.cells.withColumn("row_key", col("row_key").cast("long"))
    changed = changed.withColumnsRenamed(
        {"row_key": "row_id", "old": "old_id", "new": "new_id"}
    )
    return ChangeSet(changed, replaced=rekeyed.tables, verdicts=verdicts)


def change_ids(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Atomically update department, instance and activity ids; return the changed cells.

    A new id must not already be used or referenced, otherwise dangling references would resolve to
    the updated row. The id of a department that has a manager cannot change. Rows in the result are
    identified by their key before the update.
    """
    return run_change(spark, source, change_other_ids, output_dir, strict)


def change_other_ids(t: Tables) -> ChangeSet:
    kind_by_table = {
        "department": "rekey_department",
        "course_instance": "rekey_instance",
        "teaching_activity": "rekey_activity",
    }

    def validate_requests(table: str) -> tuple[DataFrame, DataFrame]:
        key = STORE_TABLES[table].key
        immutable_keys = (
            t[table].dropna(subset="manager_employee_id")
            if table == "department"
            else None
        )
        existing_keys = t[table].select(key)
        used_keys = keys_in_use(t, table)
        return _validate_key_changes(
            t,
            kind_by_table[table],
            existing_keys,
            key,
            f"new_{key}",
            used_keys,
            immutable_keys,
        )

    verdicts, mappings = zip(
        *run_concurrently(
            t.spark, [partial(validate_requests, table) for table in kind_by_table]
        )
    )
    replaced, changed_cells = {}, []
    for table, mapping in zip(kind_by_table, mappings):
        string_id_cols = {
            f"{side}_id": col(side).cast("string") for side in ("old", "new")
        }
        changed_cells.append(
            rekey_cascade(t, table, mapping)
            .cells.withColumns(string_id_cols)
            .drop("old", "new")
        )
        replaced |= rekey_cascade(t.replace(**replaced), table, mapping).tables
    return ChangeSet(
        union_all(changed_cells), replaced=replaced, verdicts=union_all(verdicts)
    )


def _validate_key_changes(
    t: Frames,
    kind: str,
    existing_keys: DataFrame,
    old_key_col: str,
    new_key_col: str,
    used_keys: DataFrame | None = None,
    immutable_keys: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Validate key change requests; return the verdicts and the applied old-to-new key mapping.

    The old key must be in ``existing_keys`` and not in ``immutable_keys``. The new key must not be
    in ``used_keys``, which defaults to ``existing_keys``. The request must also be the first valid
    one for both its old and its new key, so applied changes can neither collide nor form a chain.
    """
    requests = reject_invalid_rows(
        get_feed_rows(t, kind), FEED_BY_KIND[kind], [new_key_col], names=[old_key_col]
    )
    if immutable_keys is not None:
        immutable_rule = OutcomeRule(
            "fixed",
            col("is_fixed"),
            format_rejection_reason([old_key_col], "may not change"),
        )
        requests = apply_outcome_rules(
            flag_present(requests, immutable_keys.select(old_key_col), "is_fixed"),
            immutable_rule,
        ).drop("is_fixed")
    requests = flag_present(requests, existing_keys.toDF(old_key_col), "exists")
    requests = flag_present(
        requests,
        (existing_keys if used_keys is None else used_keys).toDF(new_key_col),
        "is_taken",
    )
    requests = materialize(
        apply_outcome_rules(
            requests,
            missing_reference_rule("unknown", ~col("exists"), old_key_col),
            OutcomeRule(
                "taken",
                col("is_taken"),
                format_rejection_reason([new_key_col], "is in use"),
            ),
        ).drop("exists", "is_taken")
    )
    first_by_old_key, first_by_new_key = (
        requests.filter(is_pending()).groupBy(key).agg(F.min("seq").alias("seq"))
        for key in (old_key_col, new_key_col)
    )
    first_requests = first_by_old_key.join(first_by_new_key, "seq").select("seq")
    conflict_rule = OutcomeRule(
        "conflict",
        ~col("is_first"),
        format_rejection_reason([old_key_col, new_key_col], "meets an earlier request"),
    )
    verdicts = apply_outcome_rules(
        flag_present(requests, first_requests, "is_first"),
        conflict_rule,
        otherwise="applied",
    )
    verdicts = materialize(verdicts.drop("is_first"))
    return verdicts, verdicts.filter(has_outcome("applied")).select(
        old_key_col, new_key_col
    ).toDF("old", "new")

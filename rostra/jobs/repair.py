"""Job that restores referential integrity in the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from rostra.jobs.change import ChangeSet, run_change
from rostra.model.spec import ForeignKey, OnDelete
from rostra.model.tables import EXPORT_TABLES, FOREIGN_KEYS, INTRA_EXPORT_RELATIONS
from rostra.operators.inserts import update_from
from rostra.operators.joins import lookup_join, union_all
from rostra.sources.scratch import materialize
from rostra.sources.snapshots import Tables
from rostra.sources.tables import Frames, Source, activities, with_lookup_tables

_CROSS_EXPORT_FOREIGN_KEYS = [
    fk for fk in FOREIGN_KEYS if (fk.table, fk.parent) not in INTRA_EXPORT_RELATIONS
]


def make_store_consistent(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Quarantine orphaned rows and their dependents, and set dangling optional references to null.

    Returns one row per ``removed`` or ``cleared`` row, with its first violated foreign key column
    and the ``cause`` (``unknown_parent`` or ``removed_parent``). Removed rows are published in full,
    with those reasons, as the tables ``orphaned_<table>``.
    """
    return run_change(spark, source, remove_orphans, output_dir)


def remove_orphans(t: Tables) -> ChangeSet:
    parents = with_lookup_tables(t).replace(teaching_activity=activities(t))
    optional_fks = [
        fk for fk in _CROSS_EXPORT_FOREIGN_KEYS if fk.on_delete is OnDelete.SET_NULL
    ]
    orphans, repaired, reports = {}, {}, []

    # EXPORT_TABLES is in dependency order: each table comes after its required parents.
    for name, spec in EXPORT_TABLES.items():
        if required_fks := [
            fk
            for fk in _CROSS_EXPORT_FOREIGN_KEYS
            if fk.table == name and fk not in optional_fks
        ]:
            orphans[name] = _find_foreign_key_violations(
                t[name], required_fks, parents, orphans
            )
            repaired[name] = t[name].join(
                orphans[name].select(spec.key), spec.key, "left_anti"
            )
            reports.append(_build_repair_report(orphans[name], name, "removed"))

    for fk in optional_fks:
        df, key = repaired.get(fk.table, t[fk.table]), EXPORT_TABLES[fk.table].key
        dangling = _find_foreign_key_violations(
            df.select(key, fk.column), [fk], parents, orphans
        )
        cleared = dangling.select(key, lit(None).alias(fk.column))
        repaired[fk.table] = update_from(df, cleared, [key])
        reports.append(_build_repair_report(dangling, fk.table, "cleared"))

    quarantine = {f"orphaned_{name}": df for name, df in orphans.items()}
    return ChangeSet(union_all(reports), appended=quarantine, replaced=repaired)


def _find_foreign_key_violations(
    df: DataFrame, foreign_keys: list[ForeignKey], parents: Frames, orphans: Frames
) -> DataFrame:
    """Return rows that violate a foreign key, with the first violation's ``column_name`` and ``cause``."""
    columns, violation_exprs = df.columns, []
    for fk in foreign_keys:
        parent_df = parents[fk.parent]
        state_col = f"{fk.column}_state"
        if fk.parent in orphans:
            key = EXPORT_TABLES[fk.parent].key
            parent_df = parent_df.join(
                orphans[fk.parent].select(key, "cause"), key, "left"
            )
        is_removed = isnotnull("cause") if fk.parent in orphans else lit(False)
        parent_states = parent_df.select(*fk.parent_columns, is_removed).toDF(
            *fk.columns, state_col
        )
        df = lookup_join(df, parent_states, fk.columns)

        cause = (
            when(col(state_col), "removed_parent")
            .otherwise("unknown_parent")
            .alias("cause")
        )
        is_violation = isnotnull(fk.column) & coalesce(state_col, lit(True))
        violation_exprs.append(
            when(is_violation, struct(lit(fk.column).alias("column_name"), cause))
        )
    violations = df.withColumn("fault", coalesce(*violation_exprs)).filter(
        isnotnull("fault")
    )
    return materialize(violations.select(*columns, "fault.*"))


def _build_repair_report(violations: DataFrame, table: str, action: str) -> DataFrame:
    return violations.select(
        lit(table).alias("table_name"),
        col(EXPORT_TABLES[table].key).cast("string").alias("row_key"),
        lit(action).alias("action"),
        "column_name",
        "cause",
    )

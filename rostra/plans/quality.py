"""Data quality checks that validate entire tables and feeds against the declared constraints."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from rostra.model.feeds import FEEDS
from rostra.model.spec import ForeignKey
from rostra.model.tables import (
    EXPORT_TABLES,
    FOREIGN_KEYS,
    STORE_TABLES,
    INTRA_EXPORT_RELATIONS,
)
from rostra.operators import constraints
from rostra.operators.joins import resolve_keys, union_all
from rostra.sources.snapshots import Tables
from rostra.sources.tables import (
    Source,
    activities,
    get_feed_rows,
    is_broadcastable,
    open_store,
    open_tables,
    with_lookup_tables,
)

# Unique keys that incoming rows can violate, as (table, key columns, feed row kinds that insert).
INCOMING_KEYS = {
    "department": ("department", ["department_name"], ["department"]),
    "personal_number": ("employee", ["personal_number"], ["hire"]),
    "email": ("employee", ["email"], ["hire"]),
    "salary": ("employee_salary_history", ["employee_id", "version_no"], ["salary"]),
    "layout": ("course_layout_version", ["course_code", "version_no"], ["layout"]),
    "instance": ("course_instance", ["instance_id"], ["instance"]),
    "plan": ("planned_activity", ["course_instance_id", "activity_id"], ["plan"]),
    "allocation": (
        "allocation",
        ["employee_id", "course_instance_id", "activity_id"],
        ["share", "derived"],
    ),
}


def check_required_values(spark: SparkSession, source: Source) -> DataFrame:
    """Find nulls in columns required by each feed row's kind. Empty strings count as present."""
    tables = open_tables(spark, source)
    violations = union_all(
        constraints.check_not_null(tables[name], feed) for name, feed in FEEDS.items()
    )
    return _deduplicate_violations(violations, "column_name")


def check_value_types(spark: SparkSession, source: Source) -> DataFrame:
    """Find feed strings that are too long and hand-entered numbers that overflow or don't parse."""
    tables = open_tables(spark, source)
    violations = union_all(
        constraints.check_types(tables[name], feed) for name, feed in FEEDS.items()
    )
    return _deduplicate_violations(violations, "column_name", "problem")


def check_row_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Find stored and incoming rows that fail a range check. Rules are named after their column."""
    tables = open_tables(spark, source)
    violations = union_all(
        constraints.check_rules(tables[name], spec)
        for name, spec in (EXPORT_TABLES | FEEDS).items()
        if any(field.check for field in spec.fields)
    )
    return violations.select(
        "table_name", "row_key", col("column_name").alias("rule")
    ).distinct()


def check_unique_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find key values that would be duplicated if every incoming row were inserted."""
    tables = open_tables(spark, source)
    violations = []
    for key_name, (table_name, key_columns, kinds) in INCOMING_KEYS.items():
        incoming = get_feed_rows(tables, *kinds)
        if "activity_id" in key_columns:
            incoming = resolve_keys(
                incoming, activities(tables), ["activity_name"], "activity_id"
            )
            incoming = incoming.withColumnRenamed("instance_id", "course_instance_id")
        duplicates = constraints.check_unique(
            key_columns, stored_rows=tables[table_name], incoming_rows=incoming
        )
        violations.append(duplicates.select(lit(key_name).alias("key_name"), "*"))
    return union_all(violations)


def check_references(spark: SparkSession, source: Source) -> DataFrame:
    """Find foreign key values in the stored tables that have no matching parent row."""
    foreign_keys = [
        fk for fk in FOREIGN_KEYS if (fk.table, fk.parent) not in INTRA_EXPORT_RELATIONS
    ]
    violations = _check_foreign_keys(
        with_lookup_tables(open_tables(spark, source)), foreign_keys
    )
    missing_value = col("value").alias("missing_value")
    return violations.select("table_name", "column_name", "row_key", missing_value)


def check_store(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize violations in the fourteen-table store, with a count and example per constraint.

    Covers required values, lengths, ranges, primary and unique keys, and foreign keys. An empty
    result means that a relational database would accept the tables unchanged. A published store
    is checked as is; exports are first normalized into the fourteen tables.
    """
    tables = open_store(spark, source)
    violations = [_check_foreign_keys(tables, FOREIGN_KEYS)]
    for name, spec in STORE_TABLES.items():
        violations.append(constraints.check_rows(tables[name], spec))
        violations += [
            constraints.check_unique(key_columns, rows=tables[name]).select(
                lit(name).alias("table_name"),
                lit("|".join(key_columns)).alias("column_name"),
                lit("duplicate").alias("problem"),
                col("key_value").alias("row_key"),
            )
            for key_columns in spec.unique_keys
        ]
    return (
        union_all(violations)
        .groupBy("table_name", "column_name", "problem")
        .agg(count("*").alias("violations"), F.min("row_key").alias("example_key"))
    )


def _deduplicate_violations(violations: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate the violations, which is cheaper than deduplicating the entire feed."""
    seq = col("row_key").cast("long").alias("seq")
    return violations.select("table_name", seq, *columns).distinct()


def _check_foreign_keys(
    tables: Tables, foreign_keys: Iterable[ForeignKey]
) -> DataFrame:
    broadcast_names = [
        name
        for name in ("teaching_activity", "study_period")
        if is_broadcastable(tables, name)
    ]
    parent_tables = tables.replace(
        **{name: broadcast(tables[name]) for name in broadcast_names}
    )
    return union_all(
        constraints.check_references(tables[fk.table], parent_tables[fk.parent], fk)
        for fk in foreign_keys
    )

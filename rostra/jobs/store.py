"""Jobs that create the store and tighten its constraints once it is loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit, when

from rostra.model.tables import DEPARTMENT, MANAGER_REQUIRED, STORE_TABLES
from rostra.operators.constraints import find_constraint_violations
from rostra.operators.guards import guard_managers
from rostra.operators.inserts import conform_to_spec
from rostra.operators.joins import union_all
from rostra.operators.verdicts import has_outcome
from rostra.plans.views import register_views
from rostra.sources.buckets import BucketSpec
from rostra.sources.scratch import resolve_output_folder
from rostra.sources.snapshots import Table, Tables
from rostra.sources.tables import Source, open_tables, with_lookup_tables

_INSTANCE_COLUMNS = {
    "course_instance": "instance_id",
    "planned_activity": "course_instance_id",
    "allocation": "course_instance_id",
}


def create_store(
    spark: SparkSession, source: Source, output_dir: str | None = None, buckets: int = 0
) -> DataFrame:
    """Write the fourteen normalised tables as one snapshot and register the six views over it.

    The store is self-contained, and every job accepts it as a source. Returns the row count of each
    table as read back after the write.

    With ``buckets``, instances, plans and allocations are all bucketed by instance id, so plans and
    allocations join to instances without a shuffle. A bucket is never split, so leave bucketing off
    if allocations may be heavily skewed towards one instance.
    """
    t = with_lookup_tables(open_tables(spark, source))
    folder = resolve_output_folder(spark, output_dir)
    normalised = {
        name: conform_to_spec(t[name], spec) for name, spec in STORE_TABLES.items()
    }
    if buckets:
        for name, bucket_col in _INSTANCE_COLUMNS.items():
            df = normalised[name]
            normalised[name] = Table(
                df.schema, unsaved=df, buckets=BucketSpec(buckets, bucket_col)
            )
    store = Tables(spark, normalised, t.facts).publish(folder)
    register_views(open_tables(spark, folder))
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in store.items()
    )


def require_managers(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Make managers mandatory if every department has one; return those without a valid manager.

    The problem is ``missing``, ``unknown`` or ``other_department``. Only missing managers block the
    constraint. The decision is published as the table ``constraint_decision``. Once the constraint
    is enabled, later jobs on the snapshot reject changes that leave a department without a manager.
    """
    t = open_tables(spark, source)
    missing_count = find_constraint_violations(t, MANAGER_REQUIRED).count()
    decision = spark.range(1).select(
        lit(MANAGER_REQUIRED.table).alias("table_name"),
        lit(MANAGER_REQUIRED.column).alias("column_name"),
        lit("refused" if missing_count else "required").alias("decision"),
        lit(missing_count).cast("long").alias("violations"),
    )
    updated_tables = t.replace(constraint_decision=decision).with_facts(
        manager_required=not missing_count
    )
    updated_tables.publish(output_dir)

    problem = (
        when(isnull("manager_employee_id"), "missing")
        .when(has_outcome("unknown_employee"), "unknown")
        .otherwise(col("outcome"))
    )
    return (
        guard_managers(t, t["department"])
        .select(*DEPARTMENT.columns, problem.alias("problem"), "manager_department_id")
        .filter(col("problem").isNotNull())
    )

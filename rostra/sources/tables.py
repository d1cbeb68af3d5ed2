"""Readers for the stored tables and feeds, using their declared schemas."""

from collections.abc import Iterable, Mapping, Sequence
from os import PathLike

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, min_by
from pyspark.sql.pandas.types import to_arrow_schema

from rostra.model.feeds import FEED_BY_KIND, ALL_FEEDS
from rostra.model.spec import TableSpec
from rostra.model.tables import (
    COEFFICIENT_COLUMNS,
    DERIVED_ACTIVITY_COEFFS,
    EXPORT_TABLES,
    PERSON,
    STUDY_PERIOD,
    STUDY_PERIODS,
    VALUE_LISTS,
)
from rostra.session import configure
from rostra.sources.files import qualify_path
from rostra.sources.snapshots import Table, Tables, open_snapshot

Source = str | PathLike | Tables
Frames = Mapping[str, DataFrame]

MAX_BROADCAST_BYTES = 2**20
MAX_BROADCAST_ROWS = 10_000


def open_tables(
    spark: SparkSession, source: Source, feeds_dir: str | None = None
) -> Tables:
    """Lazily open the nine export tables and the change feeds that jobs take as input.

    ``source`` contains either ``<table>.parquet`` exports or published snapshots, of which the
    latest is used. ``feeds_dir`` overrides the feed location, e.g. to apply a new day's changes to
    yesterday's snapshot. The job title and study period lookup tables are included if stored.
    """
    configure(spark)
    if isinstance(source, Tables):
        tables = source
    elif snapshot := open_snapshot(spark, source):
        tables = _denormalize_snapshot(snapshot).only(
            [*EXPORT_TABLES, *VALUE_LISTS, *ALL_FEEDS]
        )
    else:
        tables = Tables(
            spark,
            _load_export_tables(
                spark, source, [*EXPORT_TABLES.values(), *ALL_FEEDS.values()]
            ),
        )
    return (
        tables.replace(**_load_export_tables(spark, feeds_dir, ALL_FEEDS.values()))
        if feeds_dir
        else tables
    )


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], spec: TableSpec
) -> DataFrame:
    """Create a small DataFrame from literal rows, using Arrow so that Spark knows its size."""
    records = [dict(zip(spec.columns, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spec.schema))
    return spark.createDataFrame(arrow_table, spec.schema)


def activities(tables: Frames) -> DataFrame:
    """Return ``teaching_activity`` for use in a join, with a broadcast hint if it is small enough.

    Shuffling on such a low-cardinality join key would leave most of the cluster idle.
    """
    activities_df = tables["teaching_activity"]
    return (
        broadcast(activities_df)
        if is_broadcastable(tables, "teaching_activity")
        else activities_df
    )


def is_broadcastable(tables: Frames, table_name: str) -> bool:
    """Check if a table is small enough to broadcast, by file size or, if unsaved, by row count."""
    size_bytes = tables.stored_bytes(table_name) if isinstance(tables, Tables) else None
    return (
        tables[table_name].count() <= MAX_BROADCAST_ROWS
        if size_bytes is None
        else size_bytes <= MAX_BROADCAST_BYTES
    )


def get_feed_rows(tables: Frames, *kinds: str) -> DataFrame:
    """Return the deduplicated rows of the given kinds, which must all belong to one feed."""
    feed = FEED_BY_KIND[kinds[0]]
    return (
        tables[feed.name]
        .where(col("kind").isin(*kinds))
        .select(feed.columns_of(*kinds))
        .distinct()
    )


def with_lookup_tables(tables: Tables) -> Tables:
    """Add the store's five lookup tables, which the export tables denormalize or omit."""
    earliest_course_name = min_by("course_name", "layout_version_id").alias(
        "course_name"
    )
    derived_activities_df = tables["teaching_activity"].dropna(
        subset=COEFFICIENT_COLUMNS
    )
    return with_default_lookups(tables).replace(
        person=tables["employee"].select(PERSON.columns),
        course_layout=tables["course_layout_version"]
        .groupBy("course_code")
        .agg(earliest_course_name),
        derived_activity_coeffs=derived_activities_df.select(
            DERIVED_ACTIVITY_COEFFS.columns
        ),
    )


def with_default_lookups(tables: Tables) -> Tables:
    """Default missing lookup tables to the four standard periods and the job titles in use."""
    defaults = {
        "study_period": create_literal_table(
            tables.spark, STUDY_PERIODS.items(), STUDY_PERIOD
        ),
        "job_title": tables["employee"].select("job_title").distinct(),
    }
    return tables.replace(
        **{name: df for name, df in defaults.items() if name not in tables}
    )


def open_store(spark: SparkSession, source: Source) -> Tables:
    """Open the fourteen store tables, deriving them from the nine exports if not in ``source``."""
    tables = open_tables(spark, source)
    stored_tables = (
        source if isinstance(source, Tables) else open_snapshot(spark, source)
    )
    return stored_tables if "person" in stored_tables else with_lookup_tables(tables)


def _load_export_tables(
    spark: SparkSession, folder: Source, specs: Iterable[TableSpec]
) -> dict[str, Table]:
    root = qualify_path(spark, str(folder))
    return {
        spec.name: Table(spec.schema, (f"{root}/{spec.name}.parquet",))
        for spec in specs
    }


def _denormalize_snapshot(snapshot: Tables) -> Tables:
    """Join the lookup tables of a fourteen-table store back into the nine export tables."""
    if "person" not in snapshot:
        return snapshot
    lookup_joins = {
        "employee": ("person", "personal_number"),
        "course_layout_version": ("course_layout", "course_code"),
        "teaching_activity": ("derived_activity_coeffs", "activity_id"),
    }
    denormalized = {}
    for name, (lookup_name, join_key) in lookup_joins.items():
        # Deduplicating on the join key lets Spark eliminate the join if no lookup column is used.
        joined_df = snapshot[name].join(
            snapshot[lookup_name].dropDuplicates([join_key]), join_key, "left"
        )
        denormalized[name] = joined_df.select(EXPORT_TABLES[name].columns)
    return snapshot.replace(**denormalized)

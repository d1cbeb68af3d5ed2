"""Table-level constraint validation, since Parquet does not enforce constraints.

Row-level checks return violations with the columns ``table_name``, ``row_key`` (the row's first
column as a string), ``column_name``, ``problem`` and ``value`` (the invalid value as a string).
As in SQL, a null satisfies every constraint except NOT NULL.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce
from operator import gt, le, lt, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from rostra.functions.decimals import (
    is_plain_decimal,
    parse_decimal,
    parse_decimal_clamped,
)
from rostra.model.spec import FeedSpec, Field, ForeignKey, NotNull, TableSpec
from rostra.operators.joins import lookup_join, union_all
from rostra.operators.verdicts import OutcomeRule, apply_outcome_rules
from rostra.sources.tables import Frames

# Approximate maximum number of rows per Spark task when counting keys.
KEYS_PER_TASK = 500_000

# A key is hot if sampling estimates that it would fill at least a tenth of a task.
_SAMPLE_ROWS_PER_TASK = 200
_HOT_KEY_SAMPLE_THRESHOLD = 20


class ColumnCheck(NamedTuple):
    """A named check on a column, with the condition that is true when the check fails."""

    column: str
    name: str
    found: Column


Test = Callable[[Field], list[ColumnCheck]]


def check_not_null(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Find nulls in required columns. In a feed, required columns depend on the row's ``kind``."""
    return _find_violations(rows, spec, partial(_build_required_checks, spec))


def check_types(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Find strings that are ``too_long`` and numbers that are ``unreadable`` or ``overflow``."""
    return _find_violations(rows, spec, partial(_build_type_checks, rows))


def check_rules(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Find ``out_of_range`` values. User-entered numbers are first rounded to the stored scale."""
    return _find_violations(rows, spec, _build_range_checks)


def check_rows(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Run the not-null, type and range checks in a single scan."""
    return _find_violations(
        rows,
        spec,
        partial(_build_required_checks, spec),
        partial(_build_type_checks, rows),
        _build_range_checks,
    )


def check_unique(key: Sequence[str], **sources: DataFrame) -> DataFrame:
    """Find duplicate values of ``key``, returning ``key_value`` and a row count per source."""
    tagged = union_all(
        df.select(*key, lit(name).alias("side")).dropna()
        for name, df in sources.items()
    )
    counts = [count_if(col("side") == name).alias(name) for name in sources]
    num_partitions = sum(df.count() for df in sources.values()) // KEYS_PER_TASK + 1
    return (
        union_all(
            subset.groupBy(*key).agg(*counts)
            for subset in _partition_by_key(tagged, key, num_partitions)
        )
        .filter(sum(col(name) for name in sources) > 1)
        .select(concat_ws("|", *key).alias("key_value"), *sources)
    )


def check_references(
    child: DataFrame, parent: DataFrame, foreign_key: ForeignKey
) -> DataFrame:
    """Find orphaned rows in ``child``, whose foreign key has no match in ``parent``."""
    parent_keys = parent.select(*foreign_key.parent_columns).toDF(*foreign_key.columns)
    referencing_rows = child.dropna(subset=list(foreign_key.columns))
    return lookup_join(
        referencing_rows, parent_keys, foreign_key.columns, "left_anti"
    ).select(
        lit(foreign_key.table).alias("table_name"),
        col(child.columns[0]).cast("string").alias("row_key"),
        lit(foreign_key.column).alias("column_name"),
        lit("dangling").alias("problem"),
        col(foreign_key.column).cast("string").alias("value"),
    )


def find_constraint_violations(
    tables: Frames, constraint: NotNull | ForeignKey
) -> DataFrame:
    """Find the violations in existing rows that would prevent adding ``constraint``."""
    rows = tables[constraint.table]
    if isinstance(constraint, ForeignKey):
        return check_references(rows, tables[constraint.parent], constraint)
    fields = [
        Field(f.name, f.dataType, f.name == constraint.column) for f in rows.schema
    ]
    return check_not_null(rows, TableSpec(constraint.table, tuple(fields)))


def reject_invalid_rows(
    rows: DataFrame,
    spec: TableSpec,
    value_columns: Iterable[str],
    names: Iterable[str] = (),
) -> DataFrame:
    """Reject pending rows that fail validation, setting their outcome to ``invalid``.

    ``value_columns`` will be stored, so they get not-null, type and range checks. The columns in
    ``names`` only reference other rows, so they get only the not-null check.
    """
    fields = [spec[column] for column in value_columns]
    checks = _build_column_checks(
        fields,
        _build_null_checks,
        partial(_build_type_checks, rows),
        _build_range_checks,
    )
    checks += _build_column_checks(
        [spec[column] for column in names], _build_null_checks
    )
    return apply_outcome_rules(
        rows,
        *[OutcomeRule("invalid", c.found, f"{c.column}: {c.name}") for c in checks],
    )


def _partition_by_key(
    rows: DataFrame, key: Sequence[str], num_partitions: int
) -> list[DataFrame]:
    """Split rows into subsets with disjoint keys that can be counted by ``key`` in bounded memory.

    Nearly all keys are distinct, so map-side aggregation only wastes memory, and they compress so
    well that a partition sized by bytes holds many millions of them. They are therefore
    repartitioned into ``num_partitions`` first. The few hot keys skip the repartition and are
    aggregated map-side to avoid skew.
    """
    if num_partitions == 1:
        return [rows]
    key_hash = xxhash64(*key)
    sample = rows.sample(min(1.0, _SAMPLE_ROWS_PER_TASK / KEYS_PER_TASK), seed=0)
    hot_keys = (
        sample.groupBy(key_hash)
        .count()
        .filter(col("count") >= _HOT_KEY_SAMPLE_THRESHOLD)
    )
    is_hot_key = key_hash.isin([row[0] for row in hot_keys.collect()])
    return [
        rows.filter(is_hot_key),
        rows.filter(~is_hot_key).repartition(num_partitions, *key),
    ]


def _build_null_checks(field: Field) -> list[ColumnCheck]:
    return [ColumnCheck(field.name, "missing", isnull(field.name))]


def _build_required_checks(spec: TableSpec, field: Field) -> list[ColumnCheck]:
    if field.required:
        return _build_null_checks(field)
    kinds = spec.kinds if isinstance(spec, FeedSpec) else {}
    kinds_requiring_field = [
        name for name, kind in kinds.items() if field.name in kind.required
    ]
    if not kinds_requiring_field:
        return []
    return [
        ColumnCheck(
            field.name,
            "missing",
            col("kind").isin(kinds_requiring_field) & isnull(field.name),
        )
    ]


def _build_type_checks(rows: DataFrame, field: Field) -> list[ColumnCheck]:
    value = col(field.name)
    make_check = partial(ColumnCheck, field.name)
    if field.max_length:
        return [make_check("too_long", length(value) > field.max_length)]
    if field.typed_in:
        is_parsable = is_plain_decimal(value)
        overflows = is_parsable & parse_decimal(value, field.type).isNull()
        return [
            make_check("unreadable", ~is_parsable),
            make_check("overflow", overflows),
        ]
    if (
        isinstance(field.type, NumericType)
        and rows.schema[field.name].dataType != field.type
    ):
        return [
            make_check(
                "overflow", value.isNotNull() & value.try_cast(field.type).isNull()
            )
        ]
    return []


def _build_range_checks(field: Field) -> list[ColumnCheck]:
    if not (check := field.check):
        return []
    value = (
        parse_decimal_clamped(field.name, field.type)
        if field.typed_in
        else col(field.name)
    )
    bound_violations = [
        violates(value, col(bound) if isinstance(bound, str) else bound)
        for violates, bound in (
            (le, check.above),
            (lt, check.at_least),
            (gt, check.at_most),
        )
        if bound is not None
    ]
    return [ColumnCheck(field.name, "out_of_range", reduce(or_, bound_violations))]


def _build_column_checks(
    fields: Sequence[Field], *check_builders: Test
) -> list[ColumnCheck]:
    return [
        check
        for builder in check_builders
        for field in fields
        for check in builder(field)
    ]


def _find_violations(
    rows: DataFrame, spec: TableSpec, *check_builders: Test
) -> DataFrame:
    checks = _build_column_checks(spec.fields, *check_builders) or [
        ColumnCheck(spec.key, "none", lit(False))
    ]
    check_results = [
        struct(
            lit(column).alias("column_name"),
            when(is_violated, check_name).alias("problem"),
            col(column).cast("string").alias("value"),
        )
        for column, check_name, is_violated in checks
    ]
    return (
        rows.filter(reduce(or_, (is_violated for _, _, is_violated in checks)))
        .select(
            lit(spec.name).alias("table_name"),
            col(spec.key).cast("string").alias("row_key"),
            inline(array(*check_results)),
        )
        .dropna(subset=["problem"])
    )

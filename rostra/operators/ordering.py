"""Row numbering and running aggregates that scale to groups of any size.

A window function sorts an entire group in one task. These helpers instead range-partition the rows
evenly, so a large group spans many partitions, and give each partition the aggregate of the
preceding ones.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from rostra.sources.scratch import materialize

SortOrder = Sequence[Column | str]

_SLICE, _INDEX = "_slice", "_index"


def add_global_row_number(
    df: DataFrame,
    order: SortOrder,
    name: str,
    after: int = 0,
    where: Column | None = None,
) -> DataFrame:
    """Number the rows matching ``where`` consecutively from ``after + 1``; other rows get null.

    If ``order`` has no ties, the numbering is independent of how ``df`` is partitioned. The result
    is materialized.
    """
    is_selected = lit(True) if where is None else coalesce(where, lit(False))
    partitioned = _sort_into_partitions(
        df.withColumn("_skipped", ~is_selected), ["_skipped", *order]
    )
    offset = lit(after) + _partition_row_offset(partitioned)
    numbered = partitioned.withColumn(
        name, when(~col("_skipped"), offset + col(_INDEX) + 1)
    )
    return numbered.drop("_skipped", _SLICE, _INDEX)


def add_running_aggregate(
    df: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    name: str,
    aggregate: Callable[[str], Column],
    value: Column,
    include_own: bool = True,
) -> DataFrame:
    """Add a running ``aggregate`` of ``value`` within each group.

    ``aggregate`` must give the same result when applied to partial aggregates, as ``sum``, ``min``
    and ``max`` do.
    """
    partitioned = _sort_into_partitions(df, [*group, *order]).withColumn(name, value)
    if _has_multiple_partitions(partitioned):
        # Prefix rows have a null index, so they sort first in the partition they are added to.
        prefixes = _compute_partition_prefixes(partitioned, group, name, aggregate)
        partitioned = partitioned.unionByName(prefixes, allowMissingColumns=True)
    running_window = (
        Window.partitionBy(_SLICE, *group)
        .orderBy(_INDEX)
        .rowsBetween(Window.unboundedPreceding, 0 if include_own else -1)
    )
    aggregated = partitioned.withColumn(name, aggregate(name).over(running_window))
    return aggregated.filter(col(_INDEX).isNotNull()).drop(_SLICE, _INDEX)


def add_group_row_number(
    df: DataFrame, group: Sequence[str], order: SortOrder, name: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return add_running_aggregate(df, group, order, name, F.sum, lit(1).cast("long"))


def add_previous_row(
    df: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    name: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add a struct of the previous row's ``columns``, like ``lag``; null for a group's first row."""
    return add_running_aggregate(
        df,
        group,
        order,
        name,
        F.max,
        struct(_SLICE, _INDEX, *columns),
        include_own=False,
    )


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    n: int = 1,
    name: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number as ``name`` if given.

    Spark pushes a small constant rank limit below the shuffle, so each task emits at most ``n``
    rows of even the largest group. Larger limits fall back to range-partitioned row numbering.
    """
    if n < int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        ranked = df.withColumn("_position", row_number)
    else:
        ranked = add_group_row_number(df, group, order, "_position")
    top_rows = ranked.filter(col("_position") <= n)
    return (
        top_rows.withColumnRenamed("_position", name)
        if name
        else top_rows.drop("_position")
    )


def _sort_into_partitions(df: DataFrame, order: SortOrder) -> DataFrame:
    """Sort globally and add each row's partition id and 0-based index within that partition."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The low 33 bits of a monotonically increasing id are the row index within the partition.
    row_index = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    # Range boundaries are sampled, so materialize to keep them stable across multiple reads.
    return materialize(
        sorted_df.withColumns({_SLICE: spark_partition_id(), _INDEX: row_index})
    )


def _has_multiple_partitions(partitioned: DataFrame) -> bool:
    """Check the file count, which avoids a Spark job: each partition is written by its own task."""
    return len(partitioned.inputFiles()) > 1


def _partition_row_offset(partitioned: DataFrame) -> Column:
    if not _has_multiple_partitions(partitioned):
        return lit(0)
    row_counts = dict(partitioned.groupBy(_SLICE).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    return expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[col(_SLICE)]


def _compute_partition_prefixes(
    partitioned: DataFrame,
    group: Sequence[str],
    name: str,
    aggregate: Callable[[str], Column],
) -> DataFrame:
    """For each partition that continues a group, aggregate that group's earlier partitions."""
    # Only a partition's first group can have started earlier, so this needs one row per partition.
    # Matching by hash is safe: a collision only aggregates an extra group that yields no prefix.
    hashed = partitioned.withColumn("_group", xxhash64(*group))
    boundary_groups = hashed.filter((col(_INDEX) == 0) & (col(_SLICE) > 0)).select(
        "_group"
    )
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        hashed.join(broadcast(boundary_groups), "_group", "left_semi")
        .groupBy(_SLICE, *group)
        .agg(aggregate(name).alias(name))
        .withColumn(name, aggregate(name).over(preceding_window))
        .dropna(subset=[name])
    )

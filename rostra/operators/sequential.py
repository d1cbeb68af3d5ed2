"""Exact, ordered processing of changes whose outcome depends on earlier changes.

Independent changes are partitioned into separate groups. Groups are processed in parallel, and each
group sequentially. To limit the group size per task, the changes in an oversized group are split by
``seq`` into two halves, which are regrouped and applied in order. Smaller batches have fewer
dependencies between changes, so an oversized group quickly breaks into smaller ones.
"""

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rostra.operators.joins import lookup_join
from rostra.sources.scratch import materialize

State = TypeVar("State")

# Maximum rows per group in a single task. Can be overridden in the session config.
MAX_GROUP_ROWS = 1_000_000
MAX_GROUP_ROWS_SETTING = "spark.rostra.maxGroupRows"

_OUTPUT_BATCH_ROWS = 10_000


def apply_changes_in_order(
    changes: DataFrame,
    state: State,
    group_changes: Callable[[State, DataFrame], DataFrame],
    apply_groups: Callable[[State, DataFrame], State],
    id_columns: Sequence[str] = ("seq",),
) -> State:
    """Apply ``changes``, uniquely identified by ``id_columns``, to ``state`` in ``seq`` order.

    ``group_changes`` returns a batch of changes with the rows needed to evaluate them, and a
    ``component`` column that groups interdependent rows. ``apply_groups`` computes the next state
    from complete groups of those rows.
    """
    max_rows = int(
        changes.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(MAX_GROUP_ROWS))
    )
    pending_batches = [changes]
    while pending_batches:
        batch = pending_batches.pop()
        grouped = materialize(group_changes(state, batch))
        if grouped.count() > max_rows:
            group_sizes = grouped.groupBy("component").count()
            oversized_groups = materialize(group_sizes.where(col("count") > max_rows))
            oversized_rows = grouped.join(oversized_groups, "component", "left_semi")
            if not oversized_groups.isEmpty() and (
                halves := _split_by_seq(
                    _filter_changes(batch, oversized_rows, id_columns)
                )
            ):
                grouped = grouped.join(oversized_groups, "component", "left_anti")
                pending_batches.extend(reversed(halves))
        state = apply_groups(state, grouped)
    return state


def process_groups_in_order(
    grouped: DataFrame, step: Callable[[Iterator[tuple]], Iterable[dict]], schema: str
) -> DataFrame:
    """Stream each component's rows, as named tuples, through the generator ``step``.

    Rows are sorted by ``seq``, nulls first. ``step`` yields output rows as dicts, and omitted
    columns become null. Most groups are tiny, so multiple groups share each Arrow batch.
    """
    process_partition = partial(
        _process_batches,
        step,
        grouped.columns,
        to_arrow_schema(StructType.fromDDL(schema)),
    )
    ordered = grouped.repartition("component").sortWithinPartitions("component", "seq")
    return ordered.mapInArrow(process_partition, schema)


def _filter_changes(
    changes: DataFrame, rows: DataFrame, id_columns: Sequence[str]
) -> DataFrame:
    join_key = struct(*id_columns).alias("_key")
    matched = lookup_join(
        changes.select("*", join_key),
        rows.select(join_key).distinct(),
        ["_key"],
        "left_semi",
    )
    return materialize(matched.drop("_key"))


def _split_by_seq(changes: DataFrame) -> list[DataFrame]:
    """Split changes at the approximate median ``seq``, or return ``[]`` if all share one value."""
    seq_stats = changes.agg(F.min("seq"), percentile_approx("seq", 0.5), F.max("seq"))
    min_seq, median_seq, max_seq = seq_stats.first()
    if min_seq == max_seq:
        return []
    in_first_half = col("seq") <= min(max(median_seq, min_seq), max_seq - 1)
    return [changes.where(in_first_half), changes.where(~in_first_half)]


def _process_batches(
    step: Callable,
    columns: list[str],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    row_type = namedtuple("Row", columns)
    rows = (
        row for batch in batches for row in map(row_type, *batch.to_pydict().values())
    )
    results = (
        result
        for _, group in groupby(rows, lambda row: row.component)
        for result in step(group)
    )
    while chunk := list(islice(results, _OUTPUT_BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(chunk, schema)

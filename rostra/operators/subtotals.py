"""Single-pass aggregation over named grouping sets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, grouping_id, when


def aggregate_grouping_sets(
    rows: DataFrame, levels: Mapping[str, Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Return one row per ``level`` and group. Columns outside a level's grouping set are null."""
    columns = list(
        dict.fromkeys(
            column for grouping_set in levels.values() for column in grouping_set
        )
    )

    def compute_grouping_id(grouping_set: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, name in enumerate(reversed(columns))
            if name not in grouping_set
        )

    level_labels = [
        when(col("level") == compute_grouping_id(grouping_set), name)
        for name, grouping_set in levels.items()
    ]
    totals = rows.groupingSets(
        [list(grouping_set) for grouping_set in levels.values()], *columns
    ).agg(*aggregates, grouping_id().alias("level"))
    return totals.select(coalesce(*level_labels).alias("level"), *totals.columns[:-1])

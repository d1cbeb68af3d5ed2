"""Sliding-window minimum lookups that avoid a range join between probes and candidates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, pmod, struct

from rostra.operators.joins import union_all
from rostra.operators.ordering import add_running_aggregate


def add_min_within_range(
    probes: DataFrame,
    candidates: DataFrame,
    key: Sequence[str],
    at: str,
    reach: int,
    value: str,
) -> DataFrame:
    """Add to each probe the minimum ``value`` among same-key candidates within distance ``reach``.

    ``at`` is an integer position column in both inputs, and probe rows must be distinct. Positions
    are bucketed into blocks as wide as a probe's range, so each range is a suffix of one block plus
    a prefix of the next. Two running minima per block then answer all probes (van Herk, 1992), and
    the cost stays linear regardless of how many probes and candidates share a key.
    """
    block_width = 2 * reach + 1

    def explode_scan_keys(lower_bound: Column, upper_bound: Column) -> Column:
        return inline(
            array(build_scan_key(lower_bound, -1), build_scan_key(upper_bound, 1))
        )

    def build_scan_key(position: Column, direction: int) -> Column:
        return struct(
            (position - pmod(position, lit(block_width))).alias("_block"),
            lit(direction).alias("_direction"),
            (position * direction).alias("_step"),
        )

    position_col = col(at)
    combined = union_all(
        [
            candidates.select(
                *key,
                value,
                lit(False).alias("_probe"),
                explode_scan_keys(position_col, position_col)
            ),
            probes.select(
                "*",
                lit(True).alias("_probe"),
                explode_scan_keys(position_col - reach, position_col + reach),
            ),
        ]
    )
    group = [*key, "_block", "_direction"]
    running_minima = add_running_aggregate(
        combined, group, ["_step", "_probe"], "_least", F.min, col(value)
    )
    return (
        running_minima.filter("_probe")
        .groupBy(probes.columns)
        .agg(F.min("_least").alias(value))
    )

"""Bloom filter prefiltering to drop non-matching rows before a join's shuffle.

When neither side of a join can be broadcast, Spark shuffles both in full, however few rows match.
A bounded-size Bloom filter is built from one side's keys and applied to the other side before the
shuffle. It has no false negatives but allows false positives, so an exact join must follow.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    col,
    collect_list,
    flatten,
    floor,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from rostra.operators.joins import lookup_join, union_all
from rostra.sources.files import get_size_bytes
from rostra.sources.scratch import materialize

# Below this input size, shuffling is faster than building a filter. Configurable per session.
MIN_PREFILTER_BYTES = 2**23
MIN_PREFILTER_BYTES_SETTING = "spark.rostra.minSiftedBytes"

# The filter uses 64-bit words and is capped at 32 MB. Past the cap, the false positive rate rises.
_KEYS_PER_WORD = 6
_MAX_WORDS = 2**22
_WORDS_PER_BLOCK = 2**12


def build_bloom_condition(rows: DataFrame, keys: DataFrame) -> Column:
    """Build a non-null predicate that is true for all ``rows`` matching ``keys`` by column name.

    Matching is null-safe, and ``keys`` may contain duplicates. It is scanned twice, so materialize
    it first if it is expensive to compute.
    """
    if not _should_prefilter(rows):
        return lit(True)
    key_hash = xxhash64(
        *(col(field.name).try_cast(field.dataType) for field in keys.schema)
    )
    distinct_count = keys.agg(approx_count_distinct(key_hash)).first()[0]
    size = min(distinct_count // _KEYS_PER_WORD + 1, _MAX_WORDS)
    word_index = pmod(key_hash, lit(size))
    # shiftleft uses only the low six bits of the shift amount.
    bits = (
        call_function(
            "shiftleft", lit(1).cast("long"), shiftright(key_hash, offset).cast("int")
        )
        for offset in (40, 46, 52, 58)
    )
    mask = reduce(Column.bitwiseOR, bits)
    return (
        _build_bitset(keys.select(word_index, mask), size)[word_index].bitwiseAND(mask)
        == mask
    )


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match ``keys``, plus any false positives.

    Rows with the same key are either all kept or all dropped.
    """
    return rows.filter(build_bloom_condition(rows, keys))


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return exactly the rows that match ``keys``, using a prefiltered left semi join."""
    return lookup_join(
        prefilter_by_keys(rows, keys), keys.distinct(), keys.columns, "left_semi"
    )


def sparse_lookup(
    rows: DataFrame,
    lookup_table: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Run a :func:`lookup_join` optimized for few matches, so most rows skip the shuffle."""
    might_match = build_bloom_condition(rows, lookup_table.select(*join_keys))
    joined = lookup_join(rows.filter(might_match), lookup_table, join_keys, how)
    return (
        union_all([joined, rows.filter(~might_match)])
        if how in ("left", "left_anti")
        else joined
    )


def _should_prefilter(rows: DataFrame) -> bool:
    spark = rows.sparkSession
    min_bytes = int(
        spark.conf.get(MIN_PREFILTER_BYTES_SETTING, str(MIN_PREFILTER_BYTES))
    )
    file_sizes = (get_size_bytes(spark, unquote(uri)) for uri in rows.inputFiles())
    return any(total >= min_bytes for total in accumulate(file_sizes, initial=0))


def _build_bitset(masks: DataFrame, size: int) -> Column:
    """Build an array of ``size`` words from (word index, bit mask) pairs, as a scalar subquery."""

    def collect_sorted_bits(index_column: str) -> Column:
        return sort_array(collect_list(struct(index_column, "bits")))["bits"]

    zero_words = masks.sparkSession.range(size).select(
        col("id").alias("word"), lit(0).alias("bits")
    )
    words = zero_words.union(masks).groupBy("word").agg(bit_or("bits").alias("bits"))
    block_index = floor(col("word") / _WORDS_PER_BLOCK).alias("block")
    blocks = words.groupBy(block_index).agg(collect_sorted_bits("word").alias("bits"))
    return materialize(
        blocks.agg(flatten(collect_sorted_bits("block")).alias("words"))
    ).scalar()

"""Join helpers that tolerate skewed keys.

These joins use no broadcast hints. Spark broadcasts a side when its measured size allows, and
otherwise shuffles both sides and splits any skewed partitions.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
)
from pyspark.sql.types import StructType

# Lookup tables (e.g. the calendar) up to this size are sent to every task; larger ones are shuffled.
MAX_SHARED_ARRAY_ROWS = 10_000

_ALL_PARTITIONS = 2**31 - 1


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df``, which must have one row per join key.

    If ``lookup_df`` was just grouped by ``keys``, Spark would reuse its partitioning, and adaptive
    query execution (AQE) cannot split a hot key in such a join. A no-op coalesce discards the known
    partitioning, which forces a separate shuffle and lets AQE handle the skew.
    """
    return df.join(lookup_df.coalesce(_ALL_PARTITIONS), [*keys], how)


def flag_present(df: DataFrame, keys_df: DataFrame, flag_column: str) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether the row has a match in ``keys_df``.

    ``keys_df`` must be distinct, and all of its columns are used as the join key.
    """
    joined = lookup_join(
        df, keys_df.withColumn(flag_column, lit(True)), keys_df.columns
    )
    return joined.withColumn(flag_column, col(flag_column).isNotNull())


def resolve_keys(
    df: DataFrame, dimension: DataFrame, natural_key: Sequence[str], id_column: str
) -> DataFrame:
    """Look up each row's surrogate key in ``dimension`` by natural key; null if unmatched."""
    return df.join(dimension.select(*natural_key, id_column), [*natural_key], "left")


def with_group_totals(
    df: DataFrame, group: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row without shuffling a whole group into one task.

    ``df`` is read twice, so materialize it first if it is expensive to compute.
    """
    return lookup_join(df, df.groupBy(*group).agg(*aggregates), group)


def as_shared_array(df: DataFrame) -> Column:
    """Return ``df``, which must be small, as a scalar subquery holding an array of structs."""
    return df.agg(collect_list(struct(*df.columns))).scalar()


def cross_join_lookup(
    df: DataFrame, lookup_df: DataFrame, is_small: bool | None = None
) -> DataFrame:
    """Cross join ``df`` with a lookup table, such as the calendar.

    A small lookup table is sent to every task; a larger one is replicated for a salted join. If
    ``is_small`` is not given, the lookup table is counted to decide.
    """
    if lookup_df.count() <= MAX_SHARED_ARRAY_ROWS if is_small is None else is_small:
        return df.select("*", inline(as_shared_array(lookup_df)))
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    replicated = lookup_df.withColumn(
        "_lane", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return (
        df.withColumn("_lane", pmod(F.hash("*"), num_salts))
        .join(replicated, "_lane")
        .drop("_lane")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(null_columns).filter(lit(False))

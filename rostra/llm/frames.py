"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    make_valid_utf8,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from rostra import session
from rostra.llm.text import blocks
from rostra.operators.components import connected_components
from rostra.operators.joins import with_group_totals
from rostra.sources.scratch import materialize

Batches = Iterator[pa.RecordBatch]

# Broadcast up to this many ids (8 MB). Larger id lists use a shuffle join.
MAX_BROADCAST_IDS = 1_000_000

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_NUM_SLICES = 256


def configure_session(spark: SparkSession) -> None:
    """Enable skew join handling and cap Arrow batch bytes so long texts do not inflate batches."""
    session.configure(spark)
    spark.conf.set(
        _ARROW_BATCH_BYTES_CONF, spark.conf.get(_ARROW_BATCH_BYTES_CONF, "4m")
    )


def map_text_blocks(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to size-bounded blocks of texts, returning a column of ``return_type``."""

    def apply_to_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[block]) for block in blocks(texts)])

    return arrow_udf(apply_to_blocks, return_type)(make_valid_utf8(text))


def select_id_and_text(
    docs: DataFrame, id_col: str, text_col: str, *extra_cols: Column
) -> DataFrame:
    """Select only ``id``, ``text`` and ``extra_cols`` to avoid column name collisions."""
    configure_session(docs.sparkSession)
    text = col(text_col).cast("string").alias("text")
    return docs.select(col(id_col).cast("long").alias("id"), text, *extra_cols)


def deduplicate_by_id(df: DataFrame, id_col: str, *content_cols: str) -> DataFrame:
    """Drop rows with a null id and, per id, keep the row with the lowest hash of ``content_cols``.

    The ids are checked first, so that full rows are only shuffled if there are duplicates.
    """
    configure_session(df.sparkSession)
    df = df.filter(col(id_col).isNotNull())
    by_id = df.groupBy(col(id_col).alias("id"))
    if not by_id.count().filter(col("count") > 1).count():
        return df
    return by_id.agg(min_by(struct("*"), xxhash64(*content_cols)).alias("row")).select(
        "row.*"
    )


def materialize_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and have Spark clean up its shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Broadcast already materialized ``ids`` if small, so a join avoids shuffling the texts."""
    return broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def sample_by_id_hash(
    df: DataFrame, max_rows: int, total_rows: int, seed: int
) -> DataFrame:
    """Deterministically sample at most ``max_rows`` of ``total_rows`` rows by hashing ``id``."""
    sample_key = xxhash64("id", lit(seed)) / 2.0**64 + 0.5
    # Pre-filter so that each partition does not send ``max_rows`` rows to the final sort.
    return (
        df.filter(sample_key * total_rows <= 2 * max_rows + 16)
        .orderBy(sample_key)
        .limit(max_rows)
    )


def replicate_to_tiles(
    df: DataFrame,
    group_cols: list[str],
    is_passive: Column,
    weight: Column,
    block_size: int,
) -> DataFrame:
    """Hash-partition each group into blocks, and replicate each row to its block's tiles.

    Each block has a total ``weight`` of about ``block_size``. A tile is a pair of blocks,
    ``tile_row`` <= ``tile_column``, and ``block`` is the one that contains the row. Rows matching
    ``is_passive`` go into separate trailing blocks, which are only paired with active blocks.
    """
    active_blocks = col("active_blocks")
    passive_blocks = col("passive_blocks")
    with_block_counts = with_group_totals(
        df,
        group_cols,
        ceil(F.sum(when(is_passive, 0).otherwise(weight)) / block_size).alias(
            "active_blocks"
        ),
        ceil(F.sum(when(is_passive, weight).otherwise(0)) / block_size).alias(
            "passive_blocks"
        ),
    )
    id_hash = xxhash64("id")
    block = when(is_passive, active_blocks + pmod(id_hash, passive_blocks))
    num_partners = active_blocks + when(is_passive, 0).otherwise(passive_blocks)
    return (
        with_block_counts.filter(active_blocks > 0)
        .withColumn("block", block.otherwise(pmod(id_hash, active_blocks)))
        .withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
        .withColumn("tile_row", least("block", "partner"))
        .withColumn("tile_column", greatest("block", "partner"))
        .drop("active_blocks", "passive_blocks", "partner")
    )


def aggregate_to_array(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: int | tuple[int, ...],
    dtype: type = np.float64,
) -> np.ndarray:
    """Aggregate ``df`` into an array of fixed ``shape`` by calling ``accumulate`` on every batch.

    Per-partition totals are summed slice by slice in a shuffle, so the driver collects only one
    array regardless of the number of partitions.
    """
    slice_size = -(-int(np.prod(shape)) // _NUM_SLICES)

    def sum_partition(batches: Batches) -> Batches:
        total = np.zeros(shape, dtype)
        for batch in batches:
            accumulate(total, batch)
        for start in range(0, total.size, slice_size):
            if (values := total.reshape(-1)[start : start + slice_size]).any():
                yield pa.record_batch({"start": [start], "cells": [values.tobytes()]})

    def sum_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total = sum(
                (np.frombuffer(part.as_py(), dtype) for part in batch["cells"]), total
            )
        yield pa.record_batch({"start": batch["start"][:1], "cells": [total.tobytes()]})

    schema = "start long, cells binary"
    slices = (
        df.mapInArrow(sum_partition, schema)
        .groupBy("start")
        .applyInArrow(sum_slice, schema)
    )
    result = np.zeros(shape, dtype)
    for start, buffer in slices.collect():
        result.reshape(-1)[start : start + slice_size] = np.frombuffer(buffer, dtype)
    return result


def label_components_by_min_id(edges: DataFrame) -> DataFrame:
    """Map each node ``id`` to ``component_id``, the smallest id in its connected component.

    ``edges`` must be materialized and have the columns ``src`` and ``dst``.
    """
    min_id = F.min("node").alias("component_id")
    labelled = with_group_totals(connected_components(edges), ["component"], min_id)
    return labelled.select(col("node").alias("id"), "component_id")

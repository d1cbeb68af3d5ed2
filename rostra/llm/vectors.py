"""Validate and deduplicate a table's embeddings. Each distinct valid vector is a *point*."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    coalesce,
    col,
    first,
    greatest,
    lit,
    size,
    when,
    xxhash64,
)

from rostra.llm.arrays import offsets_to_row_indices, concat_ranges
from rostra.llm.frames import (
    deduplicate_by_id,
    sample_by_id_hash,
    materialize_and_free_shuffle,
)
from rostra.operators.joins import lookup_join


@dataclass(frozen=True)
class Points:
    """Deduplicated embeddings and the mapping from input rows to them.

    ``distinct`` has one row per label and vector, with ``id``, ``vector``, ``label``, the number of
    ``copies``, and whether any copy is ``marked``. ``members`` has each input row's ``id``, its
    ``marked`` flag, and its ``point``, which is the smallest id among its duplicates.

    ``point`` is null if the label is null, or if the vector is null, empty, all zeros, or contains a
    null or non-finite value. Vectors shorter than ``dimensions`` are treated as zero-padded. Rows
    with a null id are dropped, and the rest are deduplicated by id.
    """

    distinct: DataFrame
    members: DataFrame
    count: int
    dimensions: int

    @classmethod
    def of(
        cls, df: DataFrame, id_col: str, vector_col: str, label: Column, marked: Column
    ) -> "Points":
        rows = df.select(
            col(id_col).cast("long").alias("id"),
            col(vector_col).alias("vector"),
            label.alias("label"),
            coalesce(marked, lit(False)).alias("marked"),
        )
        vector = col("vector")
        content_cols = ("label", "vector")
        max_abs = greatest(array_max(vector), -array_min(vector))
        has_no_nulls = size(array_compact(vector)) == size(vector)
        is_valid = (
            has_no_nulls
            & (max_abs > 0)
            & (max_abs < float("inf"))
            & col("label").isNotNull()
        )
        hash_cols = {
            "long_hash": when(is_valid, xxhash64(*content_cols)),
            "hash": F.hash(*content_cols),
        }
        rows = deduplicate_by_id(rows, "id", *content_cols).withColumns(hash_cols)
        distinct = materialize_and_free_shuffle(
            rows.dropna(subset="long_hash")
            .groupBy(*hash_cols, "label")
            .agg(
                F.min("id").alias("id"),
                first("vector").alias("vector"),
                F.count("*").alias("copies"),
                F.max("marked").alias("marked"),
            )
        )
        with_point_id = lookup_join(
            rows, distinct.select(*hash_cols, col("id").alias("point")), list(hash_cols)
        )
        count, dimensions = distinct.agg(F.count("*"), F.max(size("vector"))).first()
        members = with_point_id.select("id", "marked", "point")
        return cls(distinct.drop(*hash_cols), members, count, dimensions or 1)

    def sample(self, max_points: int, seed: int) -> np.ndarray:
        """Sample at most ``max_points`` points and return their L2-normalized vectors."""
        sampled = sample_by_id_hash(
            self.distinct.select("id", "vector"), max_points, self.count, seed
        )
        return l2_normalize(sampled.toArrow()["vector"], self.dimensions)


def l2_normalize(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Return the vectors as a float64 matrix whose rows have unit L2 norm."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    values = vectors.flatten().to_numpy().astype(np.float64)
    if len(values) == len(vectors) * dimensions:
        matrix = values.reshape(-1, dimensions)
    else:
        offsets = vectors.offsets.to_numpy()
        matrix = np.zeros((len(vectors), dimensions))
        matrix[offsets_to_row_indices(offsets), concat_ranges(0, np.diff(offsets))] = (
            values
        )
    # Scale by the max absolute value first to avoid overflow and underflow when squaring.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

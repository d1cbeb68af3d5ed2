"""Detect near-duplicate embeddings within the cells of a spherical k-means clustering.

Each vector's primary cell (``home``) is that of its nearest centroid. If two matching vectors have
different primary cells, one of them lies within half the distance threshold of the boundary between
those cells. Each vector is therefore replicated to every cell whose boundary is that close, and
compared with that cell's primary vectors. No match is missed, regardless of the centroids. Large
cells are split into blocks, and each pair of blocks is compared by matrix multiplication.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit

from rostra.llm.arrays import (
    sizes_to_offsets,
    union_disjoint_sets,
    offsets_to_row_indices,
)
from rostra.llm.frames import (
    Batches,
    replicate_to_tiles,
    materialize_and_free_shuffle,
    label_components_by_min_id,
)
from rostra.llm.vectors import Points, l2_normalize
from rostra.operators.joins import lookup_join

_MAX_DOT_PRODUCTS_PER_BATCH = 2**21
_KMEANS_ITERATIONS = 10
_TILE_KEY = ("cell", "tile_row", "tile_column")


@dataclass(frozen=True)
class EmbeddingDedup:
    """Links vectors with the same label whose cosine similarity is at least ``threshold``.

    Similarity is computed in double precision. Without a ``label_col``, all vectors are compared.
    Centroids are fitted on a seeded sample of at most ``sample_rows``, targeting ``cell_rows`` per
    cell and label with up to ``max_cells`` cells. These settings affect cost but not the result.
    """

    threshold: float = 0.98
    id_col: str = "vec_id"
    vector_col: str = "embedding"
    label_col: str | None = "label"
    cell_rows: int = 1000
    max_cells: int = 4096
    sample_rows: int = 50_000
    seed: int = 0

    def groups(self, df: DataFrame) -> DataFrame:
        """Return each vector's id, ``n_links``, ``component_id`` and ``kept`` flag.

        Each connected component is identified by its smallest id, and that vector is kept. Invalid
        or unlabelled vectors (see :class:`Points`) have no links and are kept. Other input columns
        are ignored.
        """
        label = col(self.label_col) if self.label_col else lit(0)
        points = Points.of(df, self.id_col, self.vector_col, label, lit(False))
        edges = materialize_and_free_shuffle(self._links(points))
        link_counts = edges.groupBy(col("src").alias("id")).agg(
            F.sum("links").alias("links")
        )
        point_stats = points.distinct.select("id", "copies").join(
            link_counts, "id", "left"
        )
        point_stats = point_stats.join(
            label_components_by_min_id(edges), "id", "left"
        ).withColumnRenamed("id", "point")

        num_links = coalesce(col("copies") - 1, lit(0)) + coalesce("links", lit(0))
        component_id = coalesce("component_id", "point", "id")
        return lookup_join(points.members, point_stats, ["point"]).select(
            col("id").alias(self.id_col),
            num_links.alias("n_links"),
            component_id.alias("component_id"),
            (col("id") == component_id).alias("kept"),
        )

    def _links(self, points: Points) -> DataFrame:
        """Return, per tile, each linked point ``src``, its ``links`` count and its root ``dst``."""
        threshold = self.threshold
        dimensions = points.dimensions
        max_label_count = (
            points.distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
        )
        num_cells = min(math.ceil(max_label_count / self.cell_rows), self.max_cells)
        centres = spherical_kmeans(
            points.sample(self.sample_rows, self.seed), num_cells
        )

        vectors_df = points.distinct.drop("marked")
        schema = f"{vectors_df.schema.toDDL()}, home long, cells array<long>"
        assigned_df = materialize_and_free_shuffle(
            vectors_df.mapInArrow(partial(_assign_cells, centres, threshold), schema)
        )
        assigned_df = assigned_df.withColumn("cell", explode("cells"))
        is_replica = col("cell") != col("home")
        tiles = replicate_to_tiles(
            assigned_df, ["label", "cell"], is_replica, lit(1), 2 * self.cell_rows
        )

        def find_tile_links(tile: pa.Table) -> pa.Table:
            return _link_similar_vectors(tile, threshold, dimensions)

        by_tile = tiles.groupBy("label", *_TILE_KEY)
        return by_tile.applyInArrow(find_tile_links, "src long, dst long, links long")


def spherical_kmeans(sample: np.ndarray, num_cells: int) -> np.ndarray:
    """Fit unit centroids to pre-shuffled unit vectors. Empty clusters keep their centroid."""
    centres = sample[:num_cells].copy()
    for _ in range(_KMEANS_ITERATIONS if num_cells else 0):
        sums = 1e-9 * centres
        for batch in _split_into_batches(sample, num_cells):
            np.add.at(sums, (batch @ centres.T).argmax(axis=1), batch)
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-300)
    return centres


def _split_into_batches(rows: np.ndarray, num_columns: int) -> list[np.ndarray]:
    return np.array_split(
        rows, 1 + len(rows) * num_columns // _MAX_DOT_PRODUCTS_PER_BATCH
    )


def _assign_cells(centres: np.ndarray, threshold: float, batches: Batches) -> Batches:
    margin = math.sqrt(2 - 2 * threshold) / 2
    for batch in batches:
        primary_cells, counts, cells = [], [], []
        for chunk in _split_into_batches(
            l2_normalize(batch["vector"], centres.shape[1]), len(centres)
        ):
            similarities = chunk @ centres.T
            primary_cells.append(similarities.argmax(axis=1))
            centre_distances = np.sqrt(
                np.maximum(2 - 2 * centres[primary_cells[-1]] @ centres.T, 0)
            )
            is_near = (
                similarities.max(axis=1, keepdims=True) - similarities
                <= margin * centre_distances + 1e-7
            )
            counts.append(is_near.sum(axis=1))
            cells.append(np.nonzero(is_near)[1])
        cell_lists = pa.ListArray.from_arrays(
            sizes_to_offsets(np.concatenate(counts)), np.concatenate(cells)
        )
        yield batch.append_column("home", np.concatenate(primary_cells)).append_column(
            "cells", cell_lists
        )


def _link_similar_vectors(
    tile: pa.Table, threshold: float, dimensions: int
) -> pa.Table:
    cell, left_block, right_block = (tile[name][0].as_py() for name in _TILE_KEY)
    ids, copies, primary_cells, block = (
        tile[name].to_numpy() for name in ("id", "copies", "home", "block")
    )
    vectors = l2_normalize(tile["vector"], dimensions)
    right = np.flatnonzero(block == right_block)
    cell_lists = tile["cells"].combine_chunks()
    row_indices = offsets_to_row_indices(cell_lists.offsets.to_numpy())
    cell_ids = cell_lists.flatten().to_numpy()
    # Two vectors replicated to each other's primary cell are compared twice, so count the pair
    # only in the cell with the lower id.
    in_lower_cell = np.zeros((len(tile), max(primary_cells.max(), cell) + 1), bool)
    in_lower_cell[row_indices[cell_ids < cell], cell_ids[cell_ids < cell]] = True

    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for left in _split_into_batches(
        np.flatnonzero(block == left_block), 4 * len(right)
    ):
        is_match = (vectors[left] @ vectors[right].T >= threshold) & ~in_lower_cell[
            left
        ][:, primary_cells[right]]
        if left_block == right_block:
            is_match &= left[:, None] < right
        src, dst = np.nonzero(is_match)
        src, dst = left[src], right[dst]
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
        roots = union_disjoint_sets(roots, src, dst)
    return pa.table({"src": ids, "dst": ids[roots], "links": link_counts}).filter(
        link_counts > 0
    )

"""Approximate nearest neighbour search by cosine similarity, using shifted Hilbert curves.

Spark uses range partitioning to sort all vectors by their key on each of several curves, and each
ordering is split into equal-sized pages. A query scans the pages within a window around its own
position on every curve. Candidates from all windows are merged and ranked by exact cosine similarity.

The required window size depends on the data: clustered embeddings need a few hundred positions,
while unstructured ones need a fixed fraction of the table. The window is therefore tuned to reach
the target recall against an exact search for a small sample of queries.
"""

import logging
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
)

from rostra.llm.frames import Batches, sample_by_id_hash, materialize_and_free_shuffle
from rostra.llm.hilbert import Curve
from rostra.llm.vectors import Points, l2_normalize
from rostra.operators.joins import lookup_join
from rostra.operators.ordering import top_n_per_group, add_global_row_number

log = logging.getLogger(__name__)

_NEIGHBOURS_SCHEMA = "query long, point long, score double"
_SCALING_SAMPLE_ROWS = 2048
_QUERIES_PER_BATCH = 256
_QUERIES_PER_TILE = 2**15


@dataclass(frozen=True)
class HilbertSearch:
    """Finds the ``k`` nearest vectors using ``curves`` Hilbert curves, each indexing every row.

    ``window`` is the number of positions to search on either side of a query. It defaults to the
    smallest value that reaches ``target_recall`` on a seeded sample of at most ``probe_queries``
    queries. ``page_rows`` gives the minimum and maximum page size.
    """

    k: int = 5
    curves: int = 16
    window: int | None = None
    target_recall: float = 0.95
    probe_queries: int = 256
    page_rows: tuple[int, int] = (64, 8192)
    id_col: str = "vec_id"
    vector_col: str = "embedding"
    seed: int = 0

    def search(self, table: DataFrame, is_query: Column) -> DataFrame:
        """Return ``query_id``, one-based ``rank``, neighbour id, and cosine similarity as ``score``.

        Every other row is a candidate, including duplicates of the query, and ties go to the smaller
        id. Invalid vectors (see :class:`Points`) are excluded from both queries and candidates.
        Other columns are ignored.
        """
        points = Points.of(table, self.id_col, self.vector_col, lit(0), is_query)
        positions = self._places(points)
        window = (
            self._measure_window(points, positions)
            if self.window is None
            else self.window
        )
        candidates = self._search_windows(points, positions, window)

        # Keep k + 1 results, since each query also matches itself.
        deduplicated = candidates.repartition("query").dropDuplicates(
            ["query", "point"]
        )
        nearest = top_n_per_group(
            deduplicated, ["query"], [desc("score"), "point"], self.k + 1
        )
        members = materialize_and_free_shuffle(points.members.dropna())
        top_members = top_n_per_group(
            members.drop("marked"), ["point"], ["id"], self.k + 1
        )
        rank_order = [desc("score"), "id"]
        matches = lookup_join(nearest, top_members, ["point"], "inner")
        matches = top_n_per_group(matches, ["query"], rank_order, self.k + 1)
        queries = (
            members.filter("marked").select("point", "id").toDF("query", "query_id")
        )
        neighbours = lookup_join(queries, matches, ["query"], "inner").filter(
            col("id") != col("query_id")
        )
        return top_n_per_group(
            neighbours, ["query_id"], rank_order, self.k, "rank"
        ).select(
            "query_id", col("rank").cast("int"), col("id").alias(self.id_col), "score"
        )

    def _places(self, points: Points) -> DataFrame:
        """Return each ``id``'s zero-based position (``place``) on each ``curve``, breaking ties by id."""
        sample = points.sample(_SCALING_SAMPLE_ROWS, self.seed)
        rng = np.random.default_rng(self.seed)
        curves = [Curve.draw(sample, rng) for _ in range(self.curves)]
        keys = points.distinct.select("id", "vector").mapInArrow(
            partial(_compute_curve_keys, curves, points.dimensions),
            "curve long, key long, id long",
        )
        numbered = add_global_row_number(
            materialize_and_free_shuffle(keys), ["curve", "key", "id"], "number"
        )
        position = col("number") - 1 - col("curve") * points.count
        return numbered.select("curve", "id", position.alias("place"))

    def _measure_window(self, points: Points, positions: DataFrame) -> int:
        queries = points.distinct.filter("marked").select("id", "vector")
        probes = sample_by_id_hash(
            queries, self.probe_queries, queries.count(), self.seed
        ).toArrow()
        exact_search = partial(
            _find_nearest_per_batch, probes, self.k + 1, points.dimensions
        )
        matches = points.distinct.select("id", "vector").mapInArrow(
            exact_search, _NEIGHBOURS_SCHEMA
        )
        neighbours = matches.filter(col("query") != col("point"))
        ground_truth = top_n_per_group(
            neighbours, ["query"], [desc("score"), "point"], self.k
        ).collect()
        if not ground_truth:
            return 0

        lookup_ids = pa.table(
            {"id": sorted({point_id for row in ground_truth for point_id in row[:2]})}
        )
        lookup_ids = broadcast(positions.sparkSession.createDataFrame(lookup_ids))
        position_lookup = {
            row[:2]: row.place for row in positions.join(lookup_ids, "id").collect()
        }
        min_distances = [
            min(
                abs(position_lookup[query, curve] - position_lookup[point, curve])
                for curve in range(self.curves)
            )
            for query, point, _ in ground_truth
        ]
        window = int(np.quantile(min_distances, self.target_recall, method="higher"))
        log.info(
            "searching %d of %d places on either side of a query", window, points.count
        )
        return window

    def _search_windows(
        self, points: Points, positions: DataFrame, window: int
    ) -> DataFrame:
        count, dimensions = self.k + 1, points.dimensions
        page_rows = int(np.clip(window, *self.page_rows))
        # If a page could receive too many queries, salt them and replicate the page per salt ("lane").
        num_salts = math.ceil((2 * window + page_rows) / _QUERIES_PER_TILE)

        def page_at(offset: int) -> Column:
            position = least(
                greatest(col("place") + offset, lit(0)), lit(points.count - 1)
            )
            return floor(position / page_rows)

        def search_tile(tile: pa.Table) -> pa.Table:
            is_query = tile["asks"]
            return _find_nearest(
                tile.filter(is_query),
                tile.filter(pc.invert(is_query)),
                count,
                dimensions,
            )

        all_salts = explode(sequence(lit(0), lit(num_salts - 1)))
        query_salt = pmod(F.hash("id"), num_salts)
        pages = sequence(page_at(-window), page_at(window))
        positioned_points = positions.join(points.distinct, "id")
        candidates = positioned_points.select(
            "curve", page_at(0), all_salts, lit(False), "id", "vector"
        )
        queries = positioned_points.filter("marked").select(
            "curve", explode(pages), query_salt, lit(True), "id", "vector"
        )
        tiles = candidates.union(queries).toDF(
            "curve", "page", "lane", "asks", "id", "vector"
        )
        return tiles.groupBy("curve", "page", "lane").applyInArrow(
            search_tile, _NEIGHBOURS_SCHEMA
        )


def _compute_curve_keys(
    curves: list[Curve], dimensions: int, batches: Batches
) -> Batches:
    for batch in batches:
        vectors = l2_normalize(batch["vector"], dimensions)
        for curve_index, curve in enumerate(curves):
            columns = [
                np.full(len(batch), curve_index),
                curve.keys(vectors),
                batch["id"],
            ]
            yield pa.record_batch(columns, ["curve", "key", "id"])


def _find_nearest_per_batch(
    queries: pa.Table, count: int, dimensions: int, batches: Batches
) -> Batches:
    for batch in batches:
        yield from _find_nearest(
            queries, pa.table(batch), count, dimensions
        ).to_batches()


def _find_nearest(
    queries: pa.Table, candidates: pa.Table, count: int, dimensions: int
) -> pa.Table:
    """Return each query's top ``count`` candidates by cosine similarity. Ties go to the smaller id."""
    candidates = candidates.sort_by("id")
    query_vectors, candidate_vectors = (
        l2_normalize(rows["vector"], dimensions) for rows in (queries, candidates)
    )
    top_indices = np.zeros(
        (len(query_vectors), min(count, len(candidate_vectors))), np.int64
    )
    scores = np.zeros(top_indices.shape)
    for start in range(0, len(query_vectors), _QUERIES_PER_BATCH):
        batch = slice(start, start + _QUERIES_PER_BATCH)
        similarities = query_vectors[batch] @ candidate_vectors.T
        for rank in range(top_indices.shape[1]):
            top_indices[batch, rank] = nearest = similarities.argmax(axis=1)
            similarities[np.arange(len(nearest)), nearest] = -np.inf
            # Recompute the dot product per pair so the score does not depend on the tile it came from.
            scores[batch, rank] = (
                query_vectors[batch] * candidate_vectors[nearest]
            ).sum(axis=1)
    return pa.table(
        {
            "query": np.repeat(queries["id"].to_numpy(), top_indices.shape[1]),
            "point": candidates["id"].to_numpy()[top_indices.ravel()],
            "score": scores.ravel().clip(-1, 1),
        }
    )

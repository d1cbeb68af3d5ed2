"""Connected components by randomised contraction.

Each iteration assigns new pseudo-random ranks and merges every node into the lowest-ranked node
found to be connected to it. The edges between merged nodes form the next, smaller graph. This
converges in a logarithmic number of iterations on any graph (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020). Edges are processed within their existing
partitions, so the edges of a high-degree node are never collected into a single task.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from rostra.operators.joins import lookup_join
from rostra.sources.scratch import materialize

EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` of the undirected ``edges`` (``src``, ``dst``) with its ``component``.

    The label is one of the component's nodes. Each task buffers about ``edges_per_chunk`` edges in
    memory. ``edges`` is read twice, so materialize it first if it is expensive to compute.
    """
    node_type = edges.schema["src"].dataType.simpleString()
    edges = edges.select("src", "dst")
    mappings = []
    for seed in count():
        rank_cols = {
            f"{endpoint}_rank": xxhash64(lit(seed), endpoint)
            for endpoint in ("src", "dst")
        }
        local_components = edges.withColumns(rank_cols).mapInArrow(
            partial(_find_local_components, edges_per_chunk),
            f"node {node_type}, component {node_type}, rank long",
        )
        mapping = materialize(
            local_components.groupBy("node").agg(
                min_by("component", "rank").alias("component")
            )
        )
        mappings.append(mapping)
        for endpoint in ("src", "dst"):
            edges = edges.join(mapping.toDF(endpoint, f"new_{endpoint}"), endpoint)
        new_endpoints = ("new_src", "new_dst")
        edges = edges.select(
            least(*new_endpoints).alias("src"), greatest(*new_endpoints).alias("dst")
        )
        edges = materialize(edges.filter(col("src") != col("dst")).distinct())
        if edges.isEmpty():
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = lookup_join(mapping, labels.toDF("component", "later"), ["component"])
        labels = joined.select(
            "node", coalesce("later", "component").alias("component")
        )
    return materialize(labels) if mappings else labels


def _find_local_components(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node connected to it within each chunk of edges."""
    for chunk in _iter_chunks(batches, size):
        endpoints = pa.concat_arrays(
            chunk["src"].chunks + chunk["dst"].chunks
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[codes] = np.concatenate([chunk["src_rank"], chunk["dst_rank"]])
        rank_order = np.argsort(ranks)
        nodes = endpoints.dictionary.take(rank_order)
        roots = _union_find(*np.split(np.argsort(rank_order)[codes], 2), len(nodes))
        yield pa.record_batch(
            {
                "node": nodes,
                "component": nodes.take(roots),
                "rank": ranks[rank_order][roots],
            }
        )


def _iter_chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= size:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _union_find(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node index in the component of each node in ``range(num_nodes)``."""
    parent = np.arange(num_nodes)
    while not np.array_equal(src_root := parent[src], dst_root := parent[dst]):
        np.minimum.at(
            parent, np.maximum(src_root, dst_root), np.minimum(src_root, dst_root)
        )
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    return parent

"""Tests that shards are balanced, slots are contiguous and linked documents are co-located."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

from hypothesis import given
from hypothesis import strategies as st

from rostra.llm.sharding import BalancedShards, _compute_rejection_thresholds
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)


def loads(assignments):
    shard_sizes = Counter()
    for row in assignments.values():
        shard_sizes[row.shard] += row.size
    return shard_sizes


def test_duplicate_texts_share_a_shard_unless_they_exceed_capacity(spark, spread_out):
    rng = random.Random(3)
    small_group_texts = [generate_text(rng, rng.randint(5, 30)) for _ in range(40)]
    large_group_text = generate_text(rng, 20)
    texts = [generate_text(rng, rng.randint(1, 40)) for _ in range(1200)] + [
        generate_text(rng, 600),
        *EDGE_CASE_TEXTS,
    ]
    texts += [large_group_text] * 600 + [
        text for text in small_group_texts for _ in range(rng.randint(2, 5))
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    assignments = index_by_id(
        BalancedShards(6).of_documents(with_conflicting_columns(documents(spark, rows)))
    )

    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for doc_id, text in enumerate(texts):
        row = assignments[doc_id]
        text_bytes = (text or "").encode()
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 8,
            zlib.crc32(text_bytes),
        )
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[text].add(row.shard)
    assert len(assignments) == len(texts) and sorted(slots_by_shard) == list(range(6))
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert max(loads(assignments).values()) < 1.04 * min(loads(assignments).values())
    assert all(len(shards_by_text[text]) == 1 for text in small_group_texts)


def test_label_propagation_cuts_far_fewer_edges_than_random_assignment(spark):
    rng = random.Random(5)
    communities = [range(start, start + 8) for start in range(0, 800, 8)]
    edges = [
        pair
        for community in communities
        for pair in combinations(community, 2)
        if rng.random() < 0.7
    ]
    degenerate_edges = [edges[0], (1, 1), (2, None), (3, 10**6)]
    nodes_df = spark.range(800).selectExpr("id", "10 + id % 7 AS size")
    edges_df = spark.createDataFrame(edges + degenerate_edges, "src long, dst long")
    assignments = index_by_id(
        BalancedShards(4, slack=0.05, max_passes=6).assign(nodes_df, edges_df)
    )

    mean_size = sum(loads(assignments).values()) / 4
    assert len(assignments) == 800
    assert all(
        0.95 * mean_size <= size <= 1.05 * mean_size
        for size in loads(assignments).values()
    )
    assert sum(
        assignments[src].shard != assignments[dst].shard for src, dst in edges
    ) < 0.1 * len(edges)


SHARD_STRATEGY = st.integers(0, 3)


@given(
    st.dictionaries(
        st.tuples(st.integers(1, 5), SHARD_STRATEGY, SHARD_STRATEGY), st.integers(1, 30)
    )
)
def test_accepted_moves_keep_shard_sizes_within_bounds(requested_moves):
    rejection_thresholds = _compute_rejection_thresholds(
        requested_moves, [100] * 4, 90, 110
    )
    shard_sizes = [100] * 4
    for (priority, source, target), size in requested_moves.items():
        if priority > rejection_thresholds[source * 4 + target]:
            shard_sizes[source] -= size
            shard_sizes[target] += size
    assert all(90 <= size <= 110 for size in shard_sizes)

"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rostra.llm.arrays import sizes_to_offsets
from rostra.llm.jaccard import JaccardJoin
from rostra.llm.shingles import compute_shingle_sets
from rostra.llm.signature_tree import SignatureTree
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    apply_random_edits,
    reference_tokenize,
    generate_text,
    reference_connected_components,
    with_conflicting_columns,
)


def shingles(text, width):
    words = reference_tokenize(text)
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_similar_pairs(sets_by_id, threshold):
    return {
        (left_id, right_id): len(left_set & right_set) / len(left_set | right_set)
        for (left_id, left_set), (right_id, right_set) in combinations(
            sorted(sets_by_id.items()), 2
        )
        if left_set
        and Fraction(len(left_set & right_set), len(left_set | right_set))
        >= Fraction(str(threshold))
    }


def build_signature_tree(token_sets):
    tokens = np.array(
        [token for token_set in token_sets for token in token_set], np.uint64
    )
    return SignatureTree.exact(
        tokens, sizes_to_offsets([len(token_set) for token_set in token_sets])
    )


@pytest.fixture(scope="module")
def texts():
    """Return duplicates, an edit chain, a large near-duplicate cluster and texts with a long shared prefix."""
    rng = random.Random(4)
    corpus = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "a A", "a a a", "a a a a a a a"]
    for _ in range(25):
        text = generate_text(rng, rng.randint(5, 150))
        corpus += [
            text,
            text.upper(),
            *(apply_random_edits(rng, text, rng.randint(1, 4)) for _ in range(3)),
        ]
    chain_text = generate_text(rng, 80)
    corpus += [chain_text := apply_random_edits(rng, chain_text, 1) for _ in range(40)]
    cluster_text = generate_text(rng, 70)
    shared_prefix = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    corpus += [
        apply_random_edits(rng, cluster_text, rng.randint(1, 3)) for _ in range(120)
    ]
    corpus += [
        f"{shared_prefix} {generate_text(rng, rng.randint(1, 14))}" for _ in range(60)
    ]
    corpus += [long_text, apply_random_edits(rng, long_text, 50)]
    rng.shuffle(corpus)
    return {3 * i - 50: text for i, text in enumerate(corpus)}


@pytest.mark.parametrize(
    ("width", "threshold", "tile"), [(3, 0.9, 250_000), (5, 0.8, 2_500)]
)
def test_components_match_brute_force(spark, texts, width, threshold, tile):
    join = JaccardJoin(width, threshold, tile_shingles=tile, counter_bits=12)
    actual = index_by_id(
        join.components(with_conflicting_columns(documents(spark, texts.items())))
    )
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    expected = reference_connected_components(
        shingle_sets, brute_force_similar_pairs(shingle_sets, threshold)
    )
    assert {doc_id: row.component_id for doc_id, row in actual.items()} == expected
    assert all(
        row.n_shingles == len(shingle_sets[doc_id]) for doc_id, row in actual.items()
    )


def test_pairs_include_all_edges_between_equivalence_classes(spark, texts):
    pairs_df, classes = JaccardJoin(3, 0.8, tile_shingles=9_000).pairs(
        documents(spark, texts.items())
    )
    shingle_sets = {doc_id: shingles(text, 3) for doc_id, text in texts.items()}
    classes = dict(classes.collect())
    assert classes == reference_connected_components(
        shingle_sets, brute_force_similar_pairs(shingle_sets, 1)
    )
    expected = brute_force_similar_pairs(
        {doc_id: shingle_sets[doc_id] for doc_id in classes.values()}, 0.8
    )
    assert sorted(map(tuple, pairs_df.collect())) == [
        (*pair, expected[pair]) for pair in expected
    ]


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    nine_words = " ".join("abcdefghi")
    ten_words = " ".join("abcdefghij")
    rows = [
        (1, ten_words),
        (1, ten_words),
        (2, nine_words),
        (3, None),
        (4, ""),
        (None, "no id"),
        (5, "other"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = JaccardJoin(1, 0.9).drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(index_by_id(deduplicated_df)) == [1, 3, 4, 5]


@settings(deadline=None)
@given(
    st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=1, max_size=40),
    st.sampled_from([0.3, 0.5, 0.8, 1]),
)
def test_signature_tree_never_prunes_similar_pairs(token_sets, threshold):
    tree = build_signature_tree(token_sets)
    expected = brute_force_similar_pairs(dict(enumerate(token_sets)), threshold)
    min_similarity = Fraction(str(threshold))
    assert sorted(
        pair for batch in tree.pairs(min_similarity) for pair in zip(*batch[:2])
    ) == list(expected)
    roots = tree.components(min_similarity, np.arange(len(token_sets)))
    assert dict(enumerate(roots)) == reference_connected_components(
        range(len(token_sets)), expected
    )


@pytest.mark.parametrize(("own_tokens", "components"), [(1, 1), (30, 1000)])
def test_signature_tree_resolves_large_cluster_without_all_pairs_comparison(
    own_tokens, components
):
    tree = build_signature_tree(
        [[*range(100), *range(n * 100, n * 100 + own_tokens)] for n in range(1, 1001)]
    )
    assert len(set(tree.components(Fraction(4, 5), np.arange(1000)))) == components
    assert tree.node_pairs_tested <= 1000


@settings(deadline=None)
@given(st.lists(st.text("abAB é\n\x00", max_size=40), min_size=1), st.integers(1, 5))
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashes, offsets = compute_shingle_sets(pa.array(texts), width)
    hashed_sets = [set(doc_hashes) for doc_hashes in np.split(hashes, offsets[1:-1])]
    reference_sets = [shingles(text, width) for text in texts]
    actual, expected = (
        [len(a & b) for a in sets for b in sets]
        for sets in (hashed_sets, reference_sets)
    )
    assert actual == expected

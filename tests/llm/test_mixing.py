"""Tests that source mixing meets its targets and the subset-sum solver matches brute force."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rostra.llm.mixing import SourceMix
from rostra.llm.subset_sum import select_counts_for_budget
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    reference_tokenize,
    with_conflicting_columns,
)

MIX = SourceMix((3, 1, 2), share=1.5, max_epochs=2)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    sources = ["hot"] * 400 + ["", "Z", "é", "￿", "😀", None] * 60 + ["tiny"] * 2
    records = [("w " * rng.randint(1, 60), source) for source in sources]
    records += [(text, "hot") for text in EDGE_CASE_TEXTS] + [
        ("", "blank"),
        ("w " * 3_000, "hot"),
    ]
    return [
        (doc_id, text, None, source) for doc_id, (text, source) in enumerate(records)
    ]


def reference_mix_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        uncapped_weight = sum(
            weights[source] for source in sorted_sources if source not in capped_targets
        )
        words_per_weight = (
            1.5 * sum(source_sizes.values()) - sum(capped_targets.values())
        ) / uncapped_weight
        targets = {
            source: words_per_weight * weights[source] for source in sorted_sources
        } | capped_targets
        newly_capped = {
            source: 2 * size
            for source, size in source_sizes.items()
            if targets[source] > 2 * size
        }
        if not newly_capped:
            return targets
        capped_targets |= newly_capped


def test_plan_meets_each_source_target_to_nearest_word(spark, spread_out, rows):
    plan = index_by_id(MIX.plan(with_conflicting_columns(documents(spark, rows))))
    source_sizes, sampled_sizes = Counter(), Counter()
    for doc_id, text, _, source in rows:
        source_sizes[source] += len(reference_tokenize(text))
        sampled_sizes[source] += plan[doc_id].taken
    targets = reference_mix_targets(source_sizes)
    for doc_id, text, _, source in rows:
        row = plan[doc_id]
        assert (row.size, row.source_size) == (
            len(reference_tokenize(text)),
            source_sizes[source],
        )
        assert row.source == source and row.target == pytest.approx(targets[source])
        assert row.taken == row.copies * row.size and row.copies <= 2
    assert all(
        abs(sampled_sizes[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert plan == index_by_id(MIX.plan(documents(spark, rows[::-1])))


def test_apply_upsamples_rows_and_drops_sources_without_weight(spark):
    rows = [
        (1, "a b", None, None),
        (2, "c d", None, "x"),
        (3, "e f", None, "y"),
        (4, None),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, rows[0], (None, "g", None, "x")])
    )
    mixed_df = SourceMix({None: 2, "x": 1}).apply(docs_df)
    assert mixed_df.columns == docs_df.columns
    assert sorted(row[:4] for row in mixed_df.collect()) == [rows[0], rows[0], rows[1]]


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 4), min_size=1, max_size=5),
    st.data(),
)
def test_subset_sum_matches_brute_force_optimum(counts_by_length, data):
    lengths, counts = map(np.array, zip(*sorted(counts_by_length.items())))
    budget = data.draw(st.integers(0, int(lengths @ counts)))
    selected_counts = select_counts_for_budget(lengths, counts, budget)
    all_selections = np.array(list(product(*(range(count + 1) for count in counts))))
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert (
        abs(selected_counts @ lengths - budget)
        == np.abs(all_selections @ lengths - budget).min()
    )


def test_subset_sum_meets_large_budget_exactly_without_length_bias():
    lengths = np.arange(7, 5_007)
    counts = np.full(5_000, 10**6)
    budget = int(lengths @ counts) // 3 + 1
    selected_counts = select_counts_for_budget(lengths, counts, budget)
    assert selected_counts @ lengths == budget
    assert np.allclose(selected_counts / counts, 1 / 3, atol=1e-3)

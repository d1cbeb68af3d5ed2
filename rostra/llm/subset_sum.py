"""Subset-sum selection of document counts per length, so that the total length meets a budget."""

import numpy as np

# Budget reserved for the knapsack step, in multiples of the maximum length. A larger reserve is
# tried only if the budget cannot be met with a smaller one.
_RESERVES = (1, 8, 64)


def select_counts_for_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many of the ``counts[i]`` documents to select for each of the ascending ``lengths``.

    Most of the budget is allocated proportionally, so the selection is not biased towards long or
    short documents. A bounded knapsack then fills the remainder, exactly if possible and otherwise
    as closely as possible. Its DP table scales with the maximum length, not with the budget.
    """
    length_gcd = np.gcd.reduce(lengths)
    min_error = min(budget % length_gcd, -budget % length_gcd)
    for reserve in _RESERVES:
        selected = _allocate_proportionally(
            lengths, counts, max(budget - reserve * int(lengths[-1]), 0)
        )
        selected += _solve_knapsack(
            lengths, counts - selected, budget - int(selected @ lengths), seed
        )
        if abs(selected @ lengths - budget) == min_error:
            break
    return selected


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Round each length's share down and carry the remainder over to the next shorter length."""
    total = int(lengths @ counts)
    selected = np.zeros_like(counts)
    cumulative_length = allocated = 0
    for index in reversed(range(len(lengths))):
        length = int(lengths[index])
        count = int(counts[index])
        cumulative_length += length * count
        selected[index] = min(
            count, (cumulative_length * budget // total - allocated) // length
        )
        allocated += length * int(selected[index])
    return selected


def _solve_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return the counts whose total length is closest to the budget, preferring the lower on ties."""
    items = _binary_split_counts(np.minimum(counts, budget // lengths + 1))
    np.random.default_rng(seed).shuffle(items)
    reachable = np.zeros(budget + lengths[-1] + 1, bool)
    reachable[0] = True
    last_item = np.zeros(len(reachable), np.int32)
    for item_index, (length_index, count) in enumerate(items):
        if reachable[budget]:
            break
        weight = lengths[length_index] * count
        new_totals = np.flatnonzero(reachable[:-weight] & ~reachable[weight:]) + weight
        reachable[new_totals], last_item[new_totals] = True, item_index

    totals = np.flatnonzero(reachable)
    total = totals[np.abs(totals - budget).argmin()]
    selected = np.zeros_like(counts)
    while total:
        length_index, count = items[last_item[total]]
        selected[length_index] += count
        total -= lengths[length_index] * count
    return selected


def _binary_split_counts(counts: np.ndarray) -> list[tuple[int, int]]:
    """Split each count into items of size 1, 2, 4, ... that can combine into any smaller count."""
    items = []
    for index, remaining in enumerate(counts.tolist()):
        size = 1
        while remaining > 0:
            items.append((index, min(size, remaining)))
            remaining, size = remaining - size, 2 * size
    return items

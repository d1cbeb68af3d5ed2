"""Small numpy helpers for the work inside tasks.

Ragged data is kept flat, with ``bounds``: row ``i`` owns the items ``bounds[i]:bounds[i + 1]``.
"""

import numpy as np

# The odd constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _FIRST
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_columns(columns: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each record of equally long integer ``columns``."""
    hashes = GOLDEN_RATIO_64
    for column in columns:
        hashes = mix64(hashes + column.astype(np.uint64))
    return hashes


def argsort_uint64(keys: np.ndarray) -> np.ndarray:
    """``np.argsort`` for unsigned 64-bit keys, but faster, as numpy vectorises only plain sorts.

    The positions ride in the low bits of the keys, and a second sort mends the few ties.
    """
    if not len(keys):
        return np.zeros(0, np.int64)
    position_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    packed = keys - keys.min()
    packed <<= np.uint64(64 - int(packed.max()).bit_length())
    packed &= ~position_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = (packed & position_mask).view(np.int64)
    nearly = keys[order]
    return (
        order[np.argsort(nearly, kind="stable")]
        if (nearly[1:] < nearly[:-1]).any()
        else order
    )


def interpolation_search(entries: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """``np.searchsorted`` for unsigned 64-bit hashes, with few cache misses in a long array.

    Interpolation gets within a few places of nearly every key. The others are found by bisection.
    """
    if len(entries) < 2**14:
        return entries.searchsorted(keys)
    density = len(entries) / 2.0**64
    place = ((keys >> np.uint64(1)).view(np.int64) * (2 * density)).astype(np.int64)
    for _ in range(3):
        gap = (keys - entries.take(place, mode="clip")).view(np.int64)
        place += (gap * density).astype(np.int64)
    place -= 8
    for step in (8, 4, 2, 1):
        place += step * (entries.take(place + (step - 1), mode="clip") < keys)
    before = entries.take(place - 1, mode="clip")
    at = entries.take(place, mode="clip")
    (missed,) = ((before >= keys) | (at < keys)).nonzero()
    place[missed] = entries.searchsorted(keys[missed])
    return place


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """The row of each item."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """``sizes[i]`` consecutive numbers from each ``starts[i]``, one range after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def sum_per_row(items: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each row's items; 0 for a row without any."""
    items = items.astype(np.int64) if items.dtype == bool else items
    filled = np.diff(bounds) > 0
    sums = np.zeros((len(filled), *items.shape[1:]), items.dtype)
    sums[filled] = np.add.reduceat(items, bounds[:-1][filled])
    return sums


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def deduplicate_per_row(
    items: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct items of each row in ascending order, and their bounds. Sorts in place."""
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        items[start:end].sort()
    first = is_run_start(items)
    first[bounds[:-1][np.diff(bounds) > 0]] = True
    return items[first], sizes_to_offsets(sum_per_row(first, bounds))


def union_disjoint_sets(
    root: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge disjoint sets along links. ``root`` names the smallest member of each item's set."""
    root = root.copy()
    while (apart := root[left] != root[right]).any():
        left = root[left[apart]]
        right = root[right[apart]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, higher := root[root]):
            root = higher
    return root


class HashIndex:
    """Finds the few hashes of a long array that belong to a small, fixed set."""

    _SHIFT = np.uint64(46)

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self._occupied = np.zeros(2 ** (64 - int(self._SHIFT)), bool)
        self._occupied[self.hashes >> self._SHIFT] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions of the members among ``hashes``, and their numbers in the set."""
        maybe = np.flatnonzero(self._occupied[(hashes >> self._SHIFT).view(np.int64)])
        numbers = np.searchsorted(self.hashes, hashes[maybe]).clip(max=len(self) - 1)
        found = self.hashes[numbers] == hashes[maybe]
        return maybe[found], numbers[found]

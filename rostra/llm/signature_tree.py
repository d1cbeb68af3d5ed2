"""A signature tree for similarity self-joins on the token sets within a single task."""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np

from rostra.llm.arrays import (
    union_disjoint_sets,
    is_run_start,
    argsort_uint64,
    offsets_to_row_indices,
)

_WORDS_PER_BATCH = 2**18
_MIXED = -1


class SignatureTree:
    """A binary tree whose nodes store the OR of their sets' bitmaps and their min and max sizes.

    Node 1 is the root and the children of node ``n`` are ``2n`` and ``2n + 1``. The leaves are the
    sets in input order, so pruning works best when likely matches are adjacent. The overlap of two
    sets is at most the number of shared bits plus either set's count of tokens ``hidden`` by hash
    collisions. The same bound on two nodes holds for any pair of sets in their subtrees.
    """

    def __init__(
        self, bitmaps: np.ndarray, sizes: np.ndarray, collision_counts: np.ndarray
    ):
        self.sizes = sizes
        self.node_pairs_tested = 0
        self._first_leaf = 1 << (len(sizes) - 1).bit_length()
        self._bitmaps = self._upwards(bitmaps, np.bitwise_or)
        self._smallest = self._upwards(sizes, np.minimum)
        self._largest = self._upwards(sizes, np.maximum)
        self._hidden = self._upwards(collision_counts, np.maximum)

    @classmethod
    def hashed(cls, bitmaps: np.ndarray, sizes: np.ndarray) -> "SignatureTree":
        """Build a tree from hashed token bitmaps. Results may include false positives."""
        return cls(bitmaps, sizes, sizes - np.bitwise_count(bitmaps).sum(1, np.int64))

    @classmethod
    def exact(cls, tokens: np.ndarray, offsets: np.ndarray) -> "SignatureTree":
        """Build a tree with one bit per token shared by two or more sets. Results are exact."""
        token_order = argsort_uint64(tokens)
        is_first = is_run_start(tokens[token_order])
        is_shared = ~(is_first & np.append(is_first[1:], True))
        bit_indices = np.cumsum(is_first[is_shared]) - 1
        sizes = np.diff(offsets)
        words_per_set = bit_indices.max(initial=0) // 64 + 1
        bitmaps = np.zeros(len(sizes) * words_per_set, np.uint64)
        word_indices = offsets_to_row_indices(offsets)[
            token_order[is_shared]
        ] * words_per_set + (bit_indices >> 6)
        np.add.at(
            bitmaps, word_indices, np.uint64(1) << (bit_indices & 63).view(np.uint64)
        )
        return cls(bitmaps.reshape(-1, words_per_set), sizes, np.zeros_like(sizes))

    def pairs(
        self, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (left, right, overlap) batches for all set pairs meeting the Jaccard threshold."""
        return self._descend(threshold, [], lambda left, right: left <= right)

    def components(self, threshold: Fraction, roots: np.ndarray) -> np.ndarray:
        """Return the lowest index in each set's connected component, starting from ``roots``.

        Node pairs whose sets are all in one component already are skipped. Adjacent leaves are
        compared first, so a cluster of near-duplicates costs one test per set rather than per pair.
        """

        def compute_node_labels() -> np.ndarray:
            return self._upwards(
                roots, lambda left, right: np.where(left == right, left, _MIXED)
            )

        def needs_comparison(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return (left <= right) & (
                (labels[left] != labels[right]) | (labels[left] == _MIXED)
            )

        labels = compute_node_labels()
        leaves = self._first_leaf + np.arange(len(self.sizes))
        for left, right, _ in self._descend(
            threshold, [(leaves[:-1], leaves[1:])], needs_comparison
        ):
            roots = union_disjoint_sets(roots, left, right)
            labels = compute_node_labels()
        return roots

    def _upwards(self, leaves: np.ndarray, combine: Callable) -> np.ndarray:
        """Aggregate leaf values bottom-up. Padding repeats the last set, so bounds are unaffected."""
        nodes = np.empty((2 * self._first_leaf, *leaves.shape[1:]), leaves.dtype)
        nodes[self._first_leaf : self._first_leaf + len(leaves)] = leaves
        nodes[self._first_leaf + len(leaves) :] = leaves[-1]
        level_start = self._first_leaf
        while level_start > 1:
            children = nodes[level_start : 2 * level_start]
            nodes[level_start // 2 : level_start] = combine(
                children[::2], children[1::2]
            )
            level_start //= 2
        return nodes

    def _descend(
        self, threshold: Fraction, initial_pairs: list, pair_filter: Callable
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Self-join the tree depth-first, processing node pairs in batches from the same level."""
        batch_size = max(1, _WORDS_PER_BATCH // self._bitmaps.shape[1])
        last_leaf = self._first_leaf + len(self.sizes) - 1
        stack = [(np.array([1]), np.array([1])), *initial_pairs]
        while stack:
            left, right = stack.pop()
            if not len(left):
                continue
            height = last_leaf.bit_length() - int(left[0]).bit_length()
            mask = pair_filter(left, right) & (right <= last_leaf >> height)
            mask &= (left != right) | (height > 0)
            left, right = left[mask], right[mask]
            stack.append((left[batch_size:], right[batch_size:]))
            left, right, overlap = self._promising(
                left[:batch_size], right[:batch_size], threshold
            )
            if height:
                children = 2 * left[:, None] + (0, 0, 1, 1), 2 * right[:, None] + (
                    0,
                    1,
                    0,
                    1,
                )
                stack.append((children[0].ravel(), children[1].ravel()))
            elif len(left):
                yield left - self._first_leaf, right - self._first_leaf, overlap

    def _promising(
        self, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the node pairs whose overlap upper bound could meet the Jaccard threshold."""
        self.node_pairs_tested += len(left)
        max_shared = np.bitwise_count(self._bitmaps[left] & self._bitmaps[right]).sum(
            1, np.int64
        )
        max_shared += np.minimum(self._hidden[left], self._hidden[right])
        overlap = np.minimum(
            max_shared, np.minimum(self._largest[left], self._largest[right])
        )
        union = (
            sum(np.maximum(self._smallest[side], overlap) for side in (left, right))
            - overlap
        )
        mask = overlap * threshold.denominator >= union * threshold.numerator
        return left[mask], right[mask], overlap[mask]

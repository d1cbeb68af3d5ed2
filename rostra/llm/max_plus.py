"""Viterbi decoding over a chain of transfer matrices, as a scan in the max-plus semiring."""

import numpy as np


def max_plus_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the best score from each input state of ``left`` to each output state of ``right``."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def find_best_path(matrices: list[np.ndarray]) -> list[int]:
    """Return the highest-scoring path that starts and ends in state 0.

    The path lists the state before each matrix, followed by the final state. The product is
    associative, so adjacent matrices are multiplied in pairs, the half-length chain is solved
    recursively, and the state in the middle of each pair is recovered from the two around it.
    """
    if len(matrices) == 1:
        if matrices[0][0, 0] == -np.inf:
            raise ValueError("no path leads through the chain")
        return [0, 0]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    boundary_states = find_best_path(
        [max_plus_product(*pair) for pair in pairs] + matrices[2 * len(pairs) :]
    )
    states = []
    for (left, right), start_state, end_state in zip(
        pairs, boundary_states, boundary_states[1:]
    ):
        states += [start_state, int((left[start_state] + right[:, end_state]).argmax())]
    return states + boundary_states[len(pairs) :]

"""Word shingling and prefix filtering for finding similar texts.

Under any global shingle ordering, two sets with a Jaccard similarity of ``t`` share a shingle among
the first ``(1 - t) * size + 1`` of each (Chaudhuri, Ganti and Kaushik, 2006). Rare shingles are
sorted first so that unrelated texts seldom share a prefix key. Shingles are ordered by corpus
frequency, falling back to word frequencies when the shingle count is too low to be informative.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rostra.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    deduplicate_per_row,
    sum_per_row,
)
from rostra.llm.frames import Batches
from rostra.llm.text import Words, blocks, hash_ngrams, words

_WORD_LEVEL_BITS, _LEVEL_BITS = 8, 7

# Prefix keys at or above this value belong to shingles whose counts exceed the noise floor.
FIRST_FREQUENT_KEY = 2 ** (63 - _LEVEL_BITS)

PROFILE_SCHEMA = (
    "id long, size long, fingerprint array<long>, prefix array<long>, bitmap binary"
)


class Rarity(NamedTuple):
    """Log-scale frequency levels for shingles and words, indexed by the low bits of the hash."""

    shingles: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, counters: np.ndarray) -> "Rarity":
        """Quantize counts; a shingle gets level 0 if rare-shingle collisions explain its count."""
        median_count = np.median(counters[0])
        excess = np.maximum(
            counters[0] - (median_count + 3 * np.sqrt(median_count) + 1), 0
        )
        shingle_levels = np.minimum(
            np.ceil(3 * np.log2(1 + excess)), 2**_LEVEL_BITS - 1
        )
        return cls(
            shingle_levels.astype(np.uint8), np.log2(1 + counters[1]).astype(np.uint8)
        )


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as a flat array with row offsets."""
    return _build_shingle_sets(words(texts), width)


def count_shingles(width: int, counters: np.ndarray, batch: pa.RecordBatch) -> None:
    """Count each text's distinct shingles in row 0 of the hashed counters and its words in row 1."""
    for block in blocks(batch["text"]):
        tokens = words(batch["text"][block])
        for row, hashes in zip(
            counters, (_build_shingle_sets(tokens, width)[0], tokens.hashes)
        ):
            np.add.at(row, _get_slot_indices(hashes, row), row.dtype.type(1))


def profiles(
    width: int, threshold: Fraction, rarity: Rarity, batches: Batches
) -> Batches:
    """Yield the size, 128-bit fingerprint, prefix keys and bitmap of each text's shingle set."""
    for batch in batches:
        for block in blocks(batch["text"]):
            shingles, offsets = _build_shingle_sets(
                words(batch["text"][block]), width, rarity.words
            )
            sizes = np.diff(offsets)
            fingerprint_halves = [
                sum_per_row(hashes, offsets)
                for hashes in (shingles, mix64(shingles + GOLDEN_RATIO_64))
            ]
            fingerprints = np.column_stack(fingerprint_halves).ravel().view(np.int64)

            levels = rarity.shingles[
                _get_slot_indices(shingles, rarity.shingles)
            ].astype(np.int64)
            keys = (shingles >> np.uint64(_LEVEL_BITS + 1)).view(np.int64)
            keys, key_offsets = deduplicate_per_row(
                keys + levels * FIRST_FREQUENT_KEY, offsets
            )
            min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
            prefix_lengths = np.minimum(sizes - min_overlap + 1, np.diff(key_offsets))
            columns = [
                batch["id"][block],
                sizes,
                pa.ListArray.from_arrays(2 * np.arange(len(offsets)), fingerprints),
                pa.ListArray.from_arrays(
                    sizes_to_offsets(prefix_lengths),
                    keys[concat_ranges(key_offsets[:-1], prefix_lengths)],
                ),
                _bitmaps(shingles, sizes),
            ]
            yield pa.record_batch(
                columns, ["id", "size", "fingerprint", "prefix", "bitmap"]
            )


def _bitmaps(shingles: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build bitmaps of 2-4 bits per shingle. Power-of-two sizes allow folding to any smaller one."""
    num_bits = 2 ** np.ceil(np.log2(np.maximum(2 * sizes, 64))).astype(np.int64)
    bit_offsets = sizes_to_offsets(num_bits)
    is_set = np.zeros(bit_offsets[-1], bool)
    is_set[
        bit_offsets[:-1].repeat(sizes)
        + (shingles.view(np.int64) & (num_bits - 1).repeat(sizes))
    ] = True
    buffers = (bit_offsets // 8).astype(np.int32), np.packbits(is_set)
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, *map(pa.py_buffer, buffers)]
    )


def _get_slot_indices(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (len(table) - 1)


def _build_shingle_sets(
    tokens: Words, width: int, word_levels: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Hash and deduplicate shingles. If given, summed ``word_levels`` replace each hash's top bits."""
    word_counts = np.diff(tokens.bounds)
    # Pad each text with empty words, so a text shorter than the width still yields one shingle.
    padded_offsets = sizes_to_offsets(word_counts + width)
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    hashes[concat_ranges(padded_offsets[:-1], word_counts)] = tokens.hashes

    sizes = np.maximum(word_counts - width + 1, np.sign(word_counts))
    starts = concat_ranges(padded_offsets[:-1], sizes)
    shingles = hash_ngrams(hashes, width)[starts]
    if word_levels is not None:
        prefix_sums = sizes_to_offsets(
            word_levels[_get_slot_indices(hashes, word_levels)]
        )
        levels = np.minimum(
            (prefix_sums[width:] - prefix_sums[:-width])[starts],
            2**_WORD_LEVEL_BITS - 1,
        )
        shingles &= np.uint64(2 ** (64 - _WORD_LEVEL_BITS) - 1)
        shingles |= levels.view(np.uint64) << np.uint64(64 - _WORD_LEVEL_BITS)
    return deduplicate_per_row(shingles, sizes_to_offsets(sizes))

"""Tokenize batches of text into 64-bit word hashes, working directly on the Arrow buffers."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rostra.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    sum_per_row,
)

# Process texts in blocks of roughly this size so that intermediate arrays stay in the CPU cache.
BLOCK_BYTES = 2**19

_SPACE_BYTE = ord(" ")
_BYTES = [bytes([value]) for value in range(256)]
_LOWERCASE_AND_WHITESPACE_TO_SPACE = b"".join(
    b" " if byte.isspace() else byte.lower() for byte in _BYTES
)
_PUNCTUATION_TO_SPACE = b"".join(
    b if b.isalnum() or not b.isascii() else b" " for b in _BYTES
)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Word hashes, their byte spans in the :func:`concat_utf8` output, and per-text word offsets."""

    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices that split a batch into blocks of roughly ``block_bytes``, keeping texts whole."""
    if len(texts):
        start_offsets = sizes_to_offsets(
            pc.binary_length(texts).fill_null(0).to_numpy() + 64
        )[:-1]
        splits = [
            0,
            *(np.flatnonzero(np.diff(start_offsets // block_bytes)) + 1).tolist(),
            len(texts),
        ]
        yield from map(slice, splits, splits[1:])


def concat_utf8(texts: pa.Array, terminator: bytes = b"\n") -> tuple[bytes, np.ndarray]:
    """Concatenate texts, each followed by ``terminator``, and return the bytes and their offsets.

    Nulls are treated as empty strings.
    """
    joined = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", terminator
    )
    offsets = sizes_to_offsets(pc.binary_length(joined).to_numpy())
    return joined.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def words(texts: pa.Array) -> Words:
    """Tokenize on ASCII whitespace, lowercasing ASCII letters only."""
    data, offsets = concat_utf8(texts)
    return _split_on_spaces(
        _pad_for_uint64_reads(data.translate(_LOWERCASE_AND_WHITESPACE_TO_SPACE)),
        offsets,
    )


def word_counts(texts: pa.Array) -> pa.Array:
    """Count the words in each text, as tokenized by :func:`words`."""
    data, offsets = concat_utf8(texts)
    in_word = (
        np.frombuffer(data.translate(_LOWERCASE_AND_WHITESPACE_TO_SPACE), np.uint8)
        != _SPACE_BYTE
    )
    word_ends = np.flatnonzero(in_word[:-1] > in_word[1:])
    return pa.array(np.diff(np.searchsorted(word_ends, offsets)))


def terms(lowercase_texts: pa.Array) -> Words:
    """Tokenize on whitespace and punctuation. The input must already be lowercase."""
    data, offsets = concat_utf8(lowercase_texts)
    data = _pad_for_uint64_reads(data.translate(_PUNCTUATION_TO_SPACE))
    # UTF-8 prefixes: C2 for Latin-1 symbols, E2 80 for general punctuation, E3 80 for CJK punctuation.
    lead_indices = np.flatnonzero(data >= 0xC2)
    two_byte = lead_indices[data[lead_indices] == 0xC2]
    three_byte = lead_indices[
        (data[lead_indices] | 1 == 0xE3) & (data[lead_indices + 1] == 0x80)
    ]
    data[
        np.concatenate(
            [two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2]
        )
    ] = _SPACE_BYTE
    return _split_on_spaces(data, offsets)


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram of ``width`` words starting at each position, zero-padding past the end."""
    combined = hashes.copy()
    for offset in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined[:-offset] += hashes[offset:]
    return mix64(combined)


def _pad_for_uint64_reads(data: bytes) -> np.ndarray:
    """Pad with spaces so that an 8-byte read from any input position stays in bounds."""
    return np.concatenate(
        [np.frombuffer(data, np.uint8), np.full(8, _SPACE_BYTE, np.uint8)]
    )


def _split_on_spaces(data: np.ndarray, text_offsets: np.ndarray) -> Words:
    boundaries = np.flatnonzero(np.diff(data != _SPACE_BYTE, prepend=False))
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - starts
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    head = uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(head + lengths.view(np.uint64) * GOLDEN_RATIO_64)

    long_words = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_words] - 1) >> 3
    word_indices = np.repeat(long_words, tail_counts)
    byte_offsets = concat_ranges(1, tail_counts) << 3
    tail = (
        uint64_windows[starts[word_indices] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
    )
    hashes[long_words] += sum_per_row(
        mix64(tail - byte_offsets.view(np.uint64) * GOLDEN_RATIO_64),
        sizes_to_offsets(tail_counts),
    )
    return Words(hashes, starts, lengths, np.searchsorted(starts, text_offsets))

"""SentencePiece model loading and per-task encoding.

The *state* at a chunk boundary is the piece that covers the last character before the boundary. A
chunk allows a transition between two states if encoding the text from the first piece through the
second starts and ends with exactly those pieces. In byte-pair encoding, a sequence is the model's
canonical encoding if and only if this holds for every adjacent pair (Berglund and van der Merwe,
2023), so exactly one state path has a finite score, and it yields the same ids as encoding the
whole text. A unigram model allows any sequence, and the best path is either its encoding or one
with an equal score.
"""

import os
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from rostra.llm.arrays import is_run_start
from rostra.llm.text import concat_utf8

Span = tuple[int, int]

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

_WORD_START_PATTERN = re.compile("(?<=[^▁])▁")
_WORD_START_MARKER = "▁".encode()
# Appending this normalizer message to a serialized model disables its character map, dummy prefix
# and whitespace collapsing, so that already normalized text can be encoded in chunks.
_IDENTITY_NORMALIZER_SPEC = bytes.fromhex("1a06 1200 1800 2000")
_MAX_CACHE_BYTES = 2**24


@dataclass(frozen=True)
class PieceModel:
    """A serialized SentencePiece model. ``word_bounded`` is true if no piece crosses a word boundary."""

    proto: bytes
    scores: np.ndarray
    longest_piece: int
    word_bounded: bool
    is_unigram: bool

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model, which must have byte fallback. Defaults to the model in ``TOKENIZER_DIR``."""
        proto = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
        ).read_bytes()
        processor = SentencePieceProcessor(model_proto=proto)
        ids = range(processor.vocab_size())
        if not any(map(processor.is_byte, ids)):
            raise ValueError(
                "the model has no byte fallback, so it would lose characters"
            )
        pieces = [processor.id_to_piece(piece_id) for piece_id in ids]
        scores = np.array([processor.get_score(piece_id) for piece_id in ids])
        word_bounded = not any(map(_WORD_START_PATTERN.search, pieces))
        return cls(
            proto, scores, max(map(len, pieces)), word_bounded, _is_unigram(processor)
        )


class Encoder:
    """Encodes normalized text, caching the token ids of previously seen words."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._plain = SentencePieceProcessor(
            model_proto=model.proto + _IDENTITY_NORMALIZER_SPEC
        )
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, normalized: list[str] | list[bytes]) -> pa.ListArray:
        data, text_offsets = concat_utf8(pa.array(normalized, pa.binary()), b"")
        word_offsets = np.sort(
            np.concatenate([text_offsets, self._word_starts(data)]), kind="stable"
        )
        word_offsets = word_offsets[is_run_start(word_offsets)].astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, text_offsets)), ids.values
        )

    def states(self, text: str, boundary: int) -> list[Span]:
        """Return the spans of the pieces that could cover the character before ``boundary``.

        At either end of the text, return a single empty span.
        """
        if boundary in (0, len(text)):
            return [(boundary, boundary)]
        max_piece_length = self._model.longest_piece
        unk_id = self._plain.unk_id()
        return [
            (start, end)
            for start in range(max(boundary - max_piece_length, 0), boundary)
            for end in range(boundary, min(start + max_piece_length, len(text)) + 1)
            if end - start == 1 or self._plain.piece_to_id(text[start:end]) != unk_id
        ]

    def transfer(
        self, text: str, entry_states: list[Span], exit_states: list[Span]
    ) -> np.ndarray:
        """Return the transfer matrix from entry states to exit states.

        Each element is the total score of the pieces after the entry state through the exit state,
        up to an additive constant.
        """
        cache: dict[str, np.ndarray] = {}

        def encode_span(start: int, end: int) -> np.ndarray:
            if (substring := text[start:end]) not in cache:
                cache[substring] = np.array(self._plain.encode(substring), np.int32)
            return cache[substring]

        def score_transition(first: Span, last: Span) -> float:
            if self._model.is_unigram:
                return self._model.scores[
                    np.append(encode_span(first[1], last[0]), encode_span(*last))
                ].sum()
            ids = encode_span(first[0], last[1])
            prefix = encode_span(*first)
            suffix = encode_span(*last)
            prefix_matches = np.array_equal(ids[: len(prefix)], prefix)
            if prefix_matches and np.array_equal(ids[len(ids) - len(suffix) :], suffix):
                return self._model.scores[ids[len(prefix) :]].sum()
            return -np.inf

        interior = max(end for _, end in entry_states), min(
            start for start, _ in exit_states
        )
        first_word = self._model.word_bounded and _WORD_START_PATTERN.search(
            text, *interior
        )
        if not first_word:
            return np.array(
                [
                    [
                        score_transition(entry_state, exit_state)
                        for exit_state in exit_states
                    ]
                    for entry_state in entry_states
                ]
            )
        # All paths are identical between the start of the first word and the start of the last.
        first_word_start = first_word.start()
        last_word_start = len(text[: text.rfind("▁", *interior)].rstrip("▁"))
        entry_scores = [
            score_transition(entry_state, (first_word_start, first_word_start))
            for entry_state in entry_states
        ]
        return np.add.outer(
            entry_scores,
            [
                score_transition((last_word_start, last_word_start), exit_state)
                for exit_state in exit_states
            ],
        )

    def _word_starts(self, data: bytes) -> np.ndarray:
        if not self._model.word_bounded:
            return np.zeros(0, np.int64)
        byte_values = np.frombuffer(data, np.uint8)
        markers = np.flatnonzero(byte_values == _WORD_START_MARKER[0])
        markers = markers[
            (byte_values[markers + 1] == _WORD_START_MARKER[1])
            & (byte_values[markers + 2] == _WORD_START_MARKER[2])
        ]
        return markers[
            np.diff(markers, prepend=-len(_WORD_START_MARKER))
            != len(_WORD_START_MARKER)
        ]

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = pa.array(
            self._plain.encode(new_words.to_pylist(), num_threads=1), self._ids.type
        )
        ids = pa.concat_arrays([self._ids, new_ids])
        if self._words.nbytes + ids.nbytes <= _MAX_CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which only unigram models support."""
    try:
        processor.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return False
    return True

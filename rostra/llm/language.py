"""Language identification with a string kernel.

The similarity of two passages is the number of character n-grams, from length one up, that they
share (the blended spectrum presence kernel). Each passage is compared with a few hundred landmark
passages instead of the full training set (the Nystroem method), and kernel ridge regression maps
these similarities to one score per language. Texts are split into passages whose scores are
averaged, so a quotation in another language contributes only in proportion to its length.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    map_from_arrays,
    substring,
    xxhash64,
)

from rostra.llm.arrays import sizes_to_offsets, offsets_to_row_indices, concat_ranges
from rostra.llm.frames import select_id_and_text, aggregate_to_array, map_text_blocks
from rostra.llm.text import blocks, concat_utf8
from rostra.operators.ordering import top_n_per_group

UNDETERMINED = "und"
PASSAGE_CHARS = 2048
MAX_NGRAM_LENGTH = 4

_BUCKET_BITS = 13
_NUM_BUCKETS = 2**_BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PASSAGES_PER_BATCH = 256
_NON_LETTERS_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with ``landmarks`` (bucket x landmark) and dual ``weights`` (landmark x language)."""

    languages: tuple[str, ...]
    landmarks: np.ndarray
    weights: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the whole text's most likely ``language`` and its ``score`` in [0, 1].

        Ties go to the language that sorts first. The result is ``und`` with a score of 0 if the
        text is null or has no letters, or if the model has no languages.
        """
        return map_text_blocks(
            text, self.predictions, "struct<language: string, score: double>"
        )

    def predictions(self, texts: pa.Array) -> pa.StructArray:
        text_scores = np.zeros((len(texts), len(self.languages)))
        for text_indices, passage_weights, presence in _iter_passage_batches(texts):
            passage_scores = _compute_kernel(presence, self.landmarks) @ self.weights
            np.add.at(
                text_scores, text_indices, passage_weights[:, None] * passage_scores
            )
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        text_scores = np.column_stack(
            [text_scores, np.where(has_letter, -np.inf, np.inf)]
        )
        best_index = text_scores.argmax(axis=1)
        score = np.where(
            best_index < len(self.languages), text_scores.max(axis=1).clip(0, 1), 0
        )
        language = pa.array([*self.languages, UNDETERMINED]).take(best_index)
        return pa.StructArray.from_arrays([language, score], ["language", "score"])


def train_language_model(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    language_col: str = "lang",
    examples_per_language: int = 5_000,
    landmarks: int = 256,
    ridge: float = 0.1,
    seed: int = 0,
) -> LanguageModel:
    """Fit the model on a seeded, stratified sample of about ``examples_per_language`` documents each.

    Landmarks are the opening passages of sampled documents. They are split evenly across languages,
    so the number of languages cannot exceed ``landmarks``. Tasks accumulate the normal equations
    over all passages; the size of the equations depends only on the landmarks. Rows with a null
    language or no letters are ignored, and duplicate rows are counted each time they occur.
    """
    language = col(language_col).cast("string").alias("language")
    labelled = select_id_and_text(docs, id_col, text_col, language).dropna(
        subset="language"
    )
    labelled = labelled.filter(col("text").rlike(r"\p{L}"))
    doc_counts = dict(
        labelled.groupBy("language").count().limit(landmarks + 1).collect()
    )
    if len(doc_counts) > landmarks:
        raise ValueError(
            f"{language_col} has more values than the {landmarks} landmarks"
        )
    if not doc_counts:
        return LanguageModel(
            (), np.zeros((_NUM_BUCKETS, 0), np.float32), np.zeros((0, 0))
        )
    languages = sorted(doc_counts)

    fractions = [examples_per_language / doc_counts[name] for name in languages]
    sample_key = xxhash64("id", lit(seed)) / 2.0**64 + 0.5
    sample = labelled.filter(
        sample_key <= map_from_arrays(lit(languages), lit(fractions))[col("language")]
    ).withColumn("text", make_valid_utf8("text"))
    passages = sample.withColumn(
        "text", substring("text", 1, PASSAGE_CHARS - MAX_NGRAM_LENGTH)
    )
    landmark_df = top_n_per_group(
        passages, ["language"], [sample_key, "text"], landmarks // len(languages)
    )
    landmark_texts = pa.array(sorted({row.text for row in landmark_df.collect()}))
    presence = np.concatenate(
        [presence for _, _, presence in _iter_passage_batches(landmark_texts)]
    )
    centred = presence - presence.mean(axis=1, keepdims=True)
    basis = np.ascontiguousarray(
        (centred / np.linalg.norm(centred, axis=1, keepdims=True)).T
    )

    num_landmarks = len(landmark_texts)
    accumulate_fn = partial(_accumulate_normal_equations, pa.array(languages), basis)
    sums = aggregate_to_array(
        sample.select("language", "text"),
        accumulate_fn,
        (num_landmarks, num_landmarks + len(languages)),
    )
    penalty = ridge * (basis.T @ basis + 1e-4 * np.eye(num_landmarks))
    weights = np.linalg.solve(
        sums[:, :num_landmarks] + penalty, sums[:, num_landmarks:]
    )
    return LanguageModel(tuple(languages), basis, weights)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_col: str = "text",
    languages: Collection[str] | None = None,
    min_score: float = 0.2,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages.
    """
    allowed_languages = pa.array(
        model.languages if languages is None else languages, pa.string()
    )

    def passes_filter(texts: pa.Array) -> pa.Array:
        language, score = model.predictions(texts).flatten()
        return pc.and_(
            pc.is_in(language, allowed_languages), pc.greater_equal(score, min_score)
        )

    return docs.filter(map_text_blocks(text_col, passes_filter, "boolean"))


def _iter_passage_batches(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Split texts into passages and yield batches of (text indices, weights, n-gram presence).

    A passage's weight is the fraction of its text's letters that it contains.
    """
    # Padding prevents n-grams from spanning adjacent texts.
    padding = MAX_NGRAM_LENGTH - 1
    lowercased = pc.utf8_lower(texts)
    data = b" " * padding + concat_utf8(lowercased, b" " * padding)[0].translate(
        _NON_LETTERS_TO_SPACE
    )
    code_points = np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)

    lengths = (
        pc.utf8_length(lowercased).fill_null(0).to_numpy().astype(np.int64) + padding
    )
    passage_counts = -(-lengths // PASSAGE_CHARS)
    text_indices = offsets_to_row_indices(sizes_to_offsets(passage_counts))
    starts = (
        sizes_to_offsets(lengths)[text_indices]
        + concat_ranges(0, passage_counts)
        * lengths[text_indices]
        // passage_counts[text_indices]
    )
    letter_counts = np.add.reduceat(
        code_points[padding:] != ord(" "), starts, dtype=np.int32
    )
    passage_weights = (
        letter_counts
        / np.maximum(np.bincount(text_indices, letter_counts), 1)[text_indices]
    )
    passage_offsets = np.append(starts, lengths.sum())

    for batch_start in range(0, len(text_indices), _PASSAGES_PER_BATCH):
        batch_slice = slice(batch_start, batch_start + _PASSAGES_PER_BATCH)
        bounds = passage_offsets[batch_start : batch_slice.stop + 1]
        presence = np.zeros((len(bounds) - 1) * _NUM_BUCKETS, bool)
        row_start = np.repeat(
            np.arange(0, len(presence), _NUM_BUCKETS), np.diff(bounds)
        )
        hashes = np.zeros(len(row_start), np.uint32)
        for offset in reversed(range(MAX_NGRAM_LENGTH)):
            hashes += code_points[bounds[0] + offset : bounds[-1] + offset]
            hashes *= _HASH_MULTIPLIER
            presence[row_start + (hashes >> np.uint32(32 - _BUCKET_BITS))] = True
        yield text_indices[batch_slice], passage_weights[batch_slice], presence.reshape(
            -1, _NUM_BUCKETS
        ).astype(np.float32)


def _compute_kernel(presence: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Count shared n-grams minus expected hash collisions, normalised to 1 for identical passages."""
    occupied_buckets = presence.sum(axis=1, keepdims=True)
    return (
        presence
        @ landmarks
        / np.sqrt(occupied_buckets * (1 - occupied_buckets / _NUM_BUCKETS))
    )


def _accumulate_normal_equations(
    languages: pa.Array, landmarks: np.ndarray, sums: np.ndarray, batch: pa.RecordBatch
) -> None:
    targets = np.eye(len(languages))[
        pc.index_in(batch["language"], languages).to_numpy()
    ]
    for block in blocks(batch["text"]):
        for text_indices, passage_weights, presence in _iter_passage_batches(
            batch["text"][block]
        ):
            kernel = _compute_kernel(presence, landmarks)
            sums += (kernel * passage_weights[:, None]).T @ np.hstack(
                [kernel, targets[block][text_indices]]
            )

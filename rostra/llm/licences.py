"""Paragraph-level licence notice detection.

A multinomial logistic regression over sparse word unigrams and bigrams classifies each paragraph as
a licence family, an unknown licence, or ordinary text. A predicted family is accepted only if its
calibrated probability is high enough and one of its templates matches the paragraph; otherwise the
notice is reported as unknown.

A paragraph ends at a line break that follows the end of a sentence or precedes an empty line, so a
line-wrapped notice is not split. Each paragraph produces at most one finding.
"""

import random
import re
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    length,
    lit,
    make_valid_utf8,
    split,
    xxhash64,
)

from rostra.llm import licence_texts
from rostra.llm.arrays import (
    HashIndex,
    is_run_start,
    offsets_to_row_indices,
    concat_ranges,
    sum_per_row,
)
from rostra.llm.descent import minimize_adam
from rostra.llm.frames import select_id_and_text, sample_by_id_hash, map_text_blocks
from rostra.llm.licence_texts import LICENCE_FAMILIES, LicenceFamily
from rostra.llm.text import hash_ngrams, terms, concat_utf8

UNKNOWN = "unknown"

_ORDINARY, _UNKNOWN, _FIRST_FAMILY = 0, 1, 2
_FINDING_FIELDS = {
    "start": "long",
    "end": "long",
    "family": "string",
    "predicted": "string",
    "probability": "double",
    "similarity": "double",
}
_LEGAL_KEYWORD_PATTERN = (
    r"(?i)licen[cs]|copyright|rights reserved|public domain|spdx|permission|\bcc[ -]?by"
)
_MAX_BACKGROUND_LINE_LENGTH = 2000
_NOTICES_PER_BATCH = 1024


@dataclass(frozen=True)
class LicenceModel:
    """A trained licence classifier.

    ``weights`` is an n-gram by class matrix, ``templates`` is an n-gram by template matrix, and
    ``template_class`` holds the class of each template.
    """

    classes: tuple[str, ...]
    ngrams: HashIndex
    bias: np.ndarray
    weights: np.ndarray
    min_probability: float
    templates: np.ndarray
    template_class: np.ndarray
    min_similarity: float

    def scan(self, text: Column | str) -> Column:
        """Return all licence notices in the text, in order. Null or empty text has no notices.

        Each notice has the zero-based ``start`` and ``end`` character offsets of its paragraph, the
        ``predicted`` class and its ``probability``, the ``similarity`` to that class's closest
        template, and the resulting ``family``. Ties go to the class that is listed first.
        """
        fields = ", ".join(
            f"`{name}`: {data_type}" for name, data_type in _FINDING_FIELDS.items()
        )
        return map_text_blocks(text, self.findings, f"array<struct<{fields}>>")

    def findings(self, texts: pa.Array) -> pa.ListArray:
        lowered = pc.utf8_lower(texts)
        data, text_offsets = concat_utf8(lowered)
        data = np.frombuffer(data, np.uint8)
        paragraph_offsets = _find_paragraph_boundaries(data, text_offsets)
        tokens = terms(lowered)
        feature_ids, offsets = _extract_features(
            self.ngrams,
            tokens.hashes,
            np.searchsorted(tokens.starts, paragraph_offsets),
        )
        class_probs = _softmax(
            self.bias + sum_per_row(self.weights[feature_ids], offsets)
        )

        notices = np.flatnonzero(class_probs[:, _ORDINARY] < 0.5)
        predicted = class_probs[notices, _UNKNOWN:].argmax(axis=1) + _UNKNOWN
        probability = class_probs[notices, predicted].astype(np.float64)
        similarity = np.zeros(len(notices))
        for start in range(0, len(notices), _NOTICES_PER_BATCH):
            batch = slice(start, start + _NOTICES_PER_BATCH)
            containment = (
                _build_presence_matrix(
                    feature_ids, offsets, notices[batch], len(self.ngrams)
                )
                @ self.templates
            )
            similarity[batch] = (
                containment * (self.template_class == predicted[batch, None])
            ).max(1)
        is_accepted = (probability >= self.min_probability) & (
            similarity >= self.min_similarity
        )

        # Lowercasing preserves the character count, but not always the byte count.
        continuation_bytes = np.flatnonzero(data >> 6 == 2)
        char_offsets, text_char_offsets = (
            pos - np.searchsorted(continuation_bytes, pos)
            for pos in (paragraph_offsets, text_offsets)
        )
        notice_offsets = np.searchsorted(paragraph_offsets[notices], text_offsets)
        text_starts = text_char_offsets[offsets_to_row_indices(notice_offsets)]
        class_names = pa.array(self.classes)
        columns = [
            char_offsets[notices] - text_starts,
            char_offsets[notices + 1] - 1 - text_starts,
            class_names.take(np.where(is_accepted, predicted, _UNKNOWN)),
            class_names.take(predicted),
            probability,
            similarity.clip(max=1),
        ]
        return pa.ListArray.from_arrays(
            notice_offsets, pa.StructArray.from_arrays(columns, [*_FINDING_FIELDS])
        )


def train_licence_model(
    docs: DataFrame,
    *,
    families: Mapping[str, LicenceFamily] = LICENCE_FAMILIES,
    id_col: str = "doc_id",
    text_col: str = "text",
    background_lines: int = 2000,
    examples_per_family: int = 200,
    min_similarity: float = 0.7,
    seed: int = 0,
) -> LicenceModel:
    """Train the classifier on licence templates mixed with background text from ``docs``.

    The background text is a seeded sample of at most ``background_lines`` lines without legal
    keywords, and may be empty. The softmax temperature, and the probability threshold below which
    a family is reported as unknown, are then calibrated on a separate, noisier set of examples.
    """
    background = _sample_background_lines(
        select_id_and_text(docs, id_col, text_col), background_lines, seed
    )
    templates_by_family = [
        licence_texts.templates(family) for family in families.values()
    ]
    templates = [text for texts in templates_by_family for text in texts]
    vocabulary_texts = [
        *templates,
        *licence_texts.HARD_NEGATIVES,
        *licence_texts.UNKNOWN_LICENCE_NAME_TEMPLATES,
    ]
    tokens = terms(pc.utf8_lower(pa.array(vocabulary_texts)))
    bigram_hashes, _ = _hash_bigrams(tokens.hashes, tokens.bounds)
    ngrams = HashIndex(np.concatenate([tokens.hashes, bigram_hashes]))

    def vectorize(texts: list[str]) -> np.ndarray:
        tokens = terms(pc.utf8_lower(pa.array(texts)))
        features = _extract_features(ngrams, tokens.hashes, tokens.bounds)
        return _build_presence_matrix(*features, np.arange(len(texts)), len(ngrams))

    rng = random.Random(seed)
    texts, labels = _generate_training_examples(
        families, background[::2], examples_per_family, 0.05, rng
    )
    bias, weights = _fit_classifier(
        vectorize(texts), np.array(labels), len(families) + _FIRST_FAMILY
    )
    texts, labels = _generate_training_examples(
        families, background[1::2], examples_per_family // 2, 0.1, rng
    )
    temperature, min_probability = _calibrate(
        bias + vectorize(texts) @ weights, np.array(labels)
    )

    template_class = np.repeat(
        _FIRST_FAMILY + np.arange(len(families)), list(map(len, templates_by_family))
    )
    template_weights = _compute_template_weights(
        vectorize(templates) * np.isin(ngrams.hashes, bigram_hashes), template_class
    )
    return LicenceModel(
        ("", UNKNOWN, *families),
        ngrams,
        bias / temperature,
        weights / temperature,
        min_probability,
        template_weights,
        template_class,
        min_similarity,
    )


def _sample_background_lines(texts: DataFrame, max_lines: int, seed: int) -> list[str]:
    line = col("line")
    sampled_ids = broadcast(
        sample_by_id_hash(texts.select("id"), max_lines, texts.count(), seed)
    )
    lines = texts.join(sampled_ids, "id", "left_semi").select(
        explode(split(make_valid_utf8("text"), "\n")).alias("line")
    )
    is_background = length(line).between(1, _MAX_BACKGROUND_LINE_LENGTH) & ~line.rlike(
        _LEGAL_KEYWORD_PATTERN
    )
    sample = (
        lines.filter(is_background).orderBy(xxhash64(line, lit(seed))).limit(max_lines)
    )
    return [row.line for row in sample.collect()]


def _generate_training_examples(
    families: Mapping[str, LicenceFamily],
    background: list[str],
    examples_per_family: int,
    dropout_rate: float,
    rng: random.Random,
) -> tuple[list[str], list[int]]:
    """Generate synthetic paragraphs and their class labels.

    Words are dropped at ``dropout_rate``, and about half of the paragraphs are prefixed with
    ordinary text. Examples made of a few non-adjacent words from a notice are also labelled as
    ordinary text.
    """
    ordinary_texts = [*background, "", *licence_texts.HARD_NEGATIVES]

    def generate_unknown_notice() -> str:
        name = (
            " ".join(rng.choice(background or [""]).split()[: rng.randint(0, 2)])
            + " other"
        )
        if rng.random() < 0.1:
            return licence_texts.SPDX_TAG_TEMPLATE.format(name)
        return rng.choice(licence_texts.GRANT_TEMPLATES).format(
            rng.choice(licence_texts.UNKNOWN_LICENCE_NAME_TEMPLATES).format(name)
        )

    def sample_family_notice(family: LicenceFamily) -> str:
        subsets = [
            LicenceFamily(**{field: texts})
            for field, texts in family._asdict().items()
            if texts
        ]
        return rng.choice(licence_texts.templates(rng.choice([family, *subsets])))

    def sample_isolated_words(notice: str) -> str:
        return " other ".join(
            rng.choices(re.findall(r"\w+", notice), k=rng.randint(1, 4))
        )

    examples = [(text, _ORDINARY) for text in background]
    for _ in range(examples_per_family):
        examples += [
            (rng.choice(ordinary_texts[len(background) :]), _ORDINARY) for _ in range(2)
        ]
        examples += [(generate_unknown_notice(), _UNKNOWN) for _ in range(3)]
        notices = [sample_family_notice(family) for family in families.values()]
        examples += [
            (text, label) for label, text in enumerate(notices, start=_FIRST_FAMILY)
        ]
        examples += [
            (sample_isolated_words(rng.choice(notices)), _ORDINARY) for _ in range(6)
        ]

    def augment(text: str) -> str:
        noisy_text = " ".join(
            word for word in text.split() if rng.random() >= dropout_rate
        )
        return (
            f"{rng.choice(ordinary_texts)} {noisy_text}"
            if rng.random() < 0.5
            else noisy_text
        )

    return [augment(text) for text, _ in examples], [label for _, label in examples]


def _fit_classifier(
    features: np.ndarray, labels: np.ndarray, num_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    one_hot_labels = np.eye(num_classes, dtype=np.float32)[labels]

    def gradient(params: np.ndarray) -> np.ndarray:
        error = _softmax(params[0] + features @ params[1:]) - one_hot_labels
        return np.vstack([error.sum(axis=0), (error.T @ features).T + 0.2 * params[1:]])

    fitted = minimize_adam(
        gradient,
        np.zeros((features.shape[1] + 1, num_classes), np.float32),
        120,
        rate=0.2,
    )
    return fitted[0], fitted[1:]


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the temperature that minimizes log loss, and the probability threshold for a family.

    The threshold is at least 0.5, and high enough that only 1% of unknown licences reach it.
    """

    def log_loss(temperature: float) -> float:
        true_class_probs = _softmax(logits / temperature)[
            np.arange(len(labels)), labels
        ]
        return -np.log(true_class_probs + 1e-12).mean()

    temperature = min(np.geomspace(0.25, 4, 33).tolist(), key=log_loss)
    false_positive_probs = _softmax(logits[labels == _UNKNOWN] / temperature)[
        :, _FIRST_FAMILY:
    ].max(axis=1)
    return temperature, max(0.5, float(np.quantile(false_positive_probs, 0.99)))


def _compute_template_weights(presence: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return normalized bigram weights per template, down-weighting bigrams that many families use."""
    family_counts = sum(
        presence[labels == label].any(axis=0) for label in np.unique(labels)
    )
    weighted = presence / np.maximum(family_counts, 1).astype(np.float32)
    return (weighted / np.maximum(weighted.sum(axis=1, keepdims=True), 1e-9)).T


def _find_paragraph_boundaries(
    data: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    newlines = np.flatnonzero(data[:-1] == ord("\n"))
    preceding_bytes = data[newlines - 1 - (data[newlines - 1] == ord("\r"))]
    is_paragraph_end = np.isin(preceding_bytes, list(b".!?\n")) | np.isin(
        data[newlines + 1], list(b"\r\n")
    )
    return np.union1d(newlines[is_paragraph_end] + 1, text_offsets)


def _hash_bigrams(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and paragraph index of each bigram that lies within a single paragraph."""
    paragraph_ids = offsets_to_row_indices(offsets)
    bigram_starts = np.flatnonzero(paragraph_ids[:-1] == paragraph_ids[1:])
    return hash_ngrams(hashes, 2)[bigram_starts], paragraph_ids[bigram_starts]


def _extract_features(
    ngrams: HashIndex, hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of each paragraph's distinct in-vocabulary n-grams, and the paragraph offsets."""
    flat_indices = []
    for candidates, paragraph_ids in (
        (hashes, offsets_to_row_indices(offsets)),
        _hash_bigrams(hashes, offsets),
    ):
        positions, feature_ids = ngrams.find(candidates)
        flat_indices.append(paragraph_ids[positions] * len(ngrams) + feature_ids)
    flat_indices = np.sort(np.concatenate(flat_indices))
    paragraph_ids, feature_ids = np.divmod(
        flat_indices[is_run_start(flat_indices)], len(ngrams)
    )
    return feature_ids, np.searchsorted(paragraph_ids, np.arange(len(offsets)))


def _build_presence_matrix(
    feature_ids: np.ndarray, offsets: np.ndarray, rows: np.ndarray, num_features: int
) -> np.ndarray:
    sizes = np.diff(offsets)[rows]
    presence = np.zeros((len(rows), num_features), np.float32)
    presence[
        np.repeat(np.arange(len(rows)), sizes),
        feature_ids[concat_ranges(offsets[rows], sizes)],
    ] = 1
    return presence


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(np.maximum(logits - logits.max(axis=1, keepdims=True), -40))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)

"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

The logit of a text is the sum of a bias, a linear weight for each term it contains, and the dot
product of the latent factors of each pair of those terms. The pairwise interactions let an insult
that co-occurs with a group mention score higher than the two would separately, which a linear
model cannot express.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    greatest,
    lit,
    log,
    when,
)

from rostra.llm.arrays import (
    HashIndex,
    offsets_to_row_indices,
    deduplicate_per_row,
    sum_per_row,
)
from rostra.llm.descent import minimize_adam
from rostra.llm.frames import (
    Batches,
    select_id_and_text,
    sample_by_id_hash,
    materialize_and_free_shuffle,
    map_text_blocks,
)
from rostra.llm.text import terms
from rostra.operators.joins import union_all

TOXICITY_THRESHOLD = 0.7

# Critical value for the G-test of independence between a term and the label at p = 0.001.
_CHI_SQUARED_CRITICAL_VALUE = 10.83
# Prior standard deviations for the weight of a non-significant term and for a latent factor.
_WEIGHT_SPREAD, _FACTOR_SPREAD = 0.05, 0.2
# Interactions are scaled down proportionally in texts with more vocabulary terms than this.
_SHORT_TEXT_TERMS = 16
# Fraction of an example's terms masked in training, so no insult relies on co-occurring ones.
_DROPOUT = 0.25
_BATCH_ROWS = 256


@dataclass(frozen=True)
class ToxicityModel:
    """Factorization machine with a weight and a factor vector per vocabulary term (``known``)."""

    known: HashIndex
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic. Null is scored as empty text."""
        return map_text_blocks(text, self.probabilities, "double")

    def probabilities(self, texts: pa.Array) -> pa.Array:
        tokens = terms(pc.utf8_lower(texts))
        positions, term_ids = self.known.find(tokens.hashes)
        term_ids, offsets = deduplicate_per_row(
            term_ids, np.searchsorted(positions, tokens.bounds)
        )
        squared_norms = sum_per_row((self.factors**2).sum(axis=1)[term_ids], offsets)
        interactions = (
            (sum_per_row(self.factors[term_ids], offsets) ** 2).sum(axis=1)
            - squared_norms
        ) / 2
        linear = self.bias + sum_per_row(self.weights[term_ids], offsets)
        return pa.array(
            _sigmoid(
                linear + _compute_interaction_scale(np.diff(offsets)) * interactions
            )
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    examples_per_class: int = 20_000,
    max_predictive_terms: int = 4096,
    max_frequent_terms: int = 512,
    rank: int = 8,
    steps: int = 1000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit the model on a seeded sample of at most ``examples_per_class`` documents per class.

    The vocabulary combines the ``max_predictive_terms`` terms most associated with the label and
    the ``max_frequent_terms`` most frequent terms, which may matter only through interactions.
    A ``rank`` of 0 disables interactions.

    Null labels and labels for unknown ids are ignored, and an id with conflicting labels is treated
    as toxic. Examples are deduplicated by term set and label. With no examples, all texts score 0.5.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    is_toxic = F.max(col(label_col).cast("boolean")).alias("toxic")
    doc_labels = labels.groupBy(col(id_col).alias("id")).agg(is_toxic).dropna()
    doc_labels = materialize_and_free_shuffle(doc_labels.join(texts, "id", "left_semi"))
    class_sizes = {False: 0} | dict(doc_labels.groupBy("toxic").count().collect())
    sample = union_all(
        sample_by_id_hash(
            doc_labels.filter(col("toxic") == toxic), examples_per_class, size, seed
        )
        for toxic, size in class_sizes.items()
    )
    term_set = map_text_blocks("text", _extract_term_sets, "array<long>").alias("terms")
    examples = materialize_and_free_shuffle(
        texts.join(broadcast(sample), "id").select("toxic", term_set).distinct()
    )

    vocabulary, prior_stds = _select_terms(
        examples, max_predictive_terms, max_frequent_terms
    )
    rows = examples.mapInArrow(
        partial(_encode_term_bitmaps, vocabulary), "toxic boolean, bits binary"
    ).collect()
    if not rows:
        return ToxicityModel(vocabulary, 0.0, prior_stds, np.zeros((0, rank)))
    rows.sort()
    toxic = np.array([row.toxic for row in rows])
    bitmaps = np.frombuffer(b"".join(row.bits for row in rows), np.uint8).reshape(
        len(rows), -1
    )
    # Upweight downsampled classes to restore the original class balance.
    sample_weights = np.array(
        [max(1, class_sizes[row.toxic] / examples_per_class) for row in rows]
    )
    return ToxicityModel(
        vocabulary,
        *_fit_factorization_machine(
            bitmaps, toxic, sample_weights, prior_stds, rank, steps, seed
        ),
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text_col: str = "text",
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Return the rows scoring below ``threshold``, unchanged. Each row is scored on its text alone."""
    return docs.filter(model.score(text_col) < threshold)


def _extract_term_sets(texts: pa.Array) -> pa.Array:
    tokens = terms(pc.utf8_lower(texts))
    hashes, offsets = deduplicate_per_row(tokens.hashes, tokens.bounds)
    return pa.ListArray.from_arrays(offsets, hashes.view(np.int64))


def _select_terms(
    examples: DataFrame, max_predictive: int, max_frequent: int
) -> tuple[HashIndex, np.ndarray]:
    """Return the vocabulary and the prior standard deviation of each term's weight.

    The standard deviation grows with the term's log odds ratio, shrunk according to its statistical
    significance. This keeps the thousands of benign terms in a long text from adding up to a
    confident prediction.
    """
    num_terms = F.size("terms")
    smoothed_rate = (F.sum(num_terms * col("toxic").cast("int")) + 1) / (
        F.sum(num_terms) + 2
    )
    toxic_rate = examples.agg(smoothed_rate).first()[0] or 0.5
    toxic_count = col("in_toxic")
    clean_count = col("in_clean")
    doc_freq = toxic_count + clean_count
    g_statistic = 2 * sum(
        when(count > 0, count * log(count / doc_freq / expected_rate)).otherwise(0)
        for count, expected_rate in (
            (toxic_count, toxic_rate),
            (clean_count, 1 - toxic_rate),
        )
    )
    log_odds_ratio = log(
        (toxic_count / toxic_rate + 2) / (clean_count / (1 - toxic_rate) + 2)
    )
    shrinkage = 1 - _CHI_SQUARED_CRITICAL_VALUE / greatest(
        g_statistic, lit(_CHI_SQUARED_CRITICAL_VALUE)
    )
    term_counts = materialize_and_free_shuffle(
        examples.select("toxic", explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            count_if("toxic").alias("in_toxic"),
            count_if(~col("toxic")).alias("in_clean"),
        )
        .filter(doc_freq > 1)
    )
    predictive_terms = (
        term_counts.filter(shrinkage > 0)
        .orderBy(g_statistic.desc(), "term")
        .limit(max_predictive)
    )
    selected_terms = predictive_terms.union(
        term_counts.orderBy(doc_freq.desc(), "term").limit(max_frequent)
    )
    prior_std = 3 * F.abs(log_odds_ratio) * shrinkage + _WEIGHT_SPREAD
    std_by_term = dict(selected_terms.select("term", prior_std).collect())
    vocabulary = HashIndex(np.array(list(std_by_term), np.int64).view(np.uint64))
    return vocabulary, np.array(
        [std_by_term[term] for term in vocabulary.hashes.view(np.int64).tolist()]
    )


def _encode_term_bitmaps(known: HashIndex, batches: Batches) -> Batches:
    """Encode each example as one bit per vocabulary term, so its size is independent of its text."""
    for batch in batches:
        term_sets = batch["terms"]
        positions, term_ids = known.find(term_sets.flatten().to_numpy().view(np.uint64))
        multi_hot = np.zeros((len(term_sets), len(known)), bool)
        multi_hot[
            offsets_to_row_indices(term_sets.offsets.to_numpy())[positions], term_ids
        ] = True
        bitmaps = [row.tobytes() for row in np.packbits(multi_hot, axis=1)]
        yield pa.record_batch(
            {"toxic": batch["toxic"], "bits": pa.array(bitmaps, pa.binary())}
        )


def _fit_factorization_machine(
    bitmaps: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    prior_stds: np.ndarray,
    rank: int,
    steps: int,
    seed: int,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return MAP estimates of the bias, weights and factors.

    Each parameter is optimized in units of its prior standard deviation.
    """
    rng = np.random.default_rng(seed)
    vocab_size = len(prior_stds)
    param_scales = np.concatenate(
        [[5.0], prior_stds, np.full(vocab_size * rank, _FACTOR_SPREAD)]
    )
    dropout_masks = np.packbits(
        rng.random((1024, vocab_size), np.float32) >= _DROPOUT, axis=1
    )

    def unpack_params(params: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        return (
            float(params[0]),
            params[1 : vocab_size + 1],
            params[vocab_size + 1 :].reshape(vocab_size, rank),
        )

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        bias, weights, factors = unpack_params(
            (params * param_scales).astype(np.float32)
        )
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        masked_bitmaps = (
            bitmaps[batch_indices]
            & dropout_masks[rng.integers(len(dropout_masks), size=_BATCH_ROWS)]
        )
        features = np.unpackbits(masked_bitmaps, axis=1, count=vocab_size).astype(
            np.float32
        )
        interaction_scale = _compute_interaction_scale(features.sum(axis=1))
        factor_sums = features @ factors
        interactions = (
            (factor_sums**2).sum(axis=1) - features @ (factors**2).sum(axis=1)
        ) / 2
        error = (
            _sigmoid(bias + features @ weights + interaction_scale * interactions)
            - labels[batch_indices]
        )
        error *= sample_weights[batch_indices] * len(labels) / _BATCH_ROWS
        scaled_error = error * interaction_scale
        factor_grad = (
            features.T @ (scaled_error[:, None] * factor_sums)
            - (scaled_error @ features)[:, None] * factors
        )
        return (
            np.concatenate([[error.sum()], error @ features, factor_grad.ravel()])
            * param_scales
            + params
        )

    initial_params = np.concatenate(
        [np.zeros(vocab_size + 1), rng.normal(0, 0.1, vocab_size * rank)]
    )
    return unpack_params(
        minimize_adam(compute_gradient, initial_params, steps, rate=0.1) * param_scales
    )


def _compute_interaction_scale(term_counts: np.ndarray) -> np.ndarray:
    return _SHORT_TEXT_TERMS / np.maximum(term_counts, _SHORT_TEXT_TERMS)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2

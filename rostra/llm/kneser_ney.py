"""An n-gram language model with interpolated modified Kneser-Ney smoothing.

Smoothing follows Chen and Goodman (1998). Spark counts the highest-order n-grams and derives each
lower order from the one above it (see :mod:`rostra.llm.tallies`), without pruning. Each n-gram is
stored with its count. Lower-order n-grams also store successor statistics: the number of following
words with a count of 1, 2 and 3+, and the sum of the 3+ counts. Scoring memory-maps these tables
(see :mod:`rostra.llm.hash_arrays`) and needs no shuffle.

Text is split on ASCII whitespace, A-Z are lowercased, and an end token is appended. A null text is
treated as empty, so it has only the end token. Duplicate rows are counted each time they occur.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from rostra.llm.arrays import (
    sizes_to_offsets,
    hash_columns,
    mix64,
    concat_ranges,
    sum_per_row,
)
from rostra.llm.frames import (
    Batches,
    configure_session,
    select_id_and_text,
    materialize_and_free_shuffle,
    map_text_blocks,
)
from rostra.llm.hash_arrays import SHARD_SCHEMA, ShardedHashTable, HashLookup
from rostra.llm.tallies import (
    BLOCK_SCHEMA,
    ShardedCounter,
    CountTable,
    downcast_unsigned,
)
from rostra.llm.text import blocks, word_counts, words
from rostra.operators.joins import union_all
from rostra.sources.files import (
    list_names,
    qualify_path,
    read_text,
    create_text_file_atomically,
)
from rostra.sources.scratch import resolve_output_folder, short_lived_scratch

# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_UNKNOWN_ID, _START_ID, _FIRST_WORD_ID = 0, 1, 2
_END_HASH = 0
_METADATA_FILE = "model.json"
_TEXT_BYTES_PER_BATCH = 2_500_000
_SCORES_SCHEMA = (
    "id long, n_tokens long, n_known long, unigram_score double, score double"
)


@dataclass(frozen=True)
class NgramModel:
    """A persisted n-gram model, where ``tokens`` is the number of training tokens.

    ``spectra[n - 1]`` holds the counts of counts for order n: the number of n-grams with a count of
    1, 2, 3 and 4, followed by the number of distinct n-grams and the sum of their counts. ``label``
    is a unique suffix that prevents table name collisions between models.
    """

    folder: str
    label: str
    order: int
    shard_bits: int
    tokens: int
    spectra: Sequence[Sequence[int]] = ()

    @property
    def vocabulary(self) -> ShardedHashTable:
        """The table that maps a word's hash to its id and raw count."""
        return ShardedHashTable(self.folder, f"words-{self.label}", 2, self.shard_bits)

    def ngrams(self, n: int) -> ShardedHashTable:
        width = 1 if n == self.order else 5
        return ShardedHashTable(
            self.folder, f"order{n}-{self.label}", width, self.shard_bits
        )

    def discounts(self, n: int) -> np.ndarray:
        """Return the discounts for n-grams with a count of 0, 1, 2 and 3+."""
        counts_of_counts = np.array(self.spectra[n - 1][:4])
        max_discounts = np.arange(1, 4)
        if counts_of_counts.all():
            base_discount = counts_of_counts[0] / (
                counts_of_counts[0] + 2 * counts_of_counts[1]
            )
            estimated = (
                max_discounts
                - (max_discounts + 1)
                * base_discount
                * counts_of_counts[1:]
                / counts_of_counts[:-1]
            )
            if (estimated > 0).all():
                return np.array([0, *estimated])
        return np.array([0, *FALLBACK_DISCOUNTS])


def train_ngram_model(
    docs: DataFrame,
    *,
    text_col: str = "text",
    order: int = 3,
    model_dir: str | None = None,
    tokens_per_shard: int = 2**19,
    fan_out_bits: int = 8,
) -> NgramModel:
    """Train a model on all of ``docs`` and save it to ``model_dir``, which must be new or empty.

    ``model_dir`` defaults to a location in the shared folder. ``tokens_per_shard`` bounds memory
    per task. With no training rows, the model assigns probability 1 to the unknown word.
    """
    spark = docs.sparkSession
    configure_session(spark)
    folder = qualify_path(spark, resolve_output_folder(spark, model_dir))
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    texts = docs.select(col(text_col).cast("string").alias("text"))
    num_tokens = (
        texts.agg(F.sum(map_text_blocks("text", word_counts, "long") + 1)).first()[0]
        or 0
    )
    shard_bits = (num_tokens // tokens_per_shard).bit_length()
    model = NgramModel(folder, uuid.uuid4().hex, order, shard_bits, num_tokens)

    def count_by_shard(
        rows: DataFrame, count_fn: Callable, n: int, num_values: int
    ) -> tuple[ShardedCounter, DataFrame]:
        counter = ShardedCounter(n, num_values, model.shard_bits, fan_out_bits)
        partial_counts = rows.mapInArrow(
            lambda batches: map(counter.first_blocks, count_fn(batches)), BLOCK_SCHEMA
        )
        return counter, counter.by_shard(partial_counts)

    with short_lived_scratch(spark):
        counter, shards = count_by_shard(texts, _count_words, n=1, num_values=1)
        write_fn = partial(_write_vocabulary, model, counter)
        model.vocabulary.finish(
            materialize_and_free_shuffle(shards.mapInArrow(write_fn, SHARD_SCHEMA))
        )
        model.vocabulary.share_with_workers(spark)

        source, count_fn, shard_dfs = (
            texts,
            partial(_count_highest_order_ngrams, model),
            [],
        )
        for n in range(order, 0, -1):
            counter, shards = count_by_shard(source, count_fn, n, model.ngrams(n).width)
            source, count_fn = materialize_and_free_shuffle(shards), partial(
                _count_lower_order_ngrams, counter
            )
            write_fn = partial(_write_ngrams, model, counter)
            shard_dfs.append(
                source.mapInArrow(
                    write_fn, f"{SHARD_SCHEMA}, n long, spectrum array<long>"
                )
            )
        written_shards = materialize_and_free_shuffle(union_all(shard_dfs))
        for n in range(1, order + 1):
            model.ngrams(n).finish(written_shards.filter(col("n") == n))
        shard_stats = written_shards.select(
            "n", posexplode("spectrum").alias("place", "value")
        )
        totals = shard_stats.groupBy("n", "place").sum("value").collect()

    spectra = np.array([value for _, _, value in sorted(totals)]).reshape(order, -1)
    metadata = asdict(model) | {"spectra": spectra.tolist()}
    create_text_file_atomically(
        spark, f"{folder}/{_METADATA_FILE}", json.dumps(metadata)
    )
    return load_ngram_model(spark, folder)


def load_ngram_model(spark: SparkSession, model_dir: str) -> NgramModel:
    """Load a saved model, which may have been moved or written by another application."""
    folder = qualify_path(spark, model_dir)
    metadata = json.loads(read_text(spark, f"{folder}/{_METADATA_FILE}"))
    model = NgramModel(**metadata | {"folder": folder})
    for table in (model.vocabulary, *map(model.ngrams, range(1, model.order + 1))):
        table.share_with_workers(spark)
    return model


def score_texts(
    docs: DataFrame,
    model: NgramModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    pseudo_count: float = 0.1,
) -> DataFrame:
    """Return each row's id, ``n_tokens``, ``n_known``, ``score`` and ``perplexity``.

    ``score`` is the log10 probability. As a baseline, ``unigram_score`` is the log10 probability
    under a unigram model with additive smoothing, which adds ``pseudo_count`` to the count of every
    word and of one unknown word. Other columns are dropped.
    """
    score_fn = partial(_score_batches, model, pseudo_count)
    scored = select_id_and_text(docs, id_col, text_col).mapInArrow(
        score_fn, _SCORES_SCHEMA
    )
    perplexity = F.pow(10.0, -col("score") / col("n_tokens"))
    return scored.withColumn("perplexity", perplexity).withColumnRenamed("id", id_col)


def _iter_token_batches(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield batches of rows with their token hashes and per-row token counts."""
    for batch in batches:
        for rows in (
            batch[row_slice]
            for row_slice in blocks(batch["text"], _TEXT_BYTES_PER_BATCH)
        ):
            tokenized = [words(rows["text"][block]) for block in blocks(rows["text"])]
            hashes = [
                np.insert(tokens.hashes, tokens.bounds[1:], _END_HASH)
                for tokens in tokenized
            ]
            sizes = [np.diff(tokens.bounds) + 1 for tokens in tokenized]
            yield rows, np.concatenate(hashes), np.concatenate(sizes)


def _factorize_words(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary key of each distinct word and each token's index into those keys."""
    encoded = pa.array(hashes).dictionary_encode()
    return hash_columns(
        [encoded.dictionary.to_numpy()]
    ), encoded.indices.to_numpy().astype(np.int64)


def _pad_with_start_tokens(
    ids: np.ndarray, sizes: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend ``order - 1`` start tokens to each text; also return the new positions of ``ids``."""
    offsets = sizes_to_offsets(sizes + order - 1)
    positions = concat_ranges(offsets[:-1] + order - 1, sizes)
    padded = np.full(offsets[-1], _START_ID, ids.dtype)
    padded[positions] = ids
    return padded, positions


def _count_words(batches: Batches) -> Iterator[CountTable]:
    for _, hashes, _ in _iter_token_batches(batches):
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        yield [unique_hashes, downcast_unsigned(counts)]


def _write_vocabulary(
    model: NgramModel, tallies: ShardedCounter, batches: Batches
) -> Batches:
    """Assign word ids and write the vocabulary shards.

    Frequent words get small ids, which compress well. Ids are interleaved across shards, so they
    are unique without any coordination.
    """
    for shard, (hashes, counts) in tallies.each(batches):
        rank = np.argsort(np.lexsort([hashes, counts])[::-1])
        ids = _FIRST_WORD_ID + (rank << model.shard_bits) + shard
        yield model.vocabulary.write(
            shard, hash_columns([hashes]), [downcast_unsigned(ids), counts]
        )


def _count_highest_order_ngrams(
    model: NgramModel, batches: Batches
) -> Iterator[CountTable]:
    vocabulary = HashLookup(model.vocabulary)
    for _, hashes, sizes in _iter_token_batches(batches):
        keys, word_indices = _factorize_words(hashes)
        ids = downcast_unsigned(vocabulary(keys)[0]).take(word_indices)
        padded, positions = _pad_with_start_tokens(ids, sizes, model.order)
        ngrams = [padded[positions - lag] for lag in reversed(range(model.order))]
        yield [*ngrams, np.ones(len(ids), np.uint8)]


def _count_lower_order_ngrams(
    above: ShardedCounter, batches: Batches
) -> Iterator[CountTable]:
    """Derive continuation counts and successor statistics from the next higher order.

    Each n-gram adds one to its suffix's continuation count and is one successor of its prefix.
    An n-gram at the start of a text has no left context, so it keeps its raw count. N-grams with
    more than one start token are only padding and do not count as successors.
    """
    for _, count_table in above.each(batches):
        ids, count = count_table[: above.width], count_table[above.width]
        is_unpadded = ids[1] != _START_ID
        zeros = np.zeros(len(count), np.uint8)
        suffix_columns = [
            *ids[1:],
            np.where(is_unpadded, 1, count),
            zeros,
            zeros,
            zeros,
            zeros,
        ]
        successor_stats = [count == 1, count == 2, count > 2, count * (count > 2)]
        context_columns = [
            column[is_unpadded] for column in (*ids[:-1], zeros, *successor_stats)
        ]
        yield [np.concatenate(pair) for pair in zip(suffix_columns, context_columns)]


def _write_ngrams(
    model: NgramModel, tallies: ShardedCounter, batches: Batches
) -> Batches:
    n = tallies.width
    for shard, count_table in tallies.each(batches):
        if n > 1:
            is_unpadded = count_table[1] != _START_ID
            count_table = [column[is_unpadded] for column in count_table]
        row = model.ngrams(n).write(
            shard, hash_columns(count_table[:n]), count_table[n:]
        )
        count = count_table[n]
        stat_columns = [*(count == k for k in (1, 2, 3, 4)), count > 0, count]
        stats = [int(column.sum()) for column in stat_columns]
        yield row.append_column("n", pa.array([n])).append_column(
            "spectrum", pa.array([stats])
        )


def _compute_masses(model: NgramModel, n: int, rows: np.ndarray) -> np.ndarray:
    """Return each n-gram's discounted count and, below the top order, context total and backoff mass."""
    discounted_counts = rows[:, 0] - model.discounts(n)[np.minimum(rows[:, 0], 3)]
    if n == model.order:
        return discounted_counts[:, None]
    context_total = rows[:, 1:] @ (1, 2, 0, 1)
    return np.column_stack(
        [discounted_counts, context_total, rows[:, 1:4] @ model.discounts(n + 1)[1:]]
    )


def _iter_masses_by_order(
    tables: list[HashLookup], ids: np.ndarray, word_indices: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, per order, the masses of the n-gram ending at each position of ``ids[word_indices]``."""
    hashes = hash_columns([ids])
    yield tables[0](hashes).take(word_indices, axis=1)
    hashes = hashes.take(word_indices)
    ids = ids.take(word_indices)
    for table in tables[1:]:
        hashes = mix64(np.roll(hashes, 1) + ids)
        yield table(hashes)


def _score_batches(model: NgramModel, pseudo_count: float, batches: Batches) -> Batches:
    vocabulary = HashLookup(model.vocabulary)
    orders = range(1, model.order + 1)
    tables = [
        HashLookup(model.ngrams(n), partial(_compute_masses, model, n)) for n in orders
    ]
    n1, n2, _, _, vocab_size, unigram_total = model.spectra[0]
    unigram_backoff_mass = model.discounts(1)[1:] @ (n1, n2, vocab_size - n1 - n2)

    for rows, hashes, sizes in _iter_token_batches(batches):
        keys, word_indices = _factorize_words(hashes)
        ids, counts = vocabulary(keys)
        ids = np.append(range(_FIRST_WORD_ID), ids).view(np.uint64)
        counts = counts.take(word_indices)
        padded, positions = _pad_with_start_tokens(
            word_indices + _FIRST_WORD_ID, sizes, model.order
        )
        probability = np.full(len(word_indices), 1 / (vocab_size + 1))
        context_stats = unigram_total, unigram_backoff_mass
        for discounted_counts, *next_context_stats in _iter_masses_by_order(
            tables, ids, padded
        ):
            context_total, backoff_mass = context_stats
            interpolated = discounted_counts[positions] + backoff_mass * probability
            np.divide(
                interpolated,
                context_total,
                out=probability,
                where=np.greater(context_total, 0),
            )
            context_stats = [column[positions - 1] for column in next_context_stats]

        unigram_probability = (counts + pseudo_count) / (
            model.tokens + pseudo_count * (vocab_size + 1)
        )
        token_metrics = counts > 0, np.log10(unigram_probability), np.log10(probability)
        row_totals = [
            sum_per_row(values, sizes_to_offsets(sizes)) for values in token_metrics
        ]
        column_names = ["id", "n_tokens", "n_known", "unigram_score", "score"]
        yield pa.record_batch([rows["id"], sizes, *row_totals], column_names)

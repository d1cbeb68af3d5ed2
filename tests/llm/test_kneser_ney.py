"""Tests for the persisted Kneser-Ney model against a dict-based reference implementation."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from rostra.llm.arrays import interpolation_search
from rostra.llm.hash_arrays import ShardedHashTable, HashLookup
from rostra.llm.kneser_ney import load_ngram_model, score_texts, train_ngram_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    apply_random_edits,
    reference_tokenize,
    generate_text,
    with_conflicting_columns,
)

START, END = " start", " end"


class ReferenceKneserNey:
    def __init__(self, texts, order):
        self.order = order
        raw_counts = Counter()
        predecessors = defaultdict(set)
        for text in texts:
            for ngram in self.grams(text):
                raw_counts[ngram] += 1
                for suffix_start in range(1, len(ngram)):
                    predecessors[ngram[suffix_start:]].add(ngram[suffix_start - 1])
        counts = raw_counts | Counter(
            {ngram: len(words) for ngram, words in predecessors.items()}
        )
        self.after = defaultdict(dict)
        for ngram, count in counts.items():
            self.after[ngram[:-1]][ngram[-1]] = count
        self.discounts = {
            n: self.estimate(
                Counter(count for ngram, count in counts.items() if len(ngram) == n)
            )
            for n in range(1, order + 1)
        }
        self.masses = {
            context: (
                sum(word_counts.values()),
                sum(self.discount(context, c) for c in word_counts.values()),
            )
            for context, word_counts in self.after.items()
        }

    def grams(self, text):
        tokens = (START, *reference_tokenize(text), END)
        return [
            tokens[max(end - self.order, 0) : end] for end in range(2, len(tokens) + 1)
        ]

    @staticmethod
    def estimate(count_of_counts):
        if all(count_of_counts[count] for count in (1, 2, 3, 4)):
            y = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
            discounts = [
                count
                - (count + 1) * y * count_of_counts[count + 1] / count_of_counts[count]
                for count in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def discount(self, context, count):
        return self.discounts[len(context) + 1][min(count, 3)]

    def probability(self, ngram):
        context = ngram[:-1]
        lower_order_prob = (
            self.probability(ngram[1:]) if context else 1 / (len(self.after[()]) + 1)
        )
        if context not in self.masses:
            return lower_order_prob
        count, (total, discount_mass) = (
            self.after[context].get(ngram[-1], 0),
            self.masses[context],
        )
        return (
            count - self.discount(context, count) + discount_mass * lower_order_prob
        ) / total

    def score(self, text):
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    phrases = [generate_text(rng, rng.randint(2, 9)) for _ in range(150)]
    generated_texts = [
        apply_random_edits(rng, " ".join(rng.choices(phrases, k=6)), 3)
        for _ in range(120)
    ]
    return [
        *EDGE_CASE_TEXTS,
        generated_texts[0],
        generated_texts[0],
        generate_text(rng, 12_000),
        *generated_texts,
    ]


@pytest.mark.parametrize(
    ("order", "tokens_per_shard"), [(1, 10**6), (3, 2_000), (4, 10**6)]
)
def test_scores_match_reference_model(spark, texts, order, tokens_per_shard):
    train_texts = texts[:-30]
    model = train_ngram_model(
        documents(spark, enumerate(train_texts)),
        order=order,
        tokens_per_shard=tokens_per_shard,
        fan_out_bits=2,
    )
    actual = index_by_id(
        score_texts(with_conflicting_columns(documents(spark, enumerate(texts))), model)
    )
    reference_model = ReferenceKneserNey(train_texts, order)
    counts = Counter(
        token for text in train_texts for token in (*reference_tokenize(text), END)
    )
    assert model.tokens == counts.total()
    for doc_id, text in enumerate(texts):
        row, token_counts = actual[doc_id], [
            counts[token] for token in (*reference_tokenize(text), END)
        ]
        unigram_score = np.log10(
            (np.array(token_counts) + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))
        ).sum()
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert (row.unigram_score, row.score) == pytest.approx(
            (unigram_score, reference_model.score(text))
        )
    held_out_rows = [actual[doc_id] for doc_id in range(len(train_texts), len(texts))]
    assert order == 1 or all(row.score > row.unigram_score for row in held_out_rows)


def test_reference_model_probabilities_sum_to_one(texts):
    reference_model = ReferenceKneserNey(texts, 3)
    vocabulary = [*reference_model.after[()], " unseen"]
    for ngram in reference_model.grams(texts[-1])[:6]:
        assert sum(
            reference_model.probability((*ngram[:-1], word)) for word in vocabulary
        ) == pytest.approx(1)


def test_all_tokens_are_out_of_vocabulary_without_training_data(spark, tmp_path):
    model = train_ngram_model(documents(spark, []), model_dir=str(tmp_path / "a model"))
    scored_rows = score_texts(
        documents(spark, [(1, "a b"), (1, "a b"), (None, None)]), model
    ).collect()
    assert [tuple(row) for row in scored_rows] == [(1, 3, 0, 0, 0, 1)] * 2 + [
        (None, 1, 0, 0, 0, 1)
    ]
    with pytest.raises(FileExistsError):
        train_ngram_model(documents(spark, []), model_dir=str(tmp_path / "a model"))


@pytest.fixture
def remote_folder(spark, tmp_path):
    """Expose ``tmp_path`` through a ViewFS URI that only Spark can open, simulating an object store."""
    mount_key = "fs.viewfs.mounttable.models.link./shared"
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    jvm_context.conf().set(f"spark.hadoop.{mount_key}", tmp_path.as_uri())
    return "viewfs://models/shared"


def test_models_with_same_name_do_not_collide_in_remote_storage(
    spark, texts, remote_folder
):
    docs_df = documents(spark, enumerate(texts[-40:]))
    for parent_dir, train_texts in (("a", texts[-60:-30]), ("b", texts[-30:])):
        model_dir = f"{remote_folder}/{parent_dir}/model"
        train_df = documents(spark, enumerate(train_texts))
        model = train_ngram_model(
            train_df, order=2, model_dir=model_dir, tokens_per_shard=300
        )
        assert load_ngram_model(spark, model_dir) == model
        scores = [row.score for row in sorted(score_texts(docs_df, model).collect())]
        assert scores == pytest.approx(
            list(map(ReferenceKneserNey(train_texts, 2).score, texts[-40:]))
        )


@pytest.mark.parametrize("distinct_values", [3, 10**9])
def test_sharded_hash_table_round_trip(tmp_path, distinct_values):
    rng = np.random.default_rng(0)
    hashes = rng.integers(2**63, size=2000, dtype=np.uint64)
    values = rng.integers(1, distinct_values, size=(2, 1000), dtype=np.uint64)
    table = ShardedHashTable(f"file:{tmp_path}", "table", width=2, shard_bits=2)
    for shard in range(4):
        shard_mask = hashes[:1000] >> 62 == shard
        table.write(shard, hashes[:1000][shard_mask], list(values[:, shard_mask]))
    actual = HashLookup(table)(np.concatenate([hashes, ~hashes]))
    assert (actual[:, :1000] == values).all() and not actual[:, 1000:].any()


@pytest.mark.parametrize("spread", [2**64, 2**40, 100])
def test_interpolation_search_matches_binary_search_across_value_ranges(spread):
    rng = np.random.default_rng(0)
    entries = np.sort(rng.integers(spread, size=50_000, dtype=np.uint64))
    random_keys = rng.integers(2**64, size=1000, dtype=np.uint64)
    keys = np.concatenate(
        [entries, entries + 1, random_keys, np.array([0, 2**64 - 1], np.uint64)]
    )
    assert (interpolation_search(entries, keys) == np.searchsorted(entries, keys)).all()

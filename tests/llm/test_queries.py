"""Tests for the built-in queries and the pipeline, on a small edge-case corpus and an empty one."""

import random
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from rostra.llm import queries
from rostra.llm.corpus import read
from rostra.llm.frames import materialize_and_free_shuffle
from rostra.llm.pieces import PieceModel
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    EMBEDDING_SCHEMA,
    SYLLABLES,
    index_by_id,
    apply_random_edits,
    generate_text,
)
from tests.support import submit_concurrently

EXPECTED_SCHEMAS = {
    "language_model_scores": "doc_id long, held_out boolean, n_tokens long, n_known long, "
    "train_tokens long, base_score double, score double, perplexity double",
    "toxicity_scores": "doc_id long, held_out boolean, score double, predicted integer",
    "document_shards": "doc_id long, size long, text_crc32 long, law string, shard integer, "
    "slot long, grown_shard integer",
    "near_duplicate_texts": "doc_id long, n_shingles long, component_id long, class_id long",
    "near_duplicate_embeddings": "vec_id long, n_links long, component_id long, kept boolean",
    "document_languages": "doc_id long, held_out boolean, lang_pred string, score double",
    "document_licences": "doc_id long, families array, notices array",
    "source_mix": "doc_id long, size long, source_size long, target double, taken long, "
    "copies integer, source string",
    "nearest_embeddings": "query_id long, rank integer, vec_id long, score double",
    "document_tokens": "doc_id long, n_tokens long, token_ids array, round_trip boolean",
}
CLEAN = range(240)
TOXIC = range(240, 300)
COPIES = range(300, 320)
WORDLESS = range(320, 324)


def write_corpus(corpus_dir, documents=(), labels=(), embeddings=()):
    label_schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    tables = {
        "documents": (DOCUMENT_SCHEMA, documents),
        "labels": (label_schema, labels),
        "embeddings": (EMBEDDING_SCHEMA, embeddings),
    }
    for name, (schema, rows) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        for extra_column in (
            *CONFLICTING_COLUMNS,
            "held_out",
            "found",
            "notices",
            "token_ids",
        ):
            table = table.append_column(extra_column, pa.repeat("mine", len(table)))
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    rng = random.Random(11)
    languages = [rng.choice(list(SYLLABLES)) for _ in range(WORDLESS.stop)]
    texts = [
        generate_text(rng, 20_000 if n == 7 else 120, languages[n])
        for n in (*CLEAN, *TOXIC)
    ]
    for n in TOXIC:
        # Append a fictional insult.
        texts[n] += " blorg"
    texts += [apply_random_edits(rng, texts[n - COPIES.start], n % 2) for n in COPIES]
    texts += [None, "", " \n", "1 2 3"]
    documents = [
        (
            n,
            text,
            languages[n] if n % 40 and n < COPIES.start else None,
            ("a", "b", None)[n % 3],
        )
        for n, text in enumerate(texts)
    ]
    labels = [
        (n, int(n in TOXIC) if n % 25 else None) for n in range(WORDLESS.stop + 5)
    ]
    embeddings = [
        (n, [rng.gauss() for _ in range(8)] if n else None, n % 3 or None)
        for n in CLEAN
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), documents, labels, embeddings
    )


@pytest.fixture(scope="module")
def no_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("no_corpus"))


@pytest.fixture(scope="module")
def results(spark, corpus, no_corpus):
    def run_query(case):
        name, corpus_dir = case
        result_df = getattr(queries, name)(spark, corpus_dir)
        actual_schema = ", ".join(
            f"{field.name} {field.dataType.typeName()}" for field in result_df.schema
        )
        assert actual_schema == EXPECTED_SCHEMAS[name]
        return result_df.collect()

    return submit_concurrently(
        run_query,
        [
            (name, corpus_dir)
            for corpus_dir in (corpus, no_corpus)
            for name in EXPECTED_SCHEMAS
        ],
    )


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_query_returns_no_rows_for_empty_corpus(results, no_corpus, name):
    assert results[name, no_corpus].result() == []


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_query_returns_expected_ids_without_unexpected_nulls(results, corpus, name):
    rows = results[name, corpus].result()
    expected_ids = {
        "near_duplicate_embeddings": CLEAN,
        "nearest_embeddings": [50, 100, 150, 200] * 5,
    }
    assert sorted(row[0] for row in rows) == sorted(
        expected_ids.get(name, range(WORDLESS.stop))
    )
    columns_with_nulls = {
        column for row in rows for column in row.asDict() if row[column] is None
    }
    assert columns_with_nulls <= {"grown_shard", "source"}


@pytest.mark.parametrize(
    ("name", "folds", "fold"),
    [
        ("language_model_scores", 10, 0),
        ("toxicity_scores", 3, 1),
        ("document_languages", 3, 1),
    ],
)
def test_holdout_split_uses_crc32_of_doc_id(results, corpus, name, folds, fold):
    for row in results[name, corpus].result():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)


def test_each_pipeline_stage_processes_previous_stage_output(spark, corpus):
    original_df = read(spark, corpus, "documents")
    docs_df, id_counts_by_stage = (
        original_df.union(original_df.filter("doc_id IN (1, 250)")),
        {},
    )
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == original_df.columns
        docs_df = materialize_and_free_shuffle(stage(spark, docs_df, corpus))
        id_counts_by_stage[name] = Counter(
            row.doc_id for row in docs_df.select("doc_id").collect()
        )

    assert id_counts_by_stage["toxicity"] == Counter([1, *CLEAN, *COPIES, *WORDLESS])
    assert id_counts_by_stage["language_id"] == Counter([1, *CLEAN, *COPIES])
    assert id_counts_by_stage["near_duplicates"] == Counter(CLEAN)
    assert (
        id_counts_by_stage["sentencepiece"] == id_counts_by_stage["source_mix"]
        and max(id_counts_by_stage["source_mix"].values()) == 2
    )
    texts = {doc_id: row.text for doc_id, row in index_by_id(original_df).items()}
    sampled_word_count = sum(
        len(texts[n].split()) for n in id_counts_by_stage["source_mix"].elements()
    )
    assert sampled_word_count == pytest.approx(
        1.5 * sum(len(texts[n].split()) for n in CLEAN), rel=0.02
    )
    reference_tokenizer = SentencePieceProcessor(model_proto=PieceModel.load().proto)
    assert all(
        row.token_ids == reference_tokenizer.encode(texts[row.doc_id])
        for row in docs_df.collect()
    )


def test_pipeline_handles_empty_corpus(spark, no_corpus):
    assert corpus_pipeline.run(spark, no_corpus).collect() == []

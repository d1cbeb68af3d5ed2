"""Tests that chunked encoding produces the same token IDs as running SentencePiece on the full text."""

import random
import struct
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, unhex
from sentencepiece import SentencePieceProcessor

from rostra.llm import max_plus
from rostra.llm.pieces import PieceModel
from rostra.llm.tokenizing import decode_token_ids, encode
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


@pytest.fixture(scope="module")
def rows():
    """Return test rows, including repeated patterns where a token depends on text many chunks away."""
    rng = random.Random(10)
    texts = [
        *EDGE_CASE_TEXTS,
        "<s> <0x41> </s>" * 20,
        generate_text(rng, 20_000),
        "漢字かな交じり文😀" * 40,
    ]
    texts += [
        generate_text(rng, 300, language).replace(" ", "")
        for language in ("north", "west")
    ]
    for prefix, pattern in product(
        ("", "x", "a "), (" ", "a", "-", "ab", "\n", "= ", "\r\n", "  x")
    ):
        texts.append(prefix + pattern * rng.randint(150, 300))
    texts += ["".join(rng.choices("aeinrst  .-\né𐍈", k=400)) for _ in range(60)]
    return [*enumerate(texts), (9, texts[9]), (9, texts[10]), (None, texts[11])]


@pytest.mark.parametrize("chunk_size", [64, 32_768])
def test_chunked_encoding_matches_sentencepiece_and_round_trips(
    spark, model, rows, chunk_size
):
    encoded_df = encode(
        with_conflicting_columns(documents(spark, rows)), model, chunk_size=chunk_size
    )
    reference_tokenizer = SentencePieceProcessor(model_proto=model.proto)
    expected = [
        (doc_id, reference_tokenizer.encode(text or ""), text or "")
        for doc_id, text in rows
    ]
    assert to_multiset(
        encoded_df.select("doc_id", "token_ids", decode_token_ids("token_ids", model))
    ) == to_multiset(expected)


def make_random_unigram_model(rng):
    """Build a serialized unigram model with random piece scores. Some pieces cross word boundaries."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, piece_type):
        score = b"\x15" + struct.pack("<f", -rng.randint(8, 64) / 8)
        return encode_field(
            1, encode_field(1, text.encode()) + score + bytes([0x18, piece_type])
        )

    piece_texts = [
        "".join(letters)
        for length in (1, 2, 3, 5)
        for letters in product("ab▁", repeat=length)
    ]
    special_pieces = [
        encode_piece("<unk>", 2),
        *(encode_piece(f"<0x{byte:02X}>", 6) for byte in range(256)),
    ]
    byte_fallback = encode_field(2, b"\x98\x02\x01")
    return b"".join(
        [
            *special_pieces,
            *(encode_piece(text, 1) for text in piece_texts),
            byte_fallback,
        ]
    )


def test_chunked_unigram_encoding_achieves_optimal_score(spark, tmp_path):
    rng = random.Random(3)
    (tmp_path / "unigram.model").write_bytes(make_random_unigram_model(rng))
    model = PieceModel.load(tmp_path / "unigram.model")
    texts = [" ".join("".join(rng.choices("aab ", k=900)).split()) for _ in range(10)]
    reference_tokenizer = SentencePieceProcessor(model_proto=model.proto)
    assert model.is_unigram and not model.word_bounded
    for row in encode(
        documents(spark, enumerate(texts)), model, chunk_size=32
    ).collect():
        text = texts[row.doc_id]
        assert reference_tokenizer.decode(row.token_ids) == text
        assert (
            model.scores[row.token_ids].sum()
            == model.scores[reference_tokenizer.encode(text)].sum()
        )


def test_null_token_ids_decode_to_empty_string(spark, model):
    hello_ids = SentencePieceProcessor(model_proto=model.proto).encode("hello")
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([None, *hello_ids],)], "ids array<long>"
    )
    assert [
        row[0] for row in ids_df.select(decode_token_ids("ids", model)).collect()
    ] == ["", "", "hello"]


def test_invalid_utf8_bytes_become_replacement_characters(spark, model):
    docs_df = spark.range(1).select(
        col("id").alias("doc_id"), unhex(lit("61FF")).alias("text")
    )
    assert (
        encode(docs_df, model).select(decode_token_ids("token_ids", model)).first()[0]
        == "a�"
    )


@pytest.mark.parametrize("chunks", range(1, 8))
def test_find_best_path_matches_brute_force(chunks):
    rng = np.random.default_rng(chunks)
    state_counts = [1, *rng.integers(1, 4, chunks - 1), 1]
    matrices = [rng.normal(size=shape) for shape in zip(state_counts, state_counts[1:])]

    def score_path(path):
        return sum(
            matrix[transition]
            for matrix, transition in zip(matrices, zip(path, path[1:]))
        )

    assert tuple(max_plus.find_best_path(matrices)) == max(
        product(*map(range, state_counts)), key=score_path
    )

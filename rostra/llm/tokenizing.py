"""SentencePiece encoding and decoding, with oversized documents distributed across tasks.

An oversized document is split into chunks at fixed positions, possibly mid-word. Each chunk yields
a transfer matrix between its entry and exit states (see :mod:`rostra.llm.pieces`). A max-plus scan
over these small matrices resolves the state at every chunk boundary, and each chunk is then encoded
independently between its two states. A document that fits in one chunk has a single state at each
end and needs no scan.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    crc32,
    flatten,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    substr,
)
from sentencepiece import SentencePieceProcessor

from rostra.llm.frames import Batches, select_id_and_text, materialize_and_free_shuffle
from rostra.llm.max_plus import find_best_path
from rostra.llm.pieces import Encoder, PieceModel

CHUNK_SIZE = 32_768

_CHUNK_SCHEMA = (
    "row long, id long, text_crc32 long, chunk long, text string, start long, stop long"
)
_CHUNKS_PER_BATCH = 128


def encode(
    docs: DataFrame,
    model: PieceModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Tokenize each row and return its id, ``token_ids`` and ``text_crc32``.

    The checksum allows decoded output to be verified without the original text. Texts larger than
    ``chunk_size`` bytes are encoded in chunks of up to ``chunk_size`` characters, which does not
    change their token ids. Null text is treated as empty and yields no tokens. Duplicate rows and
    rows with a null id each produce their own output row. Other columns are dropped.
    """
    if chunk_size < 4 * model.longest_piece:
        raise ValueError(
            f"a chunk must hold at least {4 * model.longest_piece} characters"
        )
    text = coalesce("text", lit(""))
    is_oversized = octet_length(text) > chunk_size
    columns = "id", crc32(text).alias("text_crc32"), make_valid_utf8(text).alias("text")
    texts = select_id_and_text(docs, id_col, text_col)
    unchunked = (
        texts.filter(~is_oversized)
        .select(*columns)
        .mapInArrow(
            partial(_encode_documents, model),
            "id long, text_crc32 long, ids array<int>",
        )
    )
    chunked = _encode_in_chunks(
        texts.filter(is_oversized).select(*columns), model, chunk_size
    )
    return unchunked.unionByName(chunked).select(
        col("id").alias(id_col), col("ids").alias("token_ids"), "text_crc32"
    )


def decode_token_ids(token_ids: Column | str, model: PieceModel) -> Column:
    """Decode token ids to text. A null array gives an empty string; null elements are skipped.

    This is the inverse of :func:`encode` up to the model's normalization. In particular,
    SentencePiece represents a space as U+2581, so that character decodes to a space.
    """

    def decode(id_lists: pa.Array) -> pa.Array:
        processor = SentencePieceProcessor(model_proto=model.proto)
        offsets = id_lists.offsets.to_numpy()
        rows = np.split(id_lists.flatten().to_numpy(), offsets[1:-1] - offsets[0])
        return pa.array(
            [processor.decode(ids) if len(ids) else "" for ids in rows], pa.string()
        )

    non_null_ids = array_compact(coalesce(token_ids, array())).cast("array<int>")
    return arrow_udf(decode, "string")(non_null_ids)


def _encode_in_chunks(docs: DataFrame, model: PieceModel, chunk_size: int) -> DataFrame:
    # Ids may be duplicated, so add a surrogate key. Materializing the chunks keeps it stable.
    keyed_docs = docs.withColumn("row", monotonically_increasing_id())
    chunks = keyed_docs.mapInArrow(
        partial(_split_into_chunks, model, chunk_size), _CHUNK_SCHEMA
    )
    chunks = materialize_and_free_shuffle(chunks.repartition("row", "chunk"))
    matrices = chunks.mapInArrow(
        partial(_compute_transfer_matrices, model),
        "row long, chunk long, overhangs array<long>, scores array<double>",
    )
    shifts = matrices.groupBy("row").applyInArrow(
        _resolve_chunk_boundaries,
        "row long, chunk long, start_shift long, stop_shift long",
    )
    start = col("start") + col("start_shift")
    stop = col("stop") + col("stop_shift")
    aligned_text = substr("text", start + 1, stop - start).alias("text")
    encoded = (
        chunks.join(shifts, ["row", "chunk"])
        .select("row", "id", "text_crc32", "chunk", aligned_text)
        .mapInArrow(
            partial(_encode_chunks, model),
            "row long, id long, text_crc32 long, chunk long, ids array<int>",
        )
    )
    sorted_chunks = sort_array(collect_list(struct("chunk", "ids")))
    ids = flatten(sorted_chunks["ids"]).alias("ids")
    return (
        encoded.repartition("row")
        .groupBy("row", "id", "text_crc32")
        .agg(ids)
        .drop("row")
    )


def _encode_documents(model: PieceModel, batches: Batches) -> Batches:
    processor = SentencePieceProcessor(model_proto=model.proto)
    encoder = Encoder(model)
    for batch in batches:
        normalized = processor.normalize(batch["text"].cast(pa.binary()).to_pylist())
        yield batch.drop_columns("text").append_column(
            "ids", encoder.encode(normalized)
        )


def _encode_chunks(model: PieceModel, batches: Batches) -> Batches:
    encoder = Encoder(model)
    for batch in batches:
        ids = encoder.encode(batch["text"].to_pylist())
        yield batch.drop_columns("text").append_column("ids", ids)


def _split_into_chunks(model: PieceModel, chunk_size: int, batches: Batches) -> Batches:
    """Split normalized text into equal chunks ``text[start:stop]`` with longest-piece margins."""
    processor = SentencePieceProcessor(model_proto=model.proto)
    margin = model.longest_piece
    for row in (row for batch in batches for row in batch.to_pylist()):
        text = processor.normalize(row["text"])
        num_chunks = max(-(-len(text) // chunk_size), 1)
        for first_chunk in range(0, num_chunks, _CHUNKS_PER_BATCH):
            chunk_ids = np.arange(
                first_chunk, min(first_chunk + _CHUNKS_PER_BATCH, num_chunks)
            )
            starts, stops = (
                chunk_ids * len(text) // num_chunks,
                (chunk_ids + 1) * len(text) // num_chunks,
            )
            padded_starts = np.maximum(starts - margin, 0)
            chunk_texts = [
                text[begin:end] for begin, end in zip(padded_starts, stops + margin)
            ]
            doc_columns = {
                name: pa.repeat(pa.scalar(row[name], pa.int64()), len(chunk_ids))
                for name in ("row", "id", "text_crc32")
            }
            chunk_columns = {
                "chunk": chunk_ids,
                "text": chunk_texts,
                "start": starts - padded_starts,
                "stop": stops - padded_starts,
            }
            yield pa.record_batch(doc_columns | chunk_columns)


def _compute_transfer_matrices(model: PieceModel, batches: Batches) -> Batches:
    """Yield each chunk's transfer matrix and how far each exit state extends into the next chunk."""
    encoder = Encoder(model)
    for batch in batches:
        overhangs, scores = [], []
        for chunk in batch.to_pylist():
            text, start, stop = chunk["text"], chunk["start"], chunk["stop"]
            entry_states, exit_states = encoder.states(text, start), encoder.states(
                text, stop
            )
            overhangs.append([end - stop for _, end in exit_states])
            scores.append(encoder.transfer(text, entry_states, exit_states).ravel())
        result = batch.select(["row", "chunk"]).append_column(
            "overhangs", pa.array(overhangs)
        )
        yield result.append_column("scores", pa.array(scores))


def _resolve_chunk_boundaries(chunks: pa.Table) -> pa.Table:
    """Return the shifts that align one document's chunk boundaries with its token boundaries."""
    chunks = chunks.sort_by("chunk")
    overhangs = chunks["overhangs"].to_pylist()
    scores = chunks["scores"].to_numpy()
    states = find_best_path(
        [
            chunk_scores.reshape(-1, len(exit_offsets))
            for chunk_scores, exit_offsets in zip(scores, overhangs)
        ]
    )
    shifts = [
        0,
        *(exit_offsets[state] for exit_offsets, state in zip(overhangs, states[1:])),
    ]
    result = chunks.select(["row", "chunk"]).append_column("start_shift", [shifts[:-1]])
    return result.append_column("stop_shift", [shifts[1:]])

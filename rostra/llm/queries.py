"""Queries that run each corpus operator with production parameters on the full tables in a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, array_sort, col, crc32, lit, size

from rostra.llm.corpus import read
from rostra.llm.embedding_dedup import EmbeddingDedup
from rostra.llm.jaccard import JaccardJoin
from rostra.llm.kneser_ney import score_texts, train_ngram_model
from rostra.llm.language import train_language_model
from rostra.llm.licences import train_licence_model
from rostra.llm.mixing import SourceMix
from rostra.llm.neighbours import HilbertSearch
from rostra.llm.pieces import PieceModel
from rostra.llm.sharding import BalancedShards
from rostra.llm.tokenizing import decode_token_ids, encode
from rostra.llm.toxicity import TOXICITY_THRESHOLD, train_toxicity

TRAINING_MIX = SourceMix(weights=(3, 1, 2), share=1.5, max_epochs=2)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model, holding out 10% from training."""
    docs = read(spark, folder, "documents")
    is_held_out = _assign_fold(10) == 0
    model = train_ngram_model(docs.filter(~is_held_out), order=3)
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a third of the labels from training."""
    docs = read(spark, folder, "documents")
    is_held_out = _assign_fold(3) == 1
    model = train_toxicity(docs, read(spark, folder, "labels").filter(~is_held_out))
    scored = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 24 shards of nearly equal byte size, co-locating identical texts."""
    assignments = BalancedShards(24).of_documents(read(spark, folder, "documents"))
    return assignments.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read(spark, folder, "documents")
    is_held_out = _assign_fold(3) == 1
    prediction = (
        train_language_model(docs.filter(~is_held_out)).identify("text").alias("found")
    )
    return docs.select("doc_id", prediction).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("found.language").alias("lang_pred"),
        "found.score",
    )


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of documents with a word-trigram Jaccard similarity of at least 0.9."""
    return JaccardJoin(width=3, threshold=0.9).components(
        read(spark, folder, "documents")
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of same-label vectors with a cosine similarity of at least 0.98."""
    return EmbeddingDedup(threshold=0.98).groups(read(spark, folder, "embeddings"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licence families detected in each document, along with the matching notices."""
    docs = read(spark, folder, "documents")
    scanned = docs.select(
        "doc_id", train_licence_model(docs).scan("text").alias("notices")
    )
    families = array_sort(array_distinct("notices.family")).alias("families")
    return scanned.select("doc_id", families, "notices")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each vector whose id is divisible by 50."""
    return HilbertSearch(k=5).search(
        read(spark, folder, "embeddings"), col("vec_id") % 50 == 0
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words that the training mix samples from each document."""
    return TRAINING_MIX.plan(read(spark, folder, "documents"))


def document_tokens(
    spark: SparkSession, folder: str, model_file: str | None = None
) -> DataFrame:
    """Tokenize each document with SentencePiece and check that decoding restores the original text."""
    model = PieceModel.load(model_file)
    round_trip_matches = crc32(decode_token_ids("token_ids", model)) == col(
        "text_crc32"
    )
    return encode(read(spark, folder, "documents"), model).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        round_trip_matches.alias("round_trip"),
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds

"""Pipeline from raw documents to token ids: filter, remove near duplicates, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` holds the ``documents`` and ``labels`` used to train the filters. All stages but the last
return rows of ``docs`` unchanged, including any extra columns. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from rostra.llm.corpus import read
from rostra.llm.frames import materialize_and_free_shuffle
from rostra.llm.jaccard import JaccardJoin
from rostra.llm.language import filter_by_language, train_language_model
from rostra.llm.pieces import PieceModel
from rostra.llm.queries import TRAINING_MIX
from rostra.llm.tokenizing import encode
from rostra.llm.toxicity import drop_toxic, train_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score of 0.7 or higher. Null and empty texts are kept."""
    model = train_toxicity(
        read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text is null, has no letters, or is not in one of the corpus languages."""
    return filter_by_language(
        docs, train_language_model(read(spark, sf_dir, "documents"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest doc_id per near-duplicate cluster (Jaccard 0.8 on five-word shingles).

    Repeated rows are deduplicated and rows with a null id are dropped. Texts without words never
    match another text.
    """
    return JaccardJoin(width=5, threshold=0.8).drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0, 1 or 2 times to meet its source's target. Null is a separate source."""
    return TRAINING_MIX.apply(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as SentencePiece ids. Null text has no tokens."""
    encoded = encode(docs, PieceModel.load())
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", keep_known_languages),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing intermediate results as Parquet."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize_and_free_shuffle(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)

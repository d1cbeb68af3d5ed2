"""Read corpus tables from a folder."""

from pyspark.sql import DataFrame, SparkSession

from rostra.llm.frames import configure_session


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one of the following tables from the Parquet file or directory named after it.

    - ``documents``: doc_id, text, lang, source, n_chars
    - ``labels``: doc_id, quality, toxic
    - ``embeddings``: vec_id, embedding, label
    """
    configure_session(spark)
    return spark.read.parquet(f"{folder}/{table}.parquet")

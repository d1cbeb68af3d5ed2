"""Bucketed Parquet folders that allow joins and aggregations on the bucket column without a shuffle.

Spark only tracks bucketing through its catalog, so each folder is temporarily registered as an
external table while it is written or opened. Dropping an external table does not delete its files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class BucketSpec(NamedTuple):
    """A layout of ``number`` buckets hashed on ``column``, with one sorted file per bucket."""

    number: int
    column: str

    def write(self, df: DataFrame, path: str) -> None:
        writer = df.repartition(*self).write.bucketBy(*self).sortBy(self.column)
        with _temporary_table_name(df.sparkSession) as table_name:
            writer.format("parquet").option("path", path).saveAsTable(table_name)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        num_buckets, column = self
        bucket_clause = (
            f"CLUSTERED BY ({column}) SORTED BY ({column}) INTO {num_buckets} BUCKETS"
        )
        with _temporary_table_name(spark) as table_name:
            table_ddl = f"{table_name} ({schema.toDDL()}) USING parquet {bucket_clause}"
            spark.sql(f"CREATE TABLE {table_ddl} LOCATION :folder", {"folder": path})
            return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"rostra_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")

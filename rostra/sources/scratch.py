"""Scratch storage for intermediate results, kept on shared storage to survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from rostra.sources.files import TemporaryFolder

_application_folders: dict[str, TemporaryFolder] = {}
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "short_lived", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="rostra-"))
    return context.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a new unique path under the shared folder."""
    return str(
        output_dir or f"{get_shared_folder(spark)}/rostra-output-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, using the ``spark`` session if given.

    This truncates the lineage like a checkpoint. The Parquet copy also enables column pruning
    downstream and lets Spark choose broadcast joins from the actual size instead of an estimate.
    """
    spark = spark or rows.sparkSession
    return _written(rows, _get_scratch_folder(spark), spark)


@contextmanager
def short_lived_scratch(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete data this thread materializes in the block on block exit instead of application exit.

    Yields a function that materializes to the enclosing scope, for data needed after the block.
    """
    outer_folder = _get_scratch_folder(spark)
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    token = _scoped_folder.set(folder)
    try:
        yield lambda rows: _written(rows, outer_folder, spark)
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def _written(
    rows: DataFrame, folder: TemporaryFolder, spark: SparkSession
) -> DataFrame:
    path = f"{folder.path}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    if folder := _scoped_folder.get():
        return folder
    parent = get_shared_folder(spark)
    if parent not in _application_folders:
        _application_folders[parent] = TemporaryFolder(spark, parent)
    return _application_folders[parent]

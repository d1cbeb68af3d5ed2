"""Spark session configuration and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Overflow must raise rather than return null, and AQE must split skewed join partitions wherever
# the join appears in the plan.
REQUIRED_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Applied unless already set on the session. Instance ids share long prefixes and sort slowly, so
# prefer a shuffled hash join when runtime statistics show that one side's partitions are all small.
TUNING_SETTINGS = {
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
}

# Defaults for sessions created by ``build_session``.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs rerun the same stages, so enlarge the codegen cache to avoid recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Streaming queries keep state for every seq seen, which is too large for the on-heap state store.
# These are applied when a stream starts, unless already set on the session.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session; ``master`` defaults to the ``spark-submit`` value."""
    builder = SparkSession.builder.appName("rostra")
    if master:
        builder = builder.master(master)
    spark = builder.config(map=DEFAULT_SETTINGS | (settings or {})).getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession, defaults: dict[str, str] = TUNING_SETTINGS) -> None:
    """Apply the required settings and any unset ``defaults``, even to an external session."""
    tuning = {key: spark.conf.get(key, value) for key, value in defaults.items()}
    for key, value in (tuning | REQUIRED_SETTINGS).items():
        spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently so straggler tasks do not leave the cluster idle."""
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

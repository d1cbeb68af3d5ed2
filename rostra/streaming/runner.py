"""Helpers for reading feeds as streams and updating tables with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rostra.model.feeds import FEED_BY_KIND
from rostra.model.spec import FeedSpec
from rostra.operators.joins import lookup_join, create_empty_df
from rostra.session import STREAM_SETTINGS, configure
from rostra.sources.scratch import materialize, short_lived_scratch
from rostra.sources.snapshots import Tables, open_snapshot


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a streaming query.

    With an ``interval`` such as "1 minute", the job runs until stopped; without one it processes
    all available data and returns. ``files_per_batch`` limits the size of a micro-batch.
    """

    files_per_batch: int | None = None
    interval: str | None = None

    def start(self, writer: DataStreamWriter, checkpoint_dir: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


AVAILABLE_NOW = TriggerConfig()

# Number of similarly sized folders a table accumulates before they are compacted into one.
MERGE_FAN_IN = 16

# Number of hash shards for state that is looked up by key. State is stored sorted by shard.
STATE_SHARDS = 4096

_POLL_INTERVAL_SECONDS = 5


def read_feed_stream(
    tables: Tables, feed: FeedSpec, trigger_config: TriggerConfig
) -> DataFrame:
    """Read a feed's files as a stream, oldest first."""
    configure(tables.spark, STREAM_SETTINGS)
    (path,) = tables.folders(feed.name)
    parent, _, name = path.rpartition("/")
    reader = tables.spark.readStream.schema(feed.schema)
    if trigger_config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    # Raise maxFileAge, since by default Spark skips files over a week older than the latest one.
    # Using a glob lets the path be either a growing folder or a single file.
    return reader.option("maxFileAge", "36500d").parquet(f"{parent}/{{{name}}}")


def read_stream_by_kind(
    tables: Tables, trigger_config: TriggerConfig, *kinds: str
) -> DataFrame:
    """Stream the rows of the given kinds from a single feed, without deduplicating."""
    feed = FEED_BY_KIND[kinds[0]]
    filtered_df = read_feed_stream(tables, feed, trigger_config).filter(
        col("kind").isin(*kinds)
    )
    return filtered_df.select(feed.columns_of(*kinds))


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate on ``seq``. Duplicates can be arbitrarily late, so no watermark expires state."""
    return stream_df.dropDuplicates(["seq"])


def shard_state(state_df: DataFrame, key: str) -> DataFrame:
    """Cluster state by shard to maximize Parquet data skipping in :func:`get_state_for_batch`."""
    sharded_df = state_df.withColumn("shard", _shard_id(key))
    return sharded_df.hint("rebalance", "shard").sortWithinPartitions("shard")


def get_state_for_batch(state_df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter state laid out by :func:`shard_state` to the keys present in ``batch``."""
    batch_keys_df = batch.select(key).distinct()
    shard_ids = [
        shard_id for (shard_id,) in batch.select(_shard_id(key)).distinct().collect()
    ]
    shard_filter = expr(f"shard IN ({', '.join(map(str, shard_ids or [-1]))})")
    return lookup_join(
        state_df.filter(shard_filter).drop("shard"), batch_keys_df, [key], "left_semi"
    )


def run_stateful_stream(
    stream_df: DataFrame,
    folder: str,
    initial: Tables,
    update_state: Callable[[DataFrame, Tables], Tables],
    trigger_config: TriggerConfig,
    upstream_query: StreamingQuery | None = None,
) -> Tables:
    """Update state tables from a stream, publishing a snapshot to ``folder`` per micro-batch.

    ``update_state`` takes a micro-batch and the current tables and returns the updated tables. The
    batch ID is published with them, which makes replaying a batch after a restart idempotent.
    If an ``upstream_query`` produces the stream's input, its failure also terminates this query.
    """
    spark = initial.spark
    if (
        existing_snapshot := open_snapshot(spark, folder)
    ) and "batch" not in existing_snapshot.facts:
        raise FileExistsError(
            f"{folder} belongs to a batch job; a stream needs its own"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(spark):
            # Materializing the batch runs the stream's stateful operators exactly once. Reading it
            # in the caller's session restores adaptive query execution, which streaming disables.
            materialized_df = materialize(batch_df, spark)
            state = open_snapshot(spark, folder) or initial
            if state.facts.get("batch", -1) < batch_id:
                state = update_state(materialized_df, state).with_at_most(
                    _target_folder_count(batch_id + 1)
                )
                state.with_facts(batch=batch_id).publish(folder)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    query = trigger_config.start(writer, f"{folder}/_progress")
    try:
        while not query.awaitTermination(_POLL_INTERVAL_SECONDS):
            if upstream_query and (error := upstream_query.exception()):
                raise error
    finally:
        query.stop()
    if state := open_snapshot(spark, folder):
        return state
    return (
        update_state(create_empty_df(spark, stream_df.schema), initial)
        .with_facts(batch=-1)
        .publish(folder)
    )


def _shard_id(key: str) -> Column:
    return pmod(xxhash64(key), STATE_SHARDS).cast("int")


def _target_folder_count(num_batches: int) -> int:
    """Return the folder limit for tiered compaction, which rewrites each row O(log n) times.

    The limit is the digit sum of ``num_batches`` in base ``MERGE_FAN_IN``.
    """
    quotient, remainder = divmod(num_batches, MERGE_FAN_IN)
    return remainder + (_target_folder_count(quotient) if quotient else 0)

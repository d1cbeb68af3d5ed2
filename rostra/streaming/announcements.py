"""Streaming job that matches requests for course instances not yet stored to their announcements."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit, struct

from rostra.operators.ranges import add_min_within_range
from rostra.sources.scratch import materialize, resolve_output_folder
from rostra.sources.snapshots import TOMBSTONE_COLUMN, Tables
from rostra.sources.tables import Source, open_tables
from rostra.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_stateful_stream,
    read_stream_by_kind,
    shard_state,
    get_state_for_batch,
)

_MICROSECONDS_PER_HOUR = 3_600_000_000


def stream_requests_for_new_instances(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    within_hours: int = 336,
) -> DataFrame:
    """Maintain ``matches``: the first announcement within ``within_hours`` of each such request.

    A stream-stream join would have to drop late rows before it could emit an unmatched request.
    Instead, rows from both streams are stored in ``mentions``, and each micro-batch matches its own
    requests plus earlier requests for the instances it announces. Requests with no match so far are
    tracked in ``unmatched``. A micro-batch upserts only changed rows into either result table.
    """
    tables = open_tables(spark, source)
    instance_key = ["course_instance_id"]
    stored_ids_df = tables["course_instance"].select("instance_id").toDF(*instance_key)
    columns = ["seq", "sent_at", "kind", *instance_key]
    requests_df = read_stream_by_kind(tables, pace, "share", "derived").select(columns)
    announcements_df = read_stream_by_kind(tables, pace, "instance").withColumnRenamed(
        "instance_id", *instance_key
    )
    # Each feed has its own seq numbering, so the deduplication key must include kind.
    events_df = (
        requests_df.union(announcements_df.select(columns))
        .dropna()
        .dropDuplicates(["kind", "seq"])
    )

    def update_state(batch_df: DataFrame, state: Tables) -> Tables:
        incoming_df = materialize(
            batch_df.join(stored_ids_df, instance_key, "left_anti")
        )
        mentions_df = incoming_df.withColumn("is_new", lit(True))
        if "mentions" in state:
            mentions_df = mentions_df.unionByName(
                _get_affected_rows(state["mentions"], incoming_df)
            )
        changed_df = materialize(_compute_changed_matches(mentions_df, within_hours))
        is_matched = isnotnull("announcement_seq")
        unmatched_updates_df = changed_df.filter(
            ~(is_matched & col("is_new"))
        ).withColumn(TOMBSTONE_COLUMN, is_matched)
        return (
            state.append(mentions=shard_state(incoming_df, *instance_key))
            .upsert("matches", changed_df.drop("is_new"), ["seq"])
            .upsert(
                "unmatched",
                unmatched_updates_df.select("seq", *instance_key, TOMBSTONE_COLUMN),
                ["seq"],
            )
        )

    return run_stateful_stream(
        events_df,
        resolve_output_folder(spark, output_dir),
        Tables(spark),
        update_state,
        pace,
    )["matches"]


def _is_announcement() -> Column:
    return col("kind") == "instance"


def _get_affected_rows(state_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return prior announcements for a batch's instances and prior requests for those it announces."""
    join_key = "course_instance_id"
    announcements_df = get_state_for_batch(
        state_df.filter(_is_announcement()), incoming_df, join_key
    )
    requests_df = get_state_for_batch(
        state_df.filter(~_is_announcement()),
        incoming_df.filter(_is_announcement()),
        join_key,
    )
    return announcements_df.union(requests_df).withColumn("is_new", lit(False))


def _compute_changed_matches(mentions_df: DataFrame, within_hours: int) -> DataFrame:
    """Return the match for each request that is new or whose first matching announcement is new."""
    # Use TIMESTAMP_NTZ arithmetic so that daylight saving time does not affect time differences.
    since_epoch = col("sent_at") - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    timestamped_df = mentions_df.withColumn(
        "at", (since_epoch.cast("decimal(24,6)") * 1_000_000).cast("long")
    )
    matched_df = add_min_within_range(
        probes=timestamped_df.filter(~_is_announcement()).select(
            "seq", "course_instance_id", "at", "is_new"
        ),
        candidates=timestamped_df.filter(_is_announcement()).withColumn(
            "match", struct("seq", "at", "is_new")
        ),
        key=["course_instance_id"],
        at="at",
        reach=within_hours * _MICROSECONDS_PER_HOUR,
        value="match",
    )
    return matched_df.filter(col("is_new") | col("match.is_new")).select(
        "seq",
        "course_instance_id",
        col("match.seq").alias("announcement_seq"),
        (col("at") < col("match.at")).alias("request_first"),
        "is_new",
    )

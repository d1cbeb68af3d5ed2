"""Streaming jobs for allocation requests: admission, raw ingestion and cost aggregation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, shiftright, when

from rostra.functions.decimals import sum_amounts
from rostra.functions.hours import compute_allocation_cost
from rostra.jobs.allocations import (
    placed_requests,
    storable_hours,
    with_salary_version,
    with_share_hours,
)
from rostra.model.feeds import ALLOCATION_REQUEST
from rostra.model.tables import TERM_KEY
from rostra.operators.admission import (
    ASSIGNMENT_KEY,
    admit,
    get_assignments,
    format_limit_reason,
    get_workload_limit,
)
from rostra.operators.verdicts import format_rejection_reason
from rostra.sources.scratch import materialize, resolve_output_folder
from rostra.sources.snapshots import Tables, open_snapshot
from rostra.sources.tables import Source, open_tables
from rostra.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_stateful_stream,
    deduplicate_stream,
    read_feed_stream,
    read_stream_by_kind,
    shard_state,
    get_state_for_batch,
)


def stream_admit_allocations(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Enforce the workload limit on requests as they arrive, starting from the stored allocations.

    Decisions are appended to ``accepted`` and ``refused``, and ``held`` tracks each employee's
    assigned instances. Micro-batches are evaluated by joining against that table rather than with
    per-employee state, so requests skewed to one employee are still distributed across the cluster.
    """
    tables = open_tables(spark, source)
    limit = get_workload_limit(tables)

    def update_state(batch_df: DataFrame, state: Tables) -> Tables:
        assignments_df = get_state_for_batch(state["held"], batch_df, "employee_id")
        decisions_df = admit(placed_requests(tables, batch_df), assignments_df, limit)
        decisions_df = materialize(decisions_df.drop("department_id", "n"))
        accepted_df = decisions_df.filter("accepted")
        new_assignments_df = (
            accepted_df.select(assignments_df.columns)
            .distinct()
            .join(assignments_df, ASSIGNMENT_KEY, "left_anti")
        )
        return state.append(
            accepted=accepted_df,
            refused=decisions_df.filter(~col("accepted")).withColumn(
                "reason", format_limit_reason(limit)
            ),
            held=shard_state(new_assignments_df, "employee_id"),
        )

    def build_initial_state() -> Tables:
        return Tables(
            spark,
            {"held": materialize(shard_state(get_assignments(tables), "employee_id"))},
        )

    requests_df = deduplicate_stream(
        read_stream_by_kind(tables, pace, "share", "derived")
    )
    folder = resolve_output_folder(spark, output_dir)
    final_state = run_stateful_stream(
        requests_df,
        folder,
        open_snapshot(spark, folder) or build_initial_state(),
        update_state,
        pace,
    )
    columns = ["seq", *ASSIGNMENT_KEY, "accepted"]
    return (
        final_state["accepted"]
        .select(columns)
        .unionByName(final_state["refused"].select(columns))
    )


def stream_land_requests(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest each raw request exactly once, partitioned by date, and maintain ``daily_counts``.

    Valid rows are written to ``requests/destination=landed/sent_date=...``. Rows with an unknown
    kind or a missing timestamp go to ``requests/destination=quarantined`` with a reason.
    """
    tables = open_tables(spark, source)
    folder = resolve_output_folder(spark, output_dir)
    is_known_kind = coalesce(col("kind").isin(*ALLOCATION_REQUEST.kinds), lit(False))
    reason = when(~is_known_kind, format_rejection_reason(["kind"], "is unknown")).when(
        isnull("sent_at"), "sent_at: missing"
    )
    routed_df = deduplicate_stream(
        read_feed_stream(tables, ALLOCATION_REQUEST, pace)
    ).withColumns(
        {
            "reason": reason,
            "destination": when(reason.isNull(), "landed").otherwise("quarantined"),
            "sent_date": when(reason.isNull(), col("sent_at").cast("date")),
        }
    )
    # Write one file per date and micro-batch, unless a date spans millions of seq values.
    partitioned_df = routed_df.repartition("sent_date", shiftright("seq", 24))
    writer = partitioned_df.writeStream.partitionBy("destination", "sent_date")
    landing_query = pace.start(
        writer.option("path", f"{folder}/requests"), f"{folder}/_landing_progress"
    )
    if not pace.interval:
        landing_query.awaitTermination()

    group_keys = ["sent_date", "kind"]
    counts_df = (
        spark.readStream.schema(routed_df.schema)
        .parquet(f"{folder}/requests")
        .filter(col("destination") == "landed")
        .groupBy(group_keys)
        .agg(
            count("*").alias("requests"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )

    def update_state(batch_df: DataFrame, state: Tables) -> Tables:
        return state.upsert("daily_counts", batch_df, group_keys)

    try:
        return run_stateful_stream(
            counts_df, folder, Tables(spark), update_state, pace, landing_query
        )["daily_counts"]
    finally:
        landing_query.stop()


def stream_requested_cost(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``requested_cost``: total hours and cost of share requests per department and term.

    The totals measure demand, so neither the workload limit nor duplicate allocations are checked.
    """
    tables = open_tables(spark, source)
    group_keys = ["department_id", *TERM_KEY]

    def update_state(batch_df: DataFrame, state: Tables) -> Tables:
        enriched_df = with_salary_version(
            tables, with_share_hours(tables, placed_requests(tables, batch_df))
        )
        amounts_df = enriched_df.withColumn("allocated_hours", storable_hours()).select(
            *group_keys,
            lit(1).alias("requests"),
            col("allocated_hours").alias("total_hours"),
            compute_allocation_cost().alias("total_cost"),
        )
        amounts_df = amounts_df.filter(col("total_cost").isNotNull())
        if "requested_cost" in state:
            amounts_df = amounts_df.unionByName(state["requested_cost"])
        totals_df = amounts_df.groupBy(group_keys).agg(
            F.sum("requests").alias("requests"),
            sum_amounts("total_hours").alias("total_hours"),
            sum_amounts("total_cost").alias("total_cost"),
        )
        return state.replace(requested_cost=totals_df)

    share_requests_df = deduplicate_stream(read_stream_by_kind(tables, pace, "share"))
    folder = resolve_output_folder(spark, output_dir)
    return run_stateful_stream(
        share_requests_df, folder, Tables(spark), update_state, pace
    )["requested_cost"]

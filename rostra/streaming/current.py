"""Streaming jobs that maintain current derived hours and salaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, max_by, struct

from rostra.jobs.screening import screen_salaries
from rostra.operators.joins import flag_present, lookup_join, union_all
from rostra.operators.verdicts import (
    OutcomeRule,
    apply_outcome_rules,
    format_rejection_reason,
    is_rejected,
    is_pending,
)
from rostra.plans import views
from rostra.sources.scratch import materialize, resolve_output_folder
from rostra.sources.snapshots import Tables
from rostra.sources.tables import Source, open_tables
from rostra.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_stateful_stream,
    deduplicate_stream,
    read_stream_by_kind,
)

_VERSION_KEY = ["employee_id", "version_no"]


def stream_enrolment_hours(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``enrolment_hours``, the hours derived from each instance's latest student count.

    The streaming state is the latest count per instance, so stale or duplicate rows have no effect,
    and only the instances present in a micro-batch are rewritten.
    """
    tables = open_tables(spark, source)
    latest_count = F.max(struct("sent_at", "seq", "num_students"))["num_students"]
    counts_df = (
        read_stream_by_kind(tables, pace, "enrol")
        .filter(col("instance_id").isNotNull() & (col("num_students") >= 0))
        .groupBy("instance_id")
        .agg(latest_count.alias("num_students"))
    )

    def update_state(batch_df: DataFrame, state: Tables) -> Tables:
        updated_instances_df = (
            tables["course_instance"].drop("num_students").join(batch_df, "instance_id")
        )
        hours_df = views.derived_hours(
            tables.replace(course_instance=updated_instances_df), "num_students"
        ).select(
            col("course_instance_id").alias("instance_id"),
            "activity_id",
            "num_students",
            "effective_hours",
        )
        return state.upsert("enrolment_hours", hours_df, ["instance_id", "activity_id"])

    folder = resolve_output_folder(spark, output_dir)
    return run_stateful_stream(counts_df, folder, Tables(spark), update_state, pace)[
        "enrolment_hours"
    ]


def stream_current_salaries(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``salary_history`` and each employee's ``current_pay`` as salary versions arrive.

    A stored version always takes precedence. Among streamed rows for the same version, the lowest
    ``seq`` wins regardless of arrival order. Duplicates and invalid rows go to ``rejected``.
    """
    tables = open_tables(spark, source)
    stored_df = (
        tables["employee_salary_history"]
        .join(tables["employee"], "employee_id", "left_semi")
        .select(*_VERSION_KEY, "salary_hour", lit(None).cast("long").alias("seq"))
    )

    def update_state(batch_df: DataFrame, state: Tables) -> Tables:
        validated_df = materialize(
            _mark_duplicate_versions(
                screen_salaries(tables, batch_df), state["salary_history"]
            )
        )
        existing_df = validated_df.filter(isnull("kind"))
        accepted_df = validated_df.filter(isnotnull("kind") & is_pending()).withColumn(
            "salary_hour", validated_df.pay
        )
        accepted_df = flag_present(
            accepted_df.select(stored_df.columns),
            existing_df.select(_VERSION_KEY),
            "replaces",
        )

        employee_ids_df = accepted_df.select("employee_id").distinct()
        previous_pay_df = lookup_join(
            state["current_pay"], employee_ids_df, ["employee_id"], "left_semi"
        )
        pay_updates_df = accepted_df.withColumn(
            "versions", (~col("replaces")).cast("long")
        )
        return (
            state.upsert("salary_history", accepted_df.drop("replaces"), _VERSION_KEY)
            .upsert(
                "current_pay",
                _aggregate_current_pay(union_all([previous_pay_df, pay_updates_df])),
                ["employee_id"],
            )
            .append(rejected=validated_df.filter(is_rejected()).drop("pay"))
        )

    initial_pay_df = _aggregate_current_pay(stored_df.withColumn("versions", lit(1)))
    initial_state = Tables(
        spark, {"salary_history": stored_df, "current_pay": initial_pay_df}
    )
    salaries_df = deduplicate_stream(read_stream_by_kind(tables, pace, "salary"))
    return run_stateful_stream(
        salaries_df,
        resolve_output_folder(spark, output_dir),
        initial_state,
        update_state,
        pace,
    )["current_pay"]


def _mark_duplicate_versions(
    incoming_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Union incoming and conflicting history rows, marking all but the first per key as duplicates."""
    conflicts_df = lookup_join(
        history_df,
        incoming_df.select(_VERSION_KEY).distinct(),
        _VERSION_KEY,
        "left_semi",
    )
    feed_format_columns = {
        "pay": col("salary_hour"),
        "salary_hour": col("salary_hour").cast("string"),
    }
    candidates_df = union_all(
        [incoming_df, conflicts_df.withColumns(feed_format_columns)]
    )
    # Stored versions have a null seq. Wrapping it in a struct makes null sort before any number.
    min_seq = F.min(struct("seq"))["seq"].alias("seq")
    winning_seqs_df = (
        candidates_df.filter(is_pending())
        .groupBy(_VERSION_KEY)
        .agg(min_seq)
        .select("seq")
        .dropna()
    )
    is_duplicate = isnotnull("seq") & ~col("stands")
    duplicate_rule = OutcomeRule(
        "duplicate",
        is_duplicate,
        format_rejection_reason(_VERSION_KEY, "already exists"),
    )
    return apply_outcome_rules(
        flag_present(candidates_df, winning_seqs_df, "stands"), duplicate_rule
    ).drop("stands")


def _aggregate_current_pay(df: DataFrame) -> DataFrame:
    """Return each employee's latest version and sum of ``versions``. A non-null seq wins ties."""
    return df.groupBy("employee_id").agg(
        F.max("version_no").alias("version_no"),
        max_by("salary_hour", struct("version_no", "seq")).alias("salary_hour"),
        F.sum("versions").alias("versions"),
    )

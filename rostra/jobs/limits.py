"""Job that updates the stored workload limit."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    length,
    lit,
    sequence,
)

from rostra.jobs.change import ChangeSet, run_change
from rostra.model.feeds import SETUP_CHANGE
from rostra.model.tables import ALLOCATION_RULE, EMPLOYEE_TERM_KEY
from rostra.operators.admission import (
    get_assignments,
    count_term_loads,
    get_workload_limit,
)
from rostra.operators.constraints import reject_invalid_rows
from rostra.operators.ordering import add_previous_row
from rostra.operators.verdicts import apply_outcome_rules, has_outcome
from rostra.sources.scratch import materialize
from rostra.sources.tables import Frames, Source, get_feed_rows

_LIMIT_COL = ALLOCATION_RULE.key


def change_workload_limit(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Apply workload limit changes in order and return the violations each one causes or resolves.

    Existing allocations are not revalidated, so no change is rejected because of workload. ``n`` is
    the employee's load in the term, and ``over_limit`` indicates whether it exceeds the new limit.
    """
    return run_change(spark, source, update_limit, output_dir, strict)


def update_limit(t: Frames) -> ChangeSet:
    validated = reject_invalid_rows(
        get_feed_rows(t, "limit"), SETUP_CHANGE, [_LIMIT_COL]
    )
    verdicts = apply_outcome_rules(validated, otherwise="applied")
    applied = add_previous_row(
        verdicts.filter(has_outcome("applied")), ["kind"], ["seq"], "old", [_LIMIT_COL]
    )
    old_limit = coalesce(f"old.{_LIMIT_COL}", lit(get_workload_limit(t))).alias(
        "old_limit"
    )
    changes = materialize(
        applied.select("seq", old_limit, col(_LIMIT_COL).alias("new_limit"))
    )

    # Bin the range join by powers of two, so a load only joins to changes that overlap its bin.
    low = least("old_limit", "new_limit")
    high = greatest("old_limit", "new_limit")
    bands = explode(sequence(_bit_length(low + 1), _bit_length(high)))
    loads = count_term_loads(get_assignments(t)).withColumnRenamed("load", "n")
    limit_crossings = (
        loads.withColumn("band", _bit_length(col("n")))
        .join(changes.filter(low < high).withColumn("band", bands), "band")
        .filter((col("n") > low) & (col("n") <= high))
        .select("seq", *EMPLOYEE_TERM_KEY, "n", "old_limit", "new_limit")
        .withColumn("over_limit", col("n") > col("new_limit"))
    )
    latest_limit = (
        changes.orderBy(desc("seq")).limit(1).select(col("new_limit").alias(_LIMIT_COL))
    )
    replaced = {} if changes.isEmpty() else {"allocation_rule": latest_limit}
    return ChangeSet(limit_crossings, replaced=replaced, verdicts=verdicts)


def _bit_length(number: Column) -> Column:
    return length(F.bin(number))

"""Approximate dashboard metrics from mergeable sketches, which avoid shuffling every id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    percentile_approx,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from rostra.functions.decimals import TOTAL_TYPE
from rostra.model.tables import TERM_KEY
from rostra.operators.admission import get_instance_terms
from rostra.operators.joins import cross_join_lookup
from rostra.operators.subtotals import aggregate_grouping_sets
from rostra.plans import views
from rostra.sources.tables import Source, open_tables

# Sketches of 2**14 entries have a standard error of 0.8%, so 5% is six standard errors.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

HEADCOUNT_LEVELS = {
    "activity_year": ["activity_id", "study_year"],
    "activity": ["activity_id"],
    "year": ["study_year"],
    "total": [],
}


def approx_teaching_headcount(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct teachers and instances per activity and year, with subtotals."""
    tables = open_tables(spark, source)
    distinct_columns = {"employees": "employee_id", "instances": "course_instance_id"}
    # Hash values first because the HLL sketch ignores empty strings, which are valid ids.
    sketches = [
        hll_sketch_agg(xxhash64(column), SKETCH_BITS).alias(name)
        for name, column in distinct_columns.items()
    ]
    by_activity_year = (
        tables["allocation"]
        .join(get_instance_terms(tables), "course_instance_id")
        .groupBy("activity_id", "study_year")
        .agg(count("*").alias("allocations"), *sketches)
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in distinct_columns
    ]
    allocation_count = F.sum("allocations").alias("allocations")
    return aggregate_grouping_sets(
        by_activity_year, HEADCOUNT_LEVELS, allocation_count, *estimates
    )


def approx_cost_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of allocation cost per activity and year."""
    tables = open_tables(spark, source)
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx("cost", list(quantiles.values()), QUANTILE_ACCURACY)
    return (
        views.price_allocations(tables, with_term=True)
        .groupBy("activity_id", "study_year")
        .agg(
            count("*").alias("n"),
            *[
                estimates[index].cast(TOTAL_TYPE).alias(name)
                for index, name in enumerate(quantiles)
            ],
        )
    )


def approx_staff_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate how many of each term's teachers also teach in each later term.

    Allocations are aggregated into one theta sketch per term, and only the sketches are compared.
    """
    tables = open_tables(spark, source)
    sketches = (
        tables["allocation"]
        .join(get_instance_terms(tables), "course_instance_id")
        .groupBy(struct(*TERM_KEY).alias("term"))
        .agg(theta_sketch_agg("employee_id", SKETCH_BITS).alias("teachers"))
    )
    terms = (
        tables["course_instance"].select(struct(*TERM_KEY).alias("later")).distinct()
    )
    union_size = theta_sketch_estimate(
        theta_union("teachers", "later_teachers", SKETCH_BITS)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("teachers", "later_teachers")
    )
    return (
        cross_join_lookup(sketches, terms)
        .filter(col("later") > col("term"))
        .join(sketches.toDF("later", "later_teachers"), "later")
        .select(
            col("term.study_year").alias("from_year"),
            col("term.study_period").alias("from_period"),
            col("later.study_year").alias("to_year"),
            col("later.study_period").alias("to_period"),
            union_size.alias("in_either"),
            least(intersection_size, union_size).alias("in_both"),
        )
    )

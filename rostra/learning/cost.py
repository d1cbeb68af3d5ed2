"""Predict the staffing cost of a course instance before any staff are allocated to it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, when

from rostra.functions.decimals import total_or_zero, safe_divide
from rostra.functions.hours import effective_hours
from rostra.learning.evaluation import (
    compute_mae_with_baseline,
    get_latest_year,
    publish_predictions,
)
from rostra.learning.least_squares import fit
from rostra.operators.joins import lookup_join
from rostra.plans import views
from rostra.sources.scratch import materialize
from rostra.sources.tables import Frames, Source, open_tables

FEATURES = ["planned", "derived", "hours_by_year", "at_course_rate"]

# Smoothing weight: hours at the overall rate added to each course's history to stabilise its rate.
RATE_WEIGHT_HOURS = 1000


def predict_instance_cost(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Predict the staffing cost of the latest year's instances, training on earlier years.

    The model is linear in planned hours, formula hours, a yearly pay trend, and the cost at the
    course's historical hourly rate. The table ``evaluation`` compares the mean absolute error with
    a baseline that always predicts the training median.
    """
    t = open_tables(spark, source)
    latest_year = get_latest_year(t)
    is_training = col("study_year") < latest_year
    examples = materialize(_build_training_examples(t))

    totals_struct = struct(
        F.sum("actual_cost").alias("actual_cost"), F.sum("hours").alias("hours")
    )
    course_totals = (
        examples.filter(is_training)
        .groupBy("course_code")
        .agg(totals_struct.alias("course"))
    )
    overall_rate = (
        examples.filter(is_training)
        .agg(safe_divide(F.sum("actual_cost"), F.sum("hours")))
        .first()[0]
    )

    def leave_one_out_total(col_name: str) -> Column:
        return total_or_zero(f"course.{col_name}") - total_or_zero(
            when(is_training, col(col_name))
        )

    course_rate = safe_divide(
        leave_one_out_total("actual_cost") + (overall_rate or 0.0) * RATE_WEIGHT_HOURS,
        leave_one_out_total("hours") + RATE_WEIGHT_HOURS,
    )
    features_df = lookup_join(examples, course_totals, ["course_code"]).withColumns(
        {
            "hours_by_year": col("hours")
            * (col("study_year").cast("long") - latest_year),
            "at_course_rate": total_or_zero(col("hours") * course_rate),
        }
    )

    model = fit(features_df.filter(is_training), FEATURES, "actual_cost")
    predicted_cost = greatest(model.predict(FEATURES), lit(0.0)) if model else lit(None)
    predictions = features_df.filter(~is_training).select(
        "instance_id",
        "actual_cost",
        predicted_cost.cast("double").alias("predicted_cost"),
    )
    training_df = examples.filter(is_training)
    evaluation = compute_mae_with_baseline(
        predictions, training_df, "actual_cost", "predicted_cost"
    )
    return publish_predictions(predictions, evaluation, output_dir)


def _build_training_examples(t: Frames) -> DataFrame:
    """Return each staffed instance with its cost, planned hours and formula hours (0 if missing)."""
    planned_hours = (
        views.get_effective_plan(t)
        .groupBy(col("course_instance_id").alias("instance_id"))
        .agg(F.sum(effective_hours()).alias("planned"))
    )
    derived_hours = views.with_formula_totals(t, views.instance_header(t), derived="hp")
    derived_hours = derived_hours.select("instance_id", "derived")
    return (
        views.cost_by_instance(t)
        .join(t["course_instance"], "instance_id")
        .join(planned_hours, "instance_id", "left")
        .join(derived_hours, "instance_id", "left")
        .select(
            "instance_id",
            "course_code",
            "study_year",
            col("total_cost").alias("actual_cost"),
            total_or_zero("planned").alias("planned"),
            total_or_zero("derived").alias("derived"),
        )
        .withColumn("hours", col("planned") + col("derived"))
    )

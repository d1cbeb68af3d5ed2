"""Forecast enrolment and the risk that it falls below a course layout's minimum.

Most courses have only a few earlier instances, so the forecast is a credibility estimate: the
course's historical mean, shrunk towards a prior based on layout capacity, and scaled by a seasonal
factor for the study period. It is computed from integer sums, so it never depends on partitioning.
"""

from math import pi, sqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    lit,
    log1p,
    struct,
    when,
)

from rostra.functions.decimals import count_or_zero, safe_divide
from rostra.learning.evaluation import (
    compute_mae_with_baseline,
    get_latest_year,
    publish_predictions,
    compute_auc,
)
from rostra.operators.joins import lookup_join
from rostra.sources.scratch import materialize
from rostra.sources.tables import Frames, Source, open_tables

# Weight of the capacity-based prior, as an equivalent number of course instances.
CAPACITY_WEIGHT = 1

# Number of average instances added to each period, so sparse history yields little seasonality.
SEASON_WEIGHT = 20

# Lower bound on the standard deviation of log errors, also used when there is no history.
MIN_SPREAD = 0.1


def forecast_enrolment(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Forecast student counts for the latest year's instances from the earlier years.

    The ``evaluation`` table compares the error with a baseline that predicts the historical median.
    """
    instances = _estimate_enrolment(open_tables(spark, source))
    instances = instances.withColumnsRenamed(
        {"num_students": "actual_students", "expected": "predicted_students"}
    )
    value_cols = ["actual_students", "predicted_students"]
    forecasts = instances.filter("is_target").select(
        "instance_id", "course_code", *value_cols
    )
    evaluation = compute_mae_with_baseline(
        forecasts, instances.filter(~col("is_target")), *value_cols
    )
    return publish_predictions(forecasts, evaluation, output_dir)


def predict_under_enrolment(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Predict the risk that each instance of the latest year falls below its minimum enrolment.

    The risk is the probability of a sufficiently large forecast error. Log errors are modelled as
    logistic, with the mean and standard deviation observed in the earlier years. The
    ``evaluation`` table reports the AUC of the risk scores.
    """
    instances = _estimate_enrolment(open_tables(spark, source)).dropna(
        subset=["min_students"]
    )
    # Fall back to half of the capacity when there is no earlier year.
    expected = coalesce("expected", greatest(col("max_students") / 2, lit(0)))

    def log_error(students: Column) -> Column:
        return log1p(greatest(students, lit(0))) - log1p(expected)

    error = log_error(col("num_students")).cast("decimal(9,6)")
    moments = (
        instances.filter(~col("is_target")).agg(avg(error), avg(error * error)).first()
    )
    mean, mean_square = (float(moment or 0) for moment in moments)
    scale = sqrt(3 * max(mean_square - mean**2, MIN_SPREAD**2)) / pi
    probability = 1 / (1 + exp((mean - log_error(col("min_students") - 0.5)) / scale))

    scores = instances.filter("is_target").select(
        "instance_id",
        (col("num_students") < col("min_students")).alias("under_enrolled"),
        when(col("min_students") > 0, probability).otherwise(0.0).alias("risk"),
    )
    return publish_predictions(
        scores, compute_auc(scores, "under_enrolled", "risk"), output_dir
    )


def _estimate_enrolment(tables: Frames) -> DataFrame:
    """Return all instances with ``expected`` enrolment, estimated without the latest year's counts.

    Historical instances use leave-one-out means for their course and period, so that their errors
    are comparable to forecast errors.
    """
    layouts = tables["course_layout_version"].withColumnRenamed(
        "version_no", "layout_version_no"
    )
    instances = (
        tables["course_instance"]
        .join(layouts, ["course_code", "layout_version_no"], "left")
        .withColumn("is_target", col("study_year") == get_latest_year(tables))
    )
    history = instances.filter(~col("is_target"))
    students = col("num_students")
    capacity = col("max_students")
    global_mean, fill_rate = (
        lit(value).cast("double")
        for value in history.agg(
            safe_divide(F.sum(students), count("*")),
            safe_divide(F.sum(when(capacity.isNotNull(), students)), F.sum(capacity)),
        ).first()
    )
    for name, key in (("course", "course_code"), ("period", "study_period")):
        totals = struct(count("*").alias("runs"), F.sum(students).alias("students"))
        instances = lookup_join(
            instances, history.groupBy(key).agg(totals.alias(name)), [key]
        )

    def smoothed_mean(name: str, prior: Column, weight: int) -> Column:
        own_count = (~col("is_target")).cast("long")
        total = count_or_zero(f"{name}.students") - own_count * students
        return (total + weight * prior) / (
            count_or_zero(f"{name}.runs") - own_count + weight
        )

    level = smoothed_mean(
        "course", coalesce(fill_rate * capacity, global_mean), CAPACITY_WEIGHT
    )
    seasonality = coalesce(
        safe_divide(smoothed_mean("period", global_mean, SEASON_WEIGHT), global_mean),
        lit(1.0),
    )
    expected = when(global_mean.isNotNull(), greatest(level * seasonality, lit(0.0)))
    output_cols = [
        "instance_id",
        "course_code",
        "num_students",
        "min_students",
        "max_students",
    ]
    return materialize(
        instances.select(*output_cols, "is_target", expected.alias("expected"))
    )

"""Recalibrate the formulas of derived activities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from rostra.learning.least_squares import fit_groups
from rostra.model.tables import COEFFICIENT_COLUMNS
from rostra.plans import views
from rostra.sources.tables import Source, activities, open_tables


def fit_derived_coefficients(spark: SparkSession, source: Source) -> DataFrame:
    """Fit least-squares coefficients to the hours allocated to each derived activity.

    Each instance with such allocations is one observation. The coefficients and RMSE are null when
    the intercept, credits and student count are collinear, so that the fit is not unique.
    """
    tables = open_tables(spark, source)
    observations = (
        tables["allocation"]
        .join(activities(tables).filter("is_derived"), "activity_id", "left_semi")
        .groupBy(col("course_instance_id").alias("instance_id"), "activity_id")
        .agg(F.sum("allocated_hours").alias("hours"))
        .join(views.instance_header(tables), "instance_id")
    )
    unique_fit = when(col("fit.is_unique"), col("fit"))
    return fit_groups(
        observations, "activity_id", ["hp", "num_students"], "hours"
    ).select(
        "activity_id",
        "observations",
        *[
            unique_fit["weights"][index].alias(name)
            for index, name in enumerate(COEFFICIENT_COLUMNS)
        ],
        unique_fit["rmse"].alias("rmse"),
    )

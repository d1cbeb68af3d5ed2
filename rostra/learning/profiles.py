"""Cluster teachers into typical roles by how their hours are distributed across activities."""

from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from rostra.functions.decimals import total_or_zero, safe_divide, sum_amounts
from rostra.operators.joins import as_shared_array
from rostra.sources.scratch import materialize
from rostra.sources.snapshots import Tables
from rostra.sources.tables import Frames, Source, activities, open_tables

PROFILES_PER_TASK = 500_000
MIN_TASKS = 8


def cluster_teaching_profiles(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    clusters: int = 6,
) -> DataFrame:
    """Cluster employees with k-means by the share of their hours that goes to each activity.

    ``distance`` is the Euclidean distance from an employee's profile to their cluster's centroid.
    The centroids are published as the ``cluster_profiles`` table, one row per cluster and activity.
    """
    tables = open_tables(spark, source)
    activity_names = tables["teaching_activity"].select("activity_id", "activity_name")
    activity_axes = sort_array(as_shared_array(activity_names))
    shares = transform(
        "axes",
        lambda axis: safe_divide(
            total_or_zero(col("hours")[axis["activity_id"]]), "total_hours"
        ),
    )
    profiles = _sum_hours_by_activity(tables).withColumn("axes", activity_axes)
    profiles = materialize(
        profiles.select("employee_id", "total_hours", shares.alias("profile"))
    )
    assignments = materialize(_assign_clusters(profiles, clusters))

    # Average as decimals so that the means do not depend on summation order.
    mean_share = (
        avg(col("share").cast("decimal(18,15)")).cast("double").alias("mean_share")
    )
    means = (
        assignments.select("cluster", posexplode("profile").alias("axis", "share"))
        .groupBy("cluster", "axis")
        .agg(count("*").alias("employees"), mean_share)
        .withColumn("activity", activity_axes[col("axis")])
        .select("cluster", "employees", "activity.*", "mean_share")
    )
    means = Tables(spark, {"cluster_profiles": means}).publish(output_dir)[
        "cluster_profiles"
    ]

    centroid = sort_array(collect_list(struct("activity_id", "mean_share")))[
        "mean_share"
    ]
    squared_diffs = zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assignments.join(
        means.groupBy("cluster").agg(centroid.alias("centre")), "cluster"
    ).select("employee_id", "total_hours", "cluster", distance.alias("distance"))


def _sum_hours_by_activity(tables: Frames) -> DataFrame:
    hours_by_activity = map_from_entries(collect_list(struct("activity_id", "hours")))
    return (
        tables["allocation"]
        .filter(col("allocated_hours") > 0)
        .groupBy("employee_id", "activity_id")
        .agg(F.sum("allocated_hours").alias("hours"))
        .join(activities(tables).select("activity_id"), "activity_id")
        .groupBy("employee_id")
        .agg(
            sum_amounts("hours").alias("total_hours"), hours_by_activity.alias("hours")
        )
        .join(tables["employee"].select("employee_id"), "employee_id")
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    num_profiles = profiles.count()
    if not num_profiles:
        return profiles.withColumn("cluster", lit(0))
    num_partitions = max(MIN_TASKS, ceil(num_profiles / PROFILES_PER_TASK))
    features_df = profiles.withColumn("features", array_to_vector(col("profile")))
    # Initial centroids are sampled per partition, so partitioning and row order must depend only
    # on the data.
    training_df = features_df.repartition(
        num_partitions, "employee_id"
    ).sortWithinPartitions("employee_id")
    model = KMeans(
        k=num_clusters, seed=1, maxIter=100, tol=1e-3, predictionCol="cluster"
    ).fit(training_df)
    return model.transform(features_df).drop("features")

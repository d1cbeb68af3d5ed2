"""Evaluate predictions using the latest year as the holdout set."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, percentile_approx

from rostra.functions.decimals import safe_divide
from rostra.operators.ordering import add_running_aggregate
from rostra.sources.snapshots import Tables
from rostra.sources.tables import Frames

log = logging.getLogger(__name__)


def get_latest_year(tables: Frames) -> int:
    """Return the latest study year (the holdout year), or 0 if there are no instances."""
    return tables["course_instance"].agg(F.max("study_year")).first()[0] or 0


def compute_mae_with_baseline(
    predictions: DataFrame, history: DataFrame, actual_col: str, predicted_col: str
) -> DataFrame:
    """Compute the mean absolute error of the predictions and of a ``history`` median baseline."""
    median = history.agg(percentile_approx(actual_col, 0.5).cast("double")).scalar()
    return (
        predictions.withColumn("median", median)
        .agg(
            count("*").alias("targets"),
            avg(F.abs(col(actual_col) - col(predicted_col))).alias(
                "mean_absolute_error"
            ),
            avg(F.abs(col(actual_col) - col("median"))).alias("baseline_error"),
        )
        .withColumn("error_ratio", safe_divide("mean_absolute_error", "baseline_error"))
    )


def compute_auc(scored_df: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Compute ROC AUC: the probability that a positive outscores a negative, ties counting half."""
    score_counts = scored_df.groupBy(score_col).agg(
        count_if(col(label_col)).alias("positives"),
        count_if(~col(label_col)).alias("negatives"),
    )
    score_counts = score_counts.withColumn("label", lit(label_col))
    ranked = add_running_aggregate(
        score_counts, ["label"], [score_col], "up_to", F.sum, col("negatives")
    )
    u_statistic = F.sum(col("positives") * (col("up_to") - col("negatives") / 2))
    return ranked.agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        safe_divide(
            safe_divide(u_statistic, F.sum("positives")), F.sum("negatives")
        ).alias("auc"),
    )


def publish_predictions(
    predictions: DataFrame, evaluation: DataFrame, output_dir: str | None
) -> DataFrame:
    """Publish both tables together, log the one-row evaluation and return the predictions."""
    tables = {"predictions": predictions, "evaluation": evaluation}
    published = Tables(predictions.sparkSession, tables).publish(output_dir)
    if log.isEnabledFor(logging.INFO):
        log.info("held-out evaluation: %s", published["evaluation"].first().asDict())
    return published["predictions"]

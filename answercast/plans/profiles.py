"""Model-independent feature profiling jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answercast.columns import FEATURES
from answercast.operators import metrics, profiles, sketches
from answercast.plans.run import RunContext
from answercast.settings import DEFAULT_SETTINGS, Settings
from answercast.sources.inputs import DataLocation, Inputs


def feature_drift(
    spark: SparkSession, data: DataLocation, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize each feature's training and scoring distributions to detect drift between the log and the feed."""
    run = RunContext(spark, data, settings=settings)
    scoring_stats, training_stats = (
        profiles.describe_features(matrix).select(F.lit(source).alias("source"), "*")
        for source, matrix in (
            ("scoring", run.scoring_matrix),
            ("training", run.training_matrix),
        )
    )
    return training_stats.unionByName(scoring_stats)


def training_scoring_skew(
    spark: SparkSession,
    data: DataLocation,
    settings: Settings = DEFAULT_SETTINGS,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Compare the user feature values that training and scoring compute from the same history."""
    return profiles.compute_training_scoring_skew(
        RunContext(spark, data, settings=settings).rated_answers, tolerance, settings
    )


def recent_window_sweep(
    spark: SparkSession,
    data: DataLocation,
    sizes: Sequence[int] = (5, 10, 15, 30, 50, 100),
) -> DataFrame:
    """For each window size, compute the AUC of recent accuracy as the sole predictor of the next answer."""
    return profiles.sweep_recent_windows(Inputs(spark, data).answers(), sizes)


def approx_feature_auc(
    spark: SparkSession,
    data: DataLocation,
    settings: Settings = DEFAULT_SETTINGS,
    error: float = 0.004,
) -> DataFrame:
    """Compute the approximate univariate AUC of each feature, ignoring missing values."""
    matrix = profiles.replace_sentinel_with_null(
        RunContext(spark, data, settings=settings).training_matrix
    )
    auc_by_feature = sketches.approx_auc(matrix, FEATURES, error).withColumnRenamed(
        "name", "feature_name"
    )
    return metrics.for_every(auc_by_feature, ["feature_name"], zip(FEATURES))


def approx_feature_quantiles(
    spark: SparkSession,
    data: DataLocation,
    settings: Settings = DEFAULT_SETTINGS,
    error: float = 0.0015,
) -> DataFrame:
    """Estimate percentiles 1 to 99 of each feature's non-missing values, for use as histogram bin edges."""
    matrix = profiles.replace_sentinel_with_null(
        RunContext(spark, data, settings=settings).training_matrix
    )
    percentiles = sketches.approx_percentiles(matrix, FEATURES, range(1, 100), error)
    return percentiles.select(
        F.col("name").alias("feature_name"),
        "pct",
        "row_count",
        F.col("value").alias("cut_point"),
    )

"""Jobs that count, profile, sample and split users."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answercast.columns import LABEL
from answercast.operators import sketches, splits, users
from answercast.plans.run import RunContext
from answercast.settings import DEFAULT_SETTINGS, Settings
from answercast.sources.inputs import DataLocation, Inputs
from answercast.sources.scratch import materialize

_NON_FEATURE_COLUMNS = ("task_container_id", "user_answer")


def user_counts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count answers and lectures per user, for sizing splits and per-user caps."""
    return users.summarise_user_activity(Inputs(spark, data).log())


def user_tag_accuracy(
    spark: SparkSession, data: DataLocation, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute accuracy and a difficulty-adjusted score per user and tag."""
    run = RunContext(spark, data, settings=settings)
    return users.build_tag_profile(run.answers, run.question_counts, settings)


def approx_history_lengths(
    spark: SparkSession,
    data: DataLocation,
    percents: Sequence[int] = (10, 25, 50, 75, 90, 95, 99),
    error: float = 0.002,
) -> DataFrame:
    """Compute approximate percentiles of the answer count per user, for choosing per-user caps."""
    counts_df = splits.count_rows_per_user(Inputs(spark, data).answers())
    percentiles_df = sketches.approx_percentiles(
        counts_df, ["answered"], percents, error
    )
    history_length = F.round("value").cast("bigint")
    return percentiles_df.select(
        "pct",
        F.col("row_count").alias("user_count"),
        history_length.alias("history_length"),
    )


def approx_power_users(
    spark: SparkSession, data: DataLocation, share: float = 0.002
) -> DataFrame:
    """Find heavy hitters: users who account for at least `share` of all answers and could bias training."""
    return sketches.find_heavy_hitter_users(Inputs(spark, data).answers(), share)


def last_answers_per_user(
    spark: SparkSession,
    data: DataLocation,
    cap: int | None = DEFAULT_SETTINGS.train_cap,
) -> DataFrame:
    """Return the latest `cap` answers per user so the most active users do not dominate. 0 or None disables the cap."""
    latest_df = splits.get_latest_answers(Inputs(spark, data).answers(), cap)
    return latest_df.select(
        "user_id", "reverse_obs_num", "row_id", "timestamp_ms", "content_id", LABEL
    )


def sample_first_users(
    spark: SparkSession, data: DataLocation, count: int = 500
) -> DataFrame:
    """Return all events for the `count` users with the lowest IDs, for prototyping features."""
    return splits.filter_first_users(Inputs(spark, data).log(), count).drop(
        *_NON_FEATURE_COLUMNS
    )


def sample_random_users(
    spark: SparkSession, data: DataLocation, share: float = 0.1, seed: int = 42
) -> DataFrame:
    """Return all events for a reproducible random sample of users, with `share` as the sampling fraction."""
    return splits.sample_users(Inputs(spark, data).log(), share, seed).drop(
        *_NON_FEATURE_COLUMNS
    )


def split_users(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Reserve a subset of users for computing question statistics, to prevent target leakage.

    Writes `answers`, partitioned by split, and `set_sizes.csv`. Returns each user's split assignment.
    """
    run = RunContext(spark, data, output, settings)
    counts_df = materialize(splits.count_rows_per_user(run.answers))
    split = (
        F.when(splits.is_reserved_user(counts_df, settings), splits.RESERVED)
        .otherwise(splits.MODELLED)
        .alias("split")
    )
    assignments_df = counts_df.select("user_id", split, "answered")
    run.outputs.table(
        "answers", lambda: run.answers.select("*", split), partition_by=["split"]
    )
    run.outputs.csv("set_sizes", lambda: splits.compute_split_sizes(assignments_df))
    return assignments_df


def validation_split(
    spark: SparkSession, data: DataLocation, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a train/validation split by user, keeping each user's latest answers up to that split's cap."""
    split_df = splits.build_validation_split(Inputs(spark, data).answers(), settings)
    return split_df.select(
        "user_id", "reverse_obs_num", "split", "row_id", "content_id", LABEL
    )


def stable_user_split(
    spark: SparkSession, data: DataLocation, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign each user to the statistics, training or validation split. Assignments stay stable as the log grows."""
    counts_df = splits.count_rows_per_user(Inputs(spark, data).answers())
    return counts_df.select(
        "user_id", splits.assign_stable_split(settings).alias("split"), "answered"
    )

"""Assign users to disjoint dataset splits.

A seeded hash of the user ID defines a random order, and an exact-size split is all users below
a hash threshold. Membership is therefore a filter on `user_id`: splitting needs no join or
shuffle of the log, and the result is independent of input order and partitioning.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answercast.columns import LOG_ORDER
from answercast.operators.timeline import get_latest_rows
from answercast.settings import DEFAULT_SETTINGS, Settings
from answercast.sources.scratch import materialize

RESERVED = "question_features"
MODELLED = "user_model"
TRAIN = "train"
VALIDATION = "val"
TEST = "test"

_HISTOGRAM_BITS = 8


def count_rows_per_user(events: DataFrame, *attribute_cols: str) -> DataFrame:
    """Return one row per user, with their `attribute_cols` and their row count as `answered`."""
    return events.groupBy("user_id", *attribute_cols).agg(
        F.count("*").alias("answered")
    )


def compute_split_sizes(user_counts_df: DataFrame) -> DataFrame:
    """Aggregate per-user row counts into user and row counts for each `split`."""
    return user_counts_df.groupBy("split").agg(
        F.count("*").alias("user_count"), F.sum("answered").alias("row_count")
    )


def is_in_bottom_k(users: DataFrame, sort_key: Column, k: int) -> Column:
    """Return a predicate matching the `k` users with the lowest `sort_key`, a unique 64-bit integer.

    The threshold is found by radix selection, using histograms of increasingly long bit prefixes,
    so the users are never sorted and at most 256 counts are collected at a time.
    """
    shift = 64
    while True:
        shift = max(shift - _HISTOGRAM_BITS, 0)
        prefix_expr = F.shiftright(sort_key, shift)
        for prefix, bucket_size in sorted(users.groupBy(prefix_expr).count().collect()):
            if bucket_size > k:
                break
            k -= bucket_size
        else:
            return F.lit(True)
        if k == 0 or shift == 0:
            return sort_key < (prefix << shift)
        users = users.filter(prefix_expr == prefix)


def is_in_random_sample(users: DataFrame, sample_size: int, seed: int) -> Column:
    """Return a predicate matching a uniform random sample of exactly `sample_size` users."""
    return is_in_bottom_k(users, _random_sort_key(seed), sample_size)


def filter_first_users(events: DataFrame, num_users: int) -> DataFrame:
    """Return all events for the `num_users` users with the lowest IDs."""
    users = materialize(events.select("user_id").distinct())
    return events.filter(is_in_bottom_k(users, F.col("user_id"), num_users))


def sample_users(events: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Return all events for a random `fraction` of users, rounding the user count up."""
    users = materialize(events.select("user_id").distinct())
    return events.filter(
        is_in_random_sample(
            users, math.ceil(_to_exact_fraction(fraction) * users.count()), seed
        )
    )


def is_reserved_user(users: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Return a predicate matching the users reserved for question statistics, rounding their count down."""
    return is_in_random_sample(
        users,
        math.floor(_to_exact_fraction(settings.reserved_share) * users.count()),
        settings.reserved_seed,
    )


def assign_train_validation_split(
    users: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> Column:
    """Return each user's split name, rounding the validation size to the nearest user."""
    is_validation = is_in_random_sample(
        users,
        round(_to_exact_fraction(settings.validation_share) * users.count()),
        settings.validation_seed,
    )
    return F.when(is_validation, VALIDATION).otherwise(TRAIN)


def get_train_validation_sets(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and validation DataFrames."""
    return df.filter(F.col("split") == TRAIN), df.filter(F.col("split") == VALIDATION)


def assign_folds(users: DataFrame, num_folds: int, seed: int) -> Column:
    """Return each user's 1-based fold number. Fold sizes differ by at most one."""
    num_users = users.count()
    cumulative_predicates = [
        is_in_random_sample(users, num_users * fold // num_folds, seed)
        for fold in range(1, num_folds)
    ]
    return sum(
        ((~predicate).cast("int") for predicate in cumulative_predicates), F.lit(1)
    )


def assign_temporal_split(events: DataFrame) -> Column:
    """Split the feed's groups chronologically into 60% training, 20% validation and 20% test."""
    groups_df = materialize(events.select("group_num").distinct())
    group_num = F.col("group_num")
    num_groups = groups_df.count()
    is_train, is_train_or_validation = (
        is_in_bottom_k(groups_df, group_num, fifths * num_groups // 5)
        for fifths in (3, 4)
    )
    return (
        F.when(is_train, TRAIN).when(is_train_or_validation, VALIDATION).otherwise(TEST)
    )


def assign_stable_split(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Assign splits by user ID hash alone. Sizes are approximate, but assignments stay stable as the log grows."""
    normalised_hash = (
        F.shiftrightunsigned(_random_sort_key(settings.reserved_seed), 11) / 2.0**53
    )
    validation_share = (1 - settings.reserved_share) * settings.validation_share
    return (
        F.when(normalised_hash < settings.reserved_share, RESERVED)
        .when(normalised_hash < settings.reserved_share + validation_share, VALIDATION)
        .otherwise(TRAIN)
    )


def is_within_cap(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Return a predicate matching rows whose `reverse_obs_num` is within the cap for their `split`."""

    def build_cap_predicate(cap: int) -> Column:
        return F.col("reverse_obs_num") <= cap if cap else F.lit(True)

    return F.when(
        F.col("split") == TRAIN, build_cap_predicate(settings.train_cap)
    ).otherwise(build_cap_predicate(settings.validation_cap))


def get_max_cap(settings: Settings = DEFAULT_SETTINGS) -> int:
    """Return the larger of the training and validation caps, or 0 if either split is uncapped."""
    caps = settings.train_cap, settings.validation_cap
    return max(caps) if all(caps) else 0


def get_latest_answers(answers: DataFrame, cap: int | None) -> DataFrame:
    """Return each user's latest `cap` answers (all for 0 or None), ranked newest first in `reverse_obs_num`."""
    return get_latest_rows(answers, ["user_id"], LOG_ORDER, cap, "reverse_obs_num")


def build_validation_split(
    answers: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each user's latest answers, labelled with the user's `split`."""
    split_expr = assign_train_validation_split(
        materialize(count_rows_per_user(answers)), settings
    )
    return (
        get_latest_answers(answers, get_max_cap(settings))
        .withColumn("split", split_expr)
        .filter(is_within_cap(settings))
    )


def _random_sort_key(seed: int) -> Column:
    """Return a seeded hash of `user_id`. Hashing a single 64-bit value is a bijection, so there are no collisions."""
    return F.xxhash64(F.lit(seed), F.col("user_id").cast("bigint"))


def _to_exact_fraction(value: float) -> Fraction:
    """Convert a float via its decimal string to avoid floating-point error, so that 0.1 of 30 is exactly 3."""
    return Fraction(str(value))

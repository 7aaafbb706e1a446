"""Tests that splits are exactly sized, disjoint, unbiased and deterministic."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from answercast.operators import splits
from answercast.plans import users
from answercast.settings import Settings
from answercast.sources.inputs import Inputs
from tests.compare import assert_same_rows
from tests.tables import collect_sorted_rows, table


def make_user_ids_df(spark, count):
    return spark.range(count).select(F.col("id").alias("user_id"))


@pytest.mark.parametrize("count", [0, 1, 12_345, 49_999, 50_000, 60_000])
def test_random_sample_has_exact_size(spark, count):
    users_df = make_user_ids_df(spark, 50_000)
    assert users_df.filter(
        splits.is_in_random_sample(users_df, count, seed=3)
    ).count() == min(count, 50_000)


def test_random_sample_depends_on_seed_without_order_or_id_bias(spark):
    def sample_user_ids(users_df, seed):
        return {
            user_id
            for (user_id,) in users_df.filter(
                splits.is_in_random_sample(users_df, 1000, seed)
            ).collect()
        }

    users_df = make_user_ids_df(spark, 2000)
    sampled_ids = sample_user_ids(users_df, 1)
    assert sampled_ids == sample_user_ids(
        users_df.orderBy(F.desc("user_id")).repartition(3), 1
    )
    assert 430 < len(sampled_ids & sample_user_ids(users_df, 2)) < 570
    assert 430 < sum(user_id < 1000 for user_id in sampled_ids) < 570


@pytest.mark.parametrize("count", [0, 1, 3, 4, 5, 9])
def test_filter_first_users_handles_full_bigint_range(spark, count):
    ids = [-(2**63), -1, 0, 1, 2, 2**63 - 1]
    events_df = table(spark, "user_id bigint", zip(ids * 2))
    assert collect_sorted_rows(splits.filter_first_users(events_df, count)) == sorted(
        zip(ids[:count] * 2)
    )


def test_sample_users_returns_exact_fraction(spark):
    assert splits.sample_users(make_user_ids_df(spark, 30), 0.1, seed=1).count() == 3


def test_fold_sizes_differ_by_at_most_one(spark):
    users_df = make_user_ids_df(spark, 103)
    sizes = dict(
        users_df.groupBy(splits.assign_folds(users_df, 5, seed=1)).count().collect()
    )
    assert sorted(sizes) == [1, 2, 3, 4, 5]
    assert sorted(sizes.values()) == [20, 20, 21, 21, 21]


def test_stable_split_matches_target_ratios_for_low_and_high_ids(spark):
    sizes = (
        make_user_ids_df(spark, 20_000)
        .groupBy(F.col("user_id") < 10_000, splits.assign_stable_split())
        .count()
        .collect()
    )
    assert len(sizes) == 6
    for _, split, size in sizes:
        ratio = {"question_features": 0.5, "train": 0.4, "val": 0.1}[split]
        assert abs(size - 10_000 * ratio) <= 4 * math.sqrt(10_000 * ratio * (1 - ratio))


def test_stable_split_is_independent_of_other_users(spark, odd_data):
    assignments_df = users.stable_user_split(spark, odd_data)
    expected_df = table(
        spark, "user_id bigint", collect_sorted_rows(assignments_df, "user_id")
    ).withColumn("split", splits.assign_stable_split())
    assert_same_rows(assignments_df.drop("answered"), expected_df)


def test_sampled_users_keep_full_history(spark, small_data):
    full_counts = Counter(
        collect_sorted_rows(Inputs(spark, small_data).log(), "user_id")
    )
    sample_counts = Counter(
        collect_sorted_rows(users.sample_random_users(spark, small_data), "user_id")
    )
    assert len(sample_counts) == math.ceil(len(full_counts) / 10)
    assert sample_counts.items() <= full_counts.items()


def test_split_users_writes_answers_to_assigned_split(spark, odd_data, tmp_path):
    assignments_df = users.split_users(spark, odd_data, tmp_path)
    sizes = Counter(split for (split,) in collect_sorted_rows(assignments_df, "split"))
    assert sizes == {"question_features": 8, "user_model": 9}
    saved_df = spark.read.parquet(str(tmp_path / "answers"))
    assert_same_rows(saved_df.drop("split"), Inputs(spark, odd_data).answers())
    assert_same_rows(splits.count_rows_per_user(saved_df, "split"), assignments_df)
    report_df = spark.read.csv(
        str(tmp_path / "set_sizes.csv"), header=True, inferSchema=True
    )
    assert collect_sorted_rows(report_df, "split", "row_count") == collect_sorted_rows(
        saved_df.groupBy("split").count()
    )


@pytest.mark.parametrize("train_cap", [0, 5])
def test_validation_split_caps_train_and_val_rows_per_user(spark, odd_data, train_cap):
    actual_df = users.validation_split(
        spark, odd_data, Settings(train_cap=train_cap, validation_cap=3)
    )
    assignments = collect_sorted_rows(actual_df.select("user_id", "split").distinct())
    assert Counter(split for _, split in assignments) == {"val": 3, "train": 14}
    all_answers_df = users.last_answers_per_user(spark, odd_data, None)
    expected_df = all_answers_df.join(
        table(spark, "user_id bigint, split string", assignments), "user_id"
    )
    cap = F.when(F.col("split") == "val", 3).otherwise(train_cap or 10**6)
    assert_same_rows(
        actual_df,
        expected_df.filter(F.col("reverse_obs_num") <= cap).select(*actual_df.columns),
    )

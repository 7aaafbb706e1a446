"""Regression tests for the physical plans that are performance-critical at scale."""

import re

import pytest
from pyspark.sql import functions as F

from answercast.operators import items as item_operators
from answercast.operators.skew import SEGMENT_ROWS_OPTION
from answercast.plans import history, items, users
from answercast.plans.run import RunContext
from answercast.sources.inputs import Inputs, InputPaths
from tests.tables import session_options


@pytest.fixture
def plan_of(capsys):
    """Return a function that executes a DataFrame and returns its final adaptive query execution (AQE) plan."""

    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


def test_question_accuracy_uses_column_pruning_and_predicate_pushdown(
    spark, small_data, plan_of
):
    plan = plan_of(items.item_accuracy(spark, small_data))
    assert (
        "ReadSchema: struct<content_id:bigint,content_type_id:int,answered_correctly:int>"
        in plan
    )
    assert "EqualTo(content_type_id,0)" in plan


@pytest.mark.parametrize(
    "operator", [item_operators.item_features, item_operators.question_tag_accuracy]
)
def test_question_features_scan_log_once(spark, small_data, plan_of, operator):
    plan = plan_of(operator(RunContext(spark, small_data).question_counts))
    assert len(re.findall(r"FileScan parquet \[content_id", plan)) == 1


def test_training_features_use_one_shuffle_one_sort_and_no_python_udfs(
    spark, small_data, plan_of
):
    plan = plan_of(history.training_features(spark, small_data))
    assert plan.count("Exchange hashpartitioning") == plan.count("Sort [") == 1
    assert "Python" not in plan


def count_shuffled_rows(plan):
    """Return the total shuffle records written by all Exchange nodes in an executed plan."""
    node_name = plan.nodeName()
    if node_name == "AdaptiveSparkPlan" or node_name.endswith("QueryStage"):
        return count_shuffled_rows(
            plan.executedPlan() if node_name == "AdaptiveSparkPlan" else plan.plan()
        )
    records_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if node_name == "Exchange"
        else 0
    )
    return records_written + sum(
        count_shuffled_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


def test_hot_user_rows_are_shuffled_once(spark, medium_data, tmp_path, plan_of):
    Inputs(spark, medium_data).log().withColumn(
        "user_id", F.lit(2**40)
    ).write.parquet(log_path := str(tmp_path / "log"))
    with session_options(spark, {SEGMENT_ROWS_OPTION: 5000}):
        features_df = history.training_features(
            spark, InputPaths(medium_data, log=log_path)
        )
    assert re.search("WindowGroupLimit.*Partial", plan_of(features_df))
    assert (
        1
        < count_shuffled_rows(features_df._jdf.queryExecution().executedPlan())
        / features_df.count()
        < 1.05
    )


def test_last_answers_apply_window_group_limit_before_shuffle(
    spark, small_data, plan_of
):
    assert re.search(
        "WindowGroupLimit.*200, Partial",
        plan_of(users.last_answers_per_user(spark, small_data)),
    )


def test_random_user_sampling_avoids_shuffle(spark, small_data, plan_of):
    assert "Exchange" not in plan_of(users.sample_random_users(spark, small_data))

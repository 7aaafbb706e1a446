"""Tests for scoring one group at a time and resuming with a new scorer instance."""

import csv

import pytest
from pyspark.sql import functions as F

from answercast.plans import scoring_sql, serving
from answercast.sources.csv_files import read_by_name
from answercast.sources.inputs import Inputs
from tests.compare import assert_same_rows, run_sql
from tests.tables import stopping_before_move


def test_new_scorer_can_retry_interrupted_call(spark, odd_data, tmp_path):
    first_group_df, second_group_df = (
        Inputs(spark, odd_data).feed().filter(F.col("group_num") == group_num)
        for group_num in (-8, -7)
    )
    scorer = serving.GroupScorer(spark, odd_data, tmp_path)
    assert scorer.score(first_group_df).outcomes.isEmpty()
    with stopping_before_move("parts/user_state"), pytest.raises(InterruptedError):
        scorer.score(second_group_df)
    result = serving.GroupScorer(spark, odd_data, tmp_path).score(second_group_df)
    assert_same_rows(
        result.predictions,
        run_sql(f"FROM ({scoring_sql.PREDICTIONS}) WHERE group_num = -7", odd_data),
    )
    assert result.outcomes.count() == first_group_df.count()


def read_csv_column(directory, column_name):
    """Return a column's sorted integer values from all CSV files under a directory, without using Spark."""
    readers = (
        csv.DictReader(path.read_text().splitlines(keepends=True))
        for path in directory.rglob("*.csv")
    )
    return sorted(int(row[column_name]) for reader in readers for row in reader)
